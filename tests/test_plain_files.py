"""The downloader's own files, and the bars table after interruptions; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from alphaloom.schema import BAR_LINES_SCHEMA
from alphaloom.sources.bar_files import merged_bar_text, read_bar_csv_files
from alphaloom.sources.bars_table import BarsTable

HEADER = "date,open,high,low,close,volume,Name\n"


def days(count: int) -> list[str]:
    return [str(dt.date(2023, 1, 1) + dt.timedelta(i)) for i in range(count)]


@pytest.fixture
def downloaded(tmp_path):
    """A flat folder of files per ticker, and one combined file."""
    flat = tmp_path / "flat"
    flat.mkdir()
    tickers = {"AAA": "AAA", "br.b": "BR.B", "C D+%": "C D+%"}
    lines = {
        name: [f"{day},{10 + i},{12 + i},{9 + i}.5,{11 + i % 7},{100 * i},{name}" for i, day in enumerate(days(30))]
        for name in tickers
    }
    lines["AAA"].append("2024-01-01,1,2,3x,4,5,AAA")  # corrupted on purpose
    lines["AAA"].append("2024-01-02,1,2")
    lines["AAA"].append("2024/01/03,1,2,3,4,5,AAA")
    lines["AAA"].append("2024-01-04,,,,7,0,AAA")
    for name, rows in lines.items():
        (flat / f"{name.replace('%', '%25')}_data.csv").write_text(HEADER + "\n".join(rows) + "\n")
    (flat / "notes.txt").write_text("not a bar file\n")
    combined = tmp_path / "combined.csv"
    combined.write_text(HEADER + "\n".join(row for rows in lines.values() for row in rows) + "\n")
    return str(flat), str(combined)


def test_only_wanted_files_are_opened(spark, downloaded):
    wanted = read_bar_csv_files(spark, downloaded[0], spark.createDataFrame([("BR.B",)], "symbol string"))
    assert {r.source_file for r in wanted.select("source_file").distinct().collect()} == {"br.b_data.csv"}
    scan = wanted._jdf.queryExecution().executedPlan()
    assert "br.b_data.csv" in scan.toString()


def test_numbers_are_plain_decimals(spark):
    values = [1e22, 1.2345678901234567e-5, -1.5e-7, 1e7, 12345678.9, 1.7976931348623157e308, 5e-324, 0.1, 3.0, -2.5e10, 0.0]
    rows = [("d", v, v, v, v, 1, "n", "f", 1, None) for v in values]
    texts = [r.open for r in merged_bar_text(spark.createDataFrame(rows, BAR_LINES_SCHEMA)).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t or t.endswith(".0") for t in texts)


class Stopped(RuntimeError):
    """Stands for a lost driver."""


def lines_of(spark, rows):
    full = [(day, c, c, c, c, 5, name, "f", run, dt.datetime(2024, 1, run)) for day, c, name, run in rows]
    return spark.createDataFrame(full, BAR_LINES_SCHEMA)


FIRST = [(d, 10.0, "AAA", 3) for d in days(3)] + [("bad date", 1.0, "AAA", 3), (days(1)[0], 2.0, "BBB", 3)]
FEWER = FIRST[:1]
SECOND = [(days(1)[0], 20.0, "aaa ", 9), (days(1)[0], 4.0, "CCC", 9), ("2023-13-01", 2.0, "BBB", 9)]


def test_an_interrupted_batch_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    def built(name, *batches):
        table = BarsTable(spark, f"{tmp_path}/{name}", buckets=4)
        for batch, rows in batches:
            table.add(batch, lines_of(spark, rows))
        return sorted(table.bars().collect())

    first, both = built("one", ("a", FIRST)), built("all", ("ab", FIRST + SECOND))
    fewer = built("fewer", ("ab", FEWER + SECOND))
    write = BarsTable._write
    for stop in range(4):
        table = BarsTable(spark, f"{tmp_path}/stopped-{stop}", buckets=4)
        table.add("a", lines_of(spark, FIRST))
        for rows, before, after in ((SECOND, first, both), (None, both, fewer)):
            done = 0

            def stops(*args, **how):
                nonlocal done
                if done == stop:
                    raise Stopped
                done += 1
                write(*args, **how)

            batch = ("b", rows) if rows else ("a", FEWER)
            monkeypatch.setattr(BarsTable, "_write", stops)
            with pytest.raises(Stopped):
                table.add(batch[0], lines_of(spark, batch[1]))
            monkeypatch.setattr(BarsTable, "_write", write)
            assert sorted(table.bars().collect()) == before
            if rows:  # another batch comes in between
                table.add("c", lines_of(spark, []))
            table.add(batch[0], lines_of(spark, batch[1]))
            assert sorted(table.bars().collect()) == after


def test_a_small_batch_rewrites_its_own_buckets(spark, tmp_path):
    table = BarsTable(spark, str(tmp_path), buckets=16)
    before = table.add("a", lines_of(spark, [(d, 1.0, f"T{i}", 1) for i in range(40) for d in days(2)]))
    after = table.add("b", lines_of(spark, [(days(1)[0], 7.0, "T5", 2)]))
    changed = {b for b in after.buckets if after.buckets[b] != before.buckets.get(b)}
    assert len(changed) == 1 and len(before.buckets) > 8
    assert [(r.close, r.n_lines) for r in table.bars(["T5"]).orderBy("date").collect()] == [(7.0, 2), (1.0, 1)]
    assert len(table.bars(["T5"]).inputFiles()) == 1
    assert table.bars(version=before).where("close = 7").count() == 0
