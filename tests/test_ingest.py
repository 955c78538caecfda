"""Strict reading of the traded tickers' files on the landed test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from alphaloom.operators.bars import revision_audit
from alphaloom.schema import BAR_LINES_SCHEMA

ABSENT_SQL = r"""
SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol
FROM ticker_list
WHERE list_name = 'traded'
EXCEPT
SELECT upper(regexp_replace(name, '^\s+|\s+$', '', 'g'))
FROM bar_lines
WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
"""


def land(spark, folder: str, rows: list[tuple], mode: str = "overwrite") -> str:
    """Land made-up bar lines: (date, close, name, day of the fetch)."""
    lines = [
        (date, close, close, close, close, 5, name, f"runs/{day}/{name.strip()}_data.csv", day, dt.datetime(2024, 1, day))
        for date, close, name, day in rows
    ]
    spark.createDataFrame(lines, BAR_LINES_SCHEMA).write.mode(mode).parquet(f"{folder}/bar_lines.parquet")
    return folder


OLD = [("2023-01-02", 10.0, "AAA", 3), ("2023-01-03", 11.0, "AAA", 3), ("bad date", 1.0, "AAA", 3)]
NEW = [("2023-01-02", 20.0, "aaa ", 9), ("2023-13-01", 2.0, "BBB", 9)]


def test_revisions_are_counted_without_copies_of_the_lines(spark, capsys):
    """A missing price is a version of its own; a negative zero is not.  The lines are made up for the test."""
    schema = "symbol string, date date, open double, high double, low double, close double, volume long, run_id long, fetched_at timestamp"
    day, fetched = dt.date(2021, 1, 4), [dt.datetime(2021, 1, n) for n in (5, 6, 7)]
    lines = [("T1", day, x, 1.0, 1.0, 1.0, 5, 1, fetched[i]) for i, x in enumerate([0.0, -0.0, None])]
    lines += [("T2", day, x, 1.0, 1.0, 1.0, 5, 1, fetched[0]) for x in (0.0, -0.0)]
    audit = revision_audit(spark.createDataFrame([*lines, lines[0]], schema))
    assert [(r["symbol"], r["versions"], r["fetches"]) for r in audit.collect()] == [("T1", 2, 3)]
    audit.explain()
    assert "Expand" not in capsys.readouterr().out
