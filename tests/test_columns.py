"""Column helpers on made-up text: ticker normalisation and strict date parsing."""

from __future__ import annotations

import datetime as dt

from alphaloom.functions.columns import normalize_symbol, parse_bar_date


def test_normalize_symbol_trims_every_white_space_and_upper_cases(spark):
    raw = [" brk.b\t", "\x0bAAPL\r\n", "\fa b ", "msft", "", None]
    df = spark.createDataFrame([(v,) for v in raw], "name string")
    got = [r[0] for r in df.select(normalize_symbol("name")).collect()]
    assert got == ["BRK.B", "AAPL", "A B", "MSFT", "", None]


def test_parse_bar_date_accepts_only_real_iso_days(spark):
    raw = ["2019-02-28", "2019-02-30", "2019/02/28", "28-02-2019", " 2019-02-28", "2019-2-28", "", None]
    df = spark.createDataFrame([(v,) for v in raw], "date string")
    got = [r[0] for r in df.select(parse_bar_date("date")).collect()]
    assert got == [dt.date(2019, 2, 28), None, None, None, None, None, None, None]
