"""Consolidated bars: one row per ticker and day, and the filters over them.

Overlapping download windows deliver the same (ticker, day) many times, and
later downloads restate some values.  Consolidation keeps the line of the
latest fetch.  It is a single grouped aggregate with a map-side partial
aggregation, so a ticker that is re-fetched by every run (many copies of each
key) is combined before the shuffle instead of piling into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import normalize_symbol
from alphaloom.schema import PRICE_COLUMNS

# Preference order for the line kept per (symbol, date): latest fetch, then
# greatest run, then greatest close, volume, open, high, low; NULL ranks lowest.
LINE_PREFERENCE = ["fetched_at", "run_id", "close", "volume", "open", "high", "low"]


def consolidate_bars(valid_lines: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from validated lines, keeping the latest fetch.

    ``n_lines`` counts every valid line of the key, repeats included.  Nothing
    else is cleaned: incomplete bars, zero volume and odd prices stay.
    """
    return _latest_fetch(valid_lines, F.count(F.lit(1)))


def merge_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date) from bars consolidated from separate sets of lines.

    The same as consolidating all their lines together.
    """
    return _latest_fetch(bars, F.sum("n_lines"))


def _latest_fetch(rows: DataFrame, n_lines: Column) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in LINE_PREFERENCE])).alias("best")
    agg = rows.groupBy("symbol", "date").agg(best, n_lines.alias("n_lines"))
    return agg.select(
        "symbol",
        "date",
        F.col("best.open").alias("open"),
        F.col("best.high").alias("high"),
        F.col("best.low").alias("low"),
        F.col("best.close").alias("close"),
        F.col("best.volume").alias("volume"),
        F.col("best.run_id").alias("run_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        "n_lines",
    )


def revision_audit(valid_lines: DataFrame) -> DataFrame:
    """Keys whose lines disagree: versions, fetches, close range and the close kept.

    Distinct value tuples are counted with NULLs comparing equal (a struct of
    the values is one countable item even when some fields are NULL).  A key's few versions
    and fetches are kept as sets: distinct counts would make three copies of every line.
    """
    # Adding zero makes -0.0 and 0.0 one value.
    version = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) for c in PRICE_COLUMNS], "volume")
    per_key = valid_lines.groupBy("symbol", "date").agg(
        F.size(F.collect_set(version)).cast("bigint").alias("versions"),
        F.size(F.collect_set("fetched_at")).cast("bigint").alias("fetches"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max(F.struct(*LINE_PREFERENCE))["close"].alias("kept_close"),
    )
    return per_key.where(F.col("versions") > 1)


def bar_quality_report(bars: DataFrame, drop_threshold: float = -0.25) -> DataFrame:
    """Per-ticker counts of known bar defects; nothing is removed or fixed."""
    w = Window.partitionBy("symbol").orderBy("date")
    prev_close = F.lag("close").over(w)
    flagged = bars.select(
        "symbol",
        "date",
        F.greatest(*[F.col(c).isNull().cast("int") for c in PRICE_COLUMNS]).alias("incomplete"),
        (F.col("volume") == 0).alias("zero_volume"),
        (
            F.col("close").isNotNull()
            & F.col("low").isNotNull()
            & F.col("high").isNotNull()
            & ((F.col("close") < F.col("low")) | (F.col("close") > F.col("high")))
        ).alias("outside_range"),
        (F.try_divide(F.col("close"), prev_close) - 1 < F.lit(drop_threshold)).alias("big_drop"),
    )
    return flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("incomplete").cast("bigint").alias("incomplete"),
        F.count_if("zero_volume").alias("zero_volume"),
        F.count_if("outside_range").alias("outside_range"),
        F.count_if(F.coalesce(F.col("big_drop"), F.lit(False))).alias("big_drops"),
    )


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Bars whose open, high, low and close are all present."""
    return bars.dropna(subset=PRICE_COLUMNS)


def trailing_years(bars: DataFrame, as_of: str, years: int = 5) -> DataFrame:
    """Bars dated from the same calendar day ``years`` earlier up to ``as_of``, inclusive.

    29 February maps to 28 February in a non-leap start year.
    """
    end = F.to_date(F.lit(as_of))
    start = F.add_months(end, -12 * years)
    return bars.where(F.col("date").between(start, end))


def listed_symbols(ticker_list: DataFrame, list_name: str | None) -> DataFrame:
    """Distinct canonical tickers of one list (or of both lists when ``list_name`` is None)."""
    rows = ticker_list
    if list_name is not None:
        rows = rows.where(F.col("list_name") == list_name)
    return rows.select(normalize_symbol("symbol").alias("symbol")).distinct()


def select_universe(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars of the listed tickers; a repeated list entry never repeats bars.

    A left-semi join keeps each bar at most once whatever the list holds; the
    planner broadcasts the list when its measured size is small.
    """
    return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
