"""Market benchmark and regime.

The benchmark is the equal-weight mean of every ticker's daily return; the
level is the mean close; the regime is bull (1) when yesterday's level is
strictly above the mean level of the 20 dates before today.  It is built from
all consolidated bars, incomplete ones included, before any cleaning.

Scale: per-ticker returns need one shuffle by symbol; the per-date aggregate
is partially aggregated before its shuffle; only the reduced table (one row
per trading date, bounded by the calendar, not by the data volume) is ordered
as a whole for the 20-date average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.schema import ROLLING_WINDOW
from alphaloom.session import written

MARKET_COLUMNS = ["date", "market_return", "market_close", "market_ma20", "market_regime"]


def forward_filled_returns(bars: DataFrame) -> DataFrame:
    """Per ticker by date: ``ret`` = c / previous c - 1 with c the latest non-null close.

    NULL on a ticker's first row, or when either close is unknown.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_c = bars.select("symbol", "date", "close", filled.alias("c"))
    return with_c.withColumn("ret", F.try_divide(F.col("c"), F.lag("c").over(w)) - 1)


def market_levels(bars: DataFrame) -> DataFrame:
    """Per date: mean ticker return and mean close over the tickers present."""
    rets = forward_filled_returns(bars)
    return rets.groupBy("date").agg(
        F.avg("ret").alias("market_return"),
        F.avg("close").alias("market_close"),
    )


def add_regime(levels: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Add the lagged 20-date mean level and the bull/bear flag to a per-date table.

    The table has one row per trading date, so ordering it whole is cheap.
    """
    wm = Window.orderBy("date")
    prior = wm.rowsBetween(-window, -1)
    ma = F.when(
        F.count("market_close").over(prior) == window, F.avg("market_close").over(prior)
    )
    with_ma = levels.withColumn("market_ma20", ma)
    prev_level = F.lag("market_close").over(wm)
    regime = F.when(prev_level > F.col("market_ma20"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return with_ma.withColumn("market_regime", regime).select(*MARKET_COLUMNS)


def market_context(bars: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """The market table: return, level, lagged average level and regime per date."""
    return add_regime(market_levels(bars), window)


def approx_market_breadth(bars: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct tickers per date (and with a close), plus an all-dates row.

    Each date keeps a HyperLogLog sketch; the all-dates count is the union of
    the per-date sketches, so the bars are scanned and shuffled only once.
    """
    per_date = bars.groupBy("date").agg(
        F.hll_sketch_agg("symbol", lg_config_k).alias("all_sketch"),
        F.hll_sketch_agg(F.when(F.col("close").isNotNull(), F.col("symbol")), lg_config_k).alias(
            "close_sketch"
        ),
    )
    per_date = written(per_date, "breadth")
    dated = per_date.select(
        "date",
        F.hll_sketch_estimate("all_sketch").alias("tickers"),
        F.hll_sketch_estimate("close_sketch").alias("with_close"),
    )
    overall = per_date.agg(
        F.hll_union_agg("all_sketch", True).alias("all_sketch"),
        F.hll_union_agg("close_sketch", True).alias("close_sketch"),
    ).select(
        F.lit(None).cast("date").alias("date"),
        F.hll_sketch_estimate("all_sketch").alias("tickers"),
        F.hll_sketch_estimate("close_sketch").alias("with_close"),
    )
    return dated.unionByName(overall)


def approx_return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: exact count and approximate quartiles of ticker returns.

    ``percentile_approx`` keeps a mergeable summary per partition, so a date's
    returns are never gathered in one place.
    """
    rets = forward_filled_returns(bars).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy)
    return (
        rets.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "date",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )
