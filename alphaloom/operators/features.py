"""Per-ticker features and targets, and the lagged-return screens.

All per-ticker windows share one ordering (symbol, date), so Spark plans a
single exchange and sort for the lags, rolling frames and the lead.  Rolling
values exist only when all 20 inputs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import pearson, self_correlation
from alphaloom.schema import BAR_COLUMNS, EPS, FEATURE_COLUMNS, FULL_FEATURES, LAGS, ROLLING_WINDOW


def attach_market(bars: DataFrame, market: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join market columns by exact date.

    The market table has one row per trading date, whatever the number of
    tickers, so it is broadcast: 260 rows a year.
    """
    return bars.join(F.broadcast(market.select("date", *columns)), "date", "left")


def _log_return(close: str = "close") -> F.Column:
    w = Window.partitionBy("symbol").orderBy("date")
    return F.log(F.col(close) / (F.lag(close).over(w) + F.lit(EPS)))


def add_features(clean_bars: DataFrame, market: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Complete bars with their features, NULL where a window is not yet full."""
    w = Window.partitionBy("symbol").orderBy("date")
    w20 = w.rowsBetween(-(window - 1), 0)
    joined = attach_market(clean_bars, market, ["market_return", "market_regime"])
    prev_close = F.lag("close").over(w)
    step1 = joined.withColumns(
        {
            "daily_return": F.try_divide(F.col("close"), prev_close) - 1,
            "log_ret": F.log(F.col("close") / (prev_close + F.lit(EPS))),
            "ma20": F.when(F.count("close").over(w20) == window, F.avg("close").over(w20)),
            "std20": F.when(F.count("close").over(w20) == window, F.stddev_samp("close").over(w20)),
        }
    )
    return step1.withColumns(
        {
            "volatility_20": F.when(
                F.count("log_ret").over(w20) == window, F.stddev_samp("log_ret").over(w20)
            ),
            "bb_width": F.lit(4.0) * F.col("std20") / (F.col("ma20") + F.lit(EPS)),
            "relative_strength": F.col("log_ret") - F.col("market_return"),
            **{f"lag_logret_{k}": F.lag("log_ret", k).over(w) for k in LAGS},
        }
    )


def build_features(clean_bars: DataFrame, market: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """The feature table from complete bars and the market table.

    ``n`` complete bars of a ticker give ``n - 21`` rows: one row is lost to
    the first return, 19 more to the 20-row volatility, and the last row has
    no next-day target.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    targets = add_features(clean_bars, market, window).withColumn(
        "target_alpha", F.lead("relative_strength").over(w)
    ).withColumn("target_cls", F.when(F.col("target_alpha") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"))
    return targets.select(*FEATURE_COLUMNS).dropna()


def newest_features(clean_bars: DataFrame, market: DataFrame) -> DataFrame:
    """The ten features on each ticker's newest complete bar; tickers that lack one are absent."""
    w = Window.partitionBy("symbol").orderBy("date")
    newest = add_features(clean_bars, market).withColumn("next_date", F.lead("date").over(w))
    return newest.where(F.col("next_date").isNull()).select("symbol", "date", *FULL_FEATURES).dropna()


def lag_frame(bars: DataFrame, market: DataFrame) -> DataFrame:
    """Lag-screen rows: lags of the log return and next-day excess return.

    Unlike :func:`build_features` the bars are not cleaned first, so an
    incomplete bar still feeds its neighbours' lags and is dropped only
    afterwards together with every row that has a NULL.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    joined = attach_market(bars, market, ["market_return"])
    with_ret = joined.withColumn("log_ret", _log_return()).withColumn(
        "relative_strength", F.col("log_ret") - F.col("market_return")
    )
    lagged = with_ret.withColumns(
        {
            "target_alpha": F.lead("relative_strength").over(w),
            **{f"lag_logret_{k}": F.lag("log_ret", k).over(w) for k in LAGS},
        }
    )
    keep = BAR_COLUMNS + ["market_return", "log_ret", "relative_strength", "target_alpha"]
    keep += [f"lag_logret_{k}" for k in LAGS]
    return lagged.select(*keep).dropna()


def _rank_desc(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Rank rows by ``value`` descending, NULLs last, ties by feature name."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col("feature"))
    if by:
        w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def lag_screen(universe_bars: DataFrame, market: DataFrame) -> DataFrame:
    """Pooled correlation of each lagged log return with next-day excess return.

    Five rows (four lags and the target itself), ranked by signed correlation.
    The correlations are one global aggregate over pooled rows; only its
    single result row is ranked.
    """
    rows = lag_frame(universe_bars, market)
    feats = [f"lag_logret_{k}" for k in LAGS]
    aggs = [pearson(f, "target_alpha").alias(f) for f in feats]
    aggs.append(self_correlation("target_alpha").alias("target_alpha"))
    wide = rows.agg(*aggs)
    names = feats + ["target_alpha"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {stack}) as (feature, corr)")
    return _rank_desc(long, "corr").select("feature", "corr", "rank")


def lag_screen_by_symbol(bars: DataFrame, market: DataFrame) -> DataFrame:
    """The lag screen per ticker: correlation of each lag with next-day excess return.

    One grouped aggregate by symbol (partial aggregation before the shuffle);
    ranking is within each ticker's four rows.
    """
    rows = lag_frame(bars, market)
    feats = [f"lag_logret_{k}" for k in LAGS]
    aggs = [F.count(F.lit(1)).alias("rows")] + [pearson(f, "target_alpha").alias(f) for f in feats]
    wide = rows.groupBy("symbol").agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in feats)
    long = wide.selectExpr("symbol", "rows", f"stack({len(feats)}, {stack}) as (feature, corr)")
    return _rank_desc(long, "corr", by=["symbol"]).select("symbol", "feature", "rows", "corr", "rank")
