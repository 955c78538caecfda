"""Model comparison metrics, score post-processing and chart-data projections.

All metrics are grouped aggregates (partial aggregation before the shuffle)
over scored rows keyed by (model, symbol, date); no metric gathers a model's
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import regime_signal, sharpe
from alphaloom.operators.backtest import lagged_signal
from alphaloom.schema import BEAR_THRESHOLD, BULL_THRESHOLD, EPS, PERIODS_PER_YEAR


def _classifier_aggs(periods: int) -> list[Column]:
    ret = F.col("signal") * F.col("daily_return")
    tp = F.count_if((F.col("signal") == 1) & (F.col("target_cls") == 1))
    fp = F.count_if((F.col("signal") == 1) & (F.col("target_cls") != 1))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("signal") == F.col("target_cls")).cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
        sharpe(F.avg(ret), F.stddev_pop(ret), periods, EPS).alias("pooled_sharpe"),
        F.avg(F.col("signal").cast("double")).alias("long_share"),
    ]


def classifier_metrics(
    test_scores: DataFrame,
    by: Sequence[str] = ("model",),
    bull: float = BULL_THRESHOLD,
    bear: float = BEAR_THRESHOLD,
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Accuracy, precision (0 with no long signal) and pooled Sharpe of regime signals.

    The pooled Sharpe is the gross same-day return of the signal over all
    rows of the group, flat rows included, with a population std.
    """
    signals = test_scores.withColumn("signal", regime_signal("prob", "market_regime", bull, bear))
    return signals.groupBy(*by).agg(*_classifier_aggs(periods))


def compare_classifiers(test_scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per model: rows, accuracy, precision and pooled Sharpe, with the pair's name."""
    metrics = classifier_metrics(test_scores)
    return metrics.join(
        F.broadcast(pairs.select(F.col("pair_order").alias("model"), "pair_name")), "model", "left"
    ).select("model", "pair_name", "rows", "accuracy", "precision", "pooled_sharpe")


def classifier_lag_comparison(test_scores: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Pooled Sharpe ratio per model and execution lag, without costs and flat rows included.

    The position is the signal ``execution_lag`` rows earlier on the ticker's test rows.
    """
    by_date = Window.partitionBy("execution_lag", "model", "symbol").orderBy("date")
    grid = test_scores.withColumn("signal", regime_signal("prob", "market_regime", BULL_THRESHOLD, BEAR_THRESHOLD)).withColumn(
        "execution_lag", F.explode(F.array(*[F.lit(int(x)).cast("int") for x in lags]))
    )
    placed = grid.withColumn("position", lagged_signal(F.col("execution_lag"), lags, by_date))
    earned = F.col("position") * F.col("daily_return")
    return placed.groupBy("model", "execution_lag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("position").cast("double")).alias("long_share"),
        sharpe(F.avg(earned), F.stddev_pop(earned), PERIODS_PER_YEAR, EPS).alias("pooled_sharpe"),
    )


def per_symbol_classifier_metrics(test_scores: DataFrame) -> DataFrame:
    """The classifier comparison per (model, symbol), with the share of long rows."""
    return classifier_metrics(test_scores, by=("model", "symbol")).select(
        "model", "symbol", "rows", "accuracy", "precision", "pooled_sharpe", "long_share"
    )


def regressor_metrics(test_scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """R2, MAE and RMSE of pred_alpha against target_alpha.

    R2 is ``1 - SSE / SST`` about the group's mean; with a constant target it
    is 1 when every prediction is exact and 0 otherwise.
    """
    err = F.col("target_alpha") - F.col("pred_alpha")
    agg = test_scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop("target_alpha").alias("_var"),
    )
    r2 = (
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
        .when(F.col("_mse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(*by, "rows", r2.alias("r2"), "mae", F.sqrt("_mse").alias("rmse"))


def compare_regressors(test_scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per model: rows, R2, MAE and RMSE, with the pair's name."""
    metrics = regressor_metrics(test_scores)
    return metrics.join(
        F.broadcast(pairs.select(F.col("pair_order").alias("model"), "pair_name")), "model", "left"
    ).select("model", "pair_name", "rows", "r2", "mae", "rmse")


def minmax_score(
    scores: DataFrame, margin: str = "margin", by: Sequence[str] = ("model", "symbol")
) -> DataFrame:
    """Rescale margins to 0..1 within each batch (group of ``by``); NULL when flat.

    The batch's minimum and maximum are a grouped aggregate joined back, so a
    batch that spans many tickers is never gathered into one task.
    """
    by = list(by)
    bounds = scores.groupBy(*by).agg(F.min(margin).alias("_lo"), F.max(margin).alias("_hi"))
    # A table of bounds has few rows where batches are large, so those rows need not move.
    joined = scores.join(F.broadcast(bounds) if "symbol" not in by else bounds, by)
    score = F.when(
        F.col("_hi") > F.col("_lo"),
        (F.col(margin) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
    )
    return joined.withColumn("score", score).drop("_lo", "_hi")


def _fixed(col: str, decimals: int) -> Column:
    return F.when(F.col(col).isNull() | F.isnan(col), F.lit("nan")).otherwise(
        F.format_string(f"%.{decimals}f", F.col(col))
    )


def _percent(col: str, decimals: int = 2) -> Column:
    return F.when(F.col(col).isNull() | F.isnan(col), F.lit("nan")).otherwise(
        F.format_string(f"%.{decimals}f%%", F.col(col) * 100)
    )


def format_metrics(portfolios: DataFrame, classifiers: DataFrame, regressors: DataFrame) -> DataFrame:
    """The comparison tables as display text: 4 or 6 decimals, percentages, 'nan' for NULL."""
    joined = (
        portfolios.select("model", "pair_name", "annual_return", "sharpe", "max_drawdown")
        .join(classifiers.select("model", "accuracy", "precision", "pooled_sharpe"), "model", "left")
        .join(regressors.select("model", "r2", "mae", "rmse"), "model", "left")
    )
    return joined.select(
        "model",
        "pair_name",
        _fixed("accuracy", 4).alias("accuracy"),
        _fixed("precision", 4).alias("precision"),
        _fixed("pooled_sharpe", 4).alias("pooled_sharpe"),
        _fixed("r2", 4).alias("r2"),
        _fixed("mae", 6).alias("mae"),
        _fixed("rmse", 6).alias("rmse"),
        _percent("annual_return").alias("annual_return"),
        _fixed("sharpe", 4).alias("sharpe"),
        _percent("max_drawdown").alias("max_drawdown"),
    )


def signal_overlay(ledger: DataFrame) -> DataFrame:
    """Close price with the daily long/flat signal; marks every long day and each entry."""
    w = Window.partitionBy("model", "symbol").orderBy("date")
    prev = F.lag("signal").over(w)
    return ledger.select(
        "symbol",
        "date",
        "close",
        "signal",
        (F.col("signal") == 1).alias("is_long"),
        ((F.col("signal") == 1) & (prev.isNull() | (prev == 0))).alias("is_entry"),
    )


def underwater_curves(ledger: DataFrame) -> DataFrame:
    """Equity, running peak (not seeded with 1.0) and drawdown per ticker."""
    w = Window.partitionBy("model", "symbol").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    peak = F.max("equity").over(w)
    return ledger.select(
        "symbol",
        "date",
        "equity",
        peak.alias("peak"),
        ((F.col("equity") - peak) / (peak + F.lit(EPS))).alias("drawdown"),
    )


def calibration_points(ledger: DataFrame) -> DataFrame:
    """Actual against predicted excess return, with each ticker's joint plotting range."""
    w = Window.partitionBy("model", "symbol")
    return ledger.select(
        "symbol",
        "date",
        "target_alpha",
        "pred_alpha",
        F.min(F.least("target_alpha", "pred_alpha")).over(w).alias("lo"),
        F.max(F.greatest("target_alpha", "pred_alpha")).over(w).alias("hi"),
    )
