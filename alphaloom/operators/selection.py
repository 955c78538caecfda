"""Portfolios that hold the tickers with the highest predictions, and how sure a portfolio's lead is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.schema import COST_PER_SIDE, EPS, PERIODS_PER_YEAR
from alphaloom.session import send_package

#: With so many resamples a quantile at 2.5% is off by 0.1% of all resamples, give or take.
RESAMPLES = 20_000
BLOCK_DAYS = 20


def top_alpha_portfolio(scores: DataFrame, one_in: int = 10, cost: float = COST_PER_SIDE) -> DataFrame:
    """Each day, hold one in ``one_in`` tickers: those with the highest prediction the day before.

    ``scores`` has (model, symbol, date, pred_alpha, daily_return, market_return).  Of a date's n
    tickers a model picks ceil(n / one_in), ties to the first in byte order, and holds them in
    equal parts on the next date; a ticker without a row then earns nothing.  Turnover is the sum
    of all changes of weight, so 2 when everything is exchanged.  Nothing is held on the first date.
    """
    by_model = Window.partitionBy("model").orderBy("date")
    # One row per model and trading date.
    days = (
        scores.groupBy("model", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("market_return").alias("market_return"))
        .withColumn("day", F.row_number().over(by_model))
    )
    by_symbol = Window.partitionBy("model", "symbol").orderBy("day")
    follows = F.lead("day").over(by_symbol) == F.col("day") + 1
    rows = scores.join(F.broadcast(days.select("model", "date", "day", "rows")), ["model", "date"]).select(
        "model",
        "symbol",
        "day",
        "rows",
        "pred_alpha",
        F.when(follows, F.lead("daily_return").over(by_symbol)).otherwise(0.0).alias("next_return"),
    )
    best_first = Window.partitionBy("model", "day").orderBy(F.desc_nulls_last("pred_alpha"), "symbol")
    picked = rows.withColumn("place", F.row_number().over(best_first)).where(
        F.col("place") <= F.ceil(F.col("rows") / one_in)
    )
    stays = F.coalesce(F.lag("day").over(by_symbol) == F.col("day") - 1, F.lit(False))
    held = (
        picked.withColumn("stays", stays)
        .groupBy("model", (F.col("day") + 1).alias("day"))
        .agg(F.count(F.lit(1)).alias("held"), F.avg("next_return").alias("gross_return"), F.count_if("stays").alias("kept"))
    )
    before = F.lag("held", 1, 0).over(by_model)
    # Weights sum to 1 on both days, and each kept ticker has the smaller of its two weights in common.
    turnover = 1 + (F.col("before") > 0).cast("int") - 2 * F.col("kept") / F.greatest("held", "before")
    curve = (
        days.join(held, ["model", "day"], "left")
        .fillna(0, ["held", "gross_return", "kept"])
        .withColumn("before", before)
        .withColumn("turnover", F.when(F.col("held") > 0, turnover).otherwise(0.0))
        .withColumn("net_return", F.col("gross_return") - F.col("turnover") * cost)
    )
    so_far = by_model.rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(
        "model",
        "date",
        "held",
        "gross_return",
        "turnover",
        "net_return",
        F.product(1 + F.col("net_return")).over(so_far).alias("equity"),
        F.product(1 + F.col("market_return")).over(so_far).alias("market_equity"),
    )


def resampled_sharpe(
    returns: np.ndarray, leads: np.ndarray, resamples: int = RESAMPLES, block: int = BLOCK_DAYS, seed: int = 0
) -> tuple[float, float, float, float]:
    """Sharpe ratio of ``returns``, its 2.5% and 97.5% quantiles, and how often the mean lead is positive.

    A resample joins blocks of successive days that start anywhere and run on from the last day to
    the first; the last block is cut so that the resample is as long as the input.
    """
    n = len(returns)
    blocks = -(-n // block)
    starts = np.random.default_rng(seed).integers(n, size=(resamples, blocks))

    def sums(values: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0.0], np.cumsum(np.concatenate([values, values]))])
        last = n - block * (blocks - 1)
        whole, cut = (before[np.arange(n) + size] - before[:n] for size in (min(block, n), last))
        return whole[starts[:, :-1]].sum(1) + cut[starts[:, -1]]

    # Squares around the mean keep their digits.
    mean = returns.mean()
    off, squares = sums(returns - mean), sums((returns - mean) ** 2)
    deviation = np.sqrt(np.maximum(squares - off**2 / n, 0) / (n - 1))
    found = (off / n + mean) / (deviation + EPS) * PERIODS_PER_YEAR**0.5
    own = mean / (returns.std(ddof=1) + EPS) * PERIODS_PER_YEAR**0.5
    low, high = np.quantile(found, [0.025, 0.975])
    return own, low, high, float((sums(leads) > 0).mean())


def sharpe_confidence(
    curve: DataFrame, market: DataFrame, keys: list[str], resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Per group of ``keys``: (sharpe, sharpe_low, sharpe_high, beat_share) of a portfolio curve.

    ``curve`` (keys, date, equity) has one row per trading day, so a group is as long as the
    calendar.  ``market`` (date, market_return) is what the portfolio should beat.  All are null
    with fewer than two daily returns.  The same seed and curve give the same result.
    """
    send_package(curve.sparkSession)
    types = dict(curve.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), *(f"{c} double" for c in ("sharpe", "sharpe_low", "sharpe_high", "beat_share"))])
    by_date = Window.partitionBy(*keys).orderBy("date")
    moves = curve.withColumn("move", F.try_divide("equity", F.lag("equity").over(by_date)) - 1).join(
        F.broadcast(market.select("date", "market_return")), "date", "left"
    )

    def resample(group: tuple, days: pd.DataFrame) -> pd.DataFrame:
        known = days.dropna(subset=["move"]).sort_values("date")
        found = (None,) * 4
        if len(known) >= 2:
            lead = (known["move"] - known["market_return"].fillna(0.0)).to_numpy()
            found = resampled_sharpe(known["move"].to_numpy(), lead, resamples, seed=seed)
        return pd.DataFrame([(*group, *found)], columns=[*keys, "sharpe", "sharpe_low", "sharpe_high", "beat_share"])

    return moves.groupBy(*keys).applyInPandas(resample, schema)
