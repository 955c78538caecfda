"""Peers of a ticker: the others that moved most like it, as a benchmark closer than the market.

The similarity of two tickers is the correlation of their daily returns on the dates they
share.  All of them together are a matrix product, so tickers are dealt into blocks, each
task multiplies one block of wanted tickers with one block of others, and only its best few
per wanted ticker leave it.  A block holds a bounded number of tickers and one number per
ticker and trading day, whatever the size of the market.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.schema import PERIODS_PER_YEAR
from alphaloom.session import send_package, written

PEERS = 10
#: Tickers in a block, about: 1024 series of ten years take 20 MB.
BLOCK = 1024
#: Returns that vary by less than this share of their mean square count as constant.
CONSTANT = 1e-10
#: Similarities that agree to so many digits are ties.
DIGITS = 12


def correlations(own: np.ndarray, others: np.ndarray, min_dates: int) -> np.ndarray:
    """Correlation of each row of ``own`` with each row of ``others`` where both have a number.

    NaN for pairs with fewer than ``min_dates`` such columns, or if either is constant on them.
    """
    has_a, has_b = (~np.isnan(x) * 1.0 for x in (own, others))
    a, b = np.nan_to_num(own), np.nan_to_num(others)
    n = has_a @ has_b.T
    sum_a, sum_b = a @ has_b.T, has_a @ b.T
    squares_a, squares_b = n * ((a * a) @ has_b.T), n * (has_a @ (b * b).T)
    spread_a, spread_b = squares_a - sum_a**2, squares_b - sum_b**2
    known = (n >= min_dates) & (spread_a > CONSTANT * squares_a) & (spread_b > CONSTANT * squares_b)
    covariance = n * (a @ b.T) - sum_a * sum_b
    return np.where(known, covariance / np.sqrt(np.where(known, spread_a * spread_b, 1.0)), np.nan)


def in_blocks(series: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wanted series and all series with ``own_block`` and ``other_block``, so that each pair meets once.

    Wanted tickers fill blocks of their own, so all series are copied once per ``BLOCK`` wanted
    tickers, and not once per block of the market.
    """
    own = series.join(wanted.select("symbol").distinct(), "symbol", "left_semi")
    own_blocks, blocks = (max(1, -(-rows.count() // BLOCK)) for rows in (own, series))

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    others = series.select(*[F.col(c).alias(c) for c in series.columns])
    return (
        own.withColumn("own_block", block(own_blocks)).withColumn("other_block", every(blocks)),
        others.withColumn("other_block", block(blocks)).withColumn("own_block", every(own_blocks)),
    )


def most_similar(
    returns: DataFrame, wanted: DataFrame, peers: int = PEERS, min_dates: int = PERIODS_PER_YEAR
) -> DataFrame:
    """The ``peers`` tickers most similar to each wanted one: (symbol, peer, similarity, rank).

    ``returns`` (symbol, date, daily_return) has one row per ticker and day; ``wanted`` lists
    tickers.  Pairs with fewer than ``min_dates`` common dates, or a constant series on them,
    have no similarity.  Ties go to the first ticker in byte order.
    """
    send_package(returns.sparkSession)
    day = F.datediff("date", F.lit("1970-01-01").cast("date")).alias("day")
    series = returns.groupBy("symbol").agg(F.collect_list(F.struct(day, "daily_return")).alias("rows")).select(
        "symbol", F.col("rows.day").alias("days"), F.col("rows.daily_return").alias("returns")
    )
    series = written(series, "series")
    own, others = in_blocks(series, wanted)

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"symbol": [], "peer": [], "similarity": []})
        days = np.unique(np.concatenate([*left["days"], *right["days"]]))

        def matrix(rows: pd.DataFrame) -> np.ndarray:
            out = np.full((len(rows), len(days)), np.nan)
            for i, (when, values) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
                out[i, np.searchsorted(days, when)] = values
            return out

        right = right.sort_values("symbol", key=lambda names: names.map(str.encode))
        names = right["symbol"].to_numpy()
        found = []
        for symbol, row in zip(left["symbol"], correlations(matrix(left), matrix(right), min_dates).round(DIGITS), strict=True):
            row[names == symbol] = np.nan
            order = np.argsort(-row, kind="stable")[:peers]
            found += [(symbol, names[i], row[i]) for i in order if not np.isnan(row[i])]
        return pd.DataFrame(found, columns=["symbol", "peer", "similarity"])

    keys = ["own_block", "other_block"]
    near = own.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(best, "symbol string, peer string, similarity double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer"))
    return near.withColumn("rank", rank).where(F.col("rank") <= peers)


def against_peers(rows: DataFrame, returns: DataFrame, peers: DataFrame) -> DataFrame:
    """``rows`` (symbol, date, daily_return) beside the mean return of each ticker's peers that day.

    (symbol, date, daily_return, peers, peer_return, peer_alpha): how many peers have a row in
    ``returns`` on the date, their mean return, and the lead over it; both null without any.
    """
    moves = (
        returns.select(F.col("symbol").alias("peer"), "date", F.col("daily_return").alias("move"))
        .join(peers.select("symbol", "peer"), "peer")
        .groupBy("symbol", "date")
        .agg(F.count("move").alias("peers"), F.avg("move").alias("peer_return"))
    )
    return rows.join(moves, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        "daily_return",
        F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"),
        "peer_return",
        (F.col("daily_return") - F.col("peer_return")).alias("peer_alpha"),
    )
