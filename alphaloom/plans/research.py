"""Research jobs over consolidated bars: market, features, splits and diagnostics.

Each job takes a Spark session and the folder of landed tables and returns a
DataFrame; nothing is collected except the handful of scalars a scaler needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alphaloom.operators.bars import select_universe, trailing_years
from alphaloom.operators.features import lag_screen, lag_screen_by_symbol
from alphaloom.operators.fetches import (
    download_plan,
    missing_symbols,
    reconcile_fetch_counts,
    retry_queue,
    universe_coverage,
)
from alphaloom.operators.market import approx_market_breadth, approx_return_quantiles
from alphaloom.operators.peers import against_peers, most_similar
from alphaloom.operators.split import (
    class_balance,
    feature_corr,
    feature_drift,
    scale_features,
    split_table,
    target_corr,
    walk_forward_split,
)
from alphaloom.plans.context import ResearchContext
from alphaloom.schema import FULL_FEATURES
from alphaloom.session import work_dir, write_table, written, written_by


def market_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight benchmark return, mean level, its lagged 20-date mean and the regime."""
    return ResearchContext(spark, tables_dir).market


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten features and next-day targets per ticker and day."""
    return ResearchContext(spark, tables_dir).features


def lag_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled correlation of lagged log returns with next-day excess return, traded tickers."""
    ctx = ResearchContext(spark, tables_dir)
    return lag_screen(select_universe(ctx.bars, ctx.traded), ctx.market)


def lag_screen_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lag screen per ticker over the whole universe of consolidated bars."""
    ctx = ResearchContext(spark, tables_dir)
    return lag_screen_by_symbol(ctx.bars, ctx.market)


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: row number, train/test split and backtest-tail flag of each feature row."""
    return split_table(ResearchContext(spark, tables_dir).split_rows)


def walk_forward_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows per ticker in four chronological folds."""
    return walk_forward_split(ResearchContext(spark, tables_dir).features)


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's mean and spread on training rows against those on test rows."""
    return feature_drift(ResearchContext(spark, tables_dir).split)


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training label counts and balanced class weights."""
    return class_balance(ResearchContext(spark, tables_dir).split_rows.where("split = 'train'"))


def scale_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised features, with statistics from training rows only."""
    return scale_features(ResearchContext(spark, tables_dir).split)


def _train_features(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the training rows, written because the correlations read them twice."""
    train = ResearchContext(spark, tables_dir).split_rows.where("split = 'train'")
    return written(train.select(*columns), "train-rows")


def feature_corr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the ten features on pooled, unscaled training rows."""
    return feature_corr(_train_features(spark, tables_dir, FULL_FEATURES))


def target_corr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by correlation with next-day excess return on training rows."""
    return target_corr(_train_features(spark, tables_dir, [*FULL_FEATURES, "target_alpha"]))


def approx_market_breadth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers per date and overall."""
    return approx_market_breadth(ResearchContext(spark, tables_dir).latest_bars)


def approx_return_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate cross-sectional quartiles of daily ticker returns per date."""
    return approx_return_quantiles(ResearchContext(spark, tables_dir).latest_bars)


def missing_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe tickers without any bar, with their download history."""
    ctx = ResearchContext(spark, tables_dir)
    return missing_symbols(ctx.universe, ctx.valid_lines, ctx.fetch_log)


def retry_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe tickers to fetch again: never attempted, or latest attempt failed."""
    ctx = ResearchContext(spark, tables_dir)
    return retry_queue(ctx.universe, ctx.fetch_log)


def download_plan_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-31", years: int = 5) -> DataFrame:
    """The date ranges of a trailing window that each universe ticker still lacks."""
    ctx = ResearchContext(spark, tables_dir)
    dates = written(trailing_years(ctx.latest_bars, as_of, years).select("symbol", "date"), "window-dates")
    return download_plan(ctx.universe, dates, ctx.fetch_log)


def peer_benchmark_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traded tickers' test days beside the ten tickers that moved most like them in training.

    The peers and their similarity are written to ``<out_dir>/peers``.
    """
    ctx = ResearchContext(spark, tables_dir)
    rows = written_by(ctx.split_rows.select("symbol", "date", "daily_return", "split"), "returns", "symbol", "date")
    near = most_similar(rows.where("split = 'train'"), ctx.traded)
    near = write_table(near, f"{out_dir or work_dir(spark, 'peers')}/peers")
    tested = select_universe(rows.where("split = 'test'"), ctx.traded)
    return against_peers(tested, rows, near)


def reconcile_fetch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against landed lines per file, and files landed without a logged success."""
    ctx = ResearchContext(spark, tables_dir)
    return reconcile_fetch_counts(ctx.fetch_log, ctx.lines)


def universe_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable history and freshness of every requested ticker."""
    ctx = ResearchContext(spark, tables_dir)
    return universe_coverage(ctx.ticker_list, ctx.bars, ctx.features)


__all__ = [name for name in dir() if name.endswith("_job")]
