"""Shared, lazily built tables of one research run over a folder of landed tables.

Every job reads the landed tables of one folder and derives the same chain:
valid lines -> consolidated bars -> market -> features -> split.  The context
builds each link once.  Links that several others read are written to a folder
of this run and read back, so the landed lines are scanned once and nothing stays
cached for later runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators.bars import consolidate_bars, drop_incomplete, listed_symbols
from alphaloom.operators.features import build_features
from alphaloom.operators.market import market_context
from alphaloom.operators.split import chrono_split
from alphaloom.session import written, written_by
from alphaloom.sources.bar_files import load_bar_lines
from alphaloom.sources.tables import (
    read_bar_lines,
    read_fetch_log,
    read_model_pairs,
    read_ticker_list,
)


class ResearchContext:
    """Lazily derived tables for one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    # Landed tables -----------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return read_bar_lines(self.spark, self.tables_dir)

    @cached_property
    def fetch_log(self) -> DataFrame:
        return read_fetch_log(self.spark, self.tables_dir)

    @cached_property
    def ticker_list(self) -> DataFrame:
        return read_ticker_list(self.spark, self.tables_dir)

    @cached_property
    def model_pairs(self) -> DataFrame:
        return read_model_pairs(self.spark, self.tables_dir)

    # Derived tables ----------------------------------------------------
    @cached_property
    def valid_lines(self) -> DataFrame:
        return load_bar_lines(self.lines)

    @cached_property
    def latest_bars(self) -> DataFrame:
        """Consolidated bars as a plan, so that filters on ticker or date reach the scan."""
        return consolidate_bars(self.valid_lines)

    @cached_property
    def bars(self) -> DataFrame:
        """Consolidated bars, written because market and features both read them, ticker by ticker."""
        return written_by(self.latest_bars, "bars", "symbol", "date")

    @cached_property
    def market(self) -> DataFrame:
        """Per-date market table."""
        return written(market_context(self.bars), "market")

    @cached_property
    def clean_bars(self) -> DataFrame:
        return drop_incomplete(self.bars)

    @cached_property
    def features(self) -> DataFrame:
        return build_features(self.clean_bars, self.market)

    @cached_property
    def split_rows(self) -> DataFrame:
        """Features with row_no, split and in_tail columns, as a plan for jobs that read them once."""
        return chrono_split(self.features)

    @cached_property
    def split(self) -> DataFrame:
        """The same, written for jobs that read it several times."""
        return written(self.split_rows, "split")

    @cached_property
    def traded(self) -> DataFrame:
        return listed_symbols(self.ticker_list, "traded")

    @cached_property
    def universe(self) -> DataFrame:
        return listed_symbols(self.ticker_list, "universe")

    def train_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    def tail_rows(self) -> DataFrame:
        return self.split.where(F.col("in_tail"))
