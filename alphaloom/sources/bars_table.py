"""A table of consolidated bars that grows by batches of landed lines and survives interruption.

The table lies in one folder of shared storage:

* ``added/<attempt>``: what one run of a batch delivered, already one bar per ticker and day;
* ``merged/<attempt>``: buckets of the table that a batch changed;
* ``quarantine/<attempt>``: the batch's lines with an unreadable date or number;
* ``versions``: one small file per finished batch, written last.  It names the folder of every
  bucket and the attempt that counts for every batch.

Nothing is ever overwritten, so a batch that stops half-way leaves only folders that no version
names, readers keep the version they started with, and the batch can simply run again.
Tickers are dealt to buckets by a hash.  A batch rewrites only the buckets of its own tickers.
One batch may be added at a time.  Folders of old versions can be removed once nobody reads them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators.bars import consolidate_bars, merge_bars
from alphaloom.schema import BARS_COLUMNS, BARS_SCHEMA
from alphaloom.sources.bar_files import classify_bar_lines, quarantined_bar_lines, valid_bar_lines

VERSION_SCHEMA = "version long, batches map<string,struct<attempt:string,buckets:array<int>>>, buckets map<int,string>"


@dataclass(frozen=True)
class Version:
    """What one state of the table consists of; the first one is empty.

    ``batches`` holds per batch the attempt that counts and the buckets it has lines for,
    ``buckets`` the folder of each bucket of the table.
    """

    number: int = 0
    batches: dict[str, tuple[str, list[int]]] = field(default_factory=dict)
    buckets: dict[int, str] = field(default_factory=dict)


class BarsTable:
    """The bars table in ``path``; ``buckets`` must stay the same for the life of the table."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def version(self) -> Version:
        """The newest finished version."""
        try:
            newest = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions").orderBy(F.desc("version")).first()
        except AnalysisException:
            newest = None
        return Version() if newest is None else Version(newest.version, newest.batches, newest.buckets)

    def bars(self, symbols: list[str] | None = None, version: Version | None = None) -> DataFrame:
        """The table's rows, or those of some tickers, for which only their buckets are read."""
        version = version or self.version()
        wanted = version.buckets
        if symbols is not None:
            names = self.spark.createDataFrame([(s,) for s in symbols], "symbol string")
            own = {row[0] for row in names.select(self._bucket()).distinct().collect()}
            wanted = {bucket: folder for bucket, folder in wanted.items() if bucket in own}
        rows = self._read([f"{folder}/bucket={bucket}" for bucket, folder in wanted.items()])
        return rows if symbols is None else rows.where(F.col("symbol").isin(symbols))

    def quarantine(self) -> DataFrame:
        """Lines with an unreadable date or number of all batches, raw values kept."""
        folders = [f"{self.path}/quarantine/{attempt}" for attempt, _ in self.version().batches.values()]
        if not folders:
            raise ValueError(f"no batch has been added to {self.path}")
        return self.spark.read.parquet(*folders)

    def add(self, batch: str, lines: DataFrame) -> Version:
        """Add the landed ``lines`` of a batch, in place of those it had before.

        Neither the order of batches nor how lines are split into them matters.
        """
        before, attempt = self.version(), uuid.uuid4().hex
        classified = classify_bar_lines(lines)
        self._write(quarantined_bar_lines(classified), f"quarantine/{attempt}")
        self._write_buckets(consolidate_bars(valid_bar_lines(classified)), f"added/{attempt}")
        own = self._buckets_of(f"added/{attempt}")
        batches = {**before.batches, batch: (attempt, own)}
        replaced = before.batches.get(batch)
        parts: dict[int, list[str]] = {}
        for bucket in {*own, *(replaced[1] if replaced else ())}:
            if replaced:  # what the old lines gave can't be taken out of a bar: merge all batches again
                parts[bucket] = [f"added/{a}" for a, theirs in batches.values() if bucket in theirs]
            else:
                held = before.buckets.get(bucket)
                parts[bucket] = [*([held] if held else []), f"added/{attempt}"]
        several = [f"{folder}/bucket={b}" for b, folders in parts.items() if len(folders) > 1 for folder in folders]
        if several:
            self._write_buckets(merge_bars(self._read(several)), f"merged/{attempt}")
        buckets = {b: folder for b, folder in before.buckets.items() if b not in parts}
        buckets |= {b: folders[0] if len(folders) == 1 else f"merged/{attempt}" for b, folders in parts.items() if folders}
        after = Version(before.number + 1, batches, buckets)
        row = self.spark.createDataFrame([(after.number, after.batches, after.buckets)], VERSION_SCHEMA)
        self._write(row.coalesce(1), "versions", mode="append")
        return after

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _buckets_of(self, folder: str) -> list[int]:
        rows = self.spark.read.schema("symbol string, bucket int").parquet(f"{self.path}/{folder}")
        return sorted(row.bucket for row in rows.select("bucket").distinct().collect())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], BARS_SCHEMA)
        return self.spark.read.schema(BARS_SCHEMA).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _write_buckets(self, bars: DataFrame, folder: str) -> None:
        # Rebalanced, so that a small bucket is one file and a large one is split over tasks.
        self._write(bars.select(*BARS_COLUMNS, self._bucket()).hint("rebalance", "bucket"), folder, partition_by=["bucket"])

    def _write(self, rows: DataFrame, folder: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
        writer = rows.write.mode(mode)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.path}/{folder}")
