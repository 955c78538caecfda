"""Running per-run download health from the fetch log read as a stream.

Records are deduplicated by attempt_id with Structured Streaming's stateful
``dropDuplicates`` (so a repeat that arrives in a later batch is still
dropped), then aggregated per run_id in update mode.  Each micro-batch upserts
the changed runs into a keyed table; progress and state live in the
checkpoint folder, so a restart continues without loss or double counting.

The dedup state keeps one attempt id per attempt ever seen; the fetch log
grows by one row per (run, requested ticker), which is small next to the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alphaloom.schema import FETCH_LOG_SCHEMA
from alphaloom.streaming.tables import read_latest, write_changes

RUN_HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("ok_rows", T.LongType()),
        T.StructField("first_started_at", T.TimestampType()),
        T.StructField("last_started_at", T.TimestampType()),
    ]
)


def run_health(attempts: DataFrame) -> DataFrame:
    """Per run: attempts, failed attempts, rows written by successful ones, first and last start."""
    return attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("rows_written"))), F.lit(0))
        .cast("bigint")
        .alias("ok_rows"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )


class FetchMonitorStream:
    """Streaming fetch-log monitor writing a per-run health table below ``state_dir``."""

    def __init__(self, spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing = landing
        self.state_dir = state_dir.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def table_dir(self) -> str:
        return f"{self.state_dir}/run_health"

    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(FETCH_LOG_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        log = reader.parquet(self.landing)
        health = run_health(log.dropDuplicates(["attempt_id"]))
        trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
        return (
            health.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_changes(df, self.table_dir, batch_id))
            .option("checkpointLocation", f"{self.state_dir}/checkpoints/run_health")
            .trigger(**trigger)
            .start()
        )

    def run_available(self) -> None:
        self.start(available_now=True).awaitTermination()

    def table(self) -> DataFrame:
        return read_latest(self.spark, self.table_dir, RUN_HEALTH_SCHEMA, ["run_id"])
