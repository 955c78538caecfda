"""Session helpers: where jobs keep the tables they write.

Jobs write intermediate and result tables below the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage on a cluster.  Only
in local mode, where that setting is often absent, does a job fall back to a
fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

import alphaloom

SENDING = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one if unset.

    On a cluster the setting must be present; a machine-local folder would
    not survive the loss of an executor or be visible to other nodes.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="alphaloom-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the checkpoint root for one job run; the first write creates it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier copy, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, for jobs that use it several times.

    Unlike a cached table it is never mistaken for a later run's: files that land afterwards
    count on the next run, in the same session too.
    """
    return write_table(df, f"{work_dir(df.sparkSession, name)}/{name}")


def written_by(df: DataFrame, name: str, key: str, *sort_by: str) -> DataFrame:
    """Like :func:`written`, but in buckets of ``key`` that are sorted by ``sort_by``.

    Windows, aggregates and joins by ``key`` then read the table without a shuffle.  Spark knows of
    buckets through its catalog only, so the table is listed there while it is opened.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key, *sort_by)
    writer.option("path", f"{work_dir(spark, name)}/{name}").saveAsTable(table)
    try:
        return spark.table(table).select(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {table}")  # its files stay


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Change a setting of the session for a while; what starts meanwhile keeps it."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, so their Python can import it."""
    with SENDING:  # models are fitted from several threads
        context = spark.sparkContext
        if any(name.startswith("alphaloom-code") for name in map(os.path.basename, context._python_includes)):
            return
        folder = os.path.realpath(tempfile.mkdtemp())
        source = os.path.dirname(os.path.abspath(alphaloom.__file__))
        archive = shutil.make_archive(f"{folder}/alphaloom-code", "zip", os.path.dirname(source), os.path.basename(source))
        context.addPyFile(archive)
