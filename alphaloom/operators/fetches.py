"""Download bookkeeping: gaps in the universe, retries and landed-line reconciliation.

The fetch log may hold exact repeats of a record (same attempt_id); they are
reduced to one record per attempt before anything is counted.  "Latest"
always means greatest started_at, then greatest attempt_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import normalize_symbol
from alphaloom.session import written


def distinct_attempts(fetch_log: DataFrame) -> DataFrame:
    """One record per attempt_id with the canonical requested ticker."""
    return fetch_log.dropDuplicates(["attempt_id"]).withColumn(
        "symbol", normalize_symbol("requested_symbol")
    )


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Per requested ticker: attempt count and the latest attempt's fields."""
    order = F.struct("started_at", "attempt_id")
    return attempts.groupBy("symbol").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.max_by("attempt_id", order).alias("last_attempt_id"),
        F.max_by("started_at", order).alias("last_started_at"),
        F.max_by("status", order).alias("last_status"),
        F.max_by("error_text", order).alias("last_error"),
    )


def missing_symbols(requested: DataFrame, lines: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Requested tickers without a valid line, so without a bar, and their download history."""
    have = lines.select("symbol").distinct()
    missing = requested.join(have, "symbol", "left_anti")
    history = latest_attempts(distinct_attempts(fetch_log))
    return missing.join(history, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_status",
        "last_error",
    )


def retry_queue(requested: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Requested tickers never attempted, or whose latest attempt failed."""
    history = latest_attempts(distinct_attempts(fetch_log))
    joined = requested.join(history, "symbol", "left")
    return joined.where(F.col("last_attempt_id").isNull() | (F.col("last_status") == "error")).select(
        "symbol", "last_attempt_id", "last_started_at", "last_error"
    )


def download_plan(requested: DataFrame, window_bars: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The date ranges to download: unbroken runs of market dates on which a requested ticker has no bar.

    ``window_bars`` holds every ticker's bars in the window of interest; its dates are the market
    dates.  ``covered_by`` counts the successful attempts whose window included the whole range: above
    0, the source most likely has nothing there.  A ticker without bars gets one range over all dates.
    """
    # One row per trading date: as long as the calendar, whatever the number of tickers.
    calendar = written(
        window_bars.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date"))), "calendar"
    )
    present = window_bars.join(requested, "symbol", "left_semi").join(F.broadcast(calendar), "date").select("symbol", "day")
    # A day after the last one closes each ticker's final range.
    ends = requested.select("symbol", F.lit(calendar.count() + 1).alias("day"))
    before = F.lag("day", 1, 0).over(Window.partitionBy("symbol").orderBy("day"))
    gaps = (
        present.unionByName(ends)
        .select("symbol", (before + 1).alias("first"), (F.col("day") - 1).alias("last"))
        .where("first <= last")
    )
    for end in ("first", "last"):
        dates = calendar.select(F.col("day").alias(end), F.col("date").alias("window_start" if end == "first" else "window_end"))
        gaps = gaps.join(F.broadcast(dates), end)
    asked = fetch_log.where(F.col("status") == "ok").select(
        normalize_symbol("requested_symbol").alias("symbol"),
        F.col("window_start").alias("asked_from"),
        F.col("window_end").alias("asked_to"),
        "attempt_id",
    )
    whole = (F.col("asked_from") <= F.col("window_start")) & (F.col("asked_to") >= F.col("window_end"))
    return (
        gaps.join(asked, "symbol", "left")
        .groupBy("symbol", "window_start", "window_end", (F.col("last") - F.col("first") + 1).cast("bigint").alias("missing_dates"))
        .agg(F.count_distinct(F.when(whole, F.col("attempt_id"))).alias("covered_by"))
    )


def reconcile_fetch_counts(fetch_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare reported and landed line counts per file, and find unlogged files.

    verdict: 'match', 'short', 'excess', 'missing' (nothing landed) or
    'unlogged' (lines landed without a successful attempt naming the file).
    """
    ok = fetch_log.where(F.col("status") == "ok").dropDuplicates(["attempt_id"])
    logged = ok.groupBy(F.col("file_name")).agg(
        F.max("attempt_id").alias("attempt_id"),
        F.max_by("rows_written", "attempt_id").alias("rows_written"),
    )
    landed = lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("landed_lines")
    )
    joined = logged.join(landed, "file_name", "full_outer")
    landed_n = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(F.col("attempt_id").isNull(), F.lit("unlogged"))
        .when(landed_n == 0, F.lit("missing"))
        .when(landed_n == F.col("rows_written"), F.lit("match"))
        .when(landed_n < F.col("rows_written"), F.lit("short"))
        .otherwise(F.lit("excess"))
    )
    return joined.select(
        "file_name", "attempt_id", "rows_written", landed_n.alias("landed_lines"), verdict.alias("verdict")
    )


def universe_coverage(
    ticker_list: DataFrame, bars: DataFrame, features: DataFrame
) -> DataFrame:
    """For each requested ticker (either list): usable history, freshness and feature rows."""
    listed = ticker_list.select(
        normalize_symbol("symbol").alias("symbol"), (F.col("list_name") == "traded").alias("_traded")
    )
    requested = listed.groupBy("symbol").agg(F.max("_traded").alias("on_traded"))
    stats = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(
            F.col("open").isNotNull()
            & F.col("high").isNotNull()
            & F.col("low").isNotNull()
            & F.col("close").isNotNull()
        ).alias("complete_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    feats = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("feature_rows"))
    joined = requested.join(stats, "symbol", "left").join(feats, "symbol", "left")
    return joined.select(
        "symbol",
        "on_traded",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        F.coalesce("complete_bars", F.lit(0)).cast("bigint").alias("complete_bars"),
        "first_date",
        "last_date",
        "last_fetched_at",
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
    )
