"""Landed bar files: validation, quarantine, per-ticker layout, text export and import.

A bar line is valid when its date text parses strictly as ``yyyy-MM-dd`` and, where it was
read from text, all its numbers do too.  Invalid lines are never silently dropped: they go to a quarantine table with
their raw values, so that valid plus quarantined lines always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.functions.columns import normalize_symbol, parse_bar_date, strip_ws
from alphaloom.schema import BAR_LINES_SCHEMA
from alphaloom.session import setting

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("Name", T.StringType()),
    ]
)

#: Text of a line whose numbers or fields can't be read.
MALFORMED = "malformed"


def classify_bar_lines(lines: DataFrame) -> DataFrame:
    """Add the canonical ``symbol``, the parsed ``bar_date`` and an ``is_valid`` flag.

    Raw columns are kept so that either side of the split can be projected
    from one pass over the input.  Lines read from text may have a column ``malformed``
    with the text of those that don't fit the schema.
    """
    malformed = F.col(MALFORMED) if MALFORMED in lines.columns else F.lit(None).cast("string")
    return lines.withColumns(
        {
            "symbol": normalize_symbol("name"),
            "bar_date": parse_bar_date("date"),
            MALFORMED: malformed,
        }
    ).withColumn("is_valid", F.col("bar_date").isNotNull() & F.col(MALFORMED).isNull())


def valid_bar_lines(classified: DataFrame) -> DataFrame:
    """Valid lines with the canonical schema; repeated lines stay repeated."""
    return classified.where("is_valid").select(
        "symbol",
        F.col("bar_date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "source_file",
        "run_id",
        "fetched_at",
    )


def quarantined_bar_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their raw values, the reason and, where it was unreadable, the text of the line."""
    return classified.where(~F.col("is_valid")).select(
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "name",
        "source_file",
        "run_id",
        "fetched_at",
        F.when(F.col(MALFORMED).isNull(), F.lit("invalid date text")).otherwise("unreadable line").alias("reason"),
        MALFORMED,
    )


def load_bar_lines(lines: DataFrame) -> DataFrame:
    """Validated bar lines (no deduplication); see :func:`quarantined_bar_lines`."""
    return valid_bar_lines(classify_bar_lines(lines))


def split_bar_lines_to_tables(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined lines in one pass and read both tables back.

    The lines are written once, partitioned by ``line_status``; both tables are
    then partitions of one dataset, so the input is scanned a single time.
    """
    classified = classify_bar_lines(lines)
    out = classified.select(
        F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("line_status"),
        "symbol",
        F.col("bar_date"),
        F.col("date").alias("raw_date"),
        F.col("name").alias("raw_name"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "source_file",
        "run_id",
        "fetched_at",
        MALFORMED,
    )
    with setting(lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 2):  # else each task sorts its lines
        out.write.mode("overwrite").partitionBy("line_status").parquet(path)
    return stored_bar_lines(lines.sparkSession, path, out.schema)


def stored_bar_lines(spark, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined lines written before, from one batch or from a folder of batches."""
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    valid = stored.where(F.col("line_status") == "valid").select(
        "symbol",
        F.col("bar_date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "source_file",
        "run_id",
        "fetched_at",
    )
    quarantine = stored.where(F.col("line_status") == "quarantine").select(
        F.col("raw_date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("raw_name").alias("name"),
        "source_file",
        "run_id",
        "fetched_at",
        F.when(F.col(MALFORMED).isNull(), F.lit("invalid date text")).otherwise("unreadable line").alias("reason"),
        MALFORMED,
    )
    return valid, quarantine


def file_symbol(source_file: str = "source_file"):
    """Ticker named by a file path ``.../<TICKER>_data.csv``; NULL for other names."""
    segment = F.regexp_extract(F.col(source_file), r"([^/]*)$", 1)
    return F.when(
        segment.endswith("_data.csv"),
        F.upper(strip_ws(F.regexp_replace(segment, r"_data\.csv$", ""))),
    )


def tag_symbol_from_file(lines: DataFrame) -> DataFrame:
    """Per landed file: the ticker its name implies and how many lines disagree.

    Counts every line of the file, repeats and invalid dates included.
    """
    tagged = lines.select(
        "source_file",
        file_symbol("source_file").alias("file_symbol"),
        normalize_symbol("name").alias("line_symbol"),
    )
    return tagged.groupBy("source_file").agg(
        F.first("file_symbol").alias("file_symbol"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(
            F.col("file_symbol").isNull() | (F.col("line_symbol") != F.col("file_symbol"))
        ).alias("mismatched"),
    )


def _plain_number_text(col: str) -> F.Column:
    """A double's shortest text without exponent: ``1.5E-4`` becomes 0.00015, ``1.5E10`` 15000000000.

    Only the decimal point moves, so the text reads back equal.
    """
    text = F.col(col).cast("string")
    form = r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)$"
    sign, first, rest = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    rest = F.when(rest == "0", F.lit("")).otherwise(rest)
    shift, places = F.regexp_extract(text, form, 4).cast("int"), F.length(rest)
    moved = (
        F.when(shift < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), first, rest))
        .when(places <= shift, F.concat(first, rest, F.repeat(F.lit("0"), shift - places)))
        .otherwise(F.concat(first, F.substring(rest, F.lit(1), shift), F.lit("."), F.substring(rest, shift + 1, places)))
    )
    return F.when(text.contains("E"), F.concat(sign, moved)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def merged_bar_text(lines: DataFrame, *carried: str) -> DataFrame:
    """Bar lines projected onto the combined file's columns, numbers as plain text, and ``carried`` ones."""
    return lines.select(
        *carried,
        F.col("date"),
        _plain_number_text("open").alias("open"),
        _plain_number_text("high").alias("high"),
        _plain_number_text("low").alias("low"),
        _plain_number_text("close").alias("close"),
        F.col("volume").cast("string").alias("volume"),
        F.col("name").alias("Name"),
    )


def write_merged_bar_file(lines: DataFrame, path: str) -> None:
    """Write every bar line, unsorted and not deduplicated, as headered CSV text.

    Missing values become empty fields; an empty date text stays a quoted
    empty string so that it reads back as text, not as a missing value.
    """
    (
        merged_bar_text(lines)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


#: What the reader turns an empty field into; a quoted empty field stays an empty text.
MISSING_FIELD = "\u0000"


def read_merged_bar_file(spark, path: str) -> DataFrame:
    """Read the combined text dataset back with its fixed schema."""
    return (
        spark.read.schema(MERGED_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", MISSING_FIELD)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _read_bar_text(spark, path: str, *per_file: T.StructField) -> DataFrame:
    """Headered CSV bars; a line with an unreadable number or missing fields has its text in ``malformed``."""
    return (
        spark.read.schema(T.StructType([*MERGED_SCHEMA.fields, *per_file, T.StructField(MALFORMED, T.StringType())]))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("columnPruning", False)  # or a line would count as readable when its bad field isn't asked for
        .option("nullValue", MISSING_FIELD)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _known_from_file(lines: DataFrame) -> DataFrame:
    """The columns that plain files lack: the file's name, no run, and when the file was last changed."""
    return lines.withColumns(
        {
            "source_file": _decoded(F.col("_metadata.file_name")),
            "run_id": F.lit(None).cast("long"),
            "fetched_at": F.col("_metadata.file_modification_time"),
        }
    )


def _decoded(file_name: F.Column) -> F.Column:
    """A file's name with ``%2F`` and the like replaced by the characters they stand for.

    Spark gives the name as part of a URI, so characters that the writer escaped are escaped twice.
    """
    for _ in range(2):
        file_name = F.coalesce(F.try_url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))), file_name)
    return file_name


def read_combined_bar_file(spark, path: str) -> DataFrame:
    """Landed bar lines from one CSV file of all tickers, each named in its lines."""
    return _known_from_file(_read_bar_text(spark, path).withColumnRenamed("Name", "name")).select(
        *BAR_LINES_SCHEMA.names, MALFORMED
    )


def list_bar_files(spark, folder: str) -> DataFrame:
    """(source_file, symbol) of every file in a flat folder; ``symbol`` is NULL where the name doesn't fit.

    The files aren't opened.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_name").alias("uri_name"))
    return files.select("uri_name", _decoded(F.col("uri_name")).alias("source_file")).withColumn("symbol", file_symbol())


def read_bar_csv_files(spark, path: str, symbols: DataFrame | None = None) -> DataFrame:
    """The downloader's headered CSV files as landed bar lines.

    The files lie in one flat folder, or in folders named
    ``source_file=.../run_id=.../fetched_at=...`` that say what is known of a whole file.  The
    ticker comes from the file's name, whatever the lines say; files not named
    ``<TICKER>_data.csv`` are left out, and :func:`list_bar_files` names them.  With
    ``symbols`` only those tickers' files are opened in a flat folder.
    """
    if "source_file" in spark.read.format("binaryFile").load(path).columns:
        lines = _read_bar_text(spark, path, *[BAR_LINES_SCHEMA[c] for c in ("source_file", "run_id", "fetched_at")])
    else:
        lines = _read_bar_text(spark, path)
        if symbols is not None:
            # One name per wanted ticker, so that Spark skips the other files when it lists them.
            files = list_bar_files(spark, path).join(symbols, "symbol", "left_semi")
            lines = lines.where(F.col("_metadata.file_name").isin([row.uri_name for row in files.collect()]))
        lines = _known_from_file(lines)
    named = lines.drop("Name").withColumn("name", file_symbol("source_file"))
    if symbols is not None:
        named = named.join(symbols.select(F.col("symbol").alias("name")), "name", "left_semi")
    return named.where("name IS NOT NULL").select(*BAR_LINES_SCHEMA.names, MALFORMED)


def write_bars_by_symbol(bars: DataFrame, path: str, target_rows_per_file: int = 1_000_000) -> None:
    """Store bars as one folder per ticker, replacing any earlier copy.

    Rows are range-partitioned by (symbol, date) first, so each ticker lands
    in one or a few files and a very large ticker is split by date across
    tasks instead of being written by a single one.
    """
    spark = bars.sparkSession
    partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    (
        bars.repartitionByRange(partitions, "symbol", "date")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", target_rows_per_file)
        .partitionBy("symbol")
        .parquet(path)
    )


def read_bars_by_symbol(spark, path: str, schema: T.StructType, symbols: list[str] | None = None) -> DataFrame:
    """Read the per-ticker layout; a symbol filter prunes folders before any file is opened."""
    df = spark.read.schema(schema).parquet(path)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(symbols))
    return df
