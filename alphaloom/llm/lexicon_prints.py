"""Fingerprints: hashes of a document's telling terms under randomised lexicons.

Terms count when their inverse document frequency lies in a band: neither in so many
documents that they say nothing, nor in so few that a typo changes the fingerprint.  Each
of ``LEXICONS`` random orders of the terms defines nested lexicons, each half the size of
the one before.  A document is hashed, term by term in sorted order, under the smallest of
them that still holds one of its terms.  Equal texts have equal hashes throughout; after an
edit, the lexicons that hold none of the changed terms still agree.  Like I-Match this hashes terms
of a band, but as the smallest lexicon holds one or two of them, the result is a MinHash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import ascii_words

LEXICONS = 64
#: Share of all documents that a term occurs in: at least, at most.  The first bounds the
#: number of terms to the mean number of distinct words of a document divided by it.
RAREST, COMMONEST = 5e-4, 0.05
#: One odd multiplier per lexicon turns a term's hash into its place in that random order.
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, LEXICONS, np.uint64) * np.uint64(2) + np.uint64(1)
OUTPUT_ROWS = 1_000


def term_hashes(text: str) -> np.ndarray:
    """Sorted 40-bit hashes of the distinct words of a text."""
    words = set(ascii_words(text.encode()))
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(w) >> 24 for w in words), np.uint64, len(words)))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [term_hashes(text.as_py() or "") for text in batch["text"]]
        terms, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])


def telling_terms(documents: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms within the band, counted over all of ``documents`` (text).

    At least two documents must have a term; in small tables one shared by ten still counts.
    """
    total = documents.count()
    counts = documents.mapInArrow(_count_terms, "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")
    )
    low, high = max(2, math.ceil(rarest * total)), max(10, int(commonest * total))
    terms = counts.where(F.col("documents").between(low, high)).select("term").toArrow()["term"].to_numpy()
    return np.sort(terms.view(np.uint64))


def fingerprint(text: str, telling: np.ndarray) -> np.ndarray:
    """One 16-bit hash per lexicon; a text without telling terms is hashed on all its terms."""
    terms = term_hashes(text)
    if len(telling) and len(terms):
        at = np.minimum(np.searchsorted(telling, terms), len(telling) - 1)
        chosen = terms[telling[at] == terms]
        terms = chosen if len(chosen) else terms
    if not len(terms):
        return np.zeros(LEXICONS, np.uint16)
    places = terms * MULTIPLIERS[:, None]
    first = places.min(1)
    for shift in (1, 2, 4, 8, 16, 32):  # all bits below the highest one: the smallest lexicon with a term
        first |= first >> np.uint64(shift)
    inside = places <= first[:, None]
    return np.array([xxhash.xxh64_intdigest(terms[row].tobytes()) & 0xFFFF for row in inside], np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the lexicons under which two fingerprints agree."""
    return float(np.mean(a == b))


def _with_neighbours(documents: DataFrame) -> DataFrame:
    """(bucket, guest, doc_id, text): ranges of documents by id, each followed by the next document.

    The first row of a range also goes, as a guest, to the range before it, and the very
    first one to the last range.
    """
    spark = documents.sparkSession
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    placed = documents.withColumn("place", place)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.where("doc_id IS NOT NULL").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(placed) if len(splits) > 2 else placed.withColumn("bucket", F.lit(0.0))
    heads = sorted(ranged.groupBy("bucket").agg(F.max("place")).collect(), reverse=True)
    if not heads:
        return documents.select(F.lit(0.0).alias("bucket"), F.lit(0).alias("guest"), "doc_id", "text")
    before = {head[0]: heads[i - 1][0] for i, head in enumerate(heads)}
    small = spark.createDataFrame([(b, top, before[b]) for b, top in heads], "bucket double, top double, before double")
    own = F.struct("bucket", F.lit(0).alias("guest"))
    visit = F.struct(F.col("before").alias("bucket"), F.lit(1).alias("guest"))
    return ranged.join(F.broadcast(small), "bucket").select(
        F.explode(F.when(F.col("place") == F.col("top"), F.array(own, visit)).otherwise(F.array(own))).alias("to"),
        "doc_id",
        "text",
    ).select("to.*", "doc_id", "text")


def edit_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced, and compare.

    The last floor(n / 2) characters give way to as many (or all) from the start of the next
    document by descending id; after the last comes the first.  Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), where the last
    two say how alike the text's fingerprint is to that of the edited text and to the next
    document's.  Null texts count as empty; null ids come last; rows with equal ids are
    ordered by a hash of their text.  Other columns are ignored.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    telling = documents.sparkSession.sparkContext.broadcast(telling_terms(rows.select("text")))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, last = [], None
        for batch in batches:
            for bucket, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if guest and (last is None or last[0] != bucket):
                    continue  # this range has its next document already
                print_ = fingerprint(text, telling.value)
                if last is not None and last[0] == bucket:
                    _, other_id, other, own = last
                    half = len(other) // 2
                    edited = other[: len(other) - half] + text[:half]
                    changed = fingerprint(edited, telling.value)
                    sha = hashlib.sha256(edited.encode()).hexdigest()
                    hexes = [p.astype(">u2").tobytes().hex() for p in (own, changed)]
                    out.append((other_id, len(other), sha, *hexes, likeness(own, changed), likeness(own, print_)))
                last = None if guest else (bucket, doc_id, text, print_)
                if len(out) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    order = ["bucket", "guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    return (
        _with_neighbours(rows)
        .repartition("bucket")
        .sortWithinPartitions(*order)
        .mapInArrow(
            compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
