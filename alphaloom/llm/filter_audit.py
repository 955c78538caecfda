"""How quality filters interact: what each removes in every order of applying them.

Documents are counted by the set of filters they fail, so that a part of the corpus, however
large, is a table of at most ``2 ** filters`` cells.  A walk through all subsets of filters in
Gray-code order switches one filter at a time: each cell keeps count of the active filters it
fails, and the survivors change by the cells whose count leaves or reaches zero.  What a
filter removes at a step of some order is the difference between two of the stored states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.llm.repeated_lines import CONTINUATION
from alphaloom.llm.texts import stage

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Documents left by every subset of filters: one row per subset, one column per count.

    ``fails`` holds each cell's failed filters as bits, ``counts`` its documents.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active = np.zeros(len(fails), np.int64)
    running = counts.sum(0)
    states[0] = running
    subset = 0
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        hit = (fails & toggled) != 0
        if subset & toggled:
            running = running - counts[hit & (active == 0)].sum(0)
            active += hit
        else:
            active -= hit
            running = running + counts[hit & (active == 0)].sum(0)
        states[subset] = running
    return states


def audit_part(fails: np.ndarray, counts: np.ndarray, names: str, flags: int) -> dict[str, list]:
    """The columns of :func:`filter_interactions` for one part; ``counts`` are all, then flagged documents."""
    states = survivors(fails, counts, len(names))
    bits = {name: 1 << i for i, name in enumerate(names)}
    failing = {name: int(counts[(fails & bit) != 0, 0].sum()) for name, bit in bits.items()}
    only = {name: int(counts[fails == bit, 0].sum()) for name, bit in bits.items()}
    steps, shapley = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bits[name]
            removed = [int(x) for x in states[before] - states[after]]
            shapley[name] += removed[0]
            steps.append(("".join(order), step, name, int(states[after][0]), *removed))
            before = after
    out = {"filter_order": [], "step": [], "kept": [], "removed": [], "redundant": [], "unique_fails": []}
    out |= {f"lost_{i}": [] for i in range(flags)} | {"shapley": []}
    for order, step, name, kept, removed, *lost in steps:
        row = (order, step, kept, removed, failing[name] - removed, only[name], *lost, shapley[name])
        for column, value in zip(out.values(), row, strict=True):
            column.append(value)
    return out


def filter_interactions(
    documents: DataFrame, part: Column, failures: Mapping[str, Column], flags: Mapping[str, Column]
) -> DataFrame:
    """What each filter removes from each part of ``documents``, in every order of the filters.

    ``failures`` gives per one-letter filter whether a row fails it; null counts as passing.
    One row per part, ``filter_order`` and ``step`` (from 1), for the filter at that step:
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but removed before),
    ``unique_fails`` (fail it alone), one column per flag with the flagged documents removed
    here, and ``shapley``, what the filter removes summed over all orders.  A null part is the
    empty text.  Each row counts, repeated ones too; an empty table gives an empty result.
    """
    names = "".join(failures)
    fails = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(failures.values())), F.lit(0))
    cells = documents.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        fails.alias("fails"),
        *[F.coalesce(c, F.lit(False)).cast("long").alias(f"flag_{i}") for i, c in enumerate(flags.values())],
    )
    counts = [F.count("*").alias("documents"), *[F.sum(f"flag_{i}").alias(f"flag_{i}") for i in range(len(flags))]]
    # At most 2 ** filters cells a part are left, whatever the part's size.
    parts = cells.groupBy("part", "fails").agg(*counts).groupBy("part").agg(
        F.collect_list("fails").alias("fails"),
        F.collect_list(F.array("documents", *[f"flag_{i}" for i in range(len(flags))])).alias("counts"),
    )
    whole = ["kept", "removed", "redundant", "unique_fails", *[f"lost_{i}" for i in range(len(flags))], "shapley"]
    schema = T.StructType(
        [T.StructField("part", T.StringType()), T.StructField("filter_order", T.StringType()), T.StructField("step", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in whole]
    )
    width = len(flags)

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = audit_part(np.array(row["fails"]), np.array(row["counts"]), names, width)
                size = len(out["step"])
                arrays = [pa.array([row["part"]] * size), pa.array(out.pop("filter_order")), pa.array(out.pop("step"), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    arrays + [pa.array(out[c], pa.int64()) for c in whole], ["part", "filter_order", "step", *whole]
                )

    return parts.mapInArrow(audit, schema).withColumnsRenamed({f"lost_{i}": name for i, name in enumerate(flags)})


def text_failures(text: bytes) -> int:
    """Filters that a text fails by itself, as bits.

    A: under 200 words; B: under half of its words are distinct; C: over 2 % of its characters
    are A-Z; D: it holds one of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER_CASE))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text.translate(None, CONTINUATION)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << i for i, failed in enumerate(fails))


def document_failures(documents: DataFrame) -> DataFrame:
    """(doc_id, source, one boolean column per filter): which of five filters every document fails.

    A to D as in :func:`text_failures`; E: the text equals that of a smaller id.  A null text
    is empty and a null id the smallest.  Rows with equal text and id don't fail E through
    each other.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch["text"]]
            fails = pa.array([text_failures(text) for text in texts], pa.int32())
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], fails, digests], ["doc_id", "source", "fails", "digest"]
            )

    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(find, "doc_id long, source string, fails int, digest binary")
    rows = stage(rows.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)))), "text-failures")
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    # Joined on the id too, so that a text with very many copies is spread over the tasks.
    found = rows.join(first, ["digest", "id"], "left")
    own = {name: (F.col("fails").bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate("ABCD")}
    return found.select("doc_id", "source", *own.values(), F.col("first").isNull().alias("E"))
