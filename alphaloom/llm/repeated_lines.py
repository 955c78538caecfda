"""Line deduplication that can be extended and undone: cuckoo filters before exact counts.

A :class:`LineIndex` remembers which documents hold which long lines.  Documents can be
inserted and deleted at any time; the index is then the same as if it had been built from
the documents that are left.  It consists of tables on shared storage, to which a change
only appends:

* references: one row per document and distinct long line, with -1 for a deleted one;
* counts: how many documents hold a line, as differences per change;
* filters: per shard of the lines, cuckoo filters of those that enough documents hold.  Lines
  enter when they reach that number and leave when they fall below it.

To clean documents, their lines are tested against the filters first.  Few pass; only those
are looked up exactly, so a false hit of a filter changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import LOWER_ASCII, stage

#: Shards of the filters, and the bytes of all filters up to which every task gets them.
#: Larger ones are left out: all lines are then looked up exactly.
SHARDS = 64
FILTER_BYTES = 128 << 20
#: A line with this share of all repeated ones goes to every task.
FREQUENT_SHARE = 1e-4
BATCH_ROWS = 20_000
WHITE_SPACE = b" \t\n\x0b\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't start a code point


class CuckooFilter:
    """A set of 64-bit hashes as 16-bit marks in buckets of four; all methods take arrays.

    A mark stands in one of two buckets, and each can be found from the other and the mark.
    A full table gets a larger one beside it.
    """

    def __init__(self, tables: Iterable[np.ndarray] = ()):
        self.tables = [t.reshape(-1, 4) for t in tables]

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Tables double in size: each is led by the number of its buckets."""
        tables, at = [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little") * 8
            tables.append(np.frombuffer(data, np.uint16, size // 2, at + 8).copy())
            at += 8 + size
        return cls(tables)

    def to_bytes(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (hashes & np.uint64(len(table) - 1)).astype(np.int64)
        return marks, first, CuckooFilter._other(table, marks, first)

    @staticmethod
    def _other(table: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995) >> 8 & (len(table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, first, second = self._places(table, hashes)
            found |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that aren't in the set."""
        if self.tables:
            free = int(0.9 * self.tables[-1].size) - np.count_nonzero(self.tables[-1])
            hashes = np.r_[self._fill(self.tables[-1], hashes[: max(free, 0)]), hashes[max(free, 0) :]]
        while len(hashes):
            buckets = max(16, 2 * len(self.tables[-1]) if self.tables else 0)
            while buckets * 4 * 0.8 < len(hashes):
                buckets *= 2
            self.tables.append(np.zeros((buckets, 4), np.uint16))
            hashes = self._fill(self.tables[-1], hashes)

    def _fill(self, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Add what fits and return the hashes that found no place; marks in the table stay in it."""
        before = table.copy()
        marks, buckets, _ = self._places(table, hashes)
        victim = np.random.default_rng(0)
        for _ in range(500):
            if not len(marks):
                return hashes[:0]
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            # The n-th mark of a bucket takes its n-th free slot, if there is one.
            nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = table[buckets] == 0
            slot = free & (free.cumsum(1) == nth[:, None] + 1)
            placed = slot.any(1)
            table[buckets[placed], slot[placed].argmax(1)] = marks[placed]
            marks, buckets, nth = marks[~placed], buckets[~placed], nth[~placed]
            # One of the others pushes a mark out of each full bucket, which then moves on.
            _, push = np.unique(buckets, return_index=True)
            slots = victim.integers(0, 4, len(push))
            out = table[buckets[push], slots]
            table[buckets[push], slots] = marks[push]
            marks[push] = out
            buckets = self._other(table, marks, buckets)
        table[:] = before
        return hashes

    def remove(self, hashes: np.ndarray) -> None:
        """Remove distinct hashes that are in the set."""
        # A mark found in a larger table stands for the same hashes in a smaller one, not the other
        # way round, so the largest is searched first.
        for table in reversed(self.tables):
            marks, first, second = self._places(table, hashes)
            left = np.ones(len(hashes), bool)
            for i in np.flatnonzero((table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)):
                for bucket in (first[i], second[i]):
                    slots = np.flatnonzero(table[bucket] == marks[i])
                    if len(slots):
                        table[bucket, slots[0]] = 0
                        left[i] = False
                        break
            hashes = hashes[left]


@dataclass(frozen=True)
class LineIndex:
    """Lines of at least ``min_chars`` code points and the documents that hold them.

    A line counts as repeated once ``min_documents`` hold it.  Each change gives a new index
    and leaves the old one as it was.
    """

    min_documents: int = 3
    min_chars: int = 20
    references: tuple[DataFrame, ...] = ()
    counts: tuple[DataFrame, ...] = ()
    filters: DataFrame | None = None


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without white space at its ends and A-Z lower-cased; None for a short line."""
    key = line.strip(WHITE_SPACE)
    if len(key) < min_chars or len(key.translate(None, CONTINUATION)) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.translate(LOWER_ASCII))


def line_references(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, key, held): one row per row of ``documents`` and distinct long line of its text."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                keys.extend(found)
                ids.extend([doc_id] * len(found))
                if len(keys) >= BATCH_ROWS:
                    yield _columns(doc_id=pa.array(ids, pa.int64()), key=pa.array(keys, pa.binary()))
                    ids, keys = [], []
        yield _columns(doc_id=pa.array(ids, pa.int64()), key=pa.array(keys, pa.binary()))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(find, "doc_id long, key binary").withColumn("held", F.lit(1).cast("long"))


def _columns(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _hashes(keys: pa.Array) -> np.ndarray:
    """The first half of each key; the shard comes from the second."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _shards(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint8)[8::16] % SHARDS


def insert(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with the rows of ``documents`` (doc_id, text) added; each counts as a document."""
    return _change(index, stage(line_references(documents, index.min_chars), "line-references"))


def delete(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents named in ``ids`` (doc_id); unknown ids change nothing."""
    named = ids.select(F.col("doc_id").cast("long").alias("named")).distinct()
    theirs = _union(index.references).join(named, F.col("doc_id").eqNullSafe(F.col("named")), "left_semi")
    held = _held(theirs).withColumn("held", -F.col("held"))
    return _change(index, stage(held, "line-references"))


def _union(tables: tuple[DataFrame, ...]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _held(references: DataFrame) -> DataFrame:
    """References that no deletion has taken back."""
    return references.groupBy("doc_id", "key").agg(F.sum("held").alias("held")).where("held > 0")


def _change(index: LineIndex, references: DataFrame) -> LineIndex:
    """Append references, count them per line, and update the filters where lines cross the limit."""
    changed = stage(references.groupBy("key").agg(F.sum("held").alias("documents")), "line-counts")
    both = changed.withColumn("before", F.lit(0).cast("long"))
    if index.counts:
        before = _union(index.counts).join(changed, "key", "left_semi").groupBy("key")
        both = changed.join(before.agg(F.sum("documents").alias("before")), "key", "left").fillna(0, ["before"])
    limit = index.min_documents
    was, now = F.col("before") >= limit, F.col("before") + F.col("documents") >= limit
    shard = F.conv(F.hex(F.substring("key", 9, 1)), 16, 10).cast("int") % SHARDS
    crossed = both.where(was != now).select("key", now.alias("enters"), shard.alias("shard"))
    old = index.filters or references.sparkSession.createDataFrame([], "shard int, filter binary")
    updated = crossed.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(_update, "shard int, filter binary")
    return replace(
        index,
        references=(*index.references, references),
        counts=(*index.counts, changed),
        filters=stage(updated, "line-filters"),
    )


def _update(crossed: pa.Table, old: pa.Table) -> pa.Table:
    shard = (crossed if len(crossed) else old)["shard"][0].as_py()
    kept = CuckooFilter.from_bytes(old["filter"][0].as_py() if len(old) else b"")
    if len(crossed):
        hashes, enters = _hashes(crossed["key"]), crossed["enters"].to_numpy()
        kept.remove(hashes[~enters])
        kept.add(hashes[enters])
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([kept.to_bytes()], pa.binary())})


def _perhaps_repeated(references: DataFrame, filters: DataFrame) -> DataFrame:
    """The references whose lines pass the filters: all of repeated lines and few others."""
    size = filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    if size > FILTER_BYTES:
        return references
    sets = references.sparkSession.sparkContext.broadcast({r.shard: bytes(r.filter) for r in filters.collect()})

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {shard: CuckooFilter.from_bytes(data) for shard, data in sets.value.items()}
        for batch in batches:
            hashes = _hashes(batch["key"])
            shards, found = _shards(batch["key"]), np.zeros(len(hashes), bool)
            order = np.argsort(shards, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                if len(rows) and int(shards[rows[0]]) in loaded:
                    found[rows] = loaded[int(shards[rows[0]])].contains(hashes[rows])
            yield batch.filter(pa.array(found))

    return references.mapInArrow(test, references.schema)


def clean(index: LineIndex, documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without repeated lines: (doc_id, text, n_lines, n_dropped).

    A line that enough documents of the index hold stays only in the one with the largest id
    (null ids come first), there as often as it occurs.  Other lines stay in their order,
    joined by line feeds.  ``n_lines`` counts the lines before, at least one: a null text is
    an empty line.  Rows with one id lose the same lines.  Other columns are ignored; an empty
    table gives an empty result.
    """
    dropped = documents.sparkSession.createDataFrame([], "of long, keys array<binary>")
    if index.filters is not None:
        passed = _perhaps_repeated(_union(index.references), index.filters)
        held = stage(_held(passed), "repeated-lines")
        lines = held.groupBy("key").agg(F.sum("held").alias("documents"), F.max("doc_id").alias("keeper"))
        keepers = stage(lines.where(F.col("documents") >= index.min_documents), "line-keepers")
        total = keepers.agg(F.sum("documents")).first()[0] or 0
        # Every task gets the most frequent lines, of which there are 1 / FREQUENT_SHARE at most.
        # The others are few enough each to meet their documents in one task.
        frequent = F.col("documents") >= max(2, FREQUENT_SHARE * total)
        known = keepers.where(frequent).select("key", F.col("keeper").alias("first"), F.lit(True).alias("frequent"))
        marked = held.join(F.broadcast(known), "key", "left")
        rest = marked.where("frequent is null").select("doc_id", "key").join(keepers.where(~frequent), "key")
        lost = marked.where("frequent").select("doc_id", "key", F.col("first").alias("keeper")).unionByName(
            rest.select("doc_id", "key", "keeper")
        )
        dropped = lost.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("key").alias("keys"))
    min_chars = index.min_chars

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, losses = [], [], []
            for text, keys in zip(batch["text"], batch["keys"].to_pylist(), strict=True):
                lines = (text.as_py() or b"").split(b"\n")
                lose = set(keys or ())
                kept = [line for line in lines if line_key(line, min_chars) not in lose] if lose else lines
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                losses.append(len(lines) - len(kept))
            yield _columns(
                doc_id=batch["doc_id"],
                text=pa.array(texts, pa.binary()),
                n_lines=pa.array(counts, pa.int64()),
                n_dropped=pa.array(losses, pa.int64()),
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    joined = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    cleaned = joined.mapInArrow(drop, "doc_id long, text binary, n_lines long, n_dropped long")
    return cleaned.withColumn("text", F.col("text").cast("string"))
