"""Exact deduplication by Grace hashing on the complete text.

Copies are first merged within each input task, so a text that fills a third of the table
reaches the shuffle once per chunk of input, not once per row.  The remaining rows are
partitioned by a hash of their text.  Each partition fills a hash table (a Python ``dict``:
open addressing, and a hit needs equal content) up to a fixed size; texts that no longer
fit go to spill files, split by another hash, and each file is resolved the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.llm.texts import stage

#: Bytes of input merged at a time before the shuffle, and of distinct text in one hash table.
CHUNK_BYTES = 32 << 20
TABLE_BYTES = 64 << 20
SPILL_FILES = 16
BATCH_ROWS = 2_000


class Group:
    """Rows with one text: the row that stays, how many there are, and their representatives."""

    __slots__ = ("id", "row", "size", "members", "payload")

    def __init__(self, id_, row, size, payload):
        self.id, self.row, self.size, self.payload = id_, row, size, payload
        self.members = array("q", [row])

    def add(self, id_, row, size, payload) -> None:
        """The largest id stays; among equal ids the smallest row number; a null id loses."""
        self.size += size
        self.members.append(row)
        if (id_ is not None, id_ or 0, -row) > (self.id is not None, self.id or 0, -self.row):
            self.id, self.row, self.payload = id_, row, payload


def resolve(records: Iterable[tuple], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple[bytes, Group]]:
    """Yield each distinct content with its :class:`Group`.

    ``records`` are (content, id, row, size, payload).  At most ``table_bytes`` of distinct
    content is in memory; the rest waits in anonymous temporary files, which vanish with
    the task.
    """
    table: dict[bytes, Group] = {}
    used, spilled = 0, []
    for record in records:
        content = record[0]
        group = table.get(content)
        if group is not None:
            group.add(*record[1:])
        elif used < table_bytes:
            table[content] = Group(*record[1:])
            used += len(content) + 200
        else:
            spilled = spilled or [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            pickle.dump(record, spilled[xxhash.xxh64_intdigest(content, level + 1) % SPILL_FILES])
    yield from table.items()
    table.clear()
    for file in spilled:
        with file:
            file.seek(0)
            yield from resolve(_unpickle(file), table_bytes, level + 1)


def _unpickle(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows and name, for each, the row of its chunk that stands for its text.

    Only that row keeps the text; ``size`` counts the rows it stands for.
    """
    row = TaskContext.get().partitionId() << 36
    for chunk in _chunks(batches):
        contents = [x or b"" for x in chunk["content"].to_pylist()]
        ids = chunk["id"].to_pylist()
        groups: dict[bytes, Group] = {}
        for i, content in enumerate(contents):
            group = groups.get(content)
            if group is None:
                groups[content] = Group(ids[i], row + i, 1, None)
            else:
                group.add(ids[i], row + i, 1, None)
        of = [groups[content] for content in contents]
        stands = [group.row == row + i for i, group in enumerate(of)]
        out = pa.table(
            {
                "id": chunk["id"],
                "row": pa.array(range(row, row + len(of)), pa.int64()),
                "member_of": pa.array([g.row for g in of], pa.int64()),
                "size": pa.array([g.size if s else None for g, s in zip(of, stands, strict=True)], pa.int64()),
                "content": pa.array([c if s else None for c, s in zip(contents, stands, strict=True)], pa.binary()),
            }
        )
        row += len(of)
        yield from out.to_batches(BATCH_ROWS)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("content", "id", "row", "size")), [None] * len(batch), strict=True)


def _resolve_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["member_of", "keep_id", "keep_row", "group_size", "text_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    rows = []
    for content, group in resolve(_records(batches)):
        sha = hashlib.sha256(content).hexdigest()
        for member in group.members:
            rows.append((member, group.id, group.row, group.size, sha))
            if len(rows) >= BATCH_ROWS:
                yield batch(rows)
                rows = []
    if rows:
        yield batch(rows)


def copy_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: (doc_id, keep_id, group_size, kept, text_sha256).

    Rows belong together when their texts are identical; a null text counts as empty.  Of a
    group the row with the largest id stays (null ids last, then the earliest row), so
    exactly one row per group has ``kept``, repeated rows included.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("content")
    )
    merged = stage(
        rows.mapInArrow(_merge_chunks, "id long, row long, member_of long, size long, content binary"), "copies"
    )
    groups = (
        merged.where("row = member_of")
        .select("content", "id", "row", "size")
        .repartition(F.xxhash64("content"))
        .mapInArrow(
            _resolve_groups,
            "member_of long, keep_id long, keep_row long, group_size long, text_sha256 string",
        )
    )
    return (
        merged.select("id", "row", "member_of")
        .join(groups, "member_of")
        .select(
            F.col("id").alias("doc_id"),
            "keep_id",
            "group_size",
            (F.col("row") == F.col("keep_row")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without repeated texts, all columns kept; which row stays is as in :func:`copy_groups`."""
    whole = documents.select(F.struct("*").alias("row"))
    schema = T.StructType([T.StructField("row", whole.schema["row"].dataType)])

    def keep_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, kind = 0, None

        def records():
            nonlocal numbered, kind
            for batch in batches:
                kind = batch.schema.field("row").type
                for payload in batch["row"].to_pylist():
                    text = payload[text_column]
                    yield (text or "").encode(), payload[id_column], numbered, 1, payload
                    numbered += 1

        held, size = [], 0
        for content, group in resolve(records()):
            held.append(group.payload)
            size += len(content)
            if len(held) >= BATCH_ROWS or size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(held, kind)], ["row"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, kind)], ["row"])

    return (
        whole.mapInArrow(keep_one, schema)
        .repartition(F.xxhash64(F.coalesce(F.col("row")[text_column], F.lit(""))))
        .mapInArrow(keep_one, schema)
        .select("row.*")
    )
