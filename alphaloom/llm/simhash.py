"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most r bits agree on at least b - r of any b
blocks of bits.  Fingerprints are therefore dealt into shards by every choice of b - r
blocks, with b grown until shards are small.  Each shard becomes a BK-tree, where a child
hangs below its parent at their Hamming distance d, and a query at distance q from the
parent follows only edges with |d - q| <= r.  A shard sends one link per fingerprint, to
the smallest one it is connected with, so dense groups never emit all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.components import connected_components
from alphaloom.llm.texts import ascii_words, stage

#: Average fingerprints in a shard that make more blocks worth while.
SHARD_AVERAGE = 64
#: Fingerprints in one tree; larger shards are split into tiles, and each pair of tiles is searched.
TILE_ROWS = 1 << 14
#: Rows whose trees are built together, and (query, tree size) products searched together.
BATCH_ROWS = 200_000
SEARCH_CELLS = 1_000_000


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The 64 bits set in more than half of the text's shingle hashes; 0 without words."""
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    count = np.zeros(64, np.int64)
    last = ends[shingle_words - 1 :] or ends[-1:]
    for at in range(0, len(last), 1 << 16):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(joined[a : b - 1], seed)
                for a, b in zip(starts[at : at + (1 << 16)], last[at : at + (1 << 16)], strict=False)
            ],
            ">u8",
        )
        count += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(last)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, text_column: str, shingle_words: int) -> DataFrame:
    """``documents`` with the column ``fingerprint`` (long) of each whole text."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return documents.withColumn("fingerprint", of(F.col(text_column).cast("binary")))


def block_masks(radius: int, fingerprints: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under at least one of them.

    Uses more, finer blocks as the table grows, so that a random shard keeps about
    ``SHARD_AVERAGE`` rows at most.
    """
    blocks = radius + 1
    while blocks < 12 and fingerprints / 2 ** (64 * (blocks - radius) / blocks) > SHARD_AVERAGE:
        blocks += 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class BKForest:
    """One BK-tree per shard, all built and searched together with array operations."""

    def __init__(self, values: np.ndarray, shard_start: np.ndarray):
        """``values`` sorted by shard; ``shard_start[i]`` is the first row of row i's shard, its root."""
        self.values, self.root = values, shard_start
        row = np.arange(len(values))
        rows = row[shard_start != row]
        parent = shard_start[rows]
        keys, children = [], []
        while len(rows):
            key = parent * 65 + np.bitwise_count(values[rows] ^ values[parent])
            edge, first, back = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(rows[first])
            deeper = np.ones(len(rows), bool)
            deeper[first] = False
            parent = rows[first][back][deeper]
            rows = rows[deeper]
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(self.keys)
        self.keys = self.keys[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, tree row) within ``radius``, one level of the trees at a time."""
        query, node = queries, self.root[queries]
        while len(query):
            far = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = far <= radius
            yield query[hit], node[hit]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(far - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(far + radius, 64), "right")
            width = high - low
            query = np.repeat(query, width)
            offset = np.arange(len(query)) - np.repeat(np.cumsum(width) - width, width)
            node = self.children[np.repeat(low, width) + offset]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows that the pairs (a, b) connect the smallest label among them, in place."""
    while True:
        one, other = label[a], label[b]
        differ = one != other
        if not differ.any():
            return
        a, b, one, other = a[differ], b[differ], one[differ], other[differ]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(label, shorter := label[label]):
            label[:] = shorter


def shard_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each value to the smallest row it is connected with in its shard.

    ``shard`` numbers the shards in row order.
    """
    start = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    size = np.diff(np.r_[start, len(values)])
    forest = BKForest(values, np.repeat(start, size))
    label = np.arange(len(values))
    queries = np.flatnonzero(np.repeat(size, size) > 1)
    cells = np.cumsum(np.repeat(size, size)[queries]) // SEARCH_CELLS
    for part in np.split(queries, np.flatnonzero(np.diff(cells)) + 1):
        for query, node in forest.near(part, radius):
            merge_labels(label, query, node)
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def _search_shards(radius: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]

        def linked(values, shard):
            high, low = shard_links(values, shard, radius)
            return pa.RecordBatch.from_arrays([pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], ["a", "b"])

        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            shard = batch["shard"].to_numpy(zero_copy_only=False)
            held = [np.r_[held[0], values], np.r_[held[1], shard]]
            if len(held[0]) >= BATCH_ROWS:
                cut = np.searchsorted(held[1], held[1][-1])  # the last shard may go on in the next batch
                if cut:
                    yield linked(held[0][:cut], held[1][:cut])
                    held = [held[0][cut:], held[1][cut:]]
        if len(held[0]):
            yield linked(*held)

    return search


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column ``fingerprint`` of distinct longs.
    """
    masks = block_masks(radius, fingerprints.count())
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(
            F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(_signed(m))) for i, m in enumerate(masks)))
        ).alias("shard"),
    )
    sizes = keyed.groupBy("shard").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles")).cast("int")
    tiled = (
        keyed.join(sizes.select("shard", tiles.alias("tiles")), "shard")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "fingerprint",
            F.when(F.col("tiles") == 1, F.col("shard"))
            .otherwise(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")))
            .alias("shard"),
        )
    )
    return tiled.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(
        _search_shards(radius), "a long, b long"
    )


def _prints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Per row its id, a hash of id and text, and its fingerprint."""
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("row_key", _row_key("doc_id", "text"))
    return stage(with_fingerprints(rows, "text", shingle_words).drop("text"), "fingerprints")


def _row_key(id_column: str, text_column: str):
    return F.xxhash64(F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit("")))


def _first_rows(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first): the row with the smallest id in the component of each fingerprint."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")).alias("first")
    distinct = stage(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return placed.select("fingerprint", "component").join(
        placed.groupBy("component").agg(F.min("first").alias("first")), "component"
    )


def near_copies(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: (doc_id, fingerprint long, component_id).

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, links carry
    over, and ``component_id`` is the smallest id reachable, itself included.  Words lie
    between ASCII white space with A-Z lower-cased; a text with fewer words than a shingle
    is one shingle; null and empty texts have fingerprint 0 and are linked like any other.
    Null ids count only where a component has no other.  Other columns are ignored.
    """
    prints = _prints(documents, id_column, text_column, shingle_words)
    named = _first_rows(prints, max_bits).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``documents`` with one row of each group of :func:`near_copies`, all columns kept.

    The row with the smallest id stays, among rows with that id the one with the smallest
    hash of its text, and of rows equal in both any one.
    """
    first = _first_rows(_prints(documents, id_column, text_column, shingle_words), max_bits)
    stay = first.select(F.col("first.row_key").alias("key")).distinct()
    rows = documents.select(_row_key(id_column, text_column).alias("key"), F.struct("*").alias("row"))
    return rows.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
