"""Packing tokenised documents into fixed-length training sequences: concatenate and cut.

All documents form one stream of token ids, cut every ``length`` ids.  The first pass
tokenises and notes where each document starts within its partition; partition totals,
summed in order, give where each partition starts in the stream.  The second pass cuts
documents at sequence boundaries, and records that cross one continue in the next sequence.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.texts import stage

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

#: How a byte-level BPE vocabulary of this kind splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space whose pieces depend on what follows a blank, so that a text can't be cut there.
RUNS_OF_SPACE = re.compile(r"\s (?:\s|\Z)")
#: White space too long for the pattern, which tries every way to end it.  The last character
#: before a word is left out: a blank there belongs to the word.
SPACE = r"[^\S\x1c-\x1f]"  # those four count as white space here, but not in the pattern
LONG = 10_000
LONG_SPACE = re.compile(rf"({SPACE}{{{LONG},}}(?={SPACE}(?!{SPACE}).|\Z))", re.DOTALL)
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
PIECES_PER_BATCH = 5_000


class Tokenizer(dict):
    """Byte-level BPE; remembers the ids of frequent words (as little-endian 32-bit bytes)."""

    current: tuple[tuple[bytes, dict[str, int]], Tokenizer] | None = None

    def __init__(self, ranks: bytes, added: dict[str, int]):
        super().__init__()
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(longest_first)})") if added else None

    @classmethod
    def of(cls, ranks: bytes, added: dict[str, int]) -> Tokenizer:
        """The worker's tokenizer for this vocabulary, built once."""
        if cls.current is None or cls.current[0] != (ranks, added):
            cls.current = ((ranks, added), cls(ranks, added))
        return cls.current[1]

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) < 32:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids by the pattern; long white space is a piece of its own."""
        parts = LONG_SPACE.split(text) if len(text) >= LONG else [text]
        ids = [(self.space if i % 2 else self.encoding).encode_ordinary(part) for i, part in enumerate(parts)]
        return b"".join([np.array(x, "<u4").tobytes() for x in ids])

    def ids(self, text: str) -> bytes:
        """Token ids of a whole text.  Added tokens in it have their own ids and part the text."""
        if self.at_added is None or not self.at_added.search(text):
            return self.plain_ids(text)
        parts = self.at_added.split(text)
        return b"".join([self.added[part] if i % 2 else self.plain_ids(part) for i, part in enumerate(parts) if part])

    def plain_ids(self, text: str) -> bytes:
        """Token ids of a text without added tokens.  A blank always starts the piece of the word after it."""
        if RUNS_OF_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


def read_ranks(tokenizer_dir: str) -> bytes:
    """The vocabulary file (bytes and rank per line), read once where the job is declared."""
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as file:
        return file.read()


def read_added_tokens(tokenizer_dir: str) -> dict[str, int]:
    """The tokens that are found in a text before it is split into words, with their ids."""
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _tokenise(ranks: bytes, added: dict[str, int]):
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        tokenizer = Tokenizer.of(ranks, added)
        for batch in batches:
            ids = [tokenizer.ids(text.as_py() or "") + end for text in batch["text"]]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            starts = start + np.cumsum(tokens) - tokens
            start += int(tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(tokens), pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "doc_tokens", "ids"],
            )

    return tokenise


def _cut(length: int):
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []

        def full():
            columns = zip(*pieces, strict=True)
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc_id, first, tokens, ids in zip(
                *(batch[c].to_pylist() for c in ("doc_id", "stream_start", "doc_tokens", "ids")), strict=True
            ):
                start = 0
                while start < tokens:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, tokens - start)
                    pieces.append((doc_id, start, size, tokens, sequence, offset, ids[4 * start : 4 * (start + size)]))
                    start += size
                    if len(pieces) >= PIECES_PER_BATCH:
                        yield full()
                        pieces.clear()
        if pieces:
            yield full()

    return cut


def pack(
    documents: DataFrame,
    tokenizer_dir: str,
    length: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents, each lying in one sequence of at most ``length`` tokens.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids binary): the piece
    holds ``length`` ids from position ``start`` of its document, at ``offset`` of its
    sequence; ``ids`` are little-endian unsigned 32-bit.  A document ends with id 0; a null
    text counts as empty and is that one id.  Repeated rows are packed as often as they
    occur.  Only the last sequence can be short.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    tokens = stage(
        rows.mapInArrow(
            _tokenise(read_ranks(tokenizer_dir), read_added_tokens(tokenizer_dir)),
            "doc_id long, part int, part_start long, doc_tokens long, ids binary",
        ),
        "tokens",
    )
    # One row per partition of the first pass: their running total runs in one small task.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return (
        tokens.join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("first") + F.col("part_start")).alias("stream_start"), "doc_tokens", "ids")
        .mapInArrow(
            _cut(length),
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
