"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  Each decision has, for every context of 0 to ``DEPTH``
preceding bytes, a Krichevsky-Trofimov (KT) estimate (ones + 1/2) / (all + 1).  Context-tree
weighting mixes the estimates of all depths: a context counts by how much better it alone
explains its training bits than the longer contexts below it do.

No context is left out, so the model grows with the corpus.  It is never in one place: bytes
with their contexts (grams) are counted in a grouped aggregation, and contexts that share their
``SHARED`` nearest bytes are weighed together in one task.  Only the contexts shorter than that,
whose number the alphabet bounds, are weighed on the driver.  The result is a table with the
probability of every gram of the corpus.  Frequent grams travel to the texts, others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import ascii_words, stage

DEPTH = 5
#: Contexts with the same nearest bytes, this many, are weighed in one task.  At most 256 ** 3
#: grams have them in common, whatever the size of the corpus.
SHARED = 3
#: Grams and words with this share of all training bytes or tokens travel to the texts, so at most
#: four million grams do; the others are joined.
FREQUENT_GRAMS = 2.0**-22
FREQUENT_WORDS = 2.0**-17
END = b"\n"
BYTES_AT_ONCE = 2_000_000
GRAMS_AT_ONCE = 150_000
#: Distinct grams a task holds before it passes its counts on.
GRAMS_HELD = 2_000_000
#: Grams are below this number, and ids of words are not.
ALL_GRAMS = 1 << 8 * (DEPTH + 1)


def as_stream(words: list[bytes]) -> bytes:
    """Words with a blank between them, then the end sign, which no word contains."""
    return b" ".join(words) + END


def grams(streams: list[bytes]) -> np.ndarray:
    """Every byte with its context: the byte lowest, the byte before it next, and so on.

    A text begins after ``DEPTH`` end signs.
    """
    data = np.frombuffer(b"".join(END * DEPTH + s for s in streams), np.uint8)
    inside = np.ones(len(data), bool)
    starts = np.cumsum([0] + [len(s) + DEPTH for s in streams[:-1]])
    for i in range(DEPTH):
        inside[starts + i] = False
    wide = data.astype(np.uint64)
    codes = wide.copy()
    for i in range(1, DEPTH + 1):
        codes[i:] |= wide[:-i] << np.uint64(8 * i)
    return codes[inside]


class Lookup:
    """Values of distinct keys.  A hashed slot finds nearly all; keys that lost theirs are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` are there, and the values of those, zero for the others."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), self.values.dtype)
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, np.where(found, self.values[at], 0)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sums of their values."""
    unique, back = np.unique(keys, return_inverse=True)
    return unique, *(np.bincount(back, v, len(unique)) for v in values)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams and how often they occur in training texts, which is never for some."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _sums(*(np.concatenate(x) for x in zip(*parts, strict=True)))

    def record(codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times.astype(np.int64))], ["gram", "times"])

    for batch in batches:
        for held_out in (False, True):
            texts = batch.filter(pc.equal(batch["held_out"], held_out))["text"]
            for words in _portions(ascii_words(t.as_py()) for t in texts):
                codes, counts = np.unique(grams([as_stream(w) for w in words]), return_counts=True)
                parts.append((codes, counts * (not held_out)))
                if sum(len(codes) for codes, _ in parts) > GRAMS_HELD:
                    parts = [merged()]
                    if len(parts[0][0]) > GRAMS_HELD / 2:
                        yield record(*parts.pop())
    if parts:
        yield record(*merged())


def _portions(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for words in texts:
        held.append(words)
        size += sum(map(len, words)) + len(words)
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, with x raised by 8 to make it exact enough from 1/2 on."""
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _decision(codes: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the i-th binary decision of each gram's byte, and the bit decided."""
    byte = codes & np.uint64(255)
    prefix = np.uint64(1 << i) | byte >> np.uint64(8 - i)
    return codes & ~np.uint64(255) | prefix, byte >> np.uint64(7 - i) & np.uint64(1)


def _cut(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same grams or decisions with a context of ``depth`` bytes only."""
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


class Counts(NamedTuple):
    """Decisions after contexts of one length: how often each bit was chosen in training, and the
    log probability that the longer contexts together give those bits (none: there are no longer ones)."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None


class Level(NamedTuple):
    """Decisions after contexts of one length: the probability of a one if no longer context is known,
    and, for longer ones, the part of it that is settled and the weight that is left to them."""

    keys: np.ndarray
    one: np.ndarray
    settled: np.ndarray
    left: np.ndarray


def count_decisions(codes: np.ndarray, times: np.ndarray) -> Counts:
    """The decisions of all grams that occur in training."""
    codes, times = codes[times > 0], times[times > 0].astype(float)
    keys, bits = (np.concatenate(x) for x in zip(*(_decision(codes, i) for i in range(8)), strict=True))
    return Counts(*_sums(keys, np.tile(times, 8) * (bits == 0), np.tile(times, 8) * (bits == 1)))


def weigh(counts: Counts, longest: int, shortest: int) -> tuple[dict[int, tuple], Counts]:
    """Per length of context: keys, weight of stopping there and KT estimate; and the counts one byte shorter."""
    levels = {}
    for depth in range(longest, shortest - 1, -1):
        keys, zeros, ones, below = counts
        alone = _log_kt(zeros, ones)
        weighted = alone if below is None else np.logaddexp(alone, below) - np.log(2)
        stop = np.ones(len(keys)) if below is None else np.exp(alone - np.log(2) - weighted)
        levels[depth] = keys, stop, (ones + 0.5) / (zeros + ones + 1)
        counts = Counts(*_sums(_cut(keys, depth - 1), zeros, ones, weighted))
    return levels, counts


def mix(levels: dict[int, tuple], above: list[Level]) -> list[Level]:
    """The levels ``above`` and the given longer ones, with each estimate mixed with all shorter ones."""
    mixed = list(above)
    for depth in sorted(levels):
        keys, stop, estimate = levels[depth]
        settled, left = np.zeros(len(keys)), np.ones(len(keys))
        if depth:
            at = np.searchsorted(mixed[-1].keys, _cut(keys, depth - 1))
            settled, left = mixed[-1].settled[at], mixed[-1].left[at]
        mixed.append(Level(keys, settled + left * estimate, settled + left * stop * estimate, left * (1 - stop)))
    return mixed


def log10_probability(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's byte after its context, from the longest context known."""
    result = np.zeros(len(codes))
    for i in range(8):
        key, bit = _decision(codes, i)
        p, open_ = np.full(len(codes), 0.5), np.arange(len(codes))
        for depth in range(len(levels) - 1, -1, -1):
            keys = levels[depth].keys
            if len(keys) and len(open_):
                wanted = _cut(key[open_], depth)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = keys[at] == wanted
                p[open_[known]] = levels[depth].one[at[known]]
                open_ = open_[~known]
        result += np.log10(np.where(bit == 1, p, 1 - p))
    return result


def _whole_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts in portions that never part grams with the same ``SHARED`` nearest bytes."""
    parts, size, last = [], 0, None
    for batch in batches:
        codes, times = batch["gram"].to_numpy().view(np.uint64), batch["times"].to_numpy()
        if size >= GRAMS_AT_ONCE:
            new = np.flatnonzero(_cut(codes, SHARED) >> np.uint64(8) != last)
            if len(new):
                parts.append((codes[: new[0]], times[: new[0]]))
                yield tuple(np.concatenate(x) for x in zip(*parts, strict=True))
                parts, size, codes, times = [], 0, codes[new[0] :], times[new[0] :]
        if len(codes):
            parts.append((codes, times))
            size += len(codes)
            last = _cut(codes[-1:], SHARED)[0] >> np.uint64(8)
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _weigh_long_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for codes, times in _whole_contexts(batches):
        _, (keys, *sums) = weigh(count_decisions(codes, times), DEPTH, SHARED)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, sums)], ["key", "zeros", "ones", "below"])


def gram_probabilities(texts: DataFrame) -> DataFrame:
    """Learn from ``texts`` (text binary, held_out boolean) where ``held_out`` is false.

    Returns (gram, times, value) for every distinct gram of all texts: its number in training and
    the log10 probability of its byte after its context.
    """
    counted = texts.mapInArrow(_count_grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    counted = stage(counted, "gram-counts")
    nearest = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    together = counted.withColumn("nearest", nearest).repartition("nearest").sortWithinPartitions("nearest")
    partial = together.mapInArrow(_weigh_long_contexts, "key long, zeros double, ones double, below double")
    short = partial.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("key").toArrow()
    counts = Counts(short["key"].to_numpy().view(np.uint64), *(short[c].to_numpy() for c in ("zeros", "ones", "below")))
    above = texts.sparkSession.sparkContext.broadcast(mix(weigh(counts, SHARED - 1, 0)[0], []))

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, times in _whole_contexts(batches):
            levels = mix(weigh(count_decisions(codes, times), DEPTH, SHARED)[0], above.value)
            value = log10_probability(levels, codes)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times), pa.array(value)], ["gram", "times", "value"])

    return stage(together.mapInArrow(evaluate, "gram long, times long, value double"), "gram-probabilities")


def _word_ids(words: Iterable[bytes]) -> np.ndarray:
    """Hashes of words, with a bit set that no gram has."""
    return np.fromiter((xxhash.xxh64_intdigest(w) | 1 << 62 for w in words), np.uint64).view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["text"]:
            counts.update(ascii_words(text.as_py()))
            counts[END] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(_word_ids(counts)), pa.array(list(counts.values()), pa.int64())], ["word", "times"]
        )


def score_texts(
    documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score all ``documents``, learning from those where ``held_out`` is false.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).  A text
    is its words between ASCII white space, A-Z lower-cased, and an end, which counts as a
    token; a null text is only the end.  ``score`` is the context tree's log10 probability of
    the text, ``base_score`` that of single words with 0.1 added to every count, and
    ``n_known`` the tokens that occur in training.  Repeated rows are scored one by one;
    other columns are ignored.  A null ``held_out`` counts as false.  Without training texts
    every binary decision has probability one half.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).cast("binary").alias("text"),
    )
    training = rows.where(~F.col("held_out")).select("text")
    words = stage(
        training.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")),
        "word-counts",
    )
    total, vocabulary = words.select(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    smooth = total + 0.1 * (vocabulary + 1)
    words = words.select(F.col("word").alias("id"), "times", F.log10((F.col("times") + 0.1) / F.lit(smooth)).alias("value"))
    grams_ = gram_probabilities(rows.select("text", "held_out")).withColumnRenamed("gram", "id")
    all_bytes = grams_.select(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    frequent = [
        tuple(table.where(F.col("times") >= max(2.0, least)).select("id", "value").toArrow()[c].to_numpy() for c in ("id", "value"))
        for table, least in ((grams_, all_bytes * FREQUENT_GRAMS), (words, total * FREQUENT_WORDS))
    ]
    model = documents.sparkSession.sparkContext.broadcast(frequent)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams, known_words = (Lookup(*table) for table in model.value)
        row = TaskContext.get().partitionId() << 36
        names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"]
        for batch in batches:
            at = 0
            for texts in _portions(ascii_words(t.as_py()) for t in batch["text"]):
                size = len(texts)
                streams = [as_stream(w) for w in texts]
                ends = np.cumsum([len(s) for s in streams])
                codes = grams(streams).view(np.int64)
                found, value = known_grams.find(codes)
                scores = np.add.reduceat(value, np.r_[0, ends[:-1]])
                left = np.flatnonzero(~found)
                other_grams = np.searchsorted(ends, left, "right"), codes[left], np.ones(len(left), np.int64)

                counts = [Counter(w) for w in texts]
                for c in counts:
                    c[END] = 1
                owner = np.repeat(np.arange(size), [len(c) for c in counts])
                ids = _word_ids(w for c in counts for w in c)
                n = np.fromiter((k for c in counts for k in c.values()), np.int64)
                found, value = known_words.find(ids)
                other_words = owner[~found], ids[~found], n[~found]

                others = [np.concatenate(x) for x in zip(other_grams, other_words, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + size)),
                        batch["doc_id"].slice(at, size),
                        batch["held_out"].slice(at, size),
                        pa.array(np.bincount(owner, n, size).astype(np.int64)),
                        pa.array(np.bincount(owner, n * found, size).astype(np.int64)),
                        pa.array(np.bincount(owner, n * value, size)),
                        pa.array(scores),
                        _counted_lists(*others, size),
                    ],
                    names,
                )
                row, at = row + size, at + size

    scored = rows.mapInArrow(
        score,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "others array<struct<id: long, n: long>>",
    )
    # Each rarer gram or word of a document looks up its value; the first carries the document's sums.
    whole = F.struct("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
    each = scored.select("row", whole.alias("whole"), F.posexplode_outer("others").alias("pos", "other")).select(
        "row", F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("whole")).alias("whole"), "other.id", "other.n"
    )
    found = each.join(grams_.unionByName(words).select("id", "value"), "id", "left")
    is_gram = F.col("id").between(0, ALL_GRAMS - 1)
    unseen = F.log10(F.lit(0.1) / F.lit(smooth))

    def total_of(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    summed = found.groupBy("row").agg(
        F.max("whole").alias("whole"),
        total_of(is_gram, F.col("n") * F.col("value")).alias("score"),
        total_of(~is_gram, F.col("n") * F.coalesce("value", unseen)).alias("base_score"),
        total_of(~is_gram & F.col("value").isNotNull(), F.col("n")).alias("n_known"),
    )
    return summed.select(
        "whole.doc_id",
        "whole.held_out",
        "whole.n_tokens",
        (F.col("whole.n_known") + F.col("n_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("whole.base_score") + F.col("base_score")).alias("base_score"),
        (F.col("whole.score") + F.col("score")).alias("score"),
    )


def _counted_lists(owner: np.ndarray, ids: np.ndarray, n: np.ndarray, size: int) -> pa.ListArray:
    """Per owner from 0 to ``size`` the distinct ids with their summed numbers."""
    order = np.lexsort((ids, owner))
    owner, ids, n = owner[order], ids[order], n[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (ids[1:] != ids[:-1])][: len(ids)])
    n = np.add.reduceat(n, first) if len(first) else n
    pairs = pa.StructArray.from_arrays([pa.array(ids[first]), pa.array(n)], ["id", "n"])
    offsets = np.searchsorted(owner[first], np.arange(size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
