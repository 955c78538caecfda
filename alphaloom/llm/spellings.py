"""Spelling variants: words that differ by one letter, grouped under the most frequent one.

Candidates come from pivotal grams.  The bigrams of a word are ordered from rare to frequent
among all words.  Its prefix is the first three of them, and its pivots are the two disjoint
ones among these that are rarest together.  One edit can't touch both pivots, so of two
words that differ by one edit, the one whose prefix ends earlier has a pivot in the prefix of
the other.  The edit then lies wholly behind the first pivot or wholly before the second:
the gram must stand at the same distance from the start, with the same text before it, or
from the end, with the same text behind it.  What remains is verified by edit distance.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import stage

#: Edits between variants, letters of a gram, and grams of a prefix.
EDITS, GRAM = 1, 2
PREFIX = GRAM * EDITS + 1
LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: For texts in Latin-1: A-Z become a-z, other letters stay, the rest becomes a blank.
TO_WORDS = bytes((b + 32 if 65 <= b <= 90 else b) if b in LETTERS else 32 for b in range(256))
BUFFERED_WORDS = 200_000


def letter_runs(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, only A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(TO_WORDS).split()


def misspell(doc_id: int | None, runs: Iterable[bytes], one_in: int) -> dict[bytes, bytes]:
    """For runs whose checksum ``one_in`` divides, the run with one letter left out."""
    start = zlib.crc32(f"{doc_id}:".encode())
    changed = {}
    for run in runs:
        check = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if check % one_in == 0:
            at = check % len(run)
            changed[run] = run[:at] + run[at + 1 :]
    return changed


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3, typo_one_in: int | None = None) -> DataFrame:
    """(word, n): words of all texts with at least ``min_letters`` letters that occur ``min_count`` times.

    With ``typo_one_in``, one in so many pairs of a document and a word loses a letter, the same
    ones in every run, to measure how well variants are found.  A null text has no words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def flush():
            words = pa.array([word.decode("latin-1") for word in total], pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = Counter(letter_runs(text.as_py() or ""))
                if typo_one_in:
                    for run, changed in misspell(doc_id, found, typo_one_in).items():
                        # A result that is itself due for a change isn't changed again.
                        total[changed] += found[run]
                        found[run] = 0
                for run, n in found.items():
                    if n and len(run) >= min_letters:
                        total[run] += n
                if len(total) >= BUFFERED_WORDS:
                    yield flush()
        yield flush()

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return (
        counted.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def grams(word: str) -> list[str]:
    return [word[i : i + GRAM] for i in range(len(word) - GRAM + 1)]


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[tuple[int, str], list[int], list[int]]:
    """The last gram of the word's prefix, and the positions of its prefix grams and its pivots.

    Every place of the last gram belongs to the prefix.  The pivots are ``EDITS + 1`` disjoint
    grams with the smallest total frequency, found from left to right: ``best[k]`` is the best
    choice of k grams so far, and ``done`` the one of those that end before the current gram.
    """
    found = [(frequency.get(gram, 0), gram) for gram in grams(word)]
    last = sorted(found)[:PREFIX][-1]
    prefix = [at for at, gram in enumerate(found) if gram <= last]
    best: list[list[tuple[int, list[int]]]] = [[(0, [])] + [(1 << 62, [])] * (EDITS + 1)]
    for at, gram in enumerate(found):
        before, done = best[-1], best[max(0, len(best) - GRAM)]
        chosen = list(before)
        if gram <= last:
            for k in range(1, EDITS + 2):
                chosen[k] = min(before[k], (done[k - 1][0] + gram[0], [*done[k - 1][1], at]))
        best.append(chosen)
    return last, prefix, best[-1][-1][1]


def places_behind(word: str, at: int, rests: Iterable[int]) -> Iterator[str]:
    """Keys shared by words that are equal up to the gram at ``at``, with one edit behind it.

    ``rests`` are lengths of the text behind the gram in the word that asks.  The edit spares one
    half of it, which belongs to the key.
    """
    start = at + GRAM
    for rest in rests:
        half = rest // 2
        yield f"<{word[: start + half]}"
        yield f"<{word[:start]}~{word[len(word) - (rest - half) :]}"


def places_before(word: str, at: int, rests: Iterable[int]) -> Iterator[str]:
    """The same for words that are equal from the gram at ``at`` on, with one edit before it."""
    for rest in rests:
        half = rest // 2
        yield f"{word[max(0, at - (rest - half)) :]}>"
        yield f"{word[:half]}~{word[at:]}>"


def _index_keys(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """(word, n, pivot, key): the places where words can meet, from their pivots and their prefixes.

    Keys are hashed: a collision only adds a candidate.
    """

    def lengths(rest: int) -> range:
        return range(max(0, rest - EDITS), rest + EDITS + 1)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pivots, hashes = [], [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                _, prefix, (first, second) = prefix_and_pivots(word, frequency)
                behind = len(word) - GRAM
                own = {*places_behind(word, first, [behind - first]), *places_before(word, second, [second])}
                others = {key for at in prefix for key in places_behind(word, at, lengths(behind - at))}
                others |= {key for at in prefix for key in places_before(word, at, lengths(at))}
                for pivot, found in ((True, own), (False, others)):
                    rows += [row] * len(found)
                    pivots += [pivot] * len(found)
                    hashes += [xxhash.xxh64_intdigest(key.encode()) for key in found]
            out = batch.take(pa.array(rows, pa.int64()))
            key = pa.array(np.array(hashes, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([out["word"], out["n"], pa.array(pivots, pa.bool_()), key], ["word", "n", "pivot", "key"])

    return words.mapInArrow(keys, "word string, n long, pivot boolean, key long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of ``words`` (word, n) that differ by exactly one edit.

    An edit inserts, deletes or replaces one letter.  Words need four letters at least.
    """
    # At most one row per pair of letters, whatever the number of words.
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, GRAM))).alias("gram"))
    frequency = {row.gram: row.n for row in pairs.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    keys = stage(_index_keys(words, frequency), "pivotal-grams")
    pivots = keys.where("pivot").select("key", "word", "n")
    others = keys.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = pivots.join(others, (pivots.key == others.key) & (F.levenshtein("word", "near", EDITS) == EDITS))
    both = met.select(
        F.explode(
            F.array(
                F.struct("word", "near", "near_n"),
                F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
            )
        ).alias("pair")
    )
    return both.select("pair.*").distinct()


def group_spellings(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n) with the word it is a variant of.

    (word, form, root, n, n_near, form_n): ``form`` is the most frequent near word (ties: the
    first in code-point order) if it occurs at least twice as often, else null; ``root`` is the
    last form reached from the word, or the word itself; ``n_near`` counts the near words.
    """
    words = stage(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.rank"))
    doubled = F.col("form_n") >= 2 * F.col("n")
    forms = stage(
        found.select(
            "word",
            F.when(doubled, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(doubled, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    # Counts at least double from form to form, so few rounds find every root: each round
    # replaces the word reached by the one reached from there.
    reached = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stage(reached.join(onward, "root", "left"), "roots")
        reached = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            break
    return forms.join(reached, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
