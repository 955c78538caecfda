"""Toxicity scores from a weighted lexicon of word beginnings.

The lexicon is learned from labelled documents: a word beginning enters when it occurs in
far more toxic documents than chance explains, with its log odds as weight.  Texts are
folded first, so that look-alike letters of other scripts and digits written for letters
match too.  One Aho-Corasick automaton finds all entries and exception phrases in a single
pass.  The matched weight is divided by the length of the text and turned into a
probability by a logistic curve fitted on the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = dict(zip("абеорсухіїјѕԁһԛԝαβεικνορτυχ", "a6eopcyxiijsdhqwabeikvoptux", strict=True)) | {"б": "b"}
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
#: Everything that separates words in a folded text.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$")
FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES | dict.fromkeys(SEPARATORS, " "))

#: English insults that score before anything is learned, and phrases in which they are harmless.
SEED_TERMS = ("idiot", "imbecile", "moron", "retard", "scumbag", "bastard", "bitch", "asshole", "fuck", "whore")
EXCEPTIONS = ("idiot proof", "whore of babylon", "moron language", "retard the spread", "flame retard")

#: Labelled documents that a lexicon is learned from, at most.
TRAINING_DOCUMENTS = 20_000
SHORTEST_STEM, LONGEST_STEM = 4, 12
#: Words added to every text's length, so that one word in a short text isn't everything.
LENGTH_PRIOR = 20


def fold(text: str) -> str:
    """Lower-case, fold look-alikes, and put a blank before every word."""
    return f" {text.lower().translate(FOLD)}"


@dataclass
class Lexicon:
    """Weights by word beginning, exception phrases, and the logistic curve (slope, shift)."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    shift: float = 3.0
    automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def build(self) -> None:
        """Entries start with a blank, so they match only where a word begins; a blank at the end asks for the whole word."""
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase) + 1, None))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Matched weight per word; each word counts once, and not inside an exception."""
        if self.automaton is None:
            self.build()
        folded = f"{fold(text)} "
        if not len(self.automaton):
            return 0.0
        matched: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            else:
                matched[start] = max(weight, matched.get(start, 0.0))
        total = sum(w for at, w in matched.items() if not any(a <= at <= b for a, b in harmless))
        return total / (len(folded.split()) + LENGTH_PRIOR) if total else 0.0

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * _log_density(density) + self.shift, -30), 30)))


def _log_density(density):
    return np.log(density + 1e-3)


def held_out(id_column: Column, parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a hash of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts == 0, F.lit(False))


def _stems(texts_and_labels: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word beginning, the toxic and other documents of this batch that have it."""
    for batch in texts_and_labels:
        found = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = set(fold(text or "").split())
            found[toxic].update(
                {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}
            )
        stems = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([found[k][s] for s in stems], pa.int64()) for k in (1, 0))],
            ["stem", "toxic", "other"],
        )


def training_sample(documents: DataFrame, labels: DataFrame, parts: int, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, toxic) of labelled documents that aren't held out; a random ``limit`` of them if there are more."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), parts))
    share = min(1.0, limit / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = chosen.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(chosen, "doc_id").select("text", "toxic")


def learn_lexicon(sample: DataFrame, min_odds: float = 2.0) -> Lexicon:
    """Fit a :class:`Lexicon` to ``sample`` (text, toxic 0/1), a bounded set of rows.

    A stem enters when its count in toxic documents is so far above their share that not
    one stem in the sample is expected to get there by chance.  Longer stems that begin
    with an accepted one are left out.  Without toxic and other rows, the seed terms alone
    score, on a fixed curve.
    """
    sample = sample.cache()
    try:
        toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
        seeds = {f"{term} ": 5.0 for term in SEED_TERMS}
        if not 0 < toxic < total:
            return Lexicon(seeds)
        stems = sample.mapInArrow(_stems, "stem string, toxic long, other long").groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
        ).where(F.col("toxic") + F.col("other") >= 4).cache()
        share = toxic / total
        seen = F.col("toxic") + F.col("other")
        rate = F.col("toxic") / seen
        evidence = F.col("toxic") * F.log(rate / share) + F.when(
            F.col("other") > 0, F.col("other") * F.log((1 - rate) / (1 - share))
        ).otherwise(0.0)
        odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((1 - share) / share))
        found = stems.where((rate > share) & (odds >= min_odds) & (evidence >= F.log(F.lit(float(max(stems.count(), 2))))))
        lexicon = Lexicon(seeds | choose_stems(found.select("stem", odds, "toxic").collect()))
        stems.unpersist()
        points = score_densities(sample, lexicon).select("density", "toxic").toPandas()
        lexicon.slope, lexicon.shift = fit_logistic(
            _log_density(points["density"].to_numpy(float)), points["toxic"].to_numpy(float)
        )
        return lexicon
    finally:
        sample.unpersist()


def choose_stems(found: list[tuple[str, float, int]]) -> dict[str, float]:
    """Weights of the stems worth keeping, from (stem, weight, toxic documents).

    A stem gives way to one a letter longer that occurs in nine tenths of its documents or
    more, and a longer stem enters beside a shorter one only if it weighs clearly more.
    """
    longer: dict[str, int] = {}
    for stem, _, toxic in found:
        longer[stem[:-1]] = max(toxic, longer.get(stem[:-1], 0))
    weights: dict[str, float] = {}
    for stem, weight, toxic in sorted(found, key=lambda row: (len(row[0]), row[0])):
        shorter = max((weights.get(stem[:n], 0.0) for n in range(SHORTEST_STEM, len(stem))), default=0.0)
        if longer.get(stem, 0) < 0.9 * toxic and weight > shorter + 0.5:
            weights[stem] = weight
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method, with a small penalty on the slope."""
    design, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    ridge = np.diag([penalty, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - ridge @ beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_densities(documents: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``documents`` with the column ``density``: matched weight per word of each whole text."""

    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t.as_py() or "") for t in texts], pa.float64())

    return documents.withColumn("density", density(F.col(text_column)))


def toxicity_score(lexicon: Lexicon, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; empty and null texts score as texts without a match."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(lexicon.density(t.as_py() or "")) for t in texts], pa.float64())

    return score(text)
