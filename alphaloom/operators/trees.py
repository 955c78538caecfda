"""Boosted trees and random forests for many rows, trained on histograms.

Every feature is cut once into at most 256 bins, so a training row takes about 20 bytes and
stays in memory.  A level of a tree is one pass: each task sums its rows' targets per node,
feature and bin with numpy, and only these sums, whose size doesn't depend on the rows, reach
the driver, which picks the splits.  Of two sister nodes only the smaller one's rows are summed:
the other's sums are what is left of their parent's.

The trees minimise squared error.  Boosting fits them to the residuals of squared error or,
for classes, of log-loss; a forest averages trees of bootstrapped rows.
"""

from __future__ import annotations

import gc
import itertools
import json
from collections.abc import Callable, Generator, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.session import send_package

#: Rows that are worked on at once; their columns fit into a processor's cache.
BLOCK_ROWS = 1 << 16
#: Rows whose numbers and amounts are added up as one float.
JOINED_ROWS = 1 << 14
#: Values of a feature that stand for all values of a task's rows when bins are chosen.
POINTS = 2048
#: Trees of a forest whose sums travel together.
TREES_AT_ONCE = 20
#: Boosting rounds after which the scores are derived anew from the binned rows, which keeps lineage short.
ROUNDS_IN_LINEAGE = 25
#: How often a bootstrap draws a row (Poisson with mean 1), by a random number of 16 bits.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


class Block(NamedTuple):
    """Some training rows: bins by feature and row, and per row the target, weight and current score.

    Rows of one weight have it once.
    """

    number: int
    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    score: np.ndarray


class Tree(NamedTuple):
    """A complete binary tree by level: rows whose bin is above ``cut`` go right.  A node without a
    split sends all rows left.  ``value`` has one number per leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(self, columns: np.ndarray, depth: int) -> np.ndarray:
        """Each row's node ``depth`` levels below the root, counted from the left.

        ``columns`` has a row per feature: bins, or values if ``cut`` holds values too.  Every
        node compares a whole column, which is faster than looking up each row's own node.
        """
        node = np.zeros(columns.shape[1], np.min_scalar_type((1 << depth) - 1))
        for level in range(depth):
            right = np.zeros(len(node), bool)
            for k in range(1 << level):
                at = (1 << level) - 1 + k
                if self.splits[at]:
                    right |= (node == k) & (columns[self.feature[at]] > self.cut[at])
            node = node + node + right
        return node

    @property
    def splits(self) -> np.ndarray:
        """Whether each node has a split."""
        return self.cut < (255 if self.cut.dtype == np.uint8 else np.inf)


def _summary(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The least of ``values`` and ``POINTS`` evenly ranked ones, with the weight each stands for."""
    order = np.argsort(values)
    ranks = np.cumsum(np.ones(len(values)) if weights is None else weights[order])
    at = np.searchsorted(ranks, (np.arange(POINTS) + 0.5) / POINTS * ranks[-1])
    return values[order[np.r_[0, at]]], np.r_[0.0, np.full(POINTS, ranks[-1] / POINTS)]


def _merged(parts: list[list[tuple]]) -> list[tuple]:
    """One summary per feature of several."""
    return [_summary(*(np.concatenate(x) for x in zip(*own, strict=True))) for own in zip(*parts, strict=True)]


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows as one summary per feature."""
    parts, held, size = [], [], 0
    for batch in batches:
        if len(batch):
            held.append(batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))
            size += len(batch)
        if size >= BLOCK_ROWS:
            parts.append([_summary(x) for x in np.concatenate(held).T])
            held, size = [], 0
            if len(parts) == 64:
                parts = [_merged(parts)]
    if held:
        parts.append([_summary(x) for x in np.concatenate(held).T])
    if parts:
        values, weights = zip(*_merged(parts), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values))), pa.array(values), pa.array(weights)], ["feature", "points", "weights"])


def cut_points(rows: DataFrame, bins: int) -> tuple[list[np.ndarray], int]:
    """Per feature, at most ``bins - 1`` values that cut all rows into bins of about equal size; and the number of rows."""
    found = rows.mapInArrow(_summaries, "feature long, points array<double>, weights array<double>").collect()
    if not found:
        raise ValueError("there are no training rows")
    cuts = []
    for feature in range(1 + max(r["feature"] for r in found)):
        own = [(r["points"], r["weights"]) for r in found if r["feature"] == feature]
        values, _ = _summary(*(np.concatenate(x) for x in zip(*own, strict=True)))
        distinct = np.unique(values)
        if len(distinct) >= bins:
            distinct = np.unique(np.r_[values[0], values[1:][np.arange(1, bins - 1) * POINTS // (bins - 1)]])
        cuts.append(distinct)
    return cuts, round(sum(sum(r["weights"]) for r in found if r["feature"] == 0))


def _blocks(batches: Iterable[pa.RecordBatch], cuts: dict[str, list[np.ndarray]], apart: dict[str, bool]) -> Iterator[pa.RecordBatch]:
    """Rows (features, then a target and a weight per learner) as binned blocks of each learner.

    Where a learner wants it ``apart``, the two weights of two classes are kept apart.
    """
    features = len(next(iter(cuts.values())))
    held, size = [], 0
    numbers = {name: itertools.count(TaskContext.get().partitionId() << 32) for name in cuts}

    def blocks() -> Iterator[pa.RecordBatch]:
        x, *columns = (np.concatenate(part) for part in zip(*held, strict=True))
        for (name, own_cuts), target, weight in zip(cuts.items(), columns[::2], columns[1::2], strict=True):
            bins = np.stack([np.searchsorted(c, x[:, i]).astype(np.uint8) for i, c in enumerate(own_cuts)])
            first = weight == weight[0]
            two = apart[name] and len(np.unique(weight)) == 2
            for rows in (first, ~first) if two else (slice(None),):
                own_weight = weight[rows][:1] if two or first.all() else weight
                parts = [bins[:, rows], target[rows].astype(np.float32), own_weight.astype(np.float32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([next(numbers[name])], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in parts)],
                    ["learner", "number", "bins", "target", "weight"],
                )

    for batch in batches:
        x, *columns = batch.columns
        x = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, features)
        held.append((x, *(column.to_numpy(zero_copy_only=False) for column in columns)))
        size += len(x)
        if size >= BLOCK_ROWS:
            yield from blocks()
            held, size = [], 0
    if size:
        yield from blocks()


def opened(blocks: DataFrame, features: int, parts: int) -> RDD:
    """Pairs of learner and block, dealt evenly into ``parts`` partitions where each learner's lie together."""

    def block(row) -> tuple[str, Block]:
        target = np.frombuffer(row["target"], np.float32)
        bins = np.frombuffer(row["bins"], np.uint8).reshape(features, -1)
        return row["learner"], Block(row["number"], bins, target, np.frombuffer(row["weight"], np.float32), np.zeros_like(target))

    return blocks.repartition(parts).sortWithinPartitions("learner", "number").rdd.map(block)


def _joined(number: np.ndarray | float, amount: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Per row one float that holds a whole ``number`` above an ``amount``, so that one sum adds up both.

    Amounts are rounded to about a four-millionth of their mean or finer, like the float32
    values they come from.  Returned with the unit of the numbers and the scale of the amounts.
    """
    most = float(np.sum(number)) if np.ndim(number) else number * len(amount)
    unit = 2.0 ** (52 - int(most).bit_length())
    scale = 2.0 ** min(1000, np.floor(np.log2(unit / 4 / max(np.abs(amount).sum(), 1e-290))))
    return np.rint(amount * scale) + number * unit, unit, scale


def _sums(
    blocks: Iterable[Block], trees: list[Tree], depth: int, bins: int, pull: Callable, smaller: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Per tree, feature, node of the level and bin: the rows' weight, weighted pull and number.

    ``pull`` gives a block's targets, its weights and how often each row counts.  With ``smaller``
    (per tree and pair of sisters: 0 for the left one, 1 for the right one) there is one node a pair.
    """
    nodes = 1 << depth if smaller is None else 1 << (depth - 1)
    cells = bins * nodes
    total = None
    for block in blocks:
        if total is None:
            total = np.zeros((len(trees), 3, len(block.bins), cells))
        for i, tree in enumerate(trees):
            target, own_weight, times = pull(block, i)
            even = len(own_weight) == 1
            node, own_bins = tree.leaves(block.bins, depth), block.bins
            if smaller is not None:
                summed = np.zeros(2 * nodes, bool)
                summed[2 * np.arange(nodes) + smaller[i]] = True
                rows = np.flatnonzero(summed.take(node))
                node, own_bins, target = node.take(rows) >> 1, own_bins.take(rows, axis=1), target.take(rows)
                own_weight = own_weight if even else own_weight.take(rows)
                times = times.take(rows) if np.ndim(times) else times
            at = node.astype(np.min_scalar_type(cells)) * bins + own_bins
            weight = times * own_weight.astype(float)
            weighted = target * weight
            numbers = np.zeros((len(block.bins), cells))
            for start in range(0, at.shape[1], JOINED_ROWS):
                rows = slice(start, start + JOINED_ROWS)
                number = times[rows] if np.ndim(times) else times
                joined, unit, scale = _joined(number, weighted[rows])
                found = np.empty((len(block.bins), cells))
                for feature, own in enumerate(at[:, rows]):
                    found[feature] = np.bincount(own, joined, cells)
                    if not even:
                        total[i, 0, feature] += np.bincount(own, weight[rows], cells)
                whole = np.rint(found * (1 / unit))
                numbers += whole
                whole *= unit
                found -= whole
                found *= 1 / scale
                total[i, 1] += found
            total[i, 2] += numbers
            if even:
                total[i, 0] += numbers * float(own_weight[0])
    if total is not None:
        yield total.reshape(len(trees), 3, -1, nodes, bins)


class Level(NamedTuple):
    """What a learner wants summed next, as :func:`_sums` takes it."""

    trees: list[Tree]
    depth: int
    bins: int
    pull: Callable
    smaller: np.ndarray | None


#: A learner at work: it asks for a level's sums, names the trees that its rows' scores must hold
#: by then, and in the end returns its trees and their gains.
Growing = Generator[tuple[Level, list[Tree]], np.ndarray, tuple[list[Tree], np.ndarray]]


class Growth:
    """Trees that grow together, level by level."""

    def __init__(self, trees: int, depth: int, features: int, min_rows: int, tried: int, rng: np.random.Generator):
        self.depth, self.min_rows, self.tried, self.rng = depth, min_rows, tried, rng
        inner = (1 << depth) - 1
        self.trees = [Tree(np.zeros(inner, np.int64), np.full(inner, 255, np.uint8), np.zeros(1 << depth)) for _ in range(trees)]
        self.gains = np.zeros((trees, features))
        self.open = np.ones((trees, 1), bool)
        self.sums: np.ndarray | None = None
        self.smaller: np.ndarray | None = None

    def level(self, depth: int, bins: int, pull: Callable) -> Level:
        """What must be summed for the next :meth:`split`."""
        return Level(self.trees, depth, bins, pull, self.smaller)

    def _with_sisters(self, found: np.ndarray) -> np.ndarray:
        """Sums of all nodes of a level from those of the smaller sisters."""
        rest = self.sums - found
        rest *= rest[:, 2:] > 0  # numbers of rows are exact; without rows, other sums are rounding errors
        right = self.smaller[:, None, None, :, None] == 1
        both = np.stack([np.where(right, rest, found), np.where(right, found, rest)], axis=4)
        return both.reshape(*found.shape[:3], -1, found.shape[-1])

    def split(self, level: int, sums: np.ndarray) -> None:
        """Split the level's nodes where that lowers the squared error most."""
        self.sums = sums = sums if self.smaller is None else self._with_sisters(sums)
        weight, pull, rows = np.moveaxis(np.cumsum(sums, axis=-1), 1, 0)
        all_weight, all_pull, all_rows = (x[..., -1:] for x in (weight, pull, rows))
        other = all_weight - weight
        with np.errstate(divide="ignore", invalid="ignore"):
            together = all_pull**2 / all_weight
            gain = pull**2 / weight + (all_pull - pull) ** 2 / other - together
        allowed = (rows >= self.min_rows) & (all_rows - rows >= self.min_rows)
        real = (weight > 0) & (other > 1e-9 * all_weight) & (gain > 1e-9 * together)  # no rounding errors
        gain = np.where(allowed & real, gain, 0.0)
        trees, features, nodes, bins = gain.shape
        if self.tried < features:
            order = self.rng.random((trees, features, nodes)).argsort(axis=1).argsort(axis=1)
            gain = np.where((order < self.tried)[..., None], gain, 0.0)
        best = gain.transpose(0, 2, 1, 3).reshape(trees, nodes, -1)
        at = best.argmax(axis=-1)
        opened = np.zeros((trees, 2 * nodes), bool)
        self.smaller = np.ones((trees, nodes), np.int64)  # without a split, no row goes right
        for t, tree in enumerate(self.trees):
            for node in range(nodes):
                feature, cut = divmod(int(at[t, node]), bins)
                split = self.open[t, node] and best[t, node, at[t, node]] > 0
                if split:
                    place = (1 << level) - 1 + node
                    tree.feature[place], tree.cut[place] = feature, cut
                    self.gains[t, feature] += best[t, node, at[t, node]]
                    opened[t, 2 * node : 2 * node + 2] = True
                    left = rows[t, feature, node]
                    self.smaller[t, node] = 2 * left[cut] > left[-1]
                if level == self.depth - 1 or not split:
                    self._settle(tree, level, node, split, *(x[t, feature, node] for x in (weight, pull)), cut)
        self.open = opened

    def _settle(self, tree: Tree, level: int, node: int, split: bool, weight: np.ndarray, pull: np.ndarray, cut: int) -> None:
        """The mean pull as the value of the leaves that the node's rows reach."""
        leaf = node << (self.depth - level)
        if split:
            tree.value[leaf] = pull[cut] / weight[cut]
            tree.value[leaf + 1] = (pull[-1] - pull[cut]) / (weight[-1] - weight[cut])
        elif weight[-1] > 0:
            tree.value[leaf] = pull[-1] / weight[-1]


class TreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees.  Classes get a ``probability`` vector beside the prediction."""

    trees = Param(Params._dummy(), "trees", "features, thresholds and leaf values of all trees, as JSON", TypeConverters.toString)

    def __init__(self, trees: str = ""):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction")
        self._set(trees=trees)

    def setPredictionCol(self, value: str) -> TreesModel:
        return self._set(predictionCol=value)

    @property
    def _content(self) -> dict:
        return json.loads(self.getOrDefault("trees"))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share in the lowered squared error; they sum to 1 if any tree has a split."""
        return DenseVector(self._content["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        send_package(dataset.sparkSession)
        content = self._content
        score = _scorer(content)(vector_to_array(self.getFeaturesCol()))
        if not content["classes"]:
            return dataset.withColumn(self.getPredictionCol(), score)
        named = dataset.withColumn("probability", score)
        prob = F.col("probability")
        return named.withColumn(self.getPredictionCol(), (prob > 0.5).cast("double")).withColumn(
            "probability", array_to_vector(F.array(1 - prob, prob))
        )


def _scorer(content: dict) -> Callable:
    trees = [Tree(*map(np.array, own)) for own in zip(content["feature"], content["threshold"], content["value"], strict=True)]
    link, classes = content["link"], content["classes"]

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        n = len(features)
        columns = np.ascontiguousarray(features.flatten().to_numpy(zero_copy_only=False).reshape(n, -1 if n else 1).T)
        total = np.zeros(n)
        for tree in trees if n else ():
            total += tree.value.take(tree.leaves(columns, len(tree.value).bit_length() - 1))
        if link == "logistic":
            total = 1 / (1 + np.exp(-2 * total))
        return pa.array(total.clip(0, 1) if classes else total)  # shares add up to a little more than 1

    return score


class Trees(Estimator):
    """What boosted trees and forests share: weights, bins and the form of the model."""

    #: Whether rows may change their order, so that those of one weight lie together and need one sum less.
    weights_apart = True

    def __init__(
        self, trees: int, label: str, weight: str | None = None, classes: bool = False,
        depth: int = 5, bins: int = 256, min_rows: int = 1, seed: int = 42,
    ):
        super().__init__()
        self.count, self.label, self.weight, self.classes = trees, label, weight, classes
        self.depth, self.bins, self.min_rows, self.seed = depth, bins, min_rows, seed

    def _fit(self, dataset: DataFrame) -> TreesModel:
        return fit_together({"": self}, dataset)[""]

    def columns(self) -> list[Column]:
        """What the learner reads beside the features: target and weight."""
        return [c.cast("double") for c in (F.col(self.label), F.col(self.weight) if self.weight else F.lit(1.0))]

    def model(self, trees: list[Tree], gains: np.ndarray, cuts: list[np.ndarray]) -> TreesModel:
        edges = [np.r_[c, np.full(256 - len(c), np.inf)] for c in cuts]
        shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        content = {
            "classes": self.classes,
            "link": self.link,
            "feature": [t.feature.tolist() for t in trees],
            "threshold": [[float(edges[f][c]) for f, c in zip(t.feature, t.cut, strict=True)] for t in trees],
            "value": [t.value.tolist() for t in trees],
            "importances": (shares.sum(axis=0) / max(shares.sum(), 1e-300)).tolist(),
        }
        return TreesModel(json.dumps(content))


class BoostedTrees(Trees):
    """Gradient boosting: every tree is fitted to what the earlier ones leave of the target."""

    def __init__(self, trees: int, rate: float, label: str, **settings):
        super().__init__(trees, label, **settings)
        self.rate = rate
        self.link = "logistic" if self.classes else "identity"

    def grow(self, features: int) -> Growing:
        classes = self.classes
        done: list[Tree] = []
        gains = []
        for number in range(self.count):

            def pull(block: Block, _tree: int, first: bool = number == 0):
                target = 2 * block.target - 1 if classes else block.target
                if classes and not first:
                    target = 4 * target / (1 + np.exp(2 * target * block.score))
                elif not first:
                    target = target - block.score
                return target, block.weight, 1

            growth = Growth(1, self.depth, features, self.min_rows if self.min_rows > 1 else 0, features, np.random.default_rng(self.seed))
            for level in range(self.depth):
                growth.split(level, (yield growth.level(level, self.bins, pull), done))
            tree = growth.trees[0]
            done.append(tree._replace(value=tree.value * (self.rate if number else 1.0)))
            gains.append(growth.gains[0])
        return done, np.array(gains)


class Forest(Trees):
    """The mean of trees that each see a bootstrap of the rows and, per node, ``tried`` features."""

    link = "identity"
    weights_apart = False  # a bootstrap draws rows by their place

    def __init__(self, trees: int, label: str, tried: str = "all", bins: int = 32, **settings):
        super().__init__(trees, label, bins=bins, **settings)
        self.tried = tried

    def grow(self, features: int) -> Growing:
        tried = features if self.tried == "all" else int(np.ceil(np.sqrt(features)))
        seed, done, gains = self.seed, [], []
        rng = np.random.default_rng(seed)
        for start in range(0, self.count, TREES_AT_ONCE):

            def pull(block: Block, tree: int, start: int = start):
                random = np.random.default_rng([seed, block.number, start + tree])
                return block.target, block.weight, DRAWS.take(random.integers(0, 1 << 16, len(block.target), np.uint16))

            growth = Growth(min(TREES_AT_ONCE, self.count - start), self.depth, features, 0, tried, rng)
            for level in range(self.depth):
                growth.split(level, (yield growth.level(level, self.bins, pull), []))
            done += [tree._replace(value=tree.value / self.count) for tree in growth.trees]
            gains.append(growth.gains)
        return done, np.concatenate(gains)


def fit_together(learners: dict[str, Trees], dataset: DataFrame) -> dict[str, TreesModel]:
    """Fit several learners on the same rows, each as if it were alone.

    The start of a pass takes longer than its sums on all but large tables, so each pass serves the
    next level of every learner.
    """
    spark = dataset.sparkSession
    send_package(spark)
    values = vector_to_array("features").alias("features")
    found = {bins: cut_points(dataset.select(values), bins) for bins in {learner.bins for learner in learners.values()}}
    cuts = {name: found[learner.bins][0] for name, learner in learners.items()}
    number, features = next((rows, len(own)) for own, rows in found.values())
    columns = [c.alias(f"{i}_{name}") for name, learner in learners.items() for i, c in enumerate(learner.columns())]
    apart = {name: learner.weights_apart for name, learner in learners.items()}
    blocks = dataset.select(values, *columns).mapInArrow(
        lambda batches: _blocks(batches, cuts, apart), "learner string, number long, bins binary, target binary, weight binary"
    )
    tasks = min(spark.sparkContext.defaultParallelism, -(-number // BLOCK_ROWS))
    blocks = opened(blocks, features, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grown = _grow({name: learner.grow(features) for name, learner in learners.items()}, blocks)
    finally:
        blocks.unpersist()
    return {name: learner.model(*grown[name], cuts[name]) for name, learner in learners.items()}


def _grow(growing: dict[str, Growing], blocks: RDD) -> dict[str, tuple[list[Tree], np.ndarray]]:
    """Give every learner the sums it asks for until all are done."""
    asked = {name: next(own) for name, own in growing.items()}
    held = dict.fromkeys(growing, 0)  # trees in the rows' scores
    grown, scores, old, rounds = {}, blocks, None, 0
    while asked:
        if any(len(done) > held[name] for name, (_, done) in asked.items()):
            rounds += 1
            anew = rounds % ROUNDS_IN_LINEAGE == 0
            added = {name: done[0 if anew else held[name] :] for name, (_, done) in asked.items()}
            old, scores = scores, scored(blocks if anew else scores, added)
            scores.persist(StorageLevel.MEMORY_AND_DISK)  # the next pass fills it
            held = {name: len(done) for name, (_, done) in asked.items()}
        sums = _level(scores, {name: level for name, (level, _) in asked.items()})
        if old is not None and old is not blocks:
            old.unpersist()
        old = None
        for name, own in sums.items():
            try:
                asked[name] = growing[name].send(own)
            except StopIteration as end:
                grown[name] = end.value
                del asked[name]
    if scores is not blocks:
        scores.unpersist()
    return grown


def _level(rows: RDD, asked: dict[str, Level]) -> dict[str, np.ndarray]:
    """The sums of one level of each learner's trees, from one pass over the rows."""

    def sums(blocks: Iterable[tuple[str, Block]]) -> Iterator[dict[str, np.ndarray]]:
        if not gc.get_freeze_count():
            gc.freeze()  # a worker looks for garbage after each task; its loaded modules are none
        found = {}
        for name, own in itertools.groupby(blocks, lambda pair: pair[0]):
            if name in asked:
                found |= {name: total for total in _sums((block for _, block in own), *asked[name])}
        yield found

    def both(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return a | {name: a[name] + own if name in a else own for name, own in b.items()}

    return rows.mapPartitions(sums).reduce(both)


def scored(rows: RDD, added: dict[str, list[Tree]]) -> RDD:
    """Each learner's rows with its ``added`` trees in their scores; learners that are done lose theirs."""

    def add(name: str, block: Block) -> Block:
        score = block.score
        for tree in added[name]:
            score = score + tree.value.astype(np.float32).take(tree.leaves(block.bins, len(tree.value).bit_length() - 1))
        return block._replace(score=score)

    return rows.filter(lambda pair: pair[0] in added).map(lambda pair: (pair[0], add(*pair)))
