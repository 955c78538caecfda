"""Tree learners against plain computations, on numbers made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from alphaloom.operators import trees
from alphaloom.operators.trees import BoostedTrees, Forest
from alphaloom.session import work_dir


def _frame(spark, x: np.ndarray, y: np.ndarray):
    rows = [([float(v) for v in own], float(target)) for own, target in zip(x, y, strict=True)]
    return spark.createDataFrame(rows, "x array<double>, target double").select(array_to_vector("x").alias("features"), "x", "target")


def _best_split(x: np.ndarray, y: np.ndarray, min_rows: int) -> np.ndarray:
    """Predictions of the one split that leaves the least squared error, by trying all."""
    best = None
    for feature in range(x.shape[1]):
        for cut in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= cut
            if min(left.sum(), (~left).sum()) >= min_rows:
                fitted = np.where(left, y[left].mean(), y[~left].mean())
                error = ((y - fitted) ** 2).sum()
                if best is None or error < best[0]:
                    best = error, fitted
    return best[1]


@pytest.mark.parametrize("min_rows", [1, 20])
def test_one_split_is_the_best_of_all(spark, min_rows):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 40, (150, 3)).astype(float)
    y = np.where(x[:, 1] > 36, 5.0, 0.0) + rng.normal(0, 0.5, 150)
    data = _frame(spark, x, y)
    model = BoostedTrees(1, 0.1, "target", depth=1, min_rows=min_rows).fit(data)
    got = {tuple(r["x"]): r["prediction"] for r in model.transform(data).collect()}
    for row, expected in zip(x, _best_split(x, y, min_rows), strict=True):
        assert got[tuple(row)] == pytest.approx(expected, abs=1e-5)


def test_long_boosting_equals_short_lineage_and_survives_saving(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    data = _frame(spark, x, np.sin(2 * x[:, 0]) + x[:, 1])
    predictions = []
    for rounds in (3, 100):
        monkeypatch.setattr(trees, "ROUNDS_IN_LINEAGE", rounds)
        model = BoostedTrees(8, 0.3, "target", depth=3).fit(data)
        folder = work_dir(spark, "trees")
        PipelineModel([model]).write().save(folder)
        rows = PipelineModel.load(folder).transform(data).select("x", "prediction").collect()
        predictions.append({tuple(r["x"]): r["prediction"] for r in rows})
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_learners_share_passes_and_equal_those_fitted_alone(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 2))
    data = _frame(spark, x, x[:, 0] * x[:, 1])
    learners = {
        "short": BoostedTrees(2, 0.3, "target", depth=2),
        "long": BoostedTrees(4, 0.3, "target", depth=2, bins=16),
        "forest": Forest(3, "target", depth=2),
    }
    alone = {name: learner.fit(data)._content for name, learner in learners.items()}
    passes = []
    level = trees._level
    monkeypatch.setattr(trees, "_level", lambda rows, asked: passes.append(len(asked)) or level(rows, asked))
    together = trees.fit_together(learners, data)
    assert {name: model._content for name, model in together.items()} == alone
    assert passes == [3, 3, 2, 2, 1, 1, 1, 1]


def test_training_passes_on_sums_and_not_rows(spark):
    """What a task sends to the driver has the same size for ten times the rows."""
    sizes = []
    for rows in (1000, 10_000):
        block = trees.Block(0, np.zeros((2, rows), np.uint8), np.ones(rows), np.ones(rows), np.zeros(rows))
        growth = trees.Growth(1, 2, 2, 0, 2, np.random.default_rng(1))
        (sums,) = trees._sums([block], growth.trees, 1, 16, lambda b, _: (b.target, b.weight, True))
        assert sums[0, :, 0].sum(axis=(1, 2)).tolist() == [rows] * 3
        sizes.append(sums.nbytes)
    assert sizes[0] == sizes[1]


@pytest.mark.parametrize("weights", [[1.5], [0.25, 3.0]])
def test_one_pass_adds_up_numbers_and_amounts_at_once(monkeypatch, weights):
    """Sums per node and bin equal plain ones, with one addition per row and feature where rows weigh the same."""
    rng = np.random.default_rng(8)
    rows = 40_000
    bins = rng.integers(0, 256, (3, rows)).astype(np.uint8)
    target, weight = rng.normal(size=rows) ** 3, np.resize(weights, rows if len(weights) > 1 else 1)
    times = rng.integers(0, 4, rows).astype(float)
    (tree,) = trees.Growth(1, 1, 3, 0, 3, rng).trees
    tree.feature[0], tree.cut[0] = 2, 100
    passed = []
    count = np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *rest: passed.append(len(at)) or count(at, *rest))
    block = trees.Block(0, bins, target, weight, np.zeros(rows))
    (sums,) = trees._sums([block], [tree], 1, 256, lambda b, _: (b.target, b.weight, times))
    assert sum(passed) == rows * 3 * len(weights)
    for feature, own in enumerate(bins):
        at = (bins[2] > 100) * 256 + own
        for found, expected in zip(sums[0, :, feature], (weight * times, weight * times * target, times), strict=True):
            assert found.ravel() == pytest.approx(count(at, expected, 512), rel=1e-6, abs=1e-3)


def test_a_level_adds_up_the_smaller_of_two_sisters(monkeypatch):
    """Below the root at most half of the rows are added up, and the sums of all nodes are right."""
    rng = np.random.default_rng(11)
    rows, depth = 5000, 3
    bins = rng.integers(0, 32, (3, rows)).astype(np.uint8)
    target = (bins[0] > 20) + 0.5 * (bins[1] > 9) + rng.normal(0, 0.1, rows)
    weight, times = rng.choice([0.5, 2.0], rows), rng.integers(0, 4, rows).astype(float)
    block = trees.Block(0, bins, target, weight, np.zeros(rows))
    growth = trees.Growth(1, depth, 3, 0, 3, rng)
    passed = []
    count = np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *rest: passed.append(len(at)) or count(at, *rest))
    for level in range(depth):
        (whole,) = trees._sums([block], growth.trees, level, 32, lambda b, _: (b.target, b.weight, times))
        passed.clear()
        (found,) = trees._sums([block], *growth.level(level, 32, lambda b, _: (b.target, b.weight, times)))
        assert sum(passed) <= 3 * 2 * rows * (0.55 if level else 1)  # sisters are compared by drawn rows
        growth.split(level, found)
        assert growth.sums == pytest.approx(whole, rel=1e-6, abs=1e-2)


def test_forest_importances_find_the_signal(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 4))
    data = _frame(spark, x, (x[:, 2] > 0).astype(float))
    model = Forest(30, "target", tried="sqrt", classes=True).fit(data)
    assert np.argmax(model.featureImportances.toArray()) == 2
    hits = model.transform(data).agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    assert hits > 0.95
