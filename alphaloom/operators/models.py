"""Model presets and scoring with ``pyspark.ml``.

One model of each preset is fitted on the pooled, scaled training rows of all
tickers; the ticker is not a feature.  Training is distributed (histograms of
all rows for :mod:`alphaloom.operators.trees`, MLlib for the linear solvers),
so the number of tickers only changes the row count.

Presets (names are the registry's classifier and regressor names):

* ``logistic_classifier`` - L2 logistic regression, C = 1 on the summed
  log-loss, balanced class weights.  With weights summing to n, C maps to
  ``regParam = 1 / n`` without standardisation.
* ``forest_classifier`` - 100 trees, depth 5, sqrt(features) per split,
  balanced class weights.
* ``boosted_classifier`` - gradient-boosted trees, 100 rounds, rate 0.05,
  depth 5, label-1 rows weighted by negatives / positives.
* ``boosted_minleaf_classifier`` - the same budget with at least 20 rows per
  leaf; the minority class is up-weighted to balance the classes.
* ``linear_regressor`` - ordinary least squares with an intercept.
* ``forest_regressor`` - 100 trees, depth 5, every feature tried per split.
* ``boosted_regressor`` - gradient-boosted trees on squared error, 150
  rounds, rate 0.03, depth 5.
* ``boosted_minleaf_regressor`` - the same with at least 20 rows per leaf.

The trees are boosted with first-order gradients; the boosted presets are therefore
presets of one algorithm and are not numerically equal to other boosters.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from alphaloom.operators.trees import BoostedTrees, Forest, Trees, fit_together

SEED = 42
# Presets fitted at once by :func:`fit_presets`.
FIT_PARALLELISM = 4

CLASSIFIERS = (
    "logistic_classifier",
    "forest_classifier",
    "boosted_classifier",
    "boosted_minleaf_classifier",
)
REGRESSORS = (
    "linear_regressor",
    "forest_regressor",
    "boosted_regressor",
    "boosted_minleaf_regressor",
)

# How each classifier weights its training rows.
CLASS_WEIGHTING = {
    "logistic_classifier": "balanced",
    "forest_classifier": "balanced",
    "boosted_classifier": "positive_ratio",
    "boosted_minleaf_classifier": "minority_up",
}


def make_classifier(name: str, rows: int | None = None):
    """A fresh classifier of preset ``name`` reading ``features``, ``label`` and its own weights."""
    if name not in CLASS_WEIGHTING:
        raise KeyError(f"unknown classifier preset {name!r}")
    trees = dict(weight=CLASS_WEIGHTING[name], classes=True, seed=SEED)
    if name == "logistic_classifier":
        reg = 1.0 / rows if rows else 0.0
        return LogisticRegression(
            regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=100, featuresCol="features", labelCol="label", weightCol=CLASS_WEIGHTING[name],
        )
    if name == "forest_classifier":
        return Forest(100, "label", tried="sqrt", depth=5, **trees)
    if name == "boosted_classifier":
        return BoostedTrees(100, 0.05, "label", depth=5, bins=256, **trees)
    return BoostedTrees(100, 0.05, "label", depth=5, bins=255, min_rows=20, **trees)


def make_regressor(name: str):
    """A fresh regressor of preset ``name`` reading ``features`` and ``target``."""
    if name == "linear_regressor":
        return LinearRegression(
            regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True, featuresCol="features", labelCol="target"
        )
    if name == "forest_regressor":
        return Forest(100, "target", tried="all", depth=5, seed=SEED)
    if name == "boosted_regressor":
        return BoostedTrees(150, 0.03, "target", depth=5, bins=256, seed=SEED)
    if name == "boosted_minleaf_regressor":
        return BoostedTrees(150, 0.03, "target", depth=5, bins=255, min_rows=20, seed=SEED)
    raise KeyError(f"unknown regressor preset {name!r}")


def class_weight_column(weighting: str, positives: int, negatives: int, label: str = "label") -> F.Column:
    """Per-row training weight for a weighting scheme, from the two class counts."""
    rows = positives + negatives
    is_pos = F.col(label) == 1
    if weighting == "balanced":
        w_pos = rows / (2.0 * positives) if positives else 0.0
        w_neg = rows / (2.0 * negatives) if negatives else 0.0
        return F.when(is_pos, F.lit(w_pos)).otherwise(F.lit(w_neg))
    if weighting == "positive_ratio":
        ratio = negatives / positives if positives else 1.0
        return F.when(is_pos, F.lit(ratio)).otherwise(F.lit(1.0))
    if weighting == "minority_up":
        if positives == 0 or negatives == 0 or positives == negatives:
            return F.lit(1.0)
        if positives < negatives:
            return F.when(is_pos, F.lit(negatives / positives)).otherwise(F.lit(1.0))
        return F.when(is_pos, F.lit(1.0)).otherwise(F.lit(positives / negatives))
    if weighting == "none":
        return F.lit(1.0)
    raise KeyError(f"unknown weighting {weighting!r}")


def assemble(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error").transform(df)


def class_counts(train: DataFrame, label: str = "target_cls") -> tuple[int, int]:
    """Numbers of label-1 and other training rows, from one aggregate."""
    counts = train.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ).first()
    return int(counts["pos"]), int(counts["neg"])


def training_data(
    train: DataFrame, cols: Sequence[str], weightings: Sequence[str], counts: tuple[int, int], targets: bool
) -> DataFrame:
    """Assembled ``features`` with what the learners read beside them.

    ``label`` and one weight column per weighting scheme serve the classifiers, ``target``
    the regressors, so all of them share one copy of the training rows.
    """
    columns = []
    if weightings:
        columns.append(F.col("target_cls").cast("double").alias("label"))
        columns += [class_weight_column(w, *counts, "target_cls").alias(w) for w in weightings]
    if targets:
        columns.append(F.col("target_alpha").cast("double").alias("target"))
    return assemble(train, cols).select("features", *columns)


def fit_estimators(data: DataFrame, estimators: dict, parallelism: int = FIT_PARALLELISM) -> dict:
    """Fit several estimators on ``data``, ``parallelism`` at a time.

    ``data`` should be cheap to read again: learners read it two or three times and keep a form
    of their own, so no further copy is persisted.

    Fits are submitted from driver threads, as ``CrossValidator(parallelism=...)`` does.
    Boosted trees run many short sequential jobs, so all tree learners share theirs.
    Every fit is seeded and independent, so the models equal those fitted one by one.
    """
    trees = {str(name): estimator for name, estimator in estimators.items() if isinstance(estimator, Trees)}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fit = inheritable_thread_target(data.sparkSession)(lambda estimator: estimator.fit(data))
        together = inheritable_thread_target(data.sparkSession)(lambda: fit_together(trees, data) if trees else {})
        grown = pool.submit(together)
        futures = {name: pool.submit(fit, estimator) for name, estimator in estimators.items() if str(name) not in trees}
        return {name: futures[name].result() if name in futures else grown.result()[str(name)] for name in estimators}


def fit_presets(
    train: DataFrame,
    cols: Sequence[str],
    classifiers: Sequence[str],
    regressors: Sequence[str],
    parallelism: int = FIT_PARALLELISM,
) -> dict:
    """Fit several presets on the same scaled training rows (columns ``cols``)."""
    weightings = list(dict.fromkeys(CLASS_WEIGHTING[name] for name in classifiers))
    counts = class_counts(train) if classifiers else (0, 0)
    data = training_data(train, cols, weightings, counts, targets=bool(regressors))
    estimators = {name: make_classifier(name, rows=sum(counts)) for name in classifiers}
    estimators |= {name: make_regressor(name) for name in regressors}
    return fit_estimators(data, estimators, parallelism)


def fit_classifier(name: str, train: DataFrame, cols: Sequence[str]):
    """Fit classifier preset ``name`` on scaled training rows (columns ``cols``)."""
    return fit_presets(train, cols, [name], [])[name]


def fit_regressor(name: str, train: DataFrame, cols: Sequence[str]):
    """Fit regressor preset ``name`` on scaled training rows (columns ``cols``)."""
    return fit_presets(train, cols, [], [name])[name]


def fit_own_classifier(estimator, train: DataFrame, cols: Sequence[str]):
    """Fit any ``pyspark.ml`` classifier or pipeline on scaled training rows.

    It finds the columns ``features`` and ``label``, and class weights in ``balanced``
    for estimators that are given ``weightCol="balanced"``.
    """
    data = training_data(train, cols, ["balanced"], class_counts(train), targets=False)
    return fit_estimators(data, {"own": estimator})["own"]


def predict_margin(model, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``margin`` and ``prob`` of label 1 for every row of ``df``, with the ``keep`` columns.

    A model that gives probabilities has them in both.  One that gives only a signed margin,
    such as a linear support vector machine, has NULL in ``prob``.
    """
    scored = model.transform(assemble(df, cols))
    if "probability" in scored.columns:
        margin = prob = vector_to_array("probability")[1]
    else:
        margin, prob = vector_to_array("rawPrediction")[1], F.lit(None).cast("double")
    return scored.select(*keep, margin.alias("margin"), prob.alias("prob"))


def predict_probability(model, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Probability of label 1 for every row of ``df``, with the ``keep`` columns."""
    scored = model.transform(assemble(df, cols))
    return scored.select(*keep, vector_to_array("probability")[1].alias("prob"))


def predict_alpha(model, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Predicted next-day excess return for every row of ``df``, with the ``keep`` columns."""
    scored = model.transform(assemble(df, cols))
    return scored.select(*keep, F.col("prediction").alias("pred_alpha"))


def feature_importance(model, cols: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importances of a fitted tree ensemble, one per feature (they sum to 1)."""
    values = model.featureImportances.toArray().tolist()
    return list(zip(cols, [float(v) for v in values]))
