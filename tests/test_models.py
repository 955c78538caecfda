"""Model presets, scaling and approximate sketches against exact or held-out answers.

The feature rows are made up for the test: a linear target with known
coefficients, a label that a threshold on one feature decides, a constant
column, and a NULL in the scaled columns.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators.market import approx_market_breadth, approx_return_quantiles
from alphaloom.operators.models import (
    CLASSIFIERS,
    REGRESSORS,
    class_weight_column,
    feature_importance,
    fit_classifier,
    fit_presets,
    fit_regressor,
    predict_alpha,
    predict_probability,
)
from alphaloom.operators.split import apply_scaler, fit_scaler

COLS = ["x1", "x2", "x3"]


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        x1, x2, x3 = rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)
        y = 0.5 * x1 - 0.25 * x2 + 0.1
        label = 1 if x1 + 0.2 * x2 > 0 else 0
        out.append((f"S{i % 7}", i, x1, x2, x3, y, label))
    return out


SCHEMA = "symbol string, id int, x1 double, x2 double, x3 double, target_alpha double, target_cls int"


@pytest.fixture(scope="module")
def frames(spark):
    train = spark.createDataFrame(_rows(600, 1), SCHEMA)
    test = spark.createDataFrame(_rows(300, 2), SCHEMA)
    return train, test


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_held_out_accuracy(frames, name):
    train, test = frames
    model = fit_classifier(name, train, COLS)
    scored = predict_probability(model, test, COLS, ["id", "target_cls"])
    rows = scored.collect()
    assert len(rows) == 300
    assert all(0.0 <= r["prob"] <= 1.0 for r in rows)
    accuracy = sum((r["prob"] > 0.5) == (r["target_cls"] == 1) for r in rows) / len(rows)
    assert accuracy > 0.85, accuracy


@pytest.mark.parametrize("name", REGRESSORS)
def test_regressor_held_out_error(frames, name):
    train, test = frames
    model = fit_regressor(name, train, COLS)
    rows = predict_alpha(model, test, COLS, ["id", "target_alpha"]).collect()
    assert len(rows) == 300
    rmse = np.sqrt(np.mean([(r["pred_alpha"] - r["target_alpha"]) ** 2 for r in rows]))
    spread = np.std([r["target_alpha"] for r in rows])
    assert rmse < 0.35 * spread, (rmse, spread)


def test_linear_regressor_matches_least_squares(frames):
    train, _test = frames
    model = fit_regressor("linear_regressor", train, COLS)
    data = np.array([[r[2], r[3], r[4], r[5]] for r in _rows(600, 1)])
    design = np.column_stack([data[:, :3], np.ones(len(data))])
    coef, *_ = np.linalg.lstsq(design, data[:, 3], rcond=None)
    assert np.allclose(list(model.coefficients) + [model.intercept], coef, atol=1e-8)


def test_forest_importance_sums_to_one_and_ranks_the_signal(frames):
    train, _test = frames
    model = fit_classifier("forest_classifier", train, COLS)
    imp = dict(feature_importance(model, COLS))
    assert sum(imp.values()) == pytest.approx(1.0)
    assert imp["x1"] == max(imp.values())


def test_class_weights_balance_the_classes(spark):
    labels = [1] * 3 + [0] * 9
    df = spark.createDataFrame([(v,) for v in labels], "label int")
    w = df.select("label", class_weight_column("balanced", 3, 9).alias("w")).collect()
    total = {0: 0.0, 1: 0.0}
    for r in w:
        total[r["label"]] += r["w"]
    assert total[0] == pytest.approx(total[1])
    assert sum(total.values()) == pytest.approx(len(labels))


def test_scaler_uses_training_rows_and_population_std(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "a double, b double")
    other = spark.createDataFrame([(7.0, 5.0), (None, 6.0)], "a double, b double")
    stats = fit_scaler(train, ["a", "b"])
    assert stats["a"] == pytest.approx((3.0, np.std([1.0, 3.0, 5.0])))
    assert stats["b"][1] == 1.0  # a constant column keeps its scale
    rows = apply_scaler(other, stats).orderBy(F.col("a").asc_nulls_last()).collect()
    assert rows[0]["a_z"] == pytest.approx((7.0 - 3.0) / np.std([1.0, 3.0, 5.0]))
    assert rows[1]["a_z"] is None
    assert rows[1]["b_z"] == pytest.approx(1.0)


def _bars(spark):
    rng = random.Random(3)
    rows = []
    d0 = dt.date(2022, 1, 3)
    for s in range(40):
        close = 50.0 + s
        for d in range(30):
            if (s + d) % 11 == 0:
                continue  # gaps: not every ticker trades every date
            close *= 1 + rng.gauss(0, 0.02)
            rows.append((f"T{s:02d}", d0 + dt.timedelta(days=d), None if (s * d) % 17 == 5 else close))
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("close", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def test_market_breadth_close_to_exact_counts(spark):
    bars = _bars(spark)
    exact = {
        r["date"]: (r["n"], r["c"])
        for r in bars.groupBy("date")
        .agg(F.count_distinct("symbol").alias("n"), F.count("close").alias("c"))
        .collect()
    }
    got = approx_market_breadth(bars).collect()
    assert len(got) == len(exact) + 1
    for r in got:
        if r["date"] is None:
            assert abs(r["tickers"] - 40) <= 1
        else:
            n, c = exact[r["date"]]
            assert abs(r["tickers"] - n) <= max(1, 0.05 * n)
            assert abs(r["with_close"] - c) <= max(1, 0.05 * c)


def test_return_quantiles_match_exact_order_statistics(spark):
    bars = _bars(spark)
    got = {r["date"]: r for r in approx_return_quantiles(bars).collect()}
    # Exact returns by forward-filling a missing close within each ticker.
    closes: dict[str, list] = {}
    for r in bars.orderBy("symbol", "date").collect():
        closes.setdefault(r["symbol"], []).append((r["date"], r["close"]))
    by_date: dict[dt.date, list[float]] = {}
    for series in closes.values():
        last = None
        prev = None
        for date, close in series:
            cur = close if close is not None else last
            if prev is not None and cur is not None:
                by_date.setdefault(date, []).append(cur / prev - 1)
            if cur is not None:
                last = cur
            prev = cur
    assert set(got) == set(by_date)
    for date, rets in by_date.items():
        rets = sorted(rets)
        assert got[date]["n"] == len(rets)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            # percentile_approx returns an element at rank ceil(q * n) (1-based) when exact.
            k = max(1, int(np.ceil(q * len(rets))))
            assert got[date][col] == pytest.approx(rets[k - 1])


def test_concurrent_fits_equal_one_by_one_fits(frames):
    train, test = frames
    classifiers = ["logistic_classifier", "forest_classifier"]
    regressors = ["linear_regressor", "forest_regressor"]
    together = fit_presets(train, COLS, classifiers, regressors, parallelism=4)
    assert set(together) == set(classifiers + regressors)
    for name in classifiers:
        alone = fit_classifier(name, train, COLS)
        a = {r["id"]: r["prob"] for r in predict_probability(alone, test, COLS, ["id"]).collect()}
        b = {r["id"]: r["prob"] for r in predict_probability(together[name], test, COLS, ["id"]).collect()}
        assert a.keys() == b.keys()
        assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)
    for name in regressors:
        alone = fit_regressor(name, train, COLS)
        a = {r["id"]: r["pred_alpha"] for r in predict_alpha(alone, test, COLS, ["id"]).collect()}
        b = {r["id"]: r["pred_alpha"] for r in predict_alpha(together[name], test, COLS, ["id"]).collect()}
        assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)
