"""Trained-model jobs on bars made up for the test, with a signal planted in them.

A ticker's excess return repeats the sign of the day before, so yesterday's return tells
the label and every model should beat chance on later rows.
"""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from alphaloom.operators import backtest as bt
from alphaloom.operators import models as ml
from alphaloom.operators.market import market_context
from alphaloom.operators.split import chrono_split
from alphaloom.operators.features import build_features
from alphaloom.plans import modeling
from alphaloom.schema import FULL_FEATURES
from alphaloom.session import work_dir, written

DAYS = 160


def _bars(days: int = DAYS):
    rng = random.Random(5)
    rows = []
    for ticker in range(6):
        close, sign = 100.0, 1 if ticker % 2 else -1
        for day in range(days - (3 if ticker == 5 else 0)):  # the last ticker stops three days early
            sign = sign if rng.random() < 0.9 else -sign
            close *= 1 + sign * 0.01 * (0.5 + rng.random())
            date = dt.date(2022, 1, 3) + dt.timedelta(days=day)
            rows.append((f"T{ticker}", date, close, close * 1.01, close * 0.99, close, 1000 + day))
    return rows


@pytest.fixture(scope="module")
def ctx(spark):
    bars = spark.createDataFrame(
        _bars(), "symbol string, date date, open double, high double, low double, close double, volume bigint"
    )
    market = written(market_context(bars), "market")
    split = written(chrono_split(build_features(bars, market)), "split")
    pairs = spark.createDataFrame(
        [(1, "linear", "logistic_classifier", "linear_regressor"), (2, "forest", "forest_classifier", "forest_regressor")],
        "pair_order bigint, pair_name string, classifier string, regressor string",
    )
    return SimpleNamespace(
        spark=spark, clean_bars=bars, market=market, split=split, model_pairs=pairs,
        features=split.drop("row_no", "split", "in_tail"), train_rows=lambda: split.where("split = 'train'"),
    )


def _ranks_better_than_chance(rows, score) -> bool:
    ups = [r[score] for r in rows if r["target_cls"] == 1]
    downs = [r[score] for r in rows if r["target_cls"] == 0]
    wins = sum((u > d) + 0.5 * (u == d) for u in ups for d in downs)
    return wins / (len(ups) * len(downs)) > 0.7


def test_scaled_rows_are_not_copied(ctx):
    """Scaled features come from the written split rows, without a second copy on disk."""
    scaled = modeling.ModelingRun(ctx).scaled(FULL_FEATURES)
    assert set(scaled.inputFiles()) == set(ctx.split.inputFiles())


def test_margins_are_rescaled_per_ticker_and_probabilities_kept(ctx):
    run = modeling.ModelingRun(ctx)
    margins = modeling.custom_classifier_backtest(run, LinearSVC(weightCol="balanced"))
    targets = ctx.split.select("symbol", "date", "target_cls")
    rows = margins.join(targets, ["symbol", "date"]).orderBy("symbol", "date").collect()
    assert len(rows) == ctx.split.where("in_tail").count()
    assert _ranks_better_than_chance(rows, "margin")
    for ticker in {r["symbol"] for r in rows}:
        own = [r for r in rows if r["symbol"] == ticker]
        low, high = min(r["margin"] for r in own), max(r["margin"] for r in own)
        equity, held = 1.0, 0
        for r in own:
            assert r["prob"] == pytest.approx((r["margin"] - low) / (high - low))
            assert r["signal"] == int(r["prob"] > (0.5 if r["market_regime"] == 1 else 0.55))
            equity *= 1 + r["signal"] * r["daily_return"] - 0.001 * (r["signal"] != held)
            held = r["signal"]
            assert r["equity"] == pytest.approx(equity)
    kept = modeling.custom_classifier_backtest(run, LogisticRegression()).collect()
    assert all(r["prob"] == r["margin"] for r in kept)
    assert max(r["prob"] for r in kept) < 1


def test_test_rows_do_not_influence_the_models(ctx):
    changed = ctx.split.withColumn("target_cls", F.when(F.col("split") == "test", 1 - F.col("target_cls")).otherwise(F.col("target_cls")))
    other = SimpleNamespace(**{**vars(ctx), "split": changed, "train_rows": lambda: changed.where("split = 'train'")})
    scores = [
        {(r["symbol"], r["date"]): r["prob"] for r in modeling.ModelingRun(c).classifier_scores("logistic_classifier").collect()}
        for c in (ctx, other)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_signals_for_the_next_day_come_from_the_saved_models(ctx, monkeypatch):
    folder = work_dir(ctx.spark, "models")
    run = modeling.ModelingRun(ctx, folder)
    scores = run.score_table().collect()
    assert _ranks_better_than_chance([r for r in scores if r["model"] == 1], "prob")
    monkeypatch.setattr(ml, "fit_estimators", None)  # a refit would fail
    rows = {r["symbol"]: r for r in modeling.daily_signals(ctx, folder).collect()}
    assert {s: r["dates_behind"] for s, r in rows.items()} == {f"T{i}": 3 if i == 5 else 0 for i in range(6)}
    winner = modeling.scored.winning_model(run.spark.read.parquet(f"{folder}/scores"), ctx.model_pairs)
    for r in rows.values():
        assert r["model"] == winner and 0 <= r["prob"] <= 1
        assert r["threshold"] == (0.5 if r["market_regime"] == 1 else 0.55)
        assert r["signal"] == int(r["prob"] > r["threshold"])


def test_walk_forward_picks_by_earlier_folds_only(ctx):
    rows = modeling.walk_forward_compare(ctx.features, ctx.model_pairs, folds=3).collect()
    assert len(rows) == 3 * 2 * 2
    for fold in (1, 2, 3):
        for lag in (0, 1):
            sharpes = {
                m: [r["sharpe"] for r in rows if r["model"] == m and r["execution_lag"] == lag and r["fold"] < fold]
                for m in (1, 2)
            }
            picks = [r["model"] for r in rows if r["fold"] == fold and r["execution_lag"] == lag and r["is_pick"]]
            best = [] if fold == 1 else [max(sharpes, key=lambda m: sum(sharpes[m]) / len(sharpes[m]))]
            assert picks == best


def test_picks_leave_out_missing_ratios_and_break_ties_by_model(spark):
    # Made-up ratios: equal means for models 1 and 2, then nothing to go by at lag 1.
    rows = [(1, 0, 2, 1.0), (1, 0, 1, 1.0), (2, 0, 1, None), (2, 0, 2, 3.0), (3, 0, 1, 0.0), (3, 0, 2, 0.0),
            (1, 1, 1, None), (2, 1, 1, 5.0)]
    metrics = spark.createDataFrame(rows, "fold int, execution_lag int, model bigint, sharpe double")
    picked = bt.pick_from_earlier_folds(metrics).where("is_pick").select("fold", "execution_lag", "model").collect()
    assert sorted(map(tuple, picked)) == [(2, 0, 1), (3, 0, 2)]


def test_ablation_figures_follow_from_the_scores(ctx):
    model, ledgers = modeling.ablation_variants(modeling.ModelingRun(ctx))
    tail = {(r["symbol"], r["date"]) for r in ctx.split.where("in_tail").collect()}
    rows = {name: ledger.orderBy("symbol", "date").collect() for name, ledger in ledgers.items()}
    assert all({(r["symbol"], r["date"]) for r in found} == tail for found in rows.values())
    assert [r["prob"] for r in rows["full"]] == [r["prob"] for r in rows["no_regime"]] != [r["prob"] for r in rows["basic"]]
    assert all(r["signal"] == int(r["prob"] > 0.5) for r in rows["no_regime"])
    assert all(r["signal"] == int(r["prob"] > (0.5 if r["market_regime"] == 1 else 0.55)) for r in rows["full"] + rows["basic"])
    for name, ledger in ledgers.items():
        # Every ticker holds an equal share, and keeps its last equity once its bars end.
        last = {r["symbol"]: r["equity"] for r in rows[name]}
        days = len({r["date"] for r in rows[name]})
        metrics = modeling.scored.variant_metrics(ledger, name, model).first()
        assert metrics["annual_return"] == pytest.approx((sum(last.values()) / len(last)) ** (252 / days) - 1)


class Oracle(Transformer, DefaultParamsWritable, DefaultParamsReadable):
    """A made-up classifier that gives margins: long where the planted volume is near its mean."""

    def _transform(self, rows):
        margin = 0.5 - F.abs(vector_to_array("features")[FULL_FEATURES.index("volume")])
        return rows.withColumn("rawPrediction", array_to_vector(F.array(-margin, margin)))


class OracleClassifier(Estimator, DefaultParamsWritable):
    def _fit(self, rows):
        return Oracle()
