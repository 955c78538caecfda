"""Backtest ledger, portfolio curve and metrics against a plain Python version.

The signal rows are made up for the test: two tickers of different length,
a NULL and a NaN probability, probabilities exactly on a threshold, and both
market regimes.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphaloom.operators.backtest import backtest, curve_metrics, portfolio_curve, round_trips
from alphaloom.plans import scored

SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("pred_alpha", T.DoubleType()),
        T.StructField("target_alpha", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("market_return", T.DoubleType()),
        T.StructField("market_regime", T.IntegerType()),
    ]
)

D0 = dt.date(2021, 1, 4)
PROBS = {
    "AAA": [0.9, 0.6, None, 0.55, float("nan"), 0.2, 0.7, 0.51],
    "BBB": [0.5, 0.56, 0.56, 0.1, 0.99],
}
RETURNS = [0.01, -0.02, 0.03, 0.005, -0.01, 0.02, -0.005, 0.015]
REGIMES = [1, 1, 0, 0, 1, 0, 1, 1]


def _rows():
    rows = []
    for sym, probs in PROBS.items():
        for i, p in enumerate(probs):
            r = RETURNS[i] * (1.5 if sym == "BBB" else 1.0)
            rows.append((1, sym, D0 + dt.timedelta(days=i), 10.0 + i, p, 0.0, 0.0, r, RETURNS[i] / 2, REGIMES[i]))
    return rows


def _brute_ledger(bull, bear, cost, lag):
    out = {}
    for sym, probs in PROBS.items():
        signals = []
        for i, p in enumerate(probs):
            thr = bull if REGIMES[i] == 1 else bear
            ok = p is not None and not math.isnan(p) and p > thr
            signals.append(1 if ok else 0)
        equity, peak, prev_pos = 1.0, -math.inf, 0
        for i in range(len(probs)):
            pos = signals[i - lag] if i - lag >= 0 else 0
            trade = 1 if pos != prev_pos else 0
            ret = RETURNS[i] * (1.5 if sym == "BBB" else 1.0)
            net = pos * ret - trade * cost
            equity *= 1 + net
            peak = max(peak, equity)
            out[(sym, i)] = (signals[i], pos, trade, net, equity, (equity - peak) / (peak + 1e-9))
            prev_pos = pos
    return out


@pytest.mark.parametrize("bull,bear,cost,lag", [(0.5, 0.55, 0.001, 0), (0.5, 0.55, 0.001, 1), (0.6, 0.5, 0.0, 2)])
def test_ledger_matches_brute_force(spark, bull, bear, cost, lag):
    scores = spark.createDataFrame(_rows(), SCHEMA)
    ledger = backtest(scores, bull=bull, bear=bear, cost=cost, execution_lag=lag).collect()
    expected = _brute_ledger(bull, bear, cost, lag)
    assert len(ledger) == len(expected)
    for r in ledger:
        e = expected[(r["symbol"], (r["date"] - D0).days)]
        got = (r["signal"], r["position"], r["trade"], r["net_return"], r["equity"], r["drawdown"])
        assert got[:3] == e[:3]
        for a, b in zip(got[3:], e[3:]):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def test_grid_in_one_plan_matches_separate_runs(spark):
    scores = spark.createDataFrame(_rows(), SCHEMA)
    grid = spark.createDataFrame([(0.5, 0.55), (0.6, 0.5)], "bull double, bear double")
    together = backtest(scores.crossJoin(grid), bull="bull", bear="bear", keys=("model", "bull", "bear"))
    for bull, bear in [(0.5, 0.55), (0.6, 0.5)]:
        alone = {(r["symbol"], r["date"]): r["equity"] for r in backtest(scores, bull=bull, bear=bear).collect()}
        part = together.where(f"bull = {bull} AND bear = {bear}").collect()
        assert len(part) == len(alone)
        for r in part:
            assert math.isclose(r["equity"], alone[(r["symbol"], r["date"])], rel_tol=1e-12)


def test_portfolio_curve_carries_last_equity(spark):
    scores = spark.createDataFrame(_rows(), SCHEMA)
    ledger = backtest(scores, bull=0.5, bear=0.55, cost=0.001)
    curve = {r["date"]: r["equity"] for r in portfolio_curve(ledger).collect()}
    expected = _brute_ledger(0.5, 0.55, 0.001, 0)
    for i in range(len(RETURNS)):
        per_symbol = []
        for sym, probs in PROBS.items():
            last = min(i, len(probs) - 1)
            per_symbol.append(expected[(sym, last)][4])
        assert math.isclose(curve[D0 + dt.timedelta(days=i)], sum(per_symbol) / 2, rel_tol=1e-12)


def test_curve_metrics_of_a_known_curve(spark):
    equities = [1.0, 1.1, 0.99, 1.2]
    curve = spark.createDataFrame(
        [(7, D0 + dt.timedelta(days=i), e) for i, e in enumerate(equities)], "model int, date date, equity double"
    )
    m = curve_metrics(curve).collect()[0]
    rets = [equities[i] / equities[i - 1] - 1 for i in range(1, len(equities))]
    mean = sum(rets) / len(rets)
    std = math.sqrt(sum((x - mean) ** 2 for x in rets) / (len(rets) - 1))
    assert m["rows"] == 4
    assert math.isclose(m["total_return"], 0.2, rel_tol=1e-12)
    assert math.isclose(m["annual_return"], 1.2 ** (252 / 4) - 1, rel_tol=1e-9)
    assert math.isclose(m["sharpe"], mean / (std + 1e-9) * math.sqrt(252), rel_tol=1e-9)
    assert math.isclose(m["max_drawdown"], 0.99 / 1.1 - 1, rel_tol=1e-12)
    assert math.isclose(m["max_capital_loss"], 0.01, rel_tol=1e-9)


def test_round_trips_cover_every_long_row(spark):
    scores = spark.createDataFrame(_rows(), SCHEMA)
    ledger = backtest(scores, bull=0.5, bear=0.55, cost=0.0)
    trips = round_trips(ledger).collect()
    long_rows = ledger.where("position = 1").count()
    assert sum(r["days"] for r in trips) == long_rows


def test_any_execution_lag_of_a_grid(spark):
    """Lags beyond the longest history leave every position flat; the others match plain Python."""
    lags = (0, 2, 6, 10)
    grid = spark.createDataFrame(_rows(), SCHEMA).withColumn("execution_lag", F.explode(F.array(*map(F.lit, lags))))
    found = backtest(grid, execution_lag="execution_lag", lags=lags, keys=("model", "execution_lag")).collect()
    assert len(found) == len(lags) * len(_rows())
    for lag in lags:
        expected = _brute_ledger(0.5, 0.55, 0.001, lag)
        for row in (r for r in found if r.execution_lag == lag):
            want = expected[(row.symbol, (row.date - D0).days)]
            assert (row.position, row.trade) == want[1:3] and math.isclose(row.equity, want[4])
    with pytest.raises(ValueError, match="every execution lag"):
        backtest(grid, execution_lag="execution_lag")


def test_pairs_that_share_a_classifier_stay_apart(spark):
    rows = [(m, "AAA", D0, m / 10, m / 100, "test") for m in (1, 2)]
    scores = spark.createDataFrame(rows, "model long, symbol string, date date, prob double, pred_alpha double, split string")
    pairs = spark.createDataFrame(
        [(1, "one", "shared", "x"), (2, "two", "shared", "y")],
        "pair_order long, pair_name string, classifier string, regressor string",
    )
    found = sorted((r.pair_order, r.regressor, r.prob, r.pred_alpha) for r in scored.pair_predictions(scores, pairs).collect())
    assert found == [(1, "x", 0.1, 0.01), (2, "y", 0.2, 0.02)]


def test_regimes_are_judged_on_one_row_per_day(spark, monkeypatch):
    """Both signal rules give the plain ledger's exposure, and no copy of the tickers' rows is written."""
    scores = spark.createDataFrame(_rows(), SCHEMA).withColumn("in_tail", F.lit(True))
    market = scores.select("date", "market_regime").distinct()
    sizes = []
    keep = scored.written
    monkeypatch.setattr(scored, "written", lambda df, name: sizes.append(df.count()) or keep(df, name))
    got = {(r["rule"], r["market_regime"]): r for r in scored.regime_performance(scores, market).collect()}
    assert sizes == [2 * len(REGIMES)]
    for rule, how in {"regime": {}, "fixed": {"fixed_threshold": 0.5}}.items():
        ledger = backtest(scores, **how)
        final = portfolio_curve(ledger).orderBy(F.desc("date")).first()["equity"]
        assert math.prod(1 + got[rule, regime]["total_return"] for regime in (0, 1)) == pytest.approx(final)
        for r in ledger.groupBy("market_regime").agg(F.avg("position").alias("exposure")).collect():
            assert got[rule, r["market_regime"]]["exposure"] == pytest.approx(r["exposure"])
