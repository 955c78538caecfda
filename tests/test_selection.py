"""Peers, top-prediction portfolios and resampled Sharpe ratios against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from alphaloom.operators import peers, selection

START = dt.date(2020, 1, 1)


def day(i):
    return START + dt.timedelta(i)


@pytest.mark.parametrize("block", [3, 256])
def test_peers_match_pairwise_correlations(spark, monkeypatch, block):
    """Tickers in several blocks, with gaps, copies of each other and a constant one."""
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = random.Random(3)
    common = [rng.gauss(0, 1) for _ in range(60)]
    series = {
        f"T{i:02}": {d: rng.gauss(0, 1) + i % 4 * common[d] for d in range(60) if rng.random() < 0.8} for i in range(12)
    }
    series |= {"AA": dict(series["T03"]), "ZZ": dict(series["T03"]), "FLAT": dict.fromkeys(range(60), 0.01), "NEW": {1: 0.5, 2: 0.1}}
    rows = [(s, day(d), r) for s, values in series.items() for d, r in values.items()]
    wanted = ["T03", "T07", "FLAT", "NEW", "GONE", "T07"]
    table = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    found = peers.most_similar(table, spark.createDataFrame([(w,) for w in wanted], "symbol string"), 4, 30).collect()
    got = {w: [r.peer for r in sorted(found, key=lambda r: r["rank"]) if r.symbol == w] for w in wanted}
    for symbol in ("T03", "T07"):
        near = []
        for peer, values in series.items():
            both = sorted(set(values) & set(series[symbol]))
            if peer in (symbol, "FLAT") or len(both) < 30:
                continue
            near.append((-round(np.corrcoef([values[d] for d in both], [series[symbol][d] for d in both])[0, 1], 9), peer))
        assert got[symbol] == [peer for _, peer in sorted(near)[:4]]
    assert got["T03"][:2] == ["AA", "ZZ"] and not got["FLAT"] and not got["NEW"] and not got["GONE"]


def test_top_predictions_are_held_the_next_day(spark):
    rng = random.Random(5)
    rows = [(1, f"S{s:02}", day(d), rng.choice([0.0, 0.1, 0.2]), rng.gauss(0, 0.02), 0.001 * d) for s in range(23) for d in range(9) if rng.random() < 0.8]
    columns = "model long, symbol string, date date, pred_alpha double, daily_return double, market_return double"
    found = sorted(selection.top_alpha_portfolio(spark.createDataFrame(rows, columns), one_in=4, cost=0.01).collect(), key=lambda r: r.date)
    returns = {(r[1], r[2]): r[4] for r in rows}
    weights, equity = {}, 1.0
    for i, row in enumerate(found):
        today = {}
        if i:
            best = sorted((-r[3], r[1]) for r in rows if r[2] == found[i - 1].date)
            best = best[: math.ceil(len(best) / 4)]
            today = {symbol: 1 / len(best) for _, symbol in best}
        gross = sum(w * returns.get((s, row.date), 0.0) for s, w in today.items())
        turnover = sum(abs(today.get(s, 0) - weights.get(s, 0)) for s in {*today, *weights})
        equity *= 1 + gross - 0.01 * turnover
        assert (row.held, row.gross_return, row.turnover, row.equity) == pytest.approx((len(today), gross, turnover, equity))
        weights = today


@pytest.mark.parametrize("n", [2, 13, 20, 47])
def test_resamples_join_blocks_of_days(n):
    """The block sums give the same quantiles as resamples written out day by day."""
    rng = np.random.default_rng(n)
    returns, leads = rng.normal(0.001, 0.01, n), rng.normal(0.0, 0.01, n)
    own, low, high, beat = selection.resampled_sharpe(returns, leads, resamples=500, seed=7)
    starts = np.random.default_rng(7).integers(n, size=(500, -(-n // 20)))
    days = ((starts[:, :, None] + np.arange(20)) % n).reshape(500, -1)[:, :n]

    def ratio(values):
        return values.mean(-1) / (values.std(-1, ddof=1) + 1e-9) * math.sqrt(252)

    assert own == pytest.approx(ratio(returns))
    assert (low, high) == pytest.approx(tuple(np.quantile(ratio(returns[days]), [0.025, 0.975])))
    assert beat == pytest.approx((leads[days].sum(1) > 0).mean(), abs=0.002 if n > 20 else 1)


def test_confidence_per_curve(spark):
    rng = random.Random(9)
    curve, equity = [], 1.0
    for d in range(80):
        curve.append((1, day(d), equity))
        equity *= 1 + rng.gauss(0.002, 0.01)
    rows = spark.createDataFrame([*curve, (2, day(0), 1.0), (2, day(1), 1.1)], "model long, date date, equity double")
    market = spark.createDataFrame([(day(d), -0.05) for d in range(80)], "date date, market_return double")
    first, second = (
        sorted(selection.sharpe_confidence(rows.orderBy(order), market, ["model"], resamples=300).collect()) for order in ("date", "equity")
    )
    assert first == second and first[0].sharpe_low < first[0].sharpe < first[0].sharpe_high and first[0].beat_share == 1.0
    assert list(first[1])[1:] == [None] * 4


def test_few_wanted_tickers_copy_the_market_once(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 4)
    market = spark.createDataFrame([(f"T{i}",) for i in range(40)], "symbol string")
    own, others = peers.in_blocks(market, market.where("symbol in ('T3', 'T17', 'T25')"))
    assert others.count() == 40
    met = own.alias("a").join(others.alias("b"), ["own_block", "other_block"]).select("a.symbol", "b.symbol")
    assert met.count() == met.distinct().count() == 3 * 40
