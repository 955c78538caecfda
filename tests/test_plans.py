"""Plans that must hold at any size: where tables are shuffled."""

from __future__ import annotations

from alphaloom.plans.context import ResearchContext
from alphaloom.plans.scored import THRESHOLD_GRID
from alphaloom.operators import backtest as bt


def exchanges(df) -> list[str]:
    """What the rows of ``df`` are shuffled by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1].split(",")[0] for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_features_and_split_read_tickers_without_a_shuffle(spark, small_tables):
    ctx = ResearchContext(spark, small_tables)
    assert exchanges(ctx.features) == exchanges(ctx.split_rows) == []
    assert ctx.features.count() > 0
    # Without its buckets the same plan sorts the bars by ticker first.
    ctx = ResearchContext(spark, small_tables)
    ctx.bars = ctx.latest_bars
    assert exchanges(ctx.features)


def test_a_grid_sorts_the_rows_once(spark, small_tables):
    ctx = ResearchContext(spark, small_tables)
    rows = ctx.split_rows.selectExpr("1L AS model", "symbol", "date", "0.52 AS prob", "market_regime", "daily_return")
    days = bt.grid_days(rows, [{"bull": a, "bear": b} for a in THRESHOLD_GRID for b in THRESHOLD_GRID])
    assert len(exchanges(days)) <= 2 and days.count() == 9 * rows.select("date").distinct().count()
