"""The whole research job in one run.

Consolidate bars, build the market and features, train and compare the eight
models, backtest every pair, select the winner, write diagnostics and run the
ablations.  Every intermediate table is written below one output folder, so a
run can be inspected or resumed from its tables; the returned DataFrame is the
model comparison the research reports, one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.operators import backtest as bt
from alphaloom.operators import evaluation as ev
from alphaloom.operators.bars import select_universe
from alphaloom.operators.features import lag_screen
from alphaloom.operators.market import market_context
from alphaloom.operators.split import chrono_split, feature_corr, target_corr
from alphaloom.plans import scored
from alphaloom.plans.context import ResearchContext
from alphaloom.plans.modeling import ModelingRun, basic_feature_ledger, importance_table
from alphaloom.session import work_dir, write_table
from alphaloom.sources.bar_files import split_bar_lines_to_tables


def research_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the research end to end and return the per-pair comparison table.

    Columns: model, pair_name, accuracy, precision, pooled_sharpe (test rows),
    r2, mae, rmse (test rows), annual_return, sharpe, max_drawdown,
    max_capital_loss (tail portfolio) and is_best.
    """
    out = out_dir or work_dir(spark, "research-run")
    ctx = ResearchContext(spark, tables_dir)

    # Ingest: validate and quarantine lines, then consolidate from the written valid lines.
    valid, _quarantine = split_bar_lines_to_tables(ctx.lines, f"{out}/lines")
    ctx.valid_lines = valid
    bars = write_table(ctx.latest_bars, f"{out}/bars")
    ctx.bars = bars
    ctx.market = write_table(market_context(bars), f"{out}/market")
    ctx.split = write_table(chrono_split(ctx.features), f"{out}/features")

    # Diagnostics that need no model.
    write_table(lag_screen(select_universe(ctx.bars, ctx.traded), ctx.market), f"{out}/lag_screen")
    write_table(feature_corr(ctx.train_rows()), f"{out}/feature_corr")
    write_table(target_corr(ctx.train_rows()), f"{out}/target_corr")

    # Models and scores.
    run = ModelingRun(ctx, f"{out}/models")
    scores = run.scores
    pairs = ctx.model_pairs
    write_table(importance_table(spark, run.fitted["forest_classifier"]), f"{out}/feature_importance")

    # Backtest and selection.
    ledger = write_table(scored.backtest_ledger(scores), f"{out}/ledger")
    curve = write_table(bt.portfolio_curve(ledger), f"{out}/portfolio_curve")
    portfolios = bt.pick_best(bt.curve_metrics(curve), pairs)
    portfolios = write_table(portfolios, f"{out}/portfolios")
    model = bt.winner(portfolios)
    winner = ledger.where(F.col("model") == model)
    write_table(bt.symbol_summary(winner, ctx.market), f"{out}/symbol_summary")
    write_table(ev.signal_overlay(winner), f"{out}/signal_overlay")
    write_table(ev.underwater_curves(winner), f"{out}/underwater_curves")
    write_table(ev.calibration_points(winner), f"{out}/calibration_points")

    # Ablations of the winner.
    variants = {
        "full": winner,
        "no_regime": scored.no_regime_ledger(scores, model),
        "basic": basic_feature_ledger(run, model),
    }
    report = None
    curves = None
    for name, vledger in variants.items():
        row = scored.variant_metrics(vledger, name, model)
        vcurve = bt.portfolio_curve(vledger).select(F.lit(name).alias("variant"), "date", "equity")
        report = row if report is None else report.unionByName(row)
        curves = vcurve if curves is None else curves.unionByName(vcurve)
    write_table(report, f"{out}/ablation_report")
    write_table(curves, f"{out}/ablation_curves")

    # The comparison table.
    classifiers = scored.compare_classifiers(scores, pairs)
    regressors = scored.compare_regressors(scores, pairs)
    summary = (
        portfolios.select(
            "model", "pair_name", "annual_return", "sharpe", "max_drawdown", "max_capital_loss", "is_best"
        )
        .join(classifiers.select("model", "accuracy", "precision", "pooled_sharpe"), "model", "left")
        .join(regressors.select("model", "r2", "mae", "rmse"), "model", "left")
        .select(
            "model",
            "pair_name",
            "accuracy",
            "precision",
            "pooled_sharpe",
            "r2",
            "mae",
            "rmse",
            "annual_return",
            "sharpe",
            "max_drawdown",
            "max_capital_loss",
            "is_best",
        )
    )
    return write_table(summary, f"{out}/comparison")
