"""Jobs that consume a score table: backtests, portfolio comparison, grids and chart data.

A score table has one row per (model, symbol, date) with the model's ``prob``
(probability of next-day outperformance) and ``pred_alpha`` (predicted
next-day excess return), the feature-row columns the backtest needs (close,
daily_return, market_return, market_regime, target_alpha, target_cls) and the
split columns (split, in_tail).  ``model`` is the pair's ``pair_order``.

Model metrics use the chronological test rows (split = 'test'); backtests use
the shorter tail (in_tail).  Every function here works on any such table,
whether the scores came from trained models or from a fixed stand-in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import sharpe
from alphaloom.operators import backtest as bt
from alphaloom.operators import evaluation as ev
from alphaloom.operators import selection
from alphaloom.schema import BEAR_THRESHOLD, BULL_THRESHOLD, COST_PER_SIDE
from alphaloom.session import work_dir, write_table, written

SCORE_COLUMNS = [
    "model",
    "symbol",
    "date",
    "prob",
    "pred_alpha",
    "close",
    "daily_return",
    "market_return",
    "market_regime",
    "target_alpha",
    "target_cls",
]

# Parameter grids of the sensitivity reports.
COST_GRID = (0.0, 0.0005, 0.001, 0.002, 0.005)
THRESHOLD_GRID = (0.50, 0.55, 0.60)
EXECUTION_LAGS = (0, 1)

PORTFOLIO_METRIC_COLUMNS = ["annual_return", "sharpe", "max_drawdown", "max_capital_loss"]


def tail(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("in_tail"))


def test_rows(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("split") == "test")


def backtest_ledger(scores: DataFrame, **params) -> DataFrame:
    """The ledger over each ticker's tail (regime thresholds, cost 0.001, same-day execution)."""
    return bt.backtest(tail(scores), **params)


def compare_portfolios(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Portfolio metrics per model and the winning model."""
    return bt.compare_portfolios(backtest_ledger(scores), pairs)


def winning_model(scores: DataFrame, pairs: DataFrame) -> int | None:
    return bt.winner(compare_portfolios(scores, pairs))


def portfolio_curves(scores: DataFrame) -> DataFrame:
    """Each model's date-aligned portfolio equity with daily change, peak and drawdown."""
    curve = bt.portfolio_curve(backtest_ledger(scores))
    return bt.curve_with_drawdown(curve).select(
        "model", "date", "equity", "curve_return", "peak", "drawdown"
    )


def symbol_summary(scores: DataFrame, pairs: DataFrame, market: DataFrame) -> DataFrame:
    """The winner's per-ticker annual return and terminal excess, plus the portfolio row."""
    return bt.symbol_summary(winner_ledger(scores, pairs), market)


def variant_metrics(ledger: DataFrame, variant: str, model: int | None) -> DataFrame:
    """Portfolio metrics of one ledger as a labelled ablation row."""
    metrics = bt.curve_metrics(bt.portfolio_curve(ledger))
    return metrics.select(
        F.lit(variant).alias("variant"),
        F.lit(model).cast("bigint").alias("model"),
        *PORTFOLIO_METRIC_COLUMNS,
    )


def no_regime_ledger(scores: DataFrame, model: int, threshold: float = 0.5) -> DataFrame:
    """The winner's tail backtest with one fixed threshold instead of regime thresholds."""
    own = tail(scores).where(F.col("model") == model)
    return bt.backtest(own, fixed_threshold=threshold)


def ablate_regime(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """The winner re-run with a fixed 0.5 threshold, without refitting (variant 'no_regime')."""
    model = winning_model(scores, pairs)
    return variant_metrics(no_regime_ledger(scores, model), "no_regime", model)


def execution_lag_comparison(scores: DataFrame, lags=EXECUTION_LAGS) -> DataFrame:
    """Portfolio results per model with same-day and next-day execution."""
    return _grid(scores, [{"execution_lag": lag} for lag in lags]).select(
        "model", "execution_lag", "annual_return", "sharpe", "max_drawdown", "final_equity"
    )


def cost_sensitivity(scores: DataFrame, costs=COST_GRID) -> DataFrame:
    """Portfolio results per model over a grid of per-side costs, with trade counts."""
    return _grid(scores, [{"cost": float(cost)} for cost in costs]).select(
        "model", "cost", "trades", "final_equity", "annual_return", "sharpe"
    )


def threshold_grid(scores: DataFrame, bulls=THRESHOLD_GRID, bears=THRESHOLD_GRID) -> DataFrame:
    """Portfolio results per model over a grid of bull and bear thresholds."""
    return _grid(scores, [{"bull": float(bull), "bear": float(bear)} for bull in bulls for bear in bears]).select(
        "model", "bull", "bear", "annual_return", "sharpe", "max_drawdown", "long_share"
    )


def _grid(scores: DataFrame, points: list[dict[str, float]]) -> DataFrame:
    """Portfolio metrics per model and grid point; only one row per model, point and day is written."""
    days = written(bt.grid_days(tail(scores), points), "grid-days")
    return bt.grid_metrics(days, ["model", *points[0]])


def signal_agreement(scores: DataFrame, pairs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per ticker and day of the tail, how many models say long, and how a majority vote would do.

    The vote is long when more than half of the models are, and trades like any model.  The
    portfolio metrics of the vote and of the winner are written to ``<out_dir>/portfolios``.
    """
    out = out_dir or work_dir(scores.sparkSession, "signal-agreement")
    ledger = written(backtest_ledger(scores), "ledger")
    models = ledger.select("model").distinct().count()
    best = bt.compare_portfolios(ledger, pairs).where("is_best").select("model", "is_best")
    days = ledger.join(F.broadcast(best), "model", "left").groupBy("symbol", "date").agg(
        F.sum("signal").cast("int").alias("votes"),
        *[F.first(c).alias(c) for c in ("daily_return", "market_return", "market_regime")],
        F.max(F.when(F.col("is_best"), F.col("signal"))).alias("winner_signal"),
        F.max(F.when(F.col("is_best"), F.col("equity"))).alias("winner_equity"),
    )
    vote = days.withColumn("prob", (2 * F.col("votes") > models).cast("double"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    found = bt.backtest(vote, fixed_threshold=0.5, keys=(), carry=["votes", "winner_signal", "winner_equity"])
    found = written(
        found.select(
            "symbol",
            "date",
            "votes",
            "daily_return",
            F.lead("daily_return").over(by_date).alias("next_return"),
            F.col("signal").alias("vote_signal"),
            "winner_signal",
            F.col("equity").alias("vote_equity"),
            "winner_equity",
        ),
        "votes",
    )
    curves = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_equity").alias("equity")) for rule in ("vote", "winner")])
    rules = found.select("symbol", "date", F.explode(curves).alias("of")).select("symbol", "date", "of.*").dropna()
    write_table(bt.curve_metrics(bt.portfolio_curve(rules, ["rule"]), ["rule"]), f"{out}/portfolios")
    return found


def signal_turnover(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per model and month, how often positions change, what that costs, and what positions earned.

    Cost and gain are shares of the portfolio's starting capital.  A position carried over the
    end of a month is no trade.
    """
    ledger = written(backtest_ledger(scores), "ledger")
    held = F.lag("equity", 1, 1.0).over(Window.partitionBy("model", "symbol").orderBy("date"))
    tickers = ledger.groupBy("model").agg(F.count_distinct("symbol").alias("tickers"))
    share = F.col("held") / F.col("tickers")
    names = pairs.select(F.col("pair_order").alias("model"), "pair_name")
    months = (
        ledger.withColumn("held", held)
        .join(F.broadcast(tickers), "model")
        .groupBy("model", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if((F.col("trade") == 1) & (F.col("position") == 1)).alias("entries"),
            F.count_if((F.col("trade") == 1) & (F.col("position") == 0)).alias("exits"),
            F.sum(F.col("trade") * COST_PER_SIDE * share).alias("cost"),
            F.sum(F.col("position") * F.col("daily_return") * share).alias("gross_gain"),
        )
    )
    return months.join(F.broadcast(names), "model", "left").select(
        "model", "pair_name", "month", "rows", "entries", "exits",
        ((F.col("entries") + F.col("exits")) / F.col("rows")).alias("turnover"), "cost", "gross_gain",
    )


def compare_classifiers(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.compare_classifiers(test_rows(scores), pairs)


def compare_regressors(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.compare_regressors(test_rows(scores), pairs)


def per_symbol_classifier_metrics(scores: DataFrame) -> DataFrame:
    return ev.per_symbol_classifier_metrics(test_rows(scores))


def winner_ledger(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """The winning model's ledger; without a winner it is empty.

    The choice is one row that the same plan joins: nothing goes through the driver, and only the
    winner's rows are backtested in full.
    """
    best = compare_portfolios(scores, pairs).where("is_best").select("model")
    return backtest_ledger(scores.join(F.broadcast(best), "model", "left_semi"))


def signal_overlay(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.signal_overlay(winner_ledger(scores, pairs))


def underwater_curves(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.underwater_curves(winner_ledger(scores, pairs))


def calibration_points(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.calibration_points(winner_ledger(scores, pairs))


def curve_vs_benchmark(scores: DataFrame, market: DataFrame) -> DataFrame:
    return bt.curve_vs_benchmark(backtest_ledger(scores), market)


def symbol_curve_metrics(scores: DataFrame) -> DataFrame:
    return bt.symbol_curve_metrics(backtest_ledger(scores))


def round_trips(scores: DataFrame) -> DataFrame:
    return bt.round_trips(backtest_ledger(scores))


def pair_predictions(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's classifier probability beside its regressor's prediction on test rows.

    Both lie on the pair's own score rows, so pairs that share a model stay apart.
    """
    registry = pairs.select(F.col("pair_order").alias("model"), "pair_order", "pair_name", "classifier", "regressor")
    return test_rows(scores).join(F.broadcast(registry), "model").select(
        "pair_order", "pair_name", "classifier", "regressor", "symbol", "date", "prob", "pred_alpha"
    )


def minmax_score(scores: DataFrame) -> DataFrame:
    """Margins (pred_alpha) rescaled per (model, symbol) on the tail and per model on test rows."""
    per_symbol = ev.minmax_score(
        tail(scores).select("model", "symbol", "date", F.col("pred_alpha").alias("margin")),
        by=("model", "symbol"),
    ).select(F.lit("symbol").alias("scope"), "model", "symbol", "date", "margin", "score")
    pooled = ev.minmax_score(
        test_rows(scores).select("model", "symbol", "date", F.col("pred_alpha").alias("margin")),
        by=("model",),
    ).select(F.lit("pooled").alias("scope"), "model", "symbol", "date", "margin", "score")
    return per_symbol.unionByName(pooled)


def next_day_ledger(scores: DataFrame) -> DataFrame:
    """The ledger with every signal traded on the ticker's next row, which removes the look-ahead."""
    return backtest_ledger(scores, execution_lag=1)


def round_trip_summary(scores: DataFrame) -> DataFrame:
    """Per model and ticker: round trips, how often they won, what they earned and how long they lasted."""
    ledger = written(backtest_ledger(scores), "ledger")
    trips = bt.round_trips(ledger).groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg((F.col("net_return") > 0).cast("double")).alias("hit_rate"),
        F.avg("net_return").alias("mean_return"),
        F.median("net_return").alias("median_return"),
        F.avg("days").alias("mean_days"),
    )
    return (
        ledger.select("model", "symbol")
        .distinct()
        .join(trips, ["model", "symbol"], "left")
        .withColumn("trips", F.coalesce("trips", F.lit(0)))
    )


def regime_performance(scores: DataFrame, market: DataFrame) -> DataFrame:
    """Portfolio return, Sharpe ratio and exposure in bull and bear markets, by signal rule.

    Rule 'regime' uses the regime's threshold, rule 'fixed' one threshold in both.
    """
    rules = {"regime": (BULL_THRESHOLD, BEAR_THRESHOLD), "fixed": (0.5, 0.5)}
    points = [{"rule": rule, "bull": bull, "bear": bear} for rule, (bull, bear) in rules.items()]
    keys = ["model", "rule"]
    days = written(bt.grid_days(tail(scores), points), "regime-days")
    regimes = F.broadcast(market.select("date", "market_regime"))
    curve = bt.curve_with_drawdown(bt.grid_curve(days, keys), keys).join(regimes, "date")
    change = F.coalesce("curve_return", F.col("equity") - 1)
    spread = F.stddev_samp("curve_return")
    performance = curve.groupBy(*keys, "market_regime").agg(
        F.count(F.lit(1)).alias("days"),
        (F.product(1 + change) - 1).alias("total_return"),
        F.when(F.count("curve_return") >= 2, sharpe(F.avg("curve_return"), spread)).alias("sharpe"),
    )
    exposure = days.join(regimes, "date").groupBy(*keys, "market_regime").agg((F.sum("longs") / F.sum("rows")).alias("exposure"))
    return performance.join(exposure, [*keys, "market_regime"])


def alpha_rank_correlation(scores: DataFrame) -> DataFrame:
    """Per model and date, how well predicted excess returns rank the tickers (Spearman)."""
    day = Window.partitionBy("model", "date")

    def mean_rank(column: str) -> Column:
        ties = F.count(F.lit(1)).over(Window.partitionBy("model", "date", column))
        return F.rank().over(day.orderBy(column)) + (ties - 1) / 2

    ranked = test_rows(scores).select(
        "model", "date", mean_rank("pred_alpha").alias("x"), mean_rank("target_alpha").alias("y")
    )
    return ranked.groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.when((F.min("x") < F.max("x")) & (F.min("y") < F.max("y")), F.corr("x", "y")).alias("rank_corr"),
    )


def classifier_lag_comparison(scores: DataFrame, lags=EXECUTION_LAGS) -> DataFrame:
    """Each classifier's pooled Sharpe ratio when its signals trade ``lags`` rows later."""
    return ev.classifier_lag_comparison(test_rows(scores), lags)


def top_alpha_portfolio(scores: DataFrame) -> DataFrame:
    """Daily results of holding the tenth of all tickers with the highest predicted excess return."""
    return selection.top_alpha_portfolio(tail(scores))


def sharpe_confidence(scores: DataFrame, market: DataFrame, lags=EXECUTION_LAGS) -> DataFrame:
    """How sure each model's Sharpe ratio and lead over the market are, per execution lag."""
    days = bt.grid_days(tail(scores), [{"execution_lag": lag} for lag in lags])
    keys = ["model", "execution_lag"]
    return selection.sharpe_confidence(bt.grid_curve(days, keys), market, keys)


def format_metrics(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    return ev.format_metrics(
        compare_portfolios(scores, pairs),
        compare_classifiers(scores, pairs),
        compare_regressors(scores, pairs),
    )


__all__ = [
    "COST_PER_SIDE",
    "SCORE_COLUMNS",
    "ablate_regime",
    "backtest_ledger",
    "calibration_points",
    "compare_classifiers",
    "compare_portfolios",
    "compare_regressors",
    "cost_sensitivity",
    "curve_vs_benchmark",
    "execution_lag_comparison",
    "format_metrics",
    "minmax_score",
    "no_regime_ledger",
    "pair_predictions",
    "per_symbol_classifier_metrics",
    "portfolio_curves",
    "round_trips",
    "sharpe_confidence",
    "signal_overlay",
    "signal_agreement",
    "signal_turnover",
    "symbol_curve_metrics",
    "symbol_summary",
    "threshold_grid",
    "top_alpha_portfolio",
    "underwater_curves",
    "variant_metrics",
    "winner_ledger",
    "winning_model",
]
