"""Backtest ledger, portfolio curves and their performance metrics.

A backtest here is column arithmetic over a table of historical signals, not
an order simulator.  Every per-ticker quantity is a window over
``(keys..., symbol)`` ordered by date, where ``keys`` names the model and any
parameter that a column of the scores varies.  For whole grids of thresholds, costs
and lags, :func:`grid_days` keeps one copy of the rows with a column per grid point.

Portfolio curves reduce to one row per (keys, date) before anything is
ordered whole, so the only unpartitioned work is over the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import annual_return, clean_double, fixed_signal, regime_signal, sharpe
from alphaloom.schema import BEAR_THRESHOLD, BULL_THRESHOLD, COST_PER_SIDE, EPS, PERIODS_PER_YEAR

LEDGER_COLUMNS = [
    "model",
    "symbol",
    "date",
    "close",
    "prob",
    "pred_alpha",
    "target_alpha",
    "daily_return",
    "market_return",
    "market_regime",
    "signal",
    "position",
    "trade",
    "net_return",
    "equity",
    "market_equity",
    "drawdown",
]


def _col_or_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def backtest(
    tail_scores: DataFrame,
    bull: float | str | Column = BULL_THRESHOLD,
    bear: float | str | Column = BEAR_THRESHOLD,
    cost: float | str | Column = COST_PER_SIDE,
    execution_lag: int | str | Column = 0,
    fixed_threshold: float | None = None,
    lags: Sequence[int] = (),
    keys: Sequence[str] = ("model",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Long/flat ledger over tail rows, per (keys, symbol) by date.

    * signal: 1 when prob is strictly above the regime's threshold (bull when
      ``market_regime`` is 1, bear otherwise), or above ``fixed_threshold``.
    * position: the signal ``execution_lag`` rows earlier, 0 when none; lag 0
      trades on the same day's return, lag 1 removes that look-ahead.
    * trade: 1 when the position differs from the previous row's (start flat).
    * net_return = position * daily_return - trade * cost.
    * equity and market_equity: running products of ``1 + return``.
    * drawdown = (equity - running peak) / (running peak + 1e-9).

    Any of the thresholds, cost and lag may name a column, which lets one
    call evaluate a whole parameter grid.  For a lag column, ``lags`` lists the
    values it takes.  ``carry`` names further columns to keep.
    """
    part = [*keys, "symbol"]
    w = Window.partitionBy(*part).orderBy("date")
    wcum = w.rowsBetween(Window.unboundedPreceding, 0)
    if fixed_threshold is not None:
        signal = fixed_signal("prob", fixed_threshold)
    else:
        signal = regime_signal("prob", "market_regime", _col_or_lit(bull), _col_or_lit(bear))
    df = tail_scores.withColumn("signal", signal)
    if isinstance(execution_lag, int):
        position = F.lag("signal", execution_lag, 0).over(w) if execution_lag > 0 else F.col("signal")
        df = df.withColumn("position", position.cast("int"))
    else:
        df = df.withColumn("position", lagged_signal(_col_or_lit(execution_lag), lags, w))
    df = df.withColumn(
        "trade", (F.col("position") != F.lag("position", 1, 0).over(w)).cast("int")
    )
    df = df.withColumn(
        "net_return",
        F.col("position") * F.col("daily_return") - F.col("trade") * _col_or_lit(cost),
    )
    df = df.withColumns(
        {
            "equity": F.product(F.lit(1.0) + F.col("net_return")).over(wcum),
            "market_equity": F.product(F.lit(1.0) + F.col("market_return")).over(wcum),
        }
    )
    peak = F.max("equity").over(wcum)
    df = df.withColumn("drawdown", (F.col("equity") - peak) / (peak + F.lit(EPS)))
    extra = [k for k in [*keys, *carry] if k not in LEDGER_COLUMNS]
    return df.select(*extra, *[c for c in LEDGER_COLUMNS if c in df.columns])


def grid_days(tail_scores: DataFrame, points: Sequence[dict[str, float | str]]) -> DataFrame:
    """What every day adds to the portfolio of each model under each of several settings.

    A point of the grid gives values for some of ``bull``, ``bear``, ``cost`` and
    ``execution_lag``, as in :func:`backtest`; all points name the same ones, and may carry a name
    of their own, such as ``rule``.  Points are further
    columns of one window over the tail rows, not copies of the rows.  Only the sums per day are
    then repeated: (model, the point's values, date, change, trades, longs, rows, started), with
    ``started`` the tickers whose first row it is.
    """
    w = Window.partitionBy("model", "symbol").orderBy("date")
    wcum = w.rowsBetween(Window.unboundedPreceding, 0)
    usual = {"bull": BULL_THRESHOLD, "bear": BEAR_THRESHOLD, "cost": COST_PER_SIDE, "execution_lag": 0}
    settings = {i: usual | point for i, point in enumerate(points)}

    def each(make) -> dict[str, Column]:
        columns = [make(i, setting) for i, setting in settings.items()]
        return {name: column for name, column in columns}

    rows = tail_scores.select("model", "symbol", "date", "prob", "market_regime", "daily_return").withColumns(
        each(lambda i, p: (f"signal_{i}", regime_signal("prob", "market_regime", p["bull"], p["bear"])))
    )
    rows = rows.withColumns(
        each(lambda i, p: (f"position_{i}", F.lag(f"signal_{i}", p["execution_lag"], 0).over(w) if p["execution_lag"] else F.col(f"signal_{i}")))
        | {"first": F.row_number().over(w) == 1}
    )
    rows = rows.withColumns(
        each(lambda i, p: (f"trade_{i}", (F.col(f"position_{i}") != F.lag(f"position_{i}", 1, 0).over(w)).cast("int")))
    )
    growth = {i: 1 + F.col(f"position_{i}") * F.col("daily_return") - F.col(f"trade_{i}") * F.lit(p["cost"]) for i, p in settings.items()}
    rows = rows.withColumns(each(lambda i, p: (f"equity_{i}", F.product(growth[i]).over(wcum))))
    rows = rows.withColumns(
        each(lambda i, p: (f"change_{i}", F.col(f"equity_{i}") - F.lag(f"equity_{i}", 1, 1.0).over(w)))
    )
    days = rows.groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("first").alias("started"),
        *[F.sum(f"{name}_{i}").alias(f"{name}_{i}") for i in settings for name in ("change", "trade", "signal")],
    )
    sums = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in points[i].items()],
            F.col(f"change_{i}").alias("change"),
            F.col(f"trade_{i}").alias("trades"),
            F.col(f"signal_{i}").alias("longs"),
        )
        for i in settings
    ]
    return days.select("model", "date", "rows", "started", F.explode(F.array(*sums)).alias("point")).select(
        "model", "point.*", "date", "rows", "started"
    )


def grid_curve(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`portfolio_curve` per ``keys`` from :func:`grid_days`."""
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(*keys, "date", (1 + F.sum("change").over(running) / F.sum("started").over(whole)).alias("equity"))


def grid_metrics(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`curve_metrics` per ``keys`` from :func:`grid_days`, with ``trades`` and ``long_share``."""
    counts = days.groupBy(*keys).agg(
        F.sum("trades").alias("trades"), (F.sum("longs") / F.sum("rows")).alias("long_share")
    )
    return curve_metrics(grid_curve(days, keys), keys).join(counts, list(keys))


def lagged_signal(lag: Column, lags: Sequence[int], by_date) -> Column:
    """The signal ``lag`` rows earlier, 0 when there is none; ``lags`` lists all values of ``lag``."""
    if not lags or min(lags) < 0:
        raise ValueError("lags must list every execution lag asked for, each 0 or more")
    position = F.raise_error(F.lit("an execution lag is not among those listed")).cast("int")
    for k in sorted(set(lags)):
        earlier = F.lag("signal", k, 0).over(by_date) if k else F.col("signal")
        position = F.when(lag == k, earlier).otherwise(position)
    return position.cast("int")


def portfolio_curve(ledger: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Equal-capital portfolio equity per (keys, date), aligned by date.

    A ticker holds 1.0 before its first row and its last equity on dates it
    lacks, so the portfolio is ``1 + (running sum of per-ticker equity
    changes) / N`` with N the tickers in that group's ledger.  Only one row
    per (keys, date) is ordered for the running sum.
    """
    keys = list(keys)
    w_sym = Window.partitionBy(*keys, "symbol").orderBy("date")
    changes = ledger.select(
        *keys,
        "symbol",
        "date",
        (F.col("equity") - F.lag("equity", 1, 1.0).over(w_sym)).alias("change"),
    )
    per_date = changes.groupBy(*keys, "date").agg(F.sum("change").alias("change"))
    n = ledger.groupBy(*keys).agg(F.count_distinct("symbol").alias("_n"))
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    curve = per_date.join(F.broadcast(n), keys).withColumn(
        "equity", F.lit(1.0) + F.sum("change").over(w) / F.col("_n")
    )
    return curve.select(*keys, "date", "equity")


def curve_with_drawdown(curve: DataFrame, keys: Sequence[str] = ("model",), eps: float = 0.0) -> DataFrame:
    """Add curve_return, running peak and drawdown ``(equity - peak) / (peak + eps)``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    wcum = w.rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("equity").over(wcum)
    return curve.withColumns(
        {
            "curve_return": F.try_divide(F.col("equity"), F.lag("equity").over(w)) - 1,
            "peak": peak,
        }
    ).withColumn(
        "drawdown", F.try_divide(F.col("equity") - F.col("peak"), F.col("peak") + F.lit(eps))
    )


def curve_metrics(curve: DataFrame, keys: Sequence[str] = ("model",), periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per group of ``keys``: rows, final equity, total and annual return, Sharpe and drawdowns.

    Sharpe uses day-over-day equity changes with the first date dropped and a
    sample std; it is NULL with fewer than two changes.  max_drawdown has no
    epsilon; max_capital_loss is ``max(0, 1 - min equity)``.
    """
    keys = list(keys)
    dd = curve_with_drawdown(curve, keys)
    agg = dd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("equity", "date").alias("final_equity"),
        F.avg("curve_return").alias("_mean"),
        F.stddev_samp("curve_return").alias("_std"),
        F.count("curve_return").alias("_changes"),
        F.min("drawdown").alias("max_drawdown"),
        F.min("equity").alias("_min_equity"),
    )
    return agg.select(
        *keys,
        "rows",
        "final_equity",
        (F.col("final_equity") - 1).alias("total_return"),
        annual_return(F.col("final_equity"), F.col("rows"), periods).alias("annual_return"),
        F.when(F.col("_changes") >= 2, sharpe(F.col("_mean"), F.col("_std"), periods)).alias("sharpe"),
        "max_drawdown",
        F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_min_equity")).alias("max_capital_loss"),
    )


def pick_best(metrics: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag the model with the highest non-NULL Sharpe; ties go to the lowest pair_order."""
    named = metrics.join(
        F.broadcast(pairs.select(F.col("pair_order").alias("model"), "pair_name")), "model", "left"
    )
    valid = F.col("sharpe").isNotNull() & ~F.isnan("sharpe")
    w = Window.orderBy(valid.desc(), F.col("sharpe").desc_nulls_last(), F.col("model"))
    return named.withColumn("is_best", (F.row_number().over(w) == 1) & valid)


PORTFOLIO_COLUMNS = [
    "model",
    "pair_name",
    "rows",
    "total_return",
    "annual_return",
    "sharpe",
    "max_drawdown",
    "max_capital_loss",
    "is_best",
]


def compare_portfolios(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Portfolio return, Sharpe and drawdowns per model, with the winner flagged."""
    return pick_best(curve_metrics(portfolio_curve(ledger)), pairs).select(*PORTFOLIO_COLUMNS)


def pick_from_earlier_folds(metrics: DataFrame) -> DataFrame:
    """Flag, per fold and execution lag, the model with the best mean Sharpe ratio so far.

    Only earlier folds count, so nothing is picked in the first.  NULL ratios are left out,
    and ties go to the lowest model number.
    """
    earlier = Window.partitionBy("execution_lag", "model").orderBy("fold").rangeBetween(Window.unboundedPreceding, -1)
    best = Window.partitionBy("execution_lag", "fold").orderBy(F.col("_so_far").desc_nulls_last(), "model")
    return (
        metrics.withColumn("_so_far", F.avg(clean_double("sharpe")).over(earlier))
        .withColumn("is_pick", (F.row_number().over(best) == 1) & F.col("_so_far").isNotNull())
        .drop("_so_far")
    )


def winner(portfolio_metrics: DataFrame) -> int | None:
    """The winning model id (one scalar brought to the driver)."""
    row = portfolio_metrics.where("is_best").select("model").first()
    return None if row is None else row["model"]


def market_curve_over(curve: DataFrame, market: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Running product of ``1 + market_return`` over each curve's own dates."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    joined = curve.join(F.broadcast(market.select("date", "market_return")), "date", "left")
    return joined.withColumn(
        "market_equity", F.product(F.lit(1.0) + F.col("market_return")).over(w)
    ).drop("market_return")


def symbol_curve_metrics(ledger: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per (model, symbol): the ticker curve's return, Sharpe, drawdowns, excess and trades."""
    w = Window.partitionBy("model", "symbol").orderBy("date")
    rets = ledger.withColumn("_ret", F.try_divide(F.col("equity"), F.lag("equity").over(w)) - 1)
    agg = rets.groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("equity", "date").alias("final_equity"),
        F.max_by("market_equity", "date").alias("_final_market"),
        F.avg("_ret").alias("_mean"),
        F.stddev_samp("_ret").alias("_std"),
        F.count("_ret").alias("_changes"),
        F.min("drawdown").alias("max_drawdown"),
        F.min("equity").alias("_min_equity"),
        F.sum("trade").cast("bigint").alias("trades"),
    )
    return agg.select(
        "model",
        "symbol",
        "rows",
        "final_equity",
        annual_return(F.col("final_equity"), F.col("rows"), periods).alias("annual_return"),
        F.when(F.col("_changes") >= 2, sharpe(F.col("_mean"), F.col("_std"), periods)).alias("sharpe"),
        "max_drawdown",
        F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_min_equity")).alias("max_capital_loss"),
        (F.col("final_equity") - F.col("_final_market")).alias("terminal_excess"),
        "trades",
    )


def symbol_summary(own: DataFrame, market: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Annual return and terminal excess per ticker of one model's ledger, plus a portfolio row."""
    per_symbol = own.groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("equity", "date").alias("_final"),
        F.max_by("market_equity", "date").alias("_final_market"),
    )
    symbols = per_symbol.select(
        F.lit("symbol").alias("scope"),
        "symbol",
        "model",
        "rows",
        annual_return(F.col("_final"), F.col("rows"), periods).alias("annual_return"),
        (F.col("_final") - F.col("_final_market")).alias("terminal_excess"),
    )
    curve = market_curve_over(portfolio_curve(own), market)
    port = curve.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("equity", "date").alias("_final"),
        F.max_by("market_equity", "date").alias("_final_market"),
    )
    portfolio = port.select(
        F.lit("portfolio").alias("scope"),
        F.lit("PORTFOLIO").alias("symbol"),
        "model",
        "rows",
        annual_return(F.col("_final"), F.col("rows"), periods).alias("annual_return"),
        (F.col("_final") - F.col("_final_market")).alias("terminal_excess"),
    )
    return symbols.unionByName(portfolio)


def curve_vs_benchmark(ledger: DataFrame, market: DataFrame) -> DataFrame:
    """Strategy and benchmark equity side by side, per ticker and for each portfolio."""
    symbols = ledger.select(
        "model",
        F.lit("symbol").alias("scope"),
        "symbol",
        "date",
        "equity",
        "market_equity",
    )
    curve = market_curve_over(portfolio_curve(ledger), market)
    portfolio = curve.select(
        "model",
        F.lit("portfolio").alias("scope"),
        F.lit("PORTFOLIO").alias("symbol"),
        "date",
        "equity",
        "market_equity",
    )
    return symbols.unionByName(portfolio)


def round_trips(ledger: DataFrame) -> DataFrame:
    """Each maximal run of long rows as one trade: entry, exit, length and net return.

    The exit row is the first flat row after the run (it carries the exit
    cost); a run that lasts to the end of the tail has no exit date.  Runs are
    found with a running count of entries (gaps and islands), so no pairs are
    formed between rows.
    """
    w = Window.partitionBy("model", "symbol").orderBy("date")
    prev = F.lag("position", 1, 0).over(w)
    marked = ledger.select(
        "model",
        "symbol",
        "date",
        "position",
        "net_return",
        prev.alias("_prev"),
    ).withColumn("_entry", ((F.col("position") == 1) & (F.col("_prev") != 1)).cast("int"))
    marked = marked.withColumn(
        "_run", F.sum("_entry").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    members = marked.where((F.col("position") == 1) | (F.col("_prev") == 1))
    return members.groupBy("model", "symbol", "_run").agg(
        F.min(F.when(F.col("position") == 1, F.col("date"))).alias("entry_date"),
        F.max(F.when(F.col("position") != 1, F.col("date"))).alias("exit_date"),
        F.count_if(F.col("position") == 1).alias("days"),
        (F.product(F.lit(1.0) + F.col("net_return")) - 1).alias("net_return"),
    ).drop("_run")
