"""Model training jobs: the eight presets, the score table, importances and ablations.

Scaling statistics come from training rows only and are applied to every
feature row.  Each preset is fitted once on pooled training rows; scores
cover the chronological test rows (which contain the backtest tail).  Trained
models and the score table are written below an output folder so that later
jobs can reuse them.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphaloom.functions.columns import regime_signal
from alphaloom.operators import backtest as bt
from alphaloom.operators import models as ml
from alphaloom.operators.evaluation import minmax_score
from alphaloom.operators.features import newest_features
from alphaloom.operators.split import apply_scaler, chronological_parts, fit_scaler
from alphaloom.plans import scored
from alphaloom.plans.context import ResearchContext
from alphaloom.schema import BASIC_FEATURES, BEAR_THRESHOLD, BULL_THRESHOLD, FULL_FEATURES
from alphaloom.session import work_dir, write_table, written

SCORE_TABLE_COLUMNS = [
    "model",
    "symbol",
    "date",
    "prob",
    "pred_alpha",
    "market_regime",
    "daily_return",
    "market_return",
    "target_alpha",
    "target_cls",
]

SIGNALS_SCHEMA = (
    "symbol string, date date, model bigint, market_regime int, prob double, pred_alpha double, "
    "threshold double, signal int, dates_behind bigint"
)

# Columns carried from feature rows into the internal score table.
CARRIED = [
    "symbol",
    "date",
    "close",
    "market_regime",
    "daily_return",
    "market_return",
    "target_alpha",
    "target_cls",
    "split",
    "in_tail",
]


class ModelingRun:
    """Scaled feature rows of one research context, and the models fitted on them."""

    def __init__(self, ctx: ResearchContext, out_dir: str | None = None):
        self.ctx = ctx
        self.spark = ctx.spark
        self.out_dir = out_dir

    def out(self) -> str:
        """The folder of the run's models and tables."""
        if self.out_dir is None:
            self.out_dir = work_dir(self.spark, "models")
        return self.out_dir

    def scaled(self, cols: list[str]) -> DataFrame:
        """Feature rows with ``<col>_z`` scaled by training-row statistics.

        The split rows are a written table, so scaling them again on each read is
        cheaper than a second copy of them.
        """
        return apply_scaler(self.ctx.split, fit_scaler(self.ctx.train_rows(), cols))

    @cached_property
    def full(self) -> DataFrame:
        return self.scaled(FULL_FEATURES)

    def save_models(self) -> None:
        """Write the fitted models, and the scaling that their features need, to the output folder."""
        for name, model in self.fitted.items():
            PipelineModel([model]).write().overwrite().save(f"{self.out()}/models/{name}")
        stats = fit_scaler(self.ctx.train_rows(), FULL_FEATURES)
        rows = [(feature, mean, std) for feature, (mean, std) in stats.items()]
        write_table(self.spark.createDataFrame(rows, "feature string, mean double, std double"), f"{self.out()}/scaler")

    @staticmethod
    def z(cols: list[str]) -> list[str]:
        return [f"{c}_z" for c in cols]

    def train(self, data: DataFrame) -> DataFrame:
        return data.where(F.col("split") == "train")

    def test(self, data: DataFrame) -> DataFrame:
        return data.where(F.col("split") == "test")

    def classifier(self, name: str, cols: list[str] = FULL_FEATURES, data: DataFrame | None = None):
        data = self.full if data is None else data
        return ml.fit_classifier(name, self.train(data), self.z(cols))

    def regressor(self, name: str, cols: list[str] = FULL_FEATURES, data: DataFrame | None = None):
        data = self.full if data is None else data
        return ml.fit_regressor(name, self.train(data), self.z(cols))

    def classifier_scores(self, name: str, model=None) -> DataFrame:
        """Test-row probabilities of one classifier preset."""
        model = model or self.classifier(name)
        out = ml.predict_probability(model, self.test(self.full), self.z(FULL_FEATURES), ["symbol", "date"])
        return out.select(F.lit(name).alias("model"), "symbol", "date", "prob")

    def regressor_scores(self, name: str, model=None) -> DataFrame:
        """Test-row predictions of one regressor preset."""
        model = model or self.regressor(name)
        out = ml.predict_alpha(model, self.test(self.full), self.z(FULL_FEATURES), ["symbol", "date"])
        return out.select(F.lit(name).alias("model"), "symbol", "date", "pred_alpha")

    @cached_property
    def scores(self) -> DataFrame:
        """The internal score table: every pair's prob and pred_alpha on test rows.

        Each classifier and regressor is fitted once (several at a time); models
        are saved below the output folder and the table is written there and
        read back.
        """
        return self.score_table(classifiers=True, regressors=True)

    def score_table(self, classifiers: bool = True, regressors: bool = True) -> DataFrame:
        """Score table of the pairs' classifiers, regressors or both.

        A side that is not fitted gives NULL in its column (``prob`` or
        ``pred_alpha``), so comparisons of one kind train only that kind.
        """
        out = self.out()
        pairs = self.ctx.model_pairs.select("pair_order", "classifier", "regressor").collect()
        pairs = sorted(pairs, key=lambda r: r["pair_order"])
        test = ml.assemble(self.test(self.full), self.z(FULL_FEATURES))
        self.fitted = ml.fit_presets(
            self.train(self.full),
            self.z(FULL_FEATURES),
            [p["classifier"] for p in pairs] if classifiers else [],
            [p["regressor"] for p in pairs] if regressors else [],
        )
        self.save_models()
        parts = []
        for p in pairs:
            scored = test
            prob = F.lit(None).cast("double")
            pred = F.lit(None).cast("double")
            # Both models score the same assembled rows in one pass: no join.
            if classifiers:
                clf = self.fitted[p["classifier"]].copy()
                clf.setPredictionCol("cls_prediction")
                scored = clf.transform(scored)
                prob = vector_to_array("probability")[1]
            if regressors:
                reg = self.fitted[p["regressor"]].copy()
                reg.setPredictionCol("pred_alpha")
                scored = reg.transform(scored)
                pred = F.col("pred_alpha")
            parts.append(
                scored.select(
                    F.lit(int(p["pair_order"])).cast("bigint").alias("model"),
                    *CARRIED,
                    prob.alias("prob"),
                    pred.alias("pred_alpha"),
                )
            )
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        return write_table(table, f"{out}/scores", partition_by=["model"])


def model_scores_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Train one classifier or regressor preset and score the test rows."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    if name in ml.CLASSIFIERS:
        return run.classifier_scores(name)
    return run.regressor_scores(name)


def logistic_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "logistic_classifier")


def forest_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "forest_classifier")


def boosted_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "boosted_classifier")


def boosted_minleaf_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "boosted_minleaf_classifier")


def linear_regressor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "linear_regressor")


def forest_regressor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "forest_regressor")


def boosted_regressor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "boosted_regressor")


def boosted_minleaf_regressor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_scores_job(spark, tables_dir, "boosted_minleaf_regressor")


def importance_table(spark: SparkSession, model, cols: list[str] = FULL_FEATURES) -> DataFrame:
    """Importances as a ranked table: rank 1 for the smallest, ties by feature name."""
    rows = ml.feature_importance(model, cols)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").asc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the forest classifier's ten features."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    return importance_table(spark, run.classifier("forest_classifier"))


def score_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every test row with all four trained pairs (models and table are written)."""
    run = ModelingRun(ResearchContext(spark, tables_dir), out_dir)
    return run.scores.select(*SCORE_TABLE_COLUMNS)


def trained_backtest_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The backtest ledger of all four trained pairs, written by model, ticker and date."""
    run = ModelingRun(ResearchContext(spark, tables_dir), out_dir)
    return written(scored.backtest_ledger(run.scores), "trained-ledger")


def train_compare_classifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the four classifiers and compare their signals on test rows."""
    ctx = ResearchContext(spark, tables_dir)
    scores = ModelingRun(ctx).score_table(classifiers=True, regressors=False)
    return scored.compare_classifiers(scores, ctx.model_pairs)


def train_compare_regressors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the four regressors and compare their predictions on test rows."""
    ctx = ResearchContext(spark, tables_dir)
    scores = ModelingRun(ctx).score_table(classifiers=False, regressors=True)
    return scored.compare_regressors(scores, ctx.model_pairs)


def basic_feature_ledger(run: ModelingRun, model: int) -> DataFrame:
    """Refit the winning pair's classifier on the basic features and backtest its tail."""
    name = (
        run.ctx.model_pairs.where(F.col("pair_order") == model).select("classifier").first()["classifier"]
    )
    basic = run.scaled(BASIC_FEATURES)
    clf = run.classifier(name, BASIC_FEATURES, data=basic)
    tail_rows = basic.where(F.col("in_tail"))
    probs = ml.predict_probability(clf, tail_rows, run.z(BASIC_FEATURES), CARRIED)
    rows = probs.withColumns({"model": F.lit(model).cast("bigint"), "pred_alpha": F.lit(None).cast("double")})
    return bt.backtest(rows)


def ablation_variants(run: ModelingRun) -> tuple[int, dict[str, DataFrame]]:
    """The winner and the ledgers of its full, no-regime and basic-feature variants.

    The winner is chosen on portfolio results, which depend on the classifiers'
    probabilities only, so the regressors are not trained here.
    """
    scores = run.score_table(classifiers=True, regressors=False)
    ledger = written(scored.backtest_ledger(scores), "ledger")
    model = bt.winner(bt.compare_portfolios(ledger, run.ctx.model_pairs))
    return model, {
        "full": ledger.where(F.col("model") == model),
        "no_regime": scored.no_regime_ledger(scores, model),
        "basic": basic_feature_ledger(run, model),
    }


def ablate_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner refit on the five basic features and backtested (variant 'basic')."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    model = scored.winning_model(run.score_table(classifiers=True, regressors=False), run.ctx.model_pairs)
    return scored.variant_metrics(basic_feature_ledger(run, model), "basic", model)


def ablation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full, no-regime and basic-feature variants side by side, with real drawdowns."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    model, ledgers = ablation_variants(run)
    parts = [scored.variant_metrics(ledger, name, model) for name, ledger in ledgers.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ablation_curves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio equity by date of the three ablation variants."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    _model, ledgers = ablation_variants(run)
    parts = [
        bt.portfolio_curve(ledger).select(F.lit(name).alias("variant"), "date", "equity")
        for name, ledger in ledgers.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def custom_classifier_backtest(run: ModelingRun, estimator) -> DataFrame:
    """Train any ``pyspark.ml`` classifier on the training rows and backtest it over the tail.

    Probabilities are used as they are.  Where the model gives only margins, each ticker's
    are rescaled to 0..1 over its tail, and a ticker with equal margins stays flat.
    """
    z = run.z(FULL_FEATURES)
    model = ml.fit_own_classifier(estimator, run.train(run.full), z)
    rows = ml.predict_margin(model, run.full.where("in_tail"), z, CARRIED)
    rows = minmax_score(rows, by=["symbol"]).withColumn("prob", F.coalesce("prob", "score"))
    return bt.backtest(rows, keys=(), carry=["margin"]).select(
        "symbol", "date", "margin", "prob", "market_regime", "daily_return", "signal", "trade", "net_return", "equity"
    )


def custom_classifier_backtest_job(spark: SparkSession, tables_dir: str, estimator=None) -> DataFrame:
    """Backtest a classifier of the user's own, by default a linear support vector machine."""
    run = ModelingRun(ResearchContext(spark, tables_dir))
    return custom_classifier_backtest(run, estimator or LinearSVC(weightCol="balanced"))


def daily_signals(ctx: ResearchContext, models_dir: str) -> DataFrame:
    """Whether to hold each ticker on its next trading day, from its newest complete bar.

    Nothing is fitted: the winning pair's models, the scaling and the scores that decide the
    winner are read from ``models_dir``, where :func:`score_features_job` wrote them.
    ``dates_behind`` counts the market's later dates, so tickers without fresh bars show.
    Without a winner (no model has a Sharpe ratio) there are no signals.
    """
    spark = ctx.spark
    pairs = ctx.model_pairs
    model = scored.winning_model(spark.read.parquet(f"{models_dir}/scores"), pairs)
    if model is None:
        return spark.createDataFrame([], SIGNALS_SCHEMA)
    pair = pairs.where(F.col("pair_order") == model).first()
    stats = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{models_dir}/scaler").collect()}
    newest = apply_scaler(newest_features(ctx.clean_bars, ctx.market), stats)
    z = ModelingRun.z(FULL_FEATURES)
    classifier, regressor = (PipelineModel.load(f"{models_dir}/models/{pair[kind]}") for kind in ("classifier", "regressor"))
    with_prob = ml.predict_probability(classifier, newest, z, ["symbol", "date", "market_regime", *z])
    both = ml.predict_alpha(regressor, with_prob, z, ["symbol", "date", "market_regime", "prob"])
    later = F.row_number().over(Window.orderBy(F.desc("date"))) - 1
    calendar = ctx.market.select("date", later.cast("bigint").alias("dates_behind"))
    return both.join(F.broadcast(calendar), "date").select(
        "symbol",
        "date",
        F.lit(model).cast("bigint").alias("model"),
        "market_regime",
        "prob",
        "pred_alpha",
        F.when(F.col("market_regime") == 1, BULL_THRESHOLD).otherwise(BEAR_THRESHOLD).alias("threshold"),
        regime_signal().alias("signal"),
        "dates_behind",
    )


def daily_signals_job(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Signals for the next trading day by the models in ``models_dir``, trained first if not given."""
    ctx = ResearchContext(spark, tables_dir)
    if models_dir is None:
        models_dir = work_dir(spark, "models")
        ModelingRun(ctx, models_dir).score_table()
    return daily_signals(ctx, models_dir)


def walk_forward_scores(features: DataFrame, classifiers: dict[int, str], folds: int) -> DataFrame:
    """Test-row probabilities of every classifier on every fold, each trained on earlier rows only."""
    parts = written(chronological_parts(features, folds + 1), "parts")
    z = ModelingRun.z(FULL_FEATURES)
    tables = []
    for fold in range(1, folds + 1):
        train = parts.where(F.col("part") <= fold)
        stats = fit_scaler(train)
        fitted = ml.fit_presets(apply_scaler(train, stats), z, list(dict.fromkeys(classifiers.values())), [])
        test = apply_scaler(parts.where(F.col("part") == fold + 1), stats)
        keep = ["symbol", "date", "close", "market_regime", "daily_return", "market_return"]
        for model, name in classifiers.items():
            scores = ml.predict_probability(fitted[name], test, z, keep)
            tables.append(scores.withColumns({"fold": F.lit(fold), "model": F.lit(model).cast("bigint")}))
    return written(reduce(DataFrame.unionByName, tables), "walk-forward-scores")


def walk_forward_compare(features: DataFrame, pairs: DataFrame, folds: int = 4) -> DataFrame:
    """Portfolio metrics of each classifier per fold and execution lag, with the model to pick.

    The pick rests on earlier folds only, so each fold judges it on rows it wasn't chosen on.
    """
    classifiers = {r["pair_order"]: r["classifier"] for r in pairs.collect()}
    scores = walk_forward_scores(features, classifiers, folds)
    lags = scored.EXECUTION_LAGS
    grid = scores.withColumn("execution_lag", F.explode(F.array(*[F.lit(lag) for lag in lags])))
    keys = ["fold", "execution_lag", "model"]
    ledger = written(bt.backtest(grid, execution_lag="execution_lag", lags=lags, keys=keys), "ledger")
    metrics = bt.curve_metrics(bt.portfolio_curve(ledger, keys), keys)
    names = pairs.select(F.col("pair_order").alias("model"), "pair_name")
    return bt.pick_from_earlier_folds(metrics).join(F.broadcast(names), "model").select(
        *keys, "pair_name", "rows", "annual_return", "sharpe", "max_drawdown", "is_pick"
    )


def walk_forward_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and backtest the registry's classifiers on every walk-forward fold."""
    ctx = ResearchContext(spark, tables_dir)
    return walk_forward_compare(ctx.features, ctx.model_pairs)
