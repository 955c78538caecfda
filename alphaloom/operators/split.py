"""Chronological splits, class balance, feature scaling and feature diagnostics.

Splits are per ticker and chronological: the first ``floor(0.8 n)`` feature
rows train, the rest test; the backtest uses the last ``floor(0.2 n)`` rows.
Counts use integer arithmetic so that no rounding of 0.8 * n can move a row.

Scaling statistics are two global aggregates over training rows; their few
scalars are brought to the driver and applied as literals, so scaling is a
plain projection with no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.schema import (
    FULL_FEATURES,
    TAIL_FRACTION_DEN,
    TAIL_FRACTION_NUM,
    TRAIN_FRACTION_DEN,
    TRAIN_FRACTION_NUM,
)


def chrono_split(features: DataFrame) -> DataFrame:
    """Add ``row_no``, ``split`` ('train'/'test') and ``in_tail`` per ticker."""
    w = Window.partitionBy("symbol").orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    numbered = features.withColumns({"row_no": F.row_number().over(w).cast("int"), "_n": n})
    train_rows = F.expr(f"_n * {TRAIN_FRACTION_NUM} div {TRAIN_FRACTION_DEN}")
    tail_rows = F.expr(f"_n * {TAIL_FRACTION_NUM} div {TAIL_FRACTION_DEN}")
    return numbered.withColumns(
        {
            "split": F.when(F.col("row_no") <= train_rows, F.lit("train")).otherwise(F.lit("test")),
            "in_tail": F.col("row_no") > F.col("_n") - tail_rows,
        }
    ).drop("_n")


def split_table(split: DataFrame) -> DataFrame:
    return split.select("symbol", "date", "row_no", "split", "in_tail")


def class_balance(train: DataFrame, label: str = "target_cls") -> DataFrame:
    """Class counts and balanced weights ``rows / (2 * class count)``; NULL on a zero divisor."""
    counts = train.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return counts.select(
        "rows",
        "positives",
        "negatives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("ratio"),
        F.try_divide(F.col("rows").cast("double"), F.col("positives") * 2).alias("weight_pos"),
        F.try_divide(F.col("rows").cast("double"), F.col("negatives") * 2).alias("weight_neg"),
    )


def fit_scaler(train: DataFrame, cols: list[str] = FULL_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column over training rows; a zero std becomes 1.

    One aggregate; only ``2 * len(cols)`` scalars reach the driver.
    """
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}__mean"))
        aggs.append(F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std"))
    row = train.agg(*aggs).first()
    stats = {}
    for c in cols:
        mean = row[f"{c}__mean"]
        std = row[f"{c}__std"]
        if std is None or std == 0.0:
            std = 1.0
        stats[c] = (mean if mean is not None else 0.0, std)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix> = (col - mean) / std`` for every fitted column."""
    return df.withColumns(
        {
            f"{c}{suffix}": (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
            for c, (mean, std) in stats.items()
        }
    )


def scale_features(split: DataFrame, cols: list[str] = FULL_FEATURES) -> DataFrame:
    """Standardise features with statistics from training rows only."""
    stats = fit_scaler(split.where(F.col("split") == "train"), cols)
    scaled = apply_scaler(split, stats)
    return scaled.select("symbol", "date", "split", *[f"{c}_z" for c in cols])


def correlations(rows: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of every pair of columns; None where one of them is constant.

    A first aggregate finds the means, a second the sums of products around them: one matrix
    of plain sums, which each task adds up by itself.  Only its few scalars reach the driver.
    Rows with a NULL in one of the columns are left out.
    """
    x = {c: F.col(c).cast("double") for c in cols}
    known = rows.dropna(subset=cols)
    first = known.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(x[c]).alias(f"mean_{c}") for c in cols],
        *[(F.min(x[c]) < F.max(x[c])).alias(f"varies_{c}") for c in cols],
    ).first()
    moving = [c for c in cols if first["rows"] > 1 and first[f"varies_{c}"]]
    found: dict[tuple[str, str], float | None] = {(a, b): None for a in cols for b in cols}
    if not moving:
        return found
    off = {c: x[c] - F.lit(first[f"mean_{c}"]) for c in moving}
    pairs = [(a, b) for i, a in enumerate(moving) for b in moving[i:]]
    sums = known.agg(*[F.sum(off[a] * off[b]) for a, b in pairs]).first()
    matrix = dict(zip(pairs, sums, strict=True))
    for a, b in pairs:
        corr = 1.0 if a == b else matrix[a, b] / (matrix[a, a] ** 0.5 * matrix[b, b] ** 0.5)
        found[a, b] = found[b, a] = corr
    return found


def feature_corr(train: DataFrame, cols: list[str] = FULL_FEATURES) -> DataFrame:
    """Pearson matrix of the features on pooled training rows, in long form (a, b, corr).

    NULL where a column is constant.
    """
    rows = [(a, b, corr) for (a, b), corr in correlations(train, cols).items()]
    return train.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def target_corr(train: DataFrame, cols: list[str] = FULL_FEATURES, target: str = "target_alpha") -> DataFrame:
    """Rank features by signed correlation with the target; the target's own row is 1.0."""
    found = correlations(train, [*cols, target])
    ranked = sorted(((c, found[c, target]) for c in [*cols, target]), key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    rows = [(feature, corr, rank) for rank, (feature, corr) in enumerate(ranked, 1)]
    return train.sparkSession.createDataFrame(rows, "feature string, corr double, rank int")


def chronological_parts(features: DataFrame, parts: int) -> DataFrame:
    """Add ``row_no`` and ``part``: a ticker's rows by date in ``parts`` parts of equal size.

    Part p ends at row ``floor(p * n / parts)`` of the ticker's n rows.
    """
    w = Window.partitionBy("symbol")
    numbered = features.withColumns(
        {"row_no": F.row_number().over(w.orderBy("date")).cast("int"), "_n": F.count(F.lit(1)).over(w)}
    )
    return numbered.withColumn("part", F.expr(f"cast((row_no * {parts} + _n - 1) div _n as int)")).drop("_n")


def walk_forward_split(features: DataFrame, folds: int = 4) -> DataFrame:
    """Rolling-origin folds: (fold, symbol, date, row_no, split).

    A ticker's rows fall into ``folds + 1`` parts by date.  Fold k trains on the first k
    parts and tests on the next one; later rows are not in it.
    """
    parts = chronological_parts(features.select("symbol", "date"), folds + 1)
    first = F.greatest(F.col("part") - 1, F.lit(1))
    return parts.withColumn("fold", F.explode(F.sequence(first, F.lit(folds)))).select(
        "fold", "symbol", "date", "row_no", F.when(F.col("part") <= F.col("fold"), "train").otherwise("test").alias("split")
    )


def feature_drift(split: DataFrame, cols: list[str] = FULL_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature on training and on test rows.

    One row per (scope, symbol, feature): scope 'symbol' for every ticker, scope 'pooled'
    with symbol 'ALL' over all rows.
    """
    long = split.select(
        "symbol",
        "split",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("f"),
    ).select("symbol", "split", "f.*")
    statistics = []
    for part in ("train", "test"):
        x = F.when(F.col("split") == part, F.col("x"))
        statistics += [
            F.count_if(F.col("split") == part).alias(f"{part}_rows"),
            F.avg(x).alias(f"{part}_mean"),
            F.stddev_pop(x).alias(f"{part}_std"),
        ]
    columns = ["scope", "symbol", "feature", "train_rows", "test_rows", "train_mean", "train_std", "test_mean", "test_std"]
    own = long.groupBy("symbol", "feature").agg(*statistics).withColumn("scope", F.lit("symbol"))
    pooled = long.groupBy("feature").agg(*statistics).withColumns({"scope": F.lit("pooled"), "symbol": F.lit("ALL")})
    return own.select(*columns).unionByName(pooled.select(*columns))
