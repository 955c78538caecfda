"""Mixing sources to target weights by Poisson replication.

A source that holds share s of the documents and should hold weight w of the mix repeats
each document r = size * w / s times on average.  Each document draws its count from a
Poisson distribution with mean r by inverting the distribution function at a uniform number
hashed from the document and a seed, so a rerun draws the same mix and no source is
gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.texts import stage

#: A larger mean is drawn as a sum of independent counts with at most this mean each.
LARGEST_MEAN = 8.0
#: P(count > 48) is below 1e-20 at that mean, under what a 53-bit uniform number can show.
LARGEST_COUNT = 48


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(2**53))


def poisson_count(mean: Column, uniform_number: Column) -> Column:
    """Smallest k whose Poisson distribution function reaches ``uniform_number``."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("k"))

    def step(s: Column, i: Column) -> Column:
        p = s["p"] * mean / i
        passed = s["below"] < uniform_number
        return F.struct(
            p.alias("p"), (s["below"] + p).alias("below"), F.when(passed, i).otherwise(s["k"]).alias("k")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, step, lambda s: s["k"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None, source_column: str, size: float) -> DataFrame:
    """(source, rate): mean repetitions that bring each source to its weight.

    Without ``weights``, a source weighs the square root of its number of documents, which
    lifts small sources.  A source that ``weights`` doesn't name has weight 0.
    """
    counts = documents.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.sqrt("rows"))
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
        weight = F.lit(0.0) if named is None else F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0))
        weighed = counts.withColumn("weight", weight.cast("double"))
    weighed = stage(weighed, "source-weights")
    rows, weight = weighed.agg(F.sum("rows"), F.sum("weight")).first()
    rate = F.col("weight") * F.lit(size * rows / weight if weight else 0.0) / F.col("rows")
    return weighed.select("source", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    size: float = 1.0,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """``documents`` repeated to the target weights, all columns kept, in random order.

    ``size`` is the expected number of rows of the mix as a multiple of the input's.  A null
    source is a source of its own, named "" in ``weights``.  Rows equal in every
    column draw equal counts.  The result has its partitions, and the rows in
    them, in the order of a hash, so any run of rows is a random part of the mix.
    """
    rates = repetition_rates(documents, weights, source_column, size)
    rows = documents.select(F.struct("*").alias("row"), F.col(source_column).alias("source"))
    # The rates lie in a written table, so Spark knows their size: it broadcasts them if they
    # are small, and otherwise splits the rows of large sources over many tasks.
    joined = rows.join(rates, rows["source"].eqNullSafe(rates["source"])).select(
        "row", "rate", F.xxhash64("row", F.lit(seed)).alias("key")
    )
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    counts = F.transform(
        F.sequence(F.lit(1), parts), lambda i: poisson_count(F.col("rate") / parts, uniform(F.col("key"), i))
    )
    copies = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return (
        joined.withColumn("copies", copies)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("place", F.xxhash64("key", F.lit("place"), "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*")
    )
