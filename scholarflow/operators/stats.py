"""Counts, profiles, histograms, percentiles and category shares.

Every statistic is one aggregate with partial (map-side) aggregation. Only
scalars of fixed size (a handful of numbers) return to the driver, where they
parameterize the next distributed step (for example the bin width of a histogram).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarflow.config import written


def row_counts(df: DataFrame, **predicates: Column) -> DataFrame:
    """One row: ``total`` plus one conditional count per named predicate."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )


def profile(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of a numeric column (NULLs ignored)."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def grouped_profile(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: rows, rows with a known value, mean and max of the value."""
    c = F.col(col)
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(c).alias("known"),
        F.avg(c).cast("double").alias("mean_citations"),
        F.max(c).alias("max_citations"),
    )


def histogram_edges(n: int, lo: float, hi: float, q25: float, q75: float) -> tuple[int, float]:
    """Number of equal-width bins and the range, choosing the narrower of the
    Sturges and Freedman-Diaconis widths (the latter floored at range/(2*sqrt(n)))."""
    rng = float(hi - lo)
    if rng == 0:
        return 1, 0.0
    sturges = rng / (math.log2(n) + 1.0)
    fd = max(2.0 * (q75 - q25) / (n ** (1.0 / 3.0)), rng / (2.0 * math.sqrt(n)))
    width = min(sturges, fd)
    return int(math.ceil(rng / width)), rng


def histogram(spark: SparkSession, df: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram ``(bin, lo, hi, count)`` with an automatic width.

    Values are first reduced to (value, frequency), which is bounded by the number
    of distinct values; quartiles interpolate linearly at p*(n-1). Bin i spans
    [min + i*range/bins, min + (i+1)*range/bins); the last bin also holds the
    maximum. Empty bins are listed; no values give no rows.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    freq = values.groupBy("v").agg(F.count(F.lit(1)).alias("f"))
    stats = freq.agg(
        F.sum("f").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile("v", F.lit(0.25), F.col("f")).alias("q25"),
        F.percentile("v", F.lit(0.75), F.col("f")).alias("q75"),
    ).first()
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    n, lo, hi = int(stats["n"]), float(stats["lo"]), float(stats["hi"])
    bins, rng = histogram_edges(n, lo, hi, float(stats["q25"]), float(stats["q75"]))
    if bins == 1:
        counted = freq.agg(F.lit(0).alias("bin"), F.sum("f").alias("count"))
    else:
        start = F.lit(lo) + F.col("_i").cast("double") * F.lit(rng) / F.lit(float(bins))
        end = F.lit(lo) + (F.col("_i") + 1).cast("double") * F.lit(rng) / F.lit(float(bins))
        guess = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(rng)).cast("int"), F.lit(bins - 1))
        # Move the guess by one where floating point put the value across an edge
        # computed exactly as the bin bounds are.
        located = (
            freq.withColumn("_i", guess)
            .withColumn("_i", F.when(F.col("v") < start, F.col("_i") - 1).otherwise(F.col("_i")))
            .withColumn("_i", F.when((F.col("v") >= end) & (F.col("_i") < bins - 1), F.col("_i") + 1).otherwise(F.col("_i")))
        )
        counted = located.groupBy(F.col("_i").alias("bin")).agg(F.sum("f").alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo_edge = F.lit(lo) + F.col("bin").cast("double") * F.lit(rng) / F.lit(float(bins))
    hi_edge = F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(rng) / F.lit(float(bins))
    if bins == 1:
        lo_edge, hi_edge = F.lit(lo), F.lit(hi)
    return (
        spine.join(counted, "bin", "left")
        .select(
            "bin",
            lo_edge.alias("lo"),
            hi_edge.alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def approx_percentiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability with an observed value whose rank is within
    1/accuracy of it (Greenwald-Khanna sketches merged across partitions)."""
    qs = df.agg(F.percentile_approx(F.col(col), list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return (
        qs.where(F.col("q").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("p").cast("double"), F.col("value").cast("bigint"))
    )


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-NULL values."""
    return df.agg(F.approx_count_distinct(col, rsd).alias("authors"))


def category_share(df: DataFrame, col: str) -> DataFrame:
    """Count per value and its percentage of all rows.

    The total is the sum of the (few) group counts, taken with a window over the
    already-aggregated rows, so the base table is scanned once.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(col, "count", (F.lit(100.0) * F.col("count") / total).alias("pct"))


def top_categories(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The k most frequent values, ties to the smaller value, with a 1-based rank."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return rank_by(counts, "count", col, k)


def rank_by(df: DataFrame, score: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``score`` descending, ties to the smaller ``key``,
    with a 1-based ``rank``.

    Sort and limit stay adjacent, so Spark plans a top-k (TakeOrderedAndProject)
    rather than a full sort; the rank window then runs over at most k rows.
    """
    order = [F.col(score).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)



def numbered(df: DataFrame, *order: str | Column, into: str = "position") -> DataFrame:
    """All rows with their place in the given order, from 0, without sorting them in one task.

    The rows are sorted over all tasks; only one count per partition is summed up.
    """
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(into, F.col("_start") + place).drop("_at", "_part", "_start")
