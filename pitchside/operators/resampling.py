"""Bootstrap intervals of grouped means in one aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def poisson_weight(uniform: Column) -> Column:
    """A Poisson(1) count from a number drawn evenly from [0, 1)."""
    below = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(17)]
    return sum((uniform >= limit).cast("int") for limit in below)


def bootstrap_means(rows: DataFrame, group: str, value: str, resamples: int = 2000, seed: int = 0,
                    level: float = 0.95) -> DataFrame:
    """Per ``group``: the count ``n`` of its values, their ``mean`` and a bootstrap interval ``ci_low`` to ``ci_high``.

    A resample gives every value a Poisson weight instead of drawing values one by one, so each task adds
    up its own rows and only sums are shuffled. Weights are hashes of the group, the value, its
    copy and the resample: a rerun gives the same interval. Null groups and null values take no part.
    """
    counted = (rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
               .groupBy(group, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_copies")))
    # Resample 0 has every value once and gives the mean itself.
    drawn = (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
             .withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(resamples)))))
    uniform = F.pmod(F.xxhash64(group, "_v", "_copy", "_b", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    weight = F.when(F.col("_b") == 0, 1).otherwise(poisson_weight(uniform))
    sums = drawn.withColumn("_w", weight).groupBy(group, "_b").agg(
        F.sum("_w").alias("_n"), F.sum(F.col("_w") * F.col("_v")).alias("_sum"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    whole = Window.partitionBy(group)
    of_all = lambda column: F.max(F.when(F.col("_b") == 0, column)).over(whole)
    sums = sums.withColumn("n", of_all(F.col("_n"))).withColumn("mean", of_all(F.col("_sum") / F.col("_n")))
    # Deviations from the mean, not a ratio of sums: the number of values drawn varies, and must not widen the interval.
    shifted = F.col("mean") + (F.col("_sum") - F.col("mean") * F.col("_n")) / F.col("n")
    mean_of = F.when(F.col("_b") > 0, F.least(F.greatest(shifted, "_min"), "_max"))
    tail = (1 - level) / 2
    bounds = sums.groupBy(group, "n", "mean").agg(F.percentile(mean_of, [tail, 1 - tail]).alias("_q"))
    return bounds.select(group, "n", "mean", F.least(F.col("_q")[0], "mean").alias("ci_low"),
                         F.greatest(F.col("_q")[1], "mean").alias("ci_high"))
