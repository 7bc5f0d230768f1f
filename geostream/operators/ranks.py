"""Exact nearest-rank percentiles per group without gathering a group in one task.

``percentile_disc`` and ``percentile`` buffer every value of a group in one
task, which does not scale when one group (a day, a key) holds terabytes. For
integer values (for example microseconds) the k-th smallest value of a group
can instead be found by narrowing: count values per coarse bucket, pick the
bucket holding rank k, then repeat with finer buckets inside it. Every step is
an aggregation with map-side combining; only per-bucket counts move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths for the narrowing passes; the last pass counts exact values.
DEFAULT_SHIFTS = (32, 16, 0)


def nearest_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: dict[str, float],
    shifts: Sequence[int] = DEFAULT_SHIFTS,
    extras: dict | None = None,
) -> DataFrame:
    """Per group: ``n`` and, for each name in ``probs``, the smallest value v with share(values <= v) >= p.

    ``value`` must be an integral (long) column; null values are ignored.
    ``extras`` maps output names to functions of the value column giving more
    aggregates (for example a maximum), computed in the same counting pass.
    """
    group = list(group)
    vals = df.select(*group, F.col(value).cast("long").alias("__v")).where(F.col("__v").isNotNull())
    more = [fn(F.col("__v")).alias(name) for name, fn in (extras or {}).items()]
    counts = vals.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *more)
    targets = None
    for name, p in probs.items():
        t = counts.select(
            *group,
            F.lit(name).alias("__name"),
            F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(float(p)))).cast("long").alias("__k"),
        )
        targets = t if targets is None else targets.unionByName(t)
    # Each target carries the bucket prefix it has narrowed to and the rank left inside it.
    state = targets.withColumn("__lo", F.lit(None).cast("long")).withColumn("__width", F.lit(None).cast("long"))
    prev_shift = None
    for shift in shifts:
        bucket = F.floor(F.col("__v") / F.lit(float(2**shift))).cast("long") if shift else F.col("__v")
        if prev_shift is None:
            cand = vals.select(*group, bucket.alias("__b"))
            hist = cand.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__c"))
            joined = hist.join(state, on=group, how="inner")
        else:
            parent = F.floor(F.col("__v") / F.lit(float(2**prev_shift))).cast("long")
            cand = vals.select(*group, parent.alias("__parent"), bucket.alias("__b"))
            wanted = state.select(*group, F.col("__lo").alias("__parent")).distinct()
            # Only rows inside a chosen parent bucket are counted at the finer level.
            hist = (
                cand.join(wanted, on=[*group, "__parent"], how="left_semi")
                .groupBy(*group, "__parent", "__b")
                .agg(F.count(F.lit(1)).alias("__c"))
            )
            joined = hist.join(state.withColumnRenamed("__lo", "__parent"), on=[*group, "__parent"], how="inner")
        w = Window.partitionBy(*group, "__name").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = joined.withColumn("__cum", F.sum("__c").over(w))
        chosen = ranked.where((F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__c") < F.col("__k")))
        state = chosen.select(
            *group,
            "__name",
            (F.col("__k") - (F.col("__cum") - F.col("__c"))).alias("__k"),
            F.col("__b").alias("__lo"),
            F.lit(None).cast("long").alias("__width"),
        )
        prev_shift = shift
    picked = state.groupBy(*group).pivot("__name", list(probs)).agg(F.first("__lo"))
    return counts.join(picked, on=group, how="left")
