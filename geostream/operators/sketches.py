"""Bounded-memory summaries: frequent items and repeatable Bernoulli sampling.

Heavy hitters use the Misra-Gries summary (Misra and Gries, 1982), which is
mergeable (Agarwal et al., "Mergeable Summaries", 2012): each task keeps at most
``k`` counters while it streams its rows, the per-task summaries are summed by
key, and every count is an underestimate by at most N / (k + 1), where N is the
number of rows seen. Only ``k`` rows per task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.session import shared_root

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
        T.StructField("is_total", T.BooleanType(), False),
    ]
)


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count from all, keep the positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarise(k: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[column]
            total += len(values)
            batch_counts = values.dropna().value_counts()
            summary = _trim(summary.add(batch_counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64"), "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})], ignore_index=True)

    return run


def misra_gries(df: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """Merged Misra-Gries counters for ``column``: ``item, count_estimate, n_total``.

    ``n_total`` counts every row, null items included; each estimate is at most
    ``n_total / (k + 1)`` below the item's exact count.
    """
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(_summarise(k, column), _SUMMARY_SCHEMA)
    shared_root(df.sparkSession)
    # Written once: both the total and the counters are read from it.
    merged = parts.groupBy("item", "is_total").agg(F.sum("count").alias("count")).checkpoint()
    n_total = merged.where("is_total").agg(F.sum("count")).first()[0] or 0
    return merged.where("NOT is_total").select(
        "item", F.col("count").alias("count_estimate"), F.lit(int(n_total)).cast("long").alias("n_total")
    )


# log2 of the HLL sketch's register count: about 0.4 % relative standard error.
DISTINCT_SKETCH_LG_K = 16


def approx_distinct(column: str, lg_k: int = DISTINCT_SKETCH_LG_K):
    """Distinct count estimate from a DataSketches HLL sketch (as a double).

    The sketch keeps exact coupon lists while a group is small and switches to
    a fixed-size register array (2**lg_k) as it grows, so small groups are
    counted almost exactly and large ones within a fraction of a percent; the
    state per group never exceeds the array. The empty text is a value like any
    other (sketches skip it, so values are prefixed); nulls are not counted.
    """
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def bernoulli_keep(seed: int, fraction: float, *keys: str | Column) -> Column:
    """True for a repeatable pseudo-random ``fraction`` of rows, decided by a hash of ``keys`` and ``seed``.

    Each row is kept independently of partitioning and task retries.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(float(fraction))
