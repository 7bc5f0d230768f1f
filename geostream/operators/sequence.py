"""Ordered scans within a key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; a device that sends a third of all messages would then sort a third of
the data in one task. Here each key's rows are cut into buckets of the order
column (for example one minute of event time, or 2**20 offsets). Windows run
per (key, bucket), which bounds the rows one task sorts, and a small per-bucket
summary carries the last row of each bucket into the first row of the next
non-empty bucket. The summary has one row per non-empty (key, bucket), so its
own window per key is small.

The bucket must not decrease when the order columns increase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _ordered(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


_K = "__key"


def _stitch(d: DataFrame, summary: DataFrame, value: str) -> DataFrame:
    """Left-join the per-bucket ``value`` onto ``d`` by (key struct, bucket).

    The rows are already hash-partitioned by exactly these columns for the
    window, so only the small summary side moves. The key is one struct, in
    which null fields compare equal: a null key is a key like any other.
    """
    return d.join(summary.select(_K, _B, value), on=[_K, _B], how="left")


def _numbered(df: DataFrame, key: list[str], order: list[str], bucket: Column) -> tuple[DataFrame, Window]:
    """Rows with their bucket, position ``__rn`` and bucket size ``__n`` within (key, bucket)."""
    d = df.withColumn(_B, bucket).withColumn(_K, F.struct(*key))
    w = Window.partitionBy(_K, _B).orderBy(*_ordered(order))
    d = d.withColumn("__rn", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(_K, _B)))
    return d, w


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``<prefix><c>`` for each carried column: its value on the previous row of the same key.

    Columns in ``following`` are also taken from the next row, as ``next_<c>``.
    Rows are ordered by ``order`` within ``key``; the first row of a key has no
    previous values and the last no next ones (null).
    The bucket summary is taken from the same windowed rows (each bucket's last
    row), so both branches read one shuffle of the input.
    """
    key, order, carry = list(key), list(order), list(carry)
    d, w = _numbered(df, key, order, bucket)
    for c in carry:
        d = d.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    ends = [F.struct(*[F.col(c).alias(c) for c in carry]).alias("__last")]
    wb = Window.partitionBy(_K).orderBy(F.col(_B).asc())
    around = [F.lag("__last").over(wb).alias("last")]
    if following:
        for c in following:
            d = d.withColumn(f"next_{c}", F.lead(c).over(w))
        d = d.withColumn("__first", F.first(F.struct(*following)).over(w))
        ends.append(F.col("__first"))
        around.append(F.lead("__first").over(wb).alias("first"))
    summary = d.where(F.col("__rn") == F.col("__n")).select(_K, _B, *ends)
    d = _stitch(d.drop("__first"), summary.select(_K, _B, F.struct(*around).alias("__around")), "__around")
    is_first, is_last = F.col("__rn") == 1, F.col("__rn") == F.col("__n")
    for c in carry:
        d = d.withColumn(f"{prefix}{c}", F.when(is_first, F.col(f"__around.last.{c}")).otherwise(F.col(f"{prefix}{c}")))
    for c in following:
        d = d.withColumn(f"next_{c}", F.when(is_last, F.col(f"__around.first.{c}")).otherwise(F.col(f"next_{c}")))
    return d.drop("__rn", "__n", "__around", _B, _K)


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the row's number within its key, from 1 in the given order."""
    d, _ = _numbered(df, list(key), list(order), bucket)
    earlier = Window.partitionBy(_K).orderBy(F.col(_B).asc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.where(F.col("__rn") == F.col("__n")).select(_K, _B, F.sum("__n").over(earlier).alias("__before"))
    d = _stitch(d, sizes, "__before")
    number = F.col("__rn") + F.coalesce("__before", F.lit(0))
    return d.withColumn(out, number.cast("long")).drop("__before", "__rn", "__n", _B, _K)


def fill_forward(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of the same key (null if none)."""
    key, order = list(key), list(order)
    d, w = _numbered(df, key, order, bucket)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn(out, F.last(value, ignorenulls=True).over(running))
    # Each bucket's last row carries the bucket's last non-null value (or null).
    tail = d.where(F.col("__rn") == F.col("__n")).select(_K, _B, F.col(out).alias("__tail"))
    wb = (
        Window.partitionBy(_K)
        .orderBy(F.col(_B).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = tail.select(_K, _B, F.last("__tail", ignorenulls=True).over(wb).alias("__carry"))
    d = _stitch(d, carried, "__carry")
    return d.withColumn(out, F.coalesce(F.col(out), F.col("__carry"))).drop("__carry", "__rn", "__n", _B, _K)
