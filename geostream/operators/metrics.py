"""Run metrics: message counts, elapsed time and rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.functions.timecols import seconds_between
from geostream.operators.codec import all_fields_null
from geostream.schema import LOCATION_FIELDS


def throughput(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: ``n_messages``, ``first_time``, ``last_time``, ``seconds`` and ``per_second``.

    Seconds are last minus first time with microsecond precision; the rate is
    null when they are equal. One aggregation pass, partial per task.
    """
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )
    seconds = seconds_between(F.unix_micros("last_time"), F.unix_micros("first_time"))
    return agg.withColumn("seconds", seconds).withColumn(
        "per_second", F.when(F.col("seconds") > 0, F.col("n_messages") / F.col("seconds"))
    )


def batch_row_counts(landed: DataFrame, batch_col: str = "batch_id", fields=None) -> DataFrame:
    """Rows and all-null rows per landed batch (all-null rows are malformed messages)."""
    null_row = all_fields_null(fields or LOCATION_FIELDS)
    return landed.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(null_row.cast("long")).alias("n_null_rows")
    )
