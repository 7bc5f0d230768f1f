"""Stateful stream operators: first-copy deduplication, and stop detection.

Deduplication keeps no state: each micro-batch lands the copy of each id with the
smallest (record time, partition, offset), and reading the table picks the
smallest among the batches. The result is the same however the topic was split
into batches, and no record is ever too late.

Stops need the order of a device's reports, which late records can change
anywhere in the past, so the stream lands valid points exactly once and stops
are derived from them with an ordered scan that stays parallel for a hot device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.functions.timecols import ntz_micros
from geostream.operators.sequence import fill_forward, with_previous
from geostream.schema import LOCATION_FIELDS

DEDUPE_COLUMNS = ["id", "partition", "offset", "record_time", *[f for f in LOCATION_FIELDS if f != "id"]]


def batch_winners(batch: DataFrame) -> DataFrame:
    """The copy of each non-null id with the smallest (record time, partition, offset)."""
    rest = [c for c in DEDUPE_COLUMNS if c != "id"]
    best = batch.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct(*rest), F.struct("record_time", "partition", "offset")).alias("r")
    )
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in rest])


def stops(points: DataFrame, bucket) -> DataFrame:
    """Maximal runs of two or more consecutive zero-speed reports per device.

    ``points`` has ``device_id``, ``event_time``, ``partition``, ``offset``,
    ``speed``, ``latitude`` and ``longitude``; order is (event time, partition,
    offset). Each stop gives its first and last event time, its points, and
    the position of its first report.
    """
    key, order = ["device_id"], ["event_time", "partition", "offset"]
    p = points.withColumn("is_zero", F.col("speed") == 0)
    p = with_previous(p, key=key, order=order, bucket=bucket, carry=["is_zero"])
    starts = F.col("is_zero") & ~F.coalesce(F.col("prev_is_zero"), F.lit(False))
    p = p.withColumn(
        "start", F.when(starts, F.struct("event_time", "partition", "offset", "latitude", "longitude"))
    )
    p = fill_forward(p, key=key, order=order, bucket=bucket, value="start", out="run")
    runs = p.where("is_zero").groupBy("device_id", "run").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("event_time").alias("stop_end")
    )
    return runs.where(F.col("n_points") >= 2).select(
        "device_id",
        F.col("run.event_time").alias("stop_start"),
        "stop_end",
        "n_points",
        F.col("run.latitude").alias("latitude"),
        F.col("run.longitude").alias("longitude"),
    )



def sessions(points: DataFrame, bucket, gap_micros: int) -> DataFrame:
    """Activity sessions per device: consecutive reports at most ``gap_micros`` apart share a session.

    ``points`` has ``device_id``, ``event_time``, ``partition`` and ``offset``.
    A report opens a session when it is the device's first or follows the
    previous report by more than the gap; every report then takes the start of
    the latest session opened at or before it. Both steps are bucketed ordered
    scans, so a device with most of the traffic still spreads over many tasks.
    """
    key, order = ["device_id"], ["event_time", "partition", "offset"]
    p = with_previous(points, key=key, order=order, bucket=bucket, carry=["event_time"])
    opens = F.col("prev_event_time").isNull() | (
        ntz_micros("event_time") - ntz_micros("prev_event_time") > F.lit(int(gap_micros))
    )
    p = p.withColumn("opened", F.when(opens, F.col("event_time")))
    p = fill_forward(p, key=key, order=order, bucket=bucket, value="opened", out="session_start")
    return p.groupBy("device_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("n_points")
    )
