"""Event-time aggregations over the topic stream.

Each function maps a (streaming or static) DataFrame of decoded records to an
aggregate; the caller picks the output mode and sink. Event times are the
zone-less UTC times parsed from the payload. Without a watermark every late
record still updates its window; with one, Spark drops records older than the
watermark and can evict finished windows from state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.functions.timecols import instant_of, parse_event_time, zoneless_of
from geostream.functions.vehicle import known_vehicle_type
from geostream.operators.sketches import approx_distinct


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` (zone-less) parsed from the payload's ``timestamp``; unparsable rows get null."""
    return decoded.withColumn("event_time", parse_event_time("timestamp"))


def _flat_window(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys,
        *[c for c in df.columns if c not in ("window", *keys)],
    )


def counts_by_type(decoded: DataFrame, length: str = "1 hour") -> DataFrame:
    """Records per raw vehicle type in tumbling event-time windows (no lateness limit)."""
    d = with_event_time(decoded).where(F.col("event_time").isNotNull() & F.col("vehicle_type").isNotNull())
    agg = d.groupBy(F.window("event_time", length), "vehicle_type").agg(F.count(F.lit(1)).alias("n_records"))
    return _flat_window(agg, "vehicle_type")


def counts_by_type_with_watermark(decoded: DataFrame, lateness: str = "10 minutes", length: str = "1 hour") -> DataFrame:
    """Like ``counts_by_type``, dropping records that arrive later than the ``lateness`` watermark allows.

    Watermarks need an instant, so the window runs on the event time read as
    UTC and its bounds are turned back into zone-less times.
    """
    d = with_event_time(decoded).where(F.col("event_time").isNotNull() & F.col("vehicle_type").isNotNull())
    d = d.withColumn("event_instant", instant_of("event_time")).withWatermark("event_instant", lateness)
    agg = d.groupBy(F.window("event_instant", length), "vehicle_type").agg(F.count(F.lit(1)).alias("n_records"))
    return agg.select(
        zoneless_of("window.start").alias("window_start"),
        zoneless_of("window.end").alias("window_end"),
        "vehicle_type",
        "n_records",
    )


def speed_by_known_type(points: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Count, mean and max speed per known vehicle type in sliding event-time windows."""
    p = points.withColumn("vehicle_type", known_vehicle_type("vehicle_type")).where(F.col("vehicle_type").isNotNull())
    agg = p.groupBy(F.window("event_time", length, slide), "vehicle_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("speed").cast("double")).alias("avg_speed"),
        F.max(F.col("speed").cast("double")).alias("max_speed"),
    )
    return _flat_window(agg, "vehicle_type")


def approx_active_devices(decoded: DataFrame, length: str = "1 hour") -> DataFrame:
    """Records and an HLL-sketch estimate of distinct devices per event-time window.

    The state per window is one bounded sketch, however many devices report.
    """
    d = with_event_time(decoded).where(F.col("event_time").isNotNull() & F.col("device_id").isNotNull())
    agg = d.groupBy(F.window("event_time", length)).agg(
        F.count(F.lit(1)).alias("n_records"),
        approx_distinct("device_id").alias("n_devices_estimate"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "n_records", "n_devices_estimate")


def latest_position(points: DataFrame) -> DataFrame:
    """Per device: the position of its record with the greatest (event time, record time, partition, offset).

    ``max_by`` keeps one candidate per device in state, so a late record with
    an older event time never replaces a newer position.
    """
    newest = F.max_by(
        F.struct("event_time", "latitude", "longitude", "speed"),
        F.struct("event_time", "record_time", "partition", "offset"),
    )
    agg = points.groupBy("device_id").agg(newest.alias("p"), F.count(F.lit(1)).alias("n_records"))
    return agg.select(
        "device_id", F.col("p.event_time").alias("event_time"), F.col("p.latitude").alias("latitude"),
        F.col("p.longitude").alias("longitude"), F.col("p.speed").alias("speed"), "n_records",
    )


def sessions(points: DataFrame, gap: str = "10 minutes", lateness: str | None = None) -> DataFrame:
    """Activity sessions per device that end after more than ``gap`` of silence.

    Spark's session windows merge events at most ``gap`` apart. With
    ``lateness`` a watermark lets Spark emit each closed session once in
    append mode. Without it, the only streaming output mode is complete, which
    rewrites every session each batch; for unbounded lateness at scale, land
    the points and use ``streaming.stateful.sessions`` instead.
    """
    p = points
    time_col = "event_time"
    if lateness is not None:
        p = p.withColumn("event_instant", instant_of("event_time")).withWatermark("event_instant", lateness)
        time_col = "event_instant"
    agg = p.groupBy("device_id", F.session_window(time_col, gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return agg.select("device_id", "session_start", "session_end", "n_points")
