"""Streaming jobs over the topic: event-time windows, per-device state, deduplication.

Each job reads the topic as a stream, runs until everything available is
processed, and returns its final result read back from the job's output
folder. ``folder`` names it and holds the checkpoint too: a later run with the
same folder reads only what has come since and returns the result over
everything. Without it each run has a new one under the shared checkpoint
folder. Output is written per micro-batch id, so a restarted job never lands a
batch twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.functions.timecols import iso_text_from_micros, ntz_micros, parse_event_time
from geostream.operators import topic as tv
from geostream.operators.codec import payload_text
from geostream.plans.device_reports import minute_bucket
from geostream.sources.tables import topic_transport
from geostream.session import run_folder
from geostream.sources.sink import read_current, switch_version
from geostream.sources.transport import Transport, read_topic, write_topic
from geostream.streaming import event_time as et
from geostream.streaming.sinks import batch_ids, batch_writer, read_batches, read_changelog, run_stream, snapshot_batch
from geostream.streaming.stateful import DEDUPE_COLUMNS, batch_winners, stops
from geostream.streaming.stateful import sessions as stateful_sessions

SESSION_GAP_MICROS = 10 * 60 * 1_000_000


def _stream(spark: SparkSession, data_dir: str, transport: Transport | None) -> DataFrame:
    return read_topic(spark, transport or topic_transport(spark, data_dir), streaming=True)


def _changelog_job(spark, name, result: DataFrame, key, folder: str | None) -> DataFrame:
    run = folder or run_folder(spark, name)
    run_stream(result, batch_writer(f"{run}/changes"), f"{run}/checkpoint", "update")
    return read_changelog(spark, f"{run}/changes", key, result.schema)


def vehicle_type_counts_tumbling(spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """Records per raw vehicle type in one-hour event-time windows; late records update their window."""
    decoded = tv.decoded(_stream(spark, data_dir, transport))
    result = _changelog_job(spark, "type-counts", et.counts_by_type(decoded), ["window_start", "vehicle_type"], folder)
    return result.select("window_start", "window_end", "vehicle_type", "n_records")


def windowed_counts_with_watermark(
    spark: SparkSession, data_dir: str, lateness: str = "10 minutes", transport: Transport | None = None, folder: str | None = None
) -> DataFrame:
    """One-hour counts per vehicle type, dropping records later than a ``lateness`` watermark allows."""
    decoded = tv.decoded(_stream(spark, data_dir, transport))
    result = et.counts_by_type_with_watermark(decoded, lateness)
    merged = _changelog_job(spark, "type-counts-watermark", result, ["window_start", "vehicle_type"], folder)
    return merged.select("window_start", "window_end", "vehicle_type", "n_records")


def sliding_speed_by_type(spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """Count, mean and max speed per known vehicle type in 10-minute windows sliding by 5 minutes."""
    points = tv.valid_points(_stream(spark, data_dir, transport))
    result = _changelog_job(spark, "sliding-speed", et.speed_by_known_type(points), ["window_start", "vehicle_type"], folder)
    return result.select("window_start", "window_end", "vehicle_type", "n", "avg_speed", "max_speed")


def stream_approx_active_devices(spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """Per event-time hour: records and an HLL estimate of distinct devices, with a fixed-size state per hour."""
    decoded = tv.decoded(_stream(spark, data_dir, transport))
    return _changelog_job(spark, "active-devices", et.approx_active_devices(decoded), ["window_start"], folder)


def device_latest_position(spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """The latest known position of every device, upserted per micro-batch."""
    points = tv.valid_points(_stream(spark, data_dir, transport))
    return _changelog_job(spark, "latest-position", et.latest_position(points), ["device_id"], folder)


POSITION_FIELDS = ["event_time", "latitude", "longitude", "speed"]


def _newest_positions(rows: DataFrame, *also: Column) -> DataFrame:
    newest = F.max_by("position", "seen").alias("position")
    return rows.groupBy("device_id").agg(newest, F.max("seen").alias("seen"), *also)


def publish_position_changes(spark: SparkSession, source: Transport, target: Transport, folder: str, run_day: dt.date) -> int:
    """Bring every device's latest position up to date from new records and publish the changed ones.

    ``folder`` keeps the checkpoint and the table of latest positions between
    runs, so a run reads only what has come since the last. One message is sent
    for each device whose event time, position or speed differs from the table,
    keyed by ``device_id``. Returns how many were sent. The table moves on after
    the messages are out: a run that fails before that sends them when repeated.
    """
    points = tv.valid_points(read_topic(spark, source)).select(
        "device_id", F.struct(*POSITION_FIELDS).alias("position"), F.struct("event_time", "record_time", "partition", "offset").alias("seen")
    )
    batches, table = f"{folder}/batches", f"{folder}/positions"
    write = batch_writer(batches)
    run_stream(points, lambda batch, batch_id: write(_newest_positions(batch), batch_id), f"{folder}/checkpoint", "append")
    ids, done = batch_ids(spark, batches), snapshot_batch(spark, table)
    if not ids or ids[-1] == done:
        return 0
    rows = read_batches(spark, batches, points.schema).withColumn("known", F.lit(False))
    if done is not None:
        rows = rows.where(F.col("batch_id") > done).drop("batch_id").unionByName(
            read_current(spark, table).drop("changed").withColumn("known", F.lit(True))
        )
    merged = _newest_positions(rows, F.max(F.when(F.col("known"), F.col("position"))).alias("before"))
    version = f"{table}/v-{ids[-1]}-{uuid.uuid4().hex[:8]}"
    merged.select("device_id", "position", "seen", (~F.col("position").eqNullSafe(F.col("before"))).alias("changed")).write.parquet(version)
    changed = spark.read.parquet(version).where("changed").select("device_id", "position.*")
    n = changed.count()
    if n:
        body = F.struct(
            F.lit(run_day.isoformat()).alias("run_day"), "device_id",
            iso_text_from_micros(ntz_micros("event_time")).alias("event_time"), *POSITION_FIELDS[1:],
        )
        write_topic(changed.select(F.col("device_id").cast("binary").alias("key"), F.to_json(body).cast("binary").alias("value")), target)
    switch_version(spark, table, version)
    return n


def read_position_changes(spark: SparkSession, target: Transport) -> DataFrame:
    """The messages that ``publish_position_changes`` sent, decoded."""
    schema = "run_day date, device_id string, event_time string, latitude float, longitude float, speed float"
    sent = read_topic(spark, target, streaming=False).select(F.inline(F.array(F.from_json(payload_text("value"), schema))))
    return sent.withColumn("event_time", parse_event_time("event_time"))


def device_sessions(
    spark: SparkSession, data_dir: str, lateness: str | None = None, transport: Transport | None = None, folder: str | None = None
) -> DataFrame:
    """Activity sessions per device, split after more than 10 minutes without a report.

    Without ``lateness`` every late report is honoured: the stream lands valid
    points exactly once and sessions are derived from all landed points with
    bucketed ordered scans (no task holds a whole device, and no batch rewrites
    the whole session table). With ``lateness``, Spark's session windows run in
    append mode behind a watermark and emit each session once it has closed.
    """
    points = tv.valid_points(_stream(spark, data_dir, transport))
    run = folder or run_folder(spark, "sessions")
    if lateness is None:
        cols = points.select("device_id", "event_time", "partition", "offset")
        run_stream(cols, batch_writer(f"{run}/points"), f"{run}/checkpoint", "append")
        landed = read_batches(spark, f"{run}/points", cols.schema).drop("batch_id")
        result = stateful_sessions(landed, minute_bucket(), SESSION_GAP_MICROS)
        return result.select("device_id", "session_start", "session_end", "n_points")
    result = et.sessions(points, "10 minutes", lateness)
    run_stream(result, batch_writer(f"{run}/sessions"), f"{run}/checkpoint", "append")
    return read_batches(spark, f"{run}/sessions", result.schema).drop("batch_id")


def device_stop_events(spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """Runs of two or more consecutive zero-speed reports per device.

    The stream lands valid points exactly once; stops are then derived from
    all landed points, so late records are placed where they belong.
    """
    points = tv.valid_points(_stream(spark, data_dir, transport)).select(
        "device_id", "event_time", "partition", "offset", "speed", "latitude", "longitude"
    )
    run = folder or run_folder(spark, "stops")
    run_stream(points, batch_writer(f"{run}/points"), f"{run}/checkpoint", "append")
    landed = read_batches(spark, f"{run}/points", points.schema).drop("batch_id")
    return stops(landed, minute_bucket())


def dedupe_messages_stream(
    spark: SparkSession, data_dir: str, transport: Transport | None = None, folder: str | None = None
) -> DataFrame:
    """Land the topic with each event id once (its first copy); retries and reused ids are dropped."""
    decoded = tv.decoded(_stream(spark, data_dir, transport)).select(*DEDUPE_COLUMNS)
    run = folder or run_folder(spark, "dedupe")
    write = batch_writer(f"{run}/landed")
    run_stream(decoded, lambda batch, batch_id: write(batch_winners(batch), batch_id), f"{run}/checkpoint", "append")
    landed = batch_winners(read_batches(spark, f"{run}/landed", decoded.schema))
    return landed.select(*[c for c in DEDUPE_COLUMNS if c != "record_time"])
