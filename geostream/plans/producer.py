"""Producer-side jobs: deriving and generating events, serving produce requests,
and checking deliveries against the topic and the landed table."""

from __future__ import annotations

import logging
import secrets
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geostream.functions import hashing, rules
from geostream.functions.requests import request_outcome_col
from geostream.functions.timecols import iso_text_from_micros, utc_date
from geostream.operators import topic as tv
from geostream.operators.codec import decode
from geostream.schema import ENVELOPE_WITH_HEADERS_SCHEMA, LOCATION_FIELDS
from geostream.session import run_folder
from geostream.sources.tables import DELIVERY_REPORTS, EVENTS, PRODUCE_REQUESTS, read_table
from geostream.sources.transport import Transport, folder_transport, read_topic, write_topic
from geostream.plans.landed_reports import landed_table
from geostream.plans.topic_reports import topic_table

log = logging.getLogger("geostream.producer")

EVENT_SEED = 42
# Rows generated per task-sized chunk when a request asks for many messages.
GENERATION_CHUNK = 1 << 20


def locations_from_events(spark: SparkSession, data_dir: str, seed: int = EVENT_SEED) -> DataFrame:
    """One repeatable location event per ``events`` row, from hash formulas keyed on ``event_id``.

    ``device_id`` is keyed on ``user_id``, so a user's events share a device.
    """
    ev = read_table(spark, data_dir, EVENTS)
    return ev.select("event_id", *hashing.location_columns("event_id", seed, F.col("ts"), device_key="user_id"))


def generate_locations(spark: SparkSession, n: int = 10, seed: int = EVENT_SEED, start=None, step_micros: int = 1000) -> DataFrame:
    """``n`` synthetic, valid location events (64-bit numbers), as the producer draws them.

    Row ``i`` gets hash-derived values keyed on ``i`` (a new device per event),
    and event time ``start + i * step_micros`` (default: now, UTC). The result
    does not depend on partitioning, so it is the same on any cluster.
    """
    if int(n) < 1:
        raise ValueError("n must be a positive integer")
    t0 = F.unix_micros(F.current_timestamp()) if start is None else F.unix_micros(F.lit(start))
    rows = spark.range(int(n)).withColumnRenamed("id", "i")
    fields = hashing.location_columns("i", seed, F.lit(None))
    fields[1] = iso_text_from_micros(t0 + F.col("i") * F.lit(int(step_micros))).alias("timestamp")
    return rows.select(*fields)


def generate_location_stream(spark: SparkSession, rows_per_batch: int = 10, seed: int = EVENT_SEED) -> DataFrame:
    """An unbounded stream of synthetic events from Spark's ``rate-micro-batch`` source."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)).load()
    fields = hashing.location_columns("value", seed, F.lit(None))
    fields[1] = iso_text_from_micros(F.unix_micros("timestamp")).alias("timestamp")
    return rate.select(*fields)


def validate_produce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw produce request: accepted or not, the message count, and the endpoint's status."""
    req = read_table(spark, data_dir, PRODUCE_REQUESTS)
    j = req.select("request_id", request_outcome_col("content_type", "body").alias("j"))
    return j.select(
        "request_id",
        (F.col("j.status") == 200).alias("accepted"),
        F.col("j.num_messages").alias("num_messages"),
        F.col("j.status").alias("status"),
    )


def generate_for_requests(accepted: DataFrame, seed: int, chunk: int = GENERATION_CHUNK, tasks: int | None = None) -> DataFrame:
    """``num_messages`` new events per request: ``request_id`` plus the nine fields (64-bit numbers).

    Each request is cut into chunks of at most ``chunk`` rows, and the chunks
    are spread over ``tasks`` partitions (an explicit count, which adaptive
    execution keeps) before the rows are expanded, so one huge request or many
    small ones never pile into one task. Values derive from a hash of (seed,
    request id, index): a retried task regenerates the same events, and ids are
    distinct UUID v4 texts.
    """
    n = F.col("num_messages")
    chunks = accepted.select(
        "request_id",
        F.unix_micros("received_at").alias("t0"),
        n.alias("n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("c"),
    )
    if tasks is None:
        tasks = accepted.sparkSession.sparkContext.defaultParallelism
    rows = chunks.repartition(max(1, int(tasks)), "request_id", "c").select(
        "request_id",
        "t0",
        F.explode(
            F.sequence(F.col("c") * chunk, F.least(F.col("c") * chunk + chunk, F.col("n")) - 1)
        ).alias("i"),
    )
    key = F.concat_ws(":", F.col("request_id").cast("string"), F.col("i").cast("string"))
    fields = hashing.location_columns(key, seed, F.lit(None))
    fields[1] = iso_text_from_micros(F.col("t0") + F.col("i")).alias("timestamp")
    return rows.select("request_id", *fields)


def generation_tasks(accepted: DataFrame, rows_per_task: int = 1_000_000) -> int:
    """Partitions for generating the accepted requests' events: about ``rows_per_task`` rows each."""
    total = accepted.agg(F.sum("num_messages")).first()[0] or 0
    return max(accepted.sparkSession.sparkContext.defaultParallelism, -(-int(total) // rows_per_task))


def produce_locations(
    spark: SparkSession,
    data_dir: str,
    topic_path: str | None = None,
    seed: int | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Serve produce requests: validate each, generate its events, validate them, publish keyed JSON messages.

    Publishing goes through ``write_topic`` (a failed send fails the job), into a
    folder (``topic_path``) or any ``transport``, Kafka included.
    Messages per request and the run's rate are logged. Returns the published
    records read back: ``request_id`` (from the record header), ``key``, ``value``.
    """
    seed = secrets.randbits(62) if seed is None else seed
    req = read_table(spark, data_dir, PRODUCE_REQUESTS)
    outcomes = req.select("request_id", "received_at", request_outcome_col("content_type", "body").alias("j"))
    accepted = outcomes.where(F.col("j.status") == 200).select(
        "request_id", "received_at", F.col("j.num_messages").alias("num_messages")
    )
    events = generate_for_requests(accepted, seed, tasks=generation_tasks(accepted))
    messages = _encode_with_request(events)
    obs = Observation("produce")
    observed = messages.observe(obs, F.count(F.lit(1)).alias("n"))
    run = topic_path or f"{run_folder(spark, 'produced')}/topic"
    transport = transport or folder_transport(run, schema=ENVELOPE_WITH_HEADERS_SCHEMA)
    started = time.monotonic()
    write_topic(observed, transport)
    seconds = time.monotonic() - started
    n = int(obs.get["n"])
    log.info("published %s messages in %.2f s (%.1f messages/s)", n, seconds, n / seconds if seconds else float("nan"))
    source = transport.with_options(includeHeaders="true") if transport.kind == "kafka" else transport
    published = read_topic(spark, source, streaming=False)
    header = F.filter("headers", lambda h: h["key"] == F.lit("request_id"))[0]["value"]
    records = published.select(header.cast("string").cast("long").alias("request_id"), "key", "value")
    write_request_report(records, seconds, f"{run.rstrip('/')}_report")
    return records


def write_request_report(records: DataFrame, seconds: float, path: str) -> None:
    """Messages, seconds and messages per second per request, written to ``path``.

    All requests are served by one distributed write, so each request's
    seconds are that write's wall time.
    """
    report = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_messages")).select(
        "request_id",
        "n_messages",
        F.lit(float(seconds)).alias("seconds"),
        (F.col("n_messages") / F.lit(float(seconds) if seconds > 0 else None)).alias("per_second"),
    )
    report.write.mode("overwrite").parquet(path)


def _encode_with_request(events: DataFrame) -> DataFrame:
    """Keyed messages with a ``request_id`` header, as the Kafka sink accepts them.

    Every event is checked against the producer's rules in the same projection
    that encodes it; a broken one fails the job instead of being published.
    """
    json_text = F.to_json(F.struct(*[F.col(f) for f in LOCATION_FIELDS]), {"ignoreNullFields": "false"})
    body = F.when(rules.is_valid(), json_text).otherwise(F.raise_error(F.lit("generated an invalid location event")))
    header = F.array(F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value")))
    return events.select(
        F.col("id").cast("binary").alias("key"), body.cast("binary").alias("value"), header.alias("headers")
    )


def delivery_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed deliveries per UTC day and error text, with distinct keys and the day's failure rate."""
    r = read_table(spark, data_dir, DELIVERY_REPORTS).withColumn("day", utc_date("reported_at"))
    per_day = r.groupBy("day").agg(F.count(F.lit(1)).alias("n_reports"))
    failed = r.where(F.col("error").isNotNull()).groupBy("day", "error").agg(
        F.count(F.lit(1)).alias("n_failed"), F.count_distinct("key").alias("n_keys")
    )
    return failed.join(per_day, on="day").select(
        "day", "error", "n_failed", "n_keys", (F.col("n_failed") / F.col("n_reports")).alias("failure_rate")
    )


def reconcile_produced_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did every delivered event reach the topic intact and land? Plus topic records nobody reported.

    Successful reports are matched to topic records by (partition, offset);
    unmatched records with a key are listed as 'unreported'. Landed rows are
    counted per id.
    """
    reports = read_table(spark, data_dir, DELIVERY_REPORTS).where(F.col("error").isNull()).select(
        "report_id", F.col("key").alias("r_key"), F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset")
    )
    topic = decode(
        tv.with_record_time(topic_table(spark, data_dir)), keep=("partition", "offset", "key"), numbers="double"
    )
    topic = topic.select(
        "partition", "offset", F.col("key").cast("string").alias("t_key"), F.col("id").alias("t_id"),
        rules.is_valid().alias("t_valid"),
    )
    j = reports.join(
        topic,
        (reports["r_partition"] == topic["partition"]) & (reports["r_offset"] == topic["offset"]),
        how="full_outer",
    )
    j = j.where(F.col("report_id").isNotNull() | F.col("t_key").isNotNull())
    reported = F.col("report_id").isNotNull()
    key = F.when(reported, F.col("r_key")).otherwise(F.col("t_key"))
    found = F.when(reported, F.coalesce(F.col("t_key") == F.col("r_key"), F.lit(False))).otherwise(F.lit(True))
    has_record = F.col("offset").isNotNull()
    payload_ok = F.coalesce(has_record & (F.col("t_id") == key) & F.col("t_valid"), F.lit(False))
    rows = j.select(
        "report_id",
        key.alias("key"),
        F.coalesce("r_partition", "partition").alias("partition"),
        F.coalesce("r_offset", "offset").alias("offset"),
        found.alias("topic_found"),
        payload_ok.alias("payload_ok"),
    )
    landed_counts = landed_table(spark, data_dir).where(F.col("id").isNotNull()).groupBy(F.col("id").alias("key")).agg(
        F.count(F.lit(1)).alias("landed_count")
    )
    out = rows.join(landed_counts, on="key", how="left").withColumn(
        "landed_count", F.coalesce("landed_count", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("report_id").isNull(), F.lit("unreported"))
        .when(~F.col("topic_found"), F.lit("missing"))
        .when(~F.col("payload_ok"), F.lit("invalid"))
        .when(F.col("landed_count") > 0, F.lit("landed"))
        .otherwise(F.lit("not_landed"))
    )
    return out.select("report_id", "key", "partition", "offset", "topic_found", "payload_ok", "landed_count", status.alias("status"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M_SQL = "md5('42:{tag}:' || CAST({key} AS VARCHAR))"
_H_SQL = "CAST(('0x' || substr({m}, 1, 13)) AS BIGINT)"


def _u_sql(tag: str, key: str = "event_id") -> str:
    return f"(CAST({_H_SQL.format(m=_M_SQL.format(tag=tag, key=key))} AS DOUBLE) / 4503599627370496.0)"


_ID_M = _M_SQL.format(tag="id", key="event_id")
LOCATIONS_FROM_EVENTS_SQL = f"""
SELECT event_id,
       concat_ws('-', substr({_ID_M}, 1, 8), substr({_ID_M}, 9, 4), '4' || substr({_ID_M}, 14, 3),
                 '8' || substr({_ID_M}, 18, 3), substr({_ID_M}, 21, 12)) AS id,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
       -90 + 180 * {_u_sql("latitude")} AS latitude,
       -180 + 360 * {_u_sql("longitude")} AS longitude,
       2000 * {_u_sql("elevation")} AS elevation,
       120 * {_u_sql("speed")} AS speed,
       CAST('359.99' AS DOUBLE) * {_u_sql("direction")} AS direction,
       'device-' || substr({_M_SQL.format(tag="device_id", key="user_id")}, 1, 8) AS device_id,
       ['car', 'truck', 'motorcycle', 'bicycle', 'bus'][
         CAST({_H_SQL.format(m=_M_SQL.format(tag="vehicle_type", key="event_id"))} % 5 + 1 AS INTEGER)] AS vehicle_type
FROM events
"""

DELIVERY_FAILURE_SUMMARY_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM delivery_reports),
totals AS (SELECT day, count(*) AS n_reports FROM r GROUP BY day)
SELECT r.day, r.error, count(*) AS n_failed, count(DISTINCT r.key) AS n_keys,
       count(*) / max(totals.n_reports) AS failure_rate
FROM r JOIN totals USING (day)
WHERE r.error IS NOT NULL
GROUP BY r.day, r.error
"""
