"""Reports over the topic's records: codec views, validation, health of the log.

Every function takes the session and the folder holding ``topic_messages.parquet``
and returns a DataFrame; no rows are collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from geostream.functions import rules
from geostream.functions.timecols import (
    event_time_shape,
    ntz_micros,
    parse_event_time,
    utc_date,
)
from geostream.functions.vehicle import is_known_type, normalize_vehicle_type
from geostream.operators import topic as tv
from geostream.operators.codec import decode_flagged, payload_text
from geostream.operators.ranks import nearest_rank
from geostream.operators.sequence import with_previous
from geostream.operators.metrics import throughput
from geostream.operators.validation import validate
from geostream.schema import LOCATION_FIELDS
from geostream.session import run_folder, session_settings, shared_root
from geostream.sources.sink import write_parquet
from geostream.sources.tables import TOPIC_MESSAGES, read_table, topic_transport
from geostream.sources.transport import Transport, read_topic

log = logging.getLogger("geostream.reports")

OFFSET_BLOCK = 1 << 20  # offsets per ordered-scan bucket


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_MESSAGES)


# ------------------------------------------------------------------ codec views


def payload_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text, unchanged."""
    t = topic_table(spark, data_dir)
    return t.select("partition", "offset", payload_text("value").alias("payload"))


def decode_location_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload decoded against the location schema (32-bit numbers)."""
    return tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset"))


def decode_with_corrupt_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded fields plus ``corrupt`` and the raw text of corrupt records."""
    return decode_flagged(topic_table(spark, data_dir), keep=("partition", "offset"))


def read_topic_envelopes(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """All records of the topic from the earliest retained offset, exactly as stored.

    Pass a Kafka transport (topic name and servers are parameters) to read a
    live topic; by default the topic table under ``data_dir`` is read.
    """
    t = read_topic(spark, transport or topic_transport(spark, data_dir), streaming=False)
    return t.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event-time text as a zone-less time, and the text's shape."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset"))
    return d.select(
        "partition",
        "offset",
        parse_event_time("timestamp").alias("event_time"),
        event_time_shape("timestamp").alias("shape"),
    )


# ------------------------------------------------------------------ validation


def validate_locations_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's broken rules, in field order, and whether it is valid."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset"), numbers="double")
    return validate(d, "flag").select("partition", "offset", "id", "violations", "valid")


def validate_locations_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the records that break no rule, numbers kept 64-bit."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset"), numbers="double")
    return validate(d, "drop").select("partition", "offset", *LOCATION_FIELDS)


def validate_locations_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records when every one is valid; otherwise fail, writing nothing.

    One aggregation pass counts invalid records and picks the first (smallest
    partition, offset) as the example in the error.
    """
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset"), numbers="double")
    return validate(d, "fail").select("partition", "offset", *LOCATION_FIELDS)


def quarantine_invalid_locations(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid records to ``<output>/part=clean`` and invalid ones to ``<output>/part=quarantine``; the quarantine.

    The quarantine keeps key and raw payload text, the broken rules and the
    record time; clean rows have the location fields instead. One write fills
    both, so the topic is read and decoded once. ``output`` must be a new folder.
    The job fails if clean plus quarantined rows do not add up to the records read.
    """
    output = output or run_folder(spark, "quarantine")
    t = tv.with_record_time(topic_table(spark, data_dir))
    c = tv.checked(t, meta=("partition", "offset", "key", "value", "record_time"))
    valid = F.col("valid")
    reasons = {
        "key": F.col("key").cast("string"),
        "raw_value": F.col("value").cast("string"),
        "violations": F.col("violations"),
        "record_time": F.col("record_time"),
    }
    seen = Observation("read")
    rows = c.observe(seen, F.count(F.lit(1)).alias("n")).select(
        "partition",
        "offset",
        *[F.when(valid, F.col(f)).alias(f) for f in LOCATION_FIELDS],
        *[F.when(~valid, x).alias(name) for name, x in reasons.items()],
        F.when(valid, "clean").otherwise("quarantine").alias("part"),
    )
    rows.write.option("compression", "snappy").partitionBy("part").parquet(output)
    written = spark.read.schema(rows.schema).parquet(output)
    counts = {r["part"]: r["count"] for r in written.groupBy("part").count().collect()}
    n_in, n_clean, n_quar = seen.get["n"], counts.get("clean", 0), counts.get("quarantine", 0)
    if n_clean + n_quar != n_in:
        raise RuntimeError(f"clean {n_clean} + quarantine {n_quar} != {n_in} records read")
    log.info("quarantine: %s clean, %s quarantined of %s", n_clean, n_quar, n_in)
    return written.where("part = 'quarantine'").select("partition", "offset", *reasons)


# ------------------------------------------------------------------ log health


def message_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, empty, corrupt, invalid and valid records, and repeated keys."""
    t = tv.with_record_time(topic_table(spark, data_dir))
    f = decode_flagged(t, keep=("partition", "offset", "key", "value"), numbers="double")
    empty = F.col("value").isNull() | (F.length("value") == 0)
    main = f.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(empty.cast("long")).alias("n_empty"),
        F.sum(F.col("corrupt").cast("long")).alias("n_corrupt"),
        F.sum((~rules.is_valid()).cast("long")).alias("n_invalid"),
        F.sum(rules.is_valid().cast("long")).alias("n_valid"),
    )
    dup = (
        t.where(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("partition")
        .agg(F.sum("extra").alias("n_duplicate_keys"))
    )
    return main.join(dup, on="partition", how="left").select(
        "partition", "n_records", "n_empty", "n_corrupt", "n_invalid", "n_valid",
        F.coalesce("n_duplicate_keys", F.lit(0)).cast("long").alias("n_duplicate_keys"),
    )


def duplicate_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids found in two or more records, with copies, distinct payloads, partitions and times.

    Payloads are told apart by their SHA-256, so none is shuffled. A topic's
    partitions are few, so an id's are gathered as a set; with one distinct count
    left, Spark doesn't have to copy the records.
    """
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "value", "record_time"))
    return (
        d.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct(F.sha2("value", 256)).alias("n_distinct_values"),
            F.size(F.collect_set("partition")).cast("long").alias("n_partitions"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
        )
        .where(F.col("n_records") >= 2)
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields producers send each day and as what JSON type; shows what the fixed schema drops or misses.

    Counts complete JSON objects. A field of the schema that an object lacks is
    counted as ``missing``, so each day's counts of a schema field add up to its
    objects. Of a repeated field, the last value counts.
    """
    t = tv.with_record_time(topic_table(spark, data_dir))
    parsed = F.from_json(payload_text("value"), "map<string,variant>")
    objects = t.select(utc_date("record_time").alias("day"), parsed.alias("m")).where(F.col("m").isNotNull())
    sent = F.map_entries("m")
    names = F.transform(sent, lambda e: e["key"])
    last_only = F.filter(sent, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    sent = F.when(F.size(F.array_distinct(names)) == F.size(names), sent).otherwise(last_only)
    schema_fields = F.array(*[F.lit(f) for f in LOCATION_FIELDS])
    fields = F.concat(
        F.transform(sent, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type"))),
        F.transform(
            F.array_except(schema_fields, names), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("json_type"))
        ),
    )
    counts = (
        objects.select("day", F.inline(fields))
        .groupBy("day", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select("day", "field", "json_type", F.col("field").isin(*LOCATION_FIELDS).alias("in_schema"), "n_records")
    )
    report = f"{run_folder(spark, 'field-drift')}/report"
    # Objects nested in a field may repeat names too. The setting must hold while the job runs, so its report is written here.
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        write_parquet(counts, report)
    return spark.read.schema(counts.schema).parquet(report)


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null: the JSON type of a variant."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key is null, whose payload id is null, or whose key differs from the id."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset", "key"))
    key = F.col("key").cast("string")
    reason = (
        F.when(F.col("key").isNull(), F.lit("key_null"))
        .when(F.col("id").isNull(), F.lit("id_null"))
        .when(key != F.col("id"), F.lit("different"))
    )
    return d.select("partition", "offset", key.alias("key"), "id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of absent offsets between each partition's smallest and largest offset."""
    t = topic_table(spark, data_dir).select("partition", "offset")
    bucket = F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("long")
    p = with_previous(t, key=["partition"], order=["offset"], bucket=bucket, carry=["offset"])
    gaps = p.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_from"),
        (F.col("offset") - 1).alias("gap_to"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("n_missing"),
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, share of the topic, distinct keys, and the busiest device's weight."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "key"))
    per_part = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("key").alias("n_keys"),
    )
    per_part = per_part.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy()))
    dev = d.where(F.col("device_id").isNotNull()).groupBy("partition", "device_id").agg(F.count(F.lit(1)).alias("c"))
    best = dev.groupBy("partition").agg(F.max("c").alias("c"))
    top = dev.join(best, on=["partition", "c"]).groupBy("partition").agg(
        F.min("device_id").alias("top_device"), F.first("c").alias("top_c")
    )
    out = per_part.join(top, on="partition", how="left")
    return out.select(
        "partition", "n_records", "share", "n_keys", "top_device",
        (F.col("top_c") / F.col("n_records")).alias("top_device_share"),
    )


def producer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: messages, first and last record time, elapsed seconds and messages per second."""
    return throughput(topic_table(spark, data_dir), "timestamp", by=("partition",))


def _with_lag(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset", "record_time", *extra))
    d = d.withColumn("event_time", parse_event_time("timestamp")).where(F.col("event_time").isNotNull())
    return d.withColumn("lag_micros", F.unix_micros("record_time") - ntz_micros("event_time"))


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_s: float = 300.0) -> DataFrame:
    """Records whose event time trails their record time by more than ``threshold_s`` seconds."""
    d = _with_lag(spark, data_dir)
    lag = (F.col("lag_micros").cast("double") / 1_000_000).alias("lag_seconds")
    return d.select("partition", "offset", "device_id", "event_time", "record_time", lag).where(
        F.col("lag_seconds") > F.lit(float(threshold_s))
    )


def event_time_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record day: count, negative lags, exact 50th/99th percentile and maximum of the lag (seconds)."""
    shared_root(spark)
    # Several passes read the (day, lag) pairs; materialise them once in the shared checkpoint folder.
    d = _with_lag(spark, data_dir).select(utc_date("record_time").alias("day"), "lag_micros").checkpoint()
    extras = {"n_negative": _count_negative, "max_micros": F.max}
    out = nearest_rank(d, ["day"], "lag_micros", {"p50": 0.50, "p99": 0.99}, extras=extras)
    return out.select(
        "day", "n", "n_negative", _seconds("p50").alias("p50"), _seconds("p99").alias("p99"),
        _seconds("max_micros").alias("max_lag"),
    )


def _count_negative(v):
    return F.sum((v < 0).cast("long"))


def _seconds(micros: str):
    return F.col(micros).cast("double") / 1_000_000


def vehicle_type_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw vehicle type text, its normalised form, whether it is known, and its records."""
    d = tv.decoded(topic_table(spark, data_dir), meta=())
    raw = d.where(F.col("vehicle_type").isNotNull()).groupBy(F.col("vehicle_type").alias("raw")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    norm = raw.withColumn("normalized", normalize_vehicle_type("raw"))
    return norm.select("raw", "normalized", is_known_type("normalized").alias("known"), "n_records")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYLOAD_TEXT_SQL = """
SELECT "partition", "offset", decode("value") AS payload FROM topic_messages
"""

READ_TOPIC_ENVELOPES_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM topic_messages
"""

PRODUCER_THROUGHPUT_SQL = """
SELECT "partition", count(*) AS n_messages, min("timestamp") AS first_time, max("timestamp") AS last_time,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS seconds,
       CASE WHEN max("timestamp") > min("timestamp")
            THEN count(*) / ((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6) END AS per_second
FROM topic_messages GROUP BY "partition"
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM topic_messages
)
SELECT "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS n_missing
FROM o WHERE "offset" - prev > 1
"""
