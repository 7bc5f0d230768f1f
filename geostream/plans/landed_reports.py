"""Jobs over the folder an earlier consumer landed (``landed_locations``).

Each landed file is one micro-batch named ``locations_<yyyyMMdd_HHmmss>_<batch id>.parquet``;
the table keeps that name in ``source_file``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.functions.batchfile import batch_id_of, stamp_day_of, stamp_text_of, written_at_of
from geostream.functions.timecols import ntz_micros, parse_event_time, utc_date
from geostream.operators import topic as tv
from geostream.operators.codec import all_fields_null, encode
from geostream.operators.landed import copy_free_files, pick_latest_per_id
from geostream.schema import LOCATION_FIELDS
from geostream.session import run_folder, session_settings
from geostream.sources.sink import (
    file_sizes,
    is_complete,
    new_version_path,
    read_current,
    switch_version,
    total_bytes,
    write_one_file_per_group,
    write_parquet,
)
from geostream.sources.tables import LANDED_LOCATIONS, read_table, table_path
from geostream.sources.transport import Transport, envelope_folder, folder_transport, read_topic, write_topic
from geostream.plans.topic_reports import topic_table

log = logging.getLogger("geostream.landed")

LANDED_COLUMNS = [*LOCATION_FIELDS, "source_file"]
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_LOCATIONS)


def read_landed_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with the batch id and write time taken from its file name."""
    lt = landed_table(spark, data_dir)
    return lt.select(
        *LANDED_COLUMNS,
        batch_id_of("source_file").alias("batch_id"),
        written_at_of("source_file").alias("written_at"),
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and all-null rows of each landed file (one micro-batch each)."""
    lt = landed_table(spark, data_dir)
    counts = lt.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(all_fields_null().cast("long")).alias("n_null_rows"),
    )
    return counts.select(
        "source_file",
        batch_id_of("source_file").alias("batch_id"),
        written_at_of("source_file").alias("written_at"),
        "n_rows",
        "n_null_rows",
    )


def batch_labels(spark: SparkSession, data_dir: str, prefix: str = "locations") -> DataFrame:
    """Label ``<prefix>_<yyyyMMdd_HHmmss>_<batch id>`` per landed file, stamped by its latest event time.

    The event time (not the wall clock) makes the label stable when a batch is replayed.
    """
    lt = landed_table(spark, data_dir)
    per_file = lt.groupBy("source_file").agg(F.max(parse_event_time("timestamp")).alias("max_event_time"))
    m = F.col("max_event_time")
    stamp = F.format_string(
        "%04d%02d%02d_%02d%02d%02d", F.year(m), F.month(m), F.dayofmonth(m), F.hour(m), F.minute(m), F.second(m)
    )
    bid = batch_id_of("source_file")
    label = F.when(m.isNotNull() & bid.isNotNull(), F.concat_ws("_", F.lit(prefix), stamp, bid.cast("string")))
    return per_file.select("source_file", bid.alias("batch_id"), "max_event_time", label.alias("label"))


def landed_batch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: its newest parsed event time, its write stamp, and the delay between them in seconds.

    A delay that grows from batch to batch means the consumer falls behind the
    trigger interval.
    """
    lt = landed_table(spark, data_dir)
    per_file = lt.groupBy("source_file").agg(
        F.max(parse_event_time("timestamp")).alias("max_event_time"), F.count(F.lit(1)).alias("n_rows")
    )
    written = written_at_of("source_file")
    delay = (ntz_micros(written) - ntz_micros("max_event_time")).cast("double") / 1_000_000
    return per_file.select(
        "source_file",
        batch_id_of("source_file").alias("batch_id"),
        "n_rows",
        "max_event_time",
        written.alias("written_at"),
        delay.alias("delay_seconds"),
    )


def landed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file-stamp day: rows, all-null rows, out-of-range rows and repeated ids."""
    lt = landed_table(spark, data_dir)
    lat, lon, speed, direction = (F.col(c) for c in ("latitude", "longitude", "speed", "direction"))
    out_of_range = (
        (lat < -90) | (lat > 90) | F.isnan(lat)
        | (lon < -180) | (lon > 180) | F.isnan(lon)
        | (speed < 0) | F.isnan(speed)
        | (direction < 0) | (direction >= 360) | F.isnan(direction)
    )
    base = lt.groupBy(stamp_day_of("source_file").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(all_fields_null().cast("long")).alias("n_null_rows"),
        F.sum(F.coalesce(out_of_range, F.lit(False)).cast("long")).alias("n_out_of_range"),
    )
    # One row per id is the original: the one in the smallest file name holding it.
    per_file = lt.where(F.col("id").isNotNull()).groupBy("id", "source_file").agg(F.count(F.lit(1)).alias("c"))
    first_file = F.min("source_file").over(Window.partitionBy("id"))
    repeats = per_file.withColumn(
        "r", F.when(F.col("source_file") == first_file, F.col("c") - 1).otherwise(F.col("c"))
    )
    rep = repeats.groupBy(stamp_day_of("source_file").alias("day")).agg(F.sum("r").alias("n_repeated_ids"))
    return base.join(rep, on="day", how="left").select(
        "day", "n_rows", "n_null_rows", "n_out_of_range",
        F.coalesce("n_repeated_ids", F.lit(0)).cast("long").alias("n_repeated_ids"),
    )


def dedupe_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without the batches written twice: of identical files with one batch id, the earliest stamp stays."""
    lt = landed_table(spark, data_dir)
    kept = copy_free_files(lt)
    return lt.join(kept, on="source_file", how="left_semi").select(*LANDED_COLUMNS)


def landed_topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day an id first appears in the topic: topic ids, those already landed, and new ones."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("record_time",)).where(F.col("id").isNotNull())
    first_seen = d.groupBy("id").agg(F.min("record_time").alias("first_time"))
    landed_ids = landed_table(spark, data_dir).where(F.col("id").isNotNull()).select("id").distinct().withColumn("landed", F.lit(True))
    j = first_seen.join(landed_ids, on="id", how="left")
    out = j.groupBy(utc_date("first_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_topic_ids"),
        F.sum(F.coalesce(F.col("landed"), F.lit(False)).cast("long")).alias("n_landed"),
    )
    return out.withColumn("n_new", F.col("n_topic_ids") - F.col("n_landed"))


def compact_files(
    spark: SparkSession,
    source: str,
    table_root: str,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> str:
    """Rewrite the Parquet files under ``source`` into files of about ``target_file_bytes``; returns the new version.

    Small files are bin-packed into read splits of the target size (no
    shuffle) and written to a new version folder. Tiny files are mostly footers,
    so their rows may fill far less than a split's size; if more than one
    file comes out under half the target, the rows are dealt evenly into as many
    files as their measured size fills. The table's pointer is switched only
    after the write succeeded, so the old files stay readable until then. Rows
    are copied unchanged.
    """
    version = new_version_path(table_root)
    packing = {
        "spark.sql.files.maxPartitionBytes": str(int(target_file_bytes)),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, packing):
        write_parquet(spark.read.parquet(source), version)
    sizes = file_sizes(spark, version)
    if sum(size < target_file_bytes / 2 for size in sizes) > 1:
        packed, version = version, new_version_path(table_root)
        files = max(1, sum(sizes) // int(target_file_bytes))
        write_parquet(spark.read.parquet(packed).repartition(files), version)
    switch_version(spark, table_root, version)
    log.info("compacted %s (%s bytes) into %s", source, total_bytes(spark, source), version)
    return version


def compact_landed_files(spark: SparkSession, data_dir: str, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """The landed table after compaction into large files, read back from the new version."""
    root = run_folder(spark, "compacted")
    compact_files(spark, table_path(data_dir, LANDED_LOCATIONS), root, target_file_bytes)
    return read_current(spark, root).select(*LANDED_COLUMNS)


def upsert_locations_by_id(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge decoded topic records into the landed rows so each id appears once, newest record winning.

    The merged table is written as a new version and switched in atomically;
    rows inserted (ids only in the topic) and updated (ids in both, topic
    record wins) are logged.
    """
    landed = landed_table(spark, data_dir)
    topic = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset", "record_time"))
    merged = pick_latest_per_id(landed, topic)
    root = table_root or run_folder(spark, "upserted")
    version = new_version_path(root)
    obs = Observation("upsert")
    observed = merged.observe(
        obs,
        F.sum((F.col("source") == "topic").cast("long")).alias("from_topic"),
        F.sum(((F.col("source") == "topic") & F.col("__in_landed")).cast("long")).alias("updated"),
    )
    write_parquet(observed.drop("__in_landed"), version)
    switch_version(spark, root, version)
    stats = obs.get
    log.info(
        "upsert: %s rows inserted, %s rows updated",
        int(stats["from_topic"] or 0) - int(stats["updated"] or 0),
        int(stats["updated"] or 0),
    )
    return read_current(spark, root)


def publish_batch_by_id(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish landed files as batches under ``batch_id=<id>``, in stamp order; the latest stamp per id wins.

    Files are published in waves: the earliest file of every batch id first,
    then the next, each wave one write with dynamic partition overwrite. A wave
    replaces the ids it carries, and Spark stages each write out of readers' sight.
    Few ids have a second file. The rows of all later waves are split by wave
    once, so whole rows are read twice, however many waves there are.
    """
    lt = landed_table(spark, data_dir).withColumn("batch_id", batch_id_of("source_file"))
    files = lt.select("source_file", "batch_id", stamp_text_of("source_file").alias("stamp")).distinct()
    order = Window.partitionBy("batch_id").orderBy(F.col("stamp").asc_nulls_first(), F.col("source_file").asc())
    waves = files.withColumn("wave", F.row_number().over(order)).select("source_file", "wave")
    staged = lt.join(waves, on="source_file")
    n_waves = waves.agg(F.max("wave")).first()[0] or 0
    output = output or f"{run_folder(spark, 'published')}/batches"

    def publish(rows: DataFrame) -> None:
        # Rebalanced, a batch's rows lie in few files, and a large batch is still written by several tasks.
        together = spark.sql("SELECT /*+ REBALANCE(batch_id) */ * FROM {rows}", rows=rows)
        (
            together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy").partitionBy("batch_id").parquet(output)
        )

    publish(staged.where("wave = 1").select(*lt.columns))
    if n_waves > 1:
        later = f"{run_folder(spark, 'published')}/later"
        staged.where("wave > 1").write.partitionBy("wave").parquet(later)
        for wave in range(2, n_waves + 1):
            publish(spark.read.schema(lt.schema).parquet(f"{later}/wave={wave}"))
    schema = lt.schema
    back = spark.read.schema(schema).parquet(output)
    return back.groupBy("batch_id").agg(F.first("source_file").alias("source_file"), F.count(F.lit(1)).alias("n_rows"))


def single_file_per_batch(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write each landed batch to its own folder as exactly one file; files and rows per batch read back."""
    lt = landed_table(spark, data_dir)
    output = output or f"{run_folder(spark, 'one-file')}/batches"
    write_one_file_per_group(lt, "source_file", output)
    schema = T.StructType(list(lt.schema.fields))
    back = spark.read.schema(schema).parquet(output).select("source_file", F.col("_metadata.file_path").alias("f"))
    return back.groupBy("source_file").agg(
        F.count_distinct("f").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )


def encode_location_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row as a keyed JSON message (key: id; value: the nine fields, nulls as JSON null)."""
    return encode(landed_table(spark, data_dir))


def republish_exactly_once(
    spark: SparkSession, data_dir: str, topic_path: str | None = None, transport: Transport | None = None
) -> DataFrame:
    """Copy the landed table into a topic folder, one record per row; the published records read back.

    Spark's commit protocol makes each task's output visible exactly once, so a
    retried task cannot publish a row twice, and a folder that already has a
    finished copy is left as it is. (Kafka's sink is at-least-once: with a Kafka
    ``transport``, de-duplicate downstream by key and payload.)
    """
    lt = landed_table(spark, data_dir)
    messages = encode(lt)
    transport = transport or envelope_folder(topic_path or f"{run_folder(spark, 'republished')}/topic")
    if transport.kind != "folder" or not is_complete(spark, transport.path):
        write_topic(messages, transport)
    return read_topic(spark, transport, streaming=False)


def write_topic_messages(
    spark: SparkSession, data_dir: str, topic_path: str | None = None, transport: Transport | None = None
) -> DataFrame:
    """Publish every landed row with an id to a target topic as keyed JSON messages; the records read back.

    The target is a folder (``topic_path``) or any ``transport``, Kafka included.

    The folder transport assigns partitions by key, so equal keys share a
    partition, and continues its offsets. Rows are counted while they are
    published; if the topic has gained fewer records, the job fails with the
    number lost. Only this run's records are returned from a folder. (On Kafka,
    Spark's sink flushes every task's producer and fails the task on a send
    error.)
    """
    rows = landed_table(spark, data_dir).where(F.col("id").isNotNull())
    transport = transport or folder_transport(topic_path or f"{run_folder(spark, 'published-topic')}/topic")
    sent = Observation("sent")
    first = write_topic(encode(rows).observe(sent, F.count(F.lit(1)).alias("n")), transport)
    back = read_topic(spark, transport, streaming=False).select("key", "value", "partition", "offset")
    if first is None:
        return back
    back = back.where(F.col("offset") >= first)
    n_sent, n_back = int(sent.get["n"]), back.count()
    if n_back != n_sent:
        raise RuntimeError(f"{n_sent - n_back} of {n_sent} messages were not delivered")
    return back


def write_batch_parquet(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the decoded topic as one Snappy Parquet batch, replacing what the folder held; read back."""
    output = output or f"{run_folder(spark, 'batch')}/data"
    decoded = tv.decoded(topic_table(spark, data_dir), meta=())
    write_parquet(decoded, output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same results stated as SQL over the tables registered as views, used by
# the tests to check the jobs above.

_BATCH_ID_SQL = r"TRY_CAST(regexp_extract(source_file, '_(\d+)\.parquet$', 1) AS BIGINT)"
_STAMP_SQL = r"regexp_extract(source_file, '(\d{8}_\d{6})_\d+\.parquet$', 1)"
_ALL_NULL_SQL = " AND ".join(f'"{f}" IS NULL' for f in LOCATION_FIELDS)

READ_LANDED_WITH_BATCH_SQL = f"""
SELECT id, "timestamp", latitude, longitude, elevation, speed, direction, device_id, vehicle_type, source_file,
       {_BATCH_ID_SQL} AS batch_id,
       TRY_STRPTIME({_STAMP_SQL}, '%Y%m%d_%H%M%S') AS written_at
FROM landed_locations
"""

BATCH_ROW_COUNTS_SQL = f"""
SELECT source_file,
       {_BATCH_ID_SQL} AS batch_id,
       TRY_STRPTIME({_STAMP_SQL}, '%Y%m%d_%H%M%S') AS written_at,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {_ALL_NULL_SQL}) AS n_null_rows
FROM landed_locations
GROUP BY source_file
"""

BATCH_LABELS_SQL = rf"""
WITH parsed AS (
  SELECT source_file,
         CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS event_time
  FROM landed_locations
), per_file AS (
  SELECT source_file, max(event_time) AS max_event_time FROM parsed GROUP BY source_file
)
SELECT source_file, {_BATCH_ID_SQL} AS batch_id, max_event_time,
       CASE WHEN max_event_time IS NOT NULL AND {_BATCH_ID_SQL} IS NOT NULL
            THEN 'locations_' || strftime(max_event_time, '%Y%m%d_%H%M%S') || '_' || CAST({_BATCH_ID_SQL} AS VARCHAR)
       END AS label
FROM per_file
"""

LANDED_QUALITY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, CAST(TRY_STRPTIME({_STAMP_SQL}, '%Y%m%d_%H%M%S') AS DATE) AS day FROM landed_locations
), base AS (
  SELECT day, count(*) AS n_rows,
         count(*) FILTER (WHERE {_ALL_NULL_SQL}) AS n_null_rows,
         count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR isnan(latitude)
                             OR longitude < -180 OR longitude > 180 OR isnan(longitude)
                             OR speed < 0 OR isnan(speed)
                             OR direction < 0 OR direction >= 360 OR isnan(direction)) AS n_out_of_range
  FROM t GROUP BY day
), per_file AS (
  SELECT id, source_file, day, count(*) AS c FROM t WHERE id IS NOT NULL GROUP BY id, source_file, day
), firsts AS (
  SELECT id, min(source_file) AS f FROM per_file GROUP BY id
), rep AS (
  SELECT p.day, sum(CASE WHEN p.source_file = firsts.f THEN p.c - 1 ELSE p.c END) AS n_repeated_ids
  FROM per_file p JOIN firsts USING (id) GROUP BY p.day
)
SELECT base.day, n_rows, n_null_rows, n_out_of_range, CAST(coalesce(n_repeated_ids, 0) AS BIGINT) AS n_repeated_ids
FROM base LEFT JOIN rep ON base.day IS NOT DISTINCT FROM rep.day
"""

_ROW_TEXT_SQL = " || chr(31) || ".join(f"coalesce(CAST(\"{f}\" AS VARCHAR), chr(0))" for f in LOCATION_FIELDS)

DEDUPE_LANDED_BATCHES_SQL = f"""
WITH sigs AS (
  SELECT source_file, {_BATCH_ID_SQL} AS batch_id, {_STAMP_SQL} AS stamp,
         md5(string_agg(row_text, chr(30) ORDER BY row_text)) AS sig
  FROM (SELECT source_file, {_ROW_TEXT_SQL} AS row_text FROM landed_locations)
  GROUP BY source_file
), kept AS (
  SELECT arg_min(source_file, (CASE WHEN stamp = '' THEN NULL ELSE stamp END, source_file)) AS source_file
  FROM sigs GROUP BY batch_id, sig
)
SELECT l.* FROM landed_locations l WHERE l.source_file IN (SELECT source_file FROM kept)
"""

PUBLISH_BATCH_BY_ID_SQL = f"""
WITH files AS (
  SELECT DISTINCT source_file, {_BATCH_ID_SQL} AS batch_id, {_STAMP_SQL} AS stamp FROM landed_locations
), winners AS (
  SELECT batch_id, arg_max(source_file, (CASE WHEN stamp = '' THEN NULL ELSE stamp END, source_file)) AS source_file
  FROM files GROUP BY batch_id
)
SELECT w.batch_id, w.source_file, count(*) AS n_rows
FROM winners w JOIN landed_locations l ON l.source_file = w.source_file
GROUP BY w.batch_id, w.source_file
"""

LANDED_BATCH_DELAY_SQL = rf"""
WITH parsed AS (
  SELECT source_file,
         CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS event_time
  FROM landed_locations
), per_file AS (
  SELECT source_file, count(*) AS n_rows, max(event_time) AS max_event_time FROM parsed GROUP BY source_file
)
SELECT source_file, {_BATCH_ID_SQL} AS batch_id, n_rows, max_event_time,
       TRY_STRPTIME({_STAMP_SQL}, '%Y%m%d_%H%M%S') AS written_at,
       (epoch_us(TRY_STRPTIME({_STAMP_SQL}, '%Y%m%d_%H%M%S')) - epoch_us(max_event_time)) / 1e6 AS delay_seconds
FROM per_file
"""

SINGLE_FILE_PER_BATCH_SQL = """
SELECT source_file, CAST(1 AS BIGINT) AS n_files, count(*) AS n_rows FROM landed_locations GROUP BY source_file
"""
