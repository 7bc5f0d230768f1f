"""Reports about devices and their movements, from the topic's records.

"Valid" records break none of the producer's rules (checked on 64-bit values);
positions and speeds are then used as stored, narrowed to 32 bits and widened
back to 64 for arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostream.functions.geo import grid_cell, haversine_km
from geostream.functions.timecols import MICROS_PER_MINUTE, ntz_micros, utc_date, utc_hour
from geostream.functions.vehicle import known_vehicle_type, normalize_vehicle_type
from geostream.operators import topic as tv
from geostream.operators.sequence import with_previous
from geostream.operators.sketches import approx_distinct, bernoulli_keep, misra_gries
from geostream.plans.topic_reports import topic_table
from geostream.session import shared_root

# Ordered scans per device are cut into one-minute buckets of event time.
SCAN_BUCKET_MICROS = MICROS_PER_MINUTE


def minute_bucket(event_time: str = "event_time"):
    return F.floor(ntz_micros(event_time) / F.lit(SCAN_BUCKET_MICROS)).cast("long")


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    d = tv.decoded(topic_table(spark, data_dir), meta=("partition", "offset", "record_time"))
    return d.where(F.col("device_id").isNotNull())


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last record time, records, and the sorted raw vehicle types it reported."""
    d = _devices(spark, data_dir)
    return d.groupBy("device_id").agg(
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("vehicle_type")).alias("vehicle_types"),
    )


def device_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting two or more normalised vehicle types, with each type's records and share."""
    d = _devices(spark, data_dir).where(F.col("vehicle_type").isNotNull())
    # Count by raw text first: few rows are left to normalise.
    per_text = d.groupBy("device_id", "vehicle_type").agg(F.count(F.lit(1)).alias("n"))
    per_type = per_text.groupBy("device_id", normalize_vehicle_type("vehicle_type").alias("vehicle_type")).agg(
        F.sum("n").alias("n_records")
    )
    w = Window.partitionBy("device_id")
    out = per_type.withColumn("n_types", F.count(F.lit(1)).over(w)).withColumn("total", F.sum("n_records").over(w))
    return out.where(F.col("n_types") >= 2).select(
        "device_id", "vehicle_type", "n_records", (F.col("n_records") / F.col("total")).alias("share")
    )


def top_devices_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` devices with most records on each UTC day (ties by device id)."""
    d = _devices(spark, data_dir)
    counts = d.groupBy(utc_date("record_time").alias("day"), "device_id").agg(F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy("day").orderBy(F.desc("n_records"), F.asc("device_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("day", "rank", "device_id", "n_records")


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of record time: all records and the exact number of distinct devices."""
    d = tv.decoded(topic_table(spark, data_dir), meta=("record_time",))
    return d.groupBy(utc_hour("record_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("device_id").alias("n_devices"),
    )


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records and distinct devices per one-degree cell and UTC day."""
    v = tv.valid_records(topic_table(spark, data_dir))
    return v.groupBy(
        utc_date("record_time").alias("day"),
        grid_cell("latitude").alias("cell_lat"),
        grid_cell("longitude").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("device_id").alias("n_devices"))


def _speed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with ``group``: the normalised known vehicle type, or 'other'."""
    v = tv.valid_records(topic_table(spark, data_dir))
    return v.withColumn("group", F.coalesce(known_vehicle_type("vehicle_type"), F.lit("other"))).withColumn(
        "speed64", F.col("speed").cast("double")
    )


def speed_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of speed per vehicle type group."""
    g = _speed_groups(spark, data_dir)
    return g.groupBy(F.col("group").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("speed64").alias("min_speed"),
        F.max("speed64").alias("max_speed"),
        F.avg("speed64").alias("mean_speed"),
        F.stddev_samp("speed64").alias("stddev_speed"),
    )


def speed_outliers(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Valid records whose speed lies more than ``z_limit`` standard deviations above their group's mean."""
    g = _speed_groups(spark, data_dir)
    stats = g.groupBy("group").agg(F.avg("speed64").alias("mean"), F.stddev_samp("speed64").alias("sd"))
    # At most six groups (five types and 'other'), so the statistics are safe to broadcast.
    j = g.join(F.broadcast(stats), on="group")
    z = (F.col("speed64") - F.col("mean")) / F.col("sd")
    return (
        j.where(F.col("sd").isNotNull() & (F.col("sd") > 0))
        .select("partition", "offset", "device_id", F.col("group").alias("vehicle_type"), F.col("speed64").alias("speed"), z.alias("z"))
        .where(~F.isnan("z") & (F.col("z") > F.lit(z_limit)))  # an infinite speed leaves its group without z values
    )


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and event-time day: points and great-circle km between consecutive points."""
    shared_root(spark)
    # The ordered scan reads its input twice (rows and bucket summaries); decode once
    # and keep the points in the shared checkpoint folder.
    p = tv.valid_points(topic_table(spark, data_dir)).select(
        "device_id", "event_time", "partition", "offset",
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
    ).withColumn("day", F.col("event_time").cast("date")).checkpoint()
    s = with_previous(
        p, key=["device_id", "day"], order=["event_time", "partition", "offset"],
        bucket=minute_bucket(), carry=["lat", "lon"],
    )
    step = F.when(F.col("prev_lat").isNotNull(), haversine_km("prev_lat", "prev_lon", "lat", "lon"))
    return s.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"),
    )


def approx_distinct_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact records with a device, and an HLL-sketch estimate of distinct devices."""
    d = _devices(spark, data_dir)
    return d.groupBy(utc_date("record_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        approx_distinct("device_id").alias("n_devices_estimate"),
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle type group: exact count and approximate 50th, 90th and 99th speed percentiles.

    ``percentile_approx`` returns values of the data with rank error about 1 / ``accuracy``.
    """
    g = _speed_groups(spark, data_dir)
    q = F.percentile_approx("speed64", [0.5, 0.9, 0.99], accuracy)
    out = g.groupBy(F.col("group").alias("vehicle_type")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("vehicle_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_devices(spark: SparkSession, data_dir: str, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Devices sending at least ``share`` of all records, found with one bounded-memory pass.

    Misra-Gries estimates undercount by at most N / (counters + 1), so every
    device at or above the share is returned, and none below
    ``share - 1 / (counters + 1)``.
    """
    d = tv.decoded(topic_table(spark, data_dir), meta=())
    mg = misra_gries(d, "device_id", k=counters)
    slack = F.col("n_total") / F.lit(counters + 1)
    return mg.where(F.col("count_estimate") >= F.col("n_total") * F.lit(share) - slack).select(
        F.col("item").alias("device_id"),
        F.col("count_estimate").cast("long").alias("count_estimate"),
        (F.col("count_estimate") / F.col("n_total")).alias("share_estimate"),
    )


def sample_by_vehicle_type(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of valid records within each known vehicle type."""
    v = tv.valid_records(topic_table(spark, data_dir))
    s = v.withColumn("vehicle_type", known_vehicle_type("vehicle_type")).where(F.col("vehicle_type").isNotNull())
    return s.where(bernoulli_keep(seed, fraction, "partition", "offset")).select("partition", "offset", "vehicle_type", "speed")


def device_report_gaps(spark: SparkSession, data_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Silent stretches: consecutive valid reports of a device more than ``threshold_s`` seconds apart.

    Reports are ordered by event time (then partition, offset) per device with
    the bucketed ordered scan, so a device with a large share of the traffic
    does not land in one task. One row per gap: its start (the earlier report),
    end (the later report) and length in seconds.
    """
    shared_root(spark)
    p = tv.valid_points(topic_table(spark, data_dir)).select("device_id", "event_time", "partition", "offset").checkpoint()
    s = with_previous(
        p, key=["device_id"], order=["event_time", "partition", "offset"], bucket=minute_bucket(), carry=["event_time"]
    )
    gap = (ntz_micros("event_time") - ntz_micros("prev_event_time")).cast("double") / 1_000_000
    return s.where(F.col("prev_event_time").isNotNull() & (gap > F.lit(float(threshold_s)))).select(
        "device_id",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )
