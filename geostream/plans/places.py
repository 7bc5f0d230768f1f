"""Places where vehicles stop, and how many wait there at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostream.operators.density import dense_groups
from geostream.plans.device_reports import minute_bucket
from geostream.plans.fleet import shortest_turn, wrapped, depot_points
from geostream.session import shared_root
from geostream.streaming.stateful import stops


def placed_stops(found: DataFrame, reach_km: float = 0.1, least: int = 5) -> DataFrame:
    """The stops that belong to a place, with the place's earliest stop as ``first_device`` and ``first_stop``.

    ``found`` has ``device_id``, ``stop_start``, ``stop_end``, ``latitude`` and ``longitude``.
    """
    shared_root(found.sparkSession)  # names the folder for checkpoints
    place = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    found = found.select("device_id", "stop_start", "stop_end", *place).checkpoint()
    member = found.join(dense_groups(found, ["device_id", "stop_start"], reach_km, least), ["latitude", "longitude"]).checkpoint()
    first = member.groupBy("group").agg(F.min(F.struct("stop_start", "device_id", "longitude")).alias("f"))
    names = first.select("group", F.col("f.device_id").alias("first_device"), F.col("f.stop_start").alias("first_stop"), F.col("f.longitude").alias("first_longitude"))
    return member.join(names, "group").drop("group")


def dense_stop_places(spark: SparkSession, data_dir: str, reach_km: float = 0.1, least: int = 5) -> DataFrame:
    """The places where the fleet's stops crowd together: mean position, stops and vehicles of each."""
    member = placed_stops(stops(depot_points(spark, data_dir), minute_bucket()), reach_km, least)
    east = F.avg(shortest_turn(F.col("first_longitude"), F.col("longitude")))
    return member.groupBy("first_device", "first_stop").agg(
        F.avg("latitude").alias("latitude"), wrapped(F.first("first_longitude") + east).alias("longitude"),
        F.count(F.lit(1)).alias("n_stops"), F.count_distinct("device_id").alias("n_devices"),
    )


def peak_waiting(member: DataFrame) -> DataFrame:
    """For each place and day: the most vehicles that waited at one moment, and the first such moment.

    ``member`` comes from :func:`placed_stops`. Arrivals and departures are added
    up hour by hour, so a busy place's day is spread over tasks.
    """
    place = ["first_device", "first_stop", "day"]
    days = member.withColumn("day", F.explode(F.sequence(F.to_date("stop_start"), F.to_date("stop_end"))))
    midnight = F.col("day").cast("timestamp_ntz")
    # Stops of a vehicle that meet or overlap are one wait.
    own = Window.partitionBy(*place, "device_id").orderBy("stop_start", "stop_end")
    last_end = lambda upto: F.max("stop_end").over(own.rowsBetween(Window.unboundedPreceding, upto))
    waits = days.withColumns({"earlier_end": last_end(-1), "end": last_end(Window.currentRow), "next_start": F.lead("stop_start").over(own)})
    follows = F.coalesce(F.col("stop_start") <= F.col("earlier_end"), F.lit(False))
    goes_on = F.coalesce(F.col("next_start") <= F.col("end"), F.lit(False)) | (F.to_date("end") > F.col("day"))
    came = F.when(~follows, F.struct(F.greatest("stop_start", midnight).alias("at"), F.lit(1).alias("came"), F.lit(0).alias("left")))
    went = F.when(~goes_on, F.struct(F.col("end").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("left")))
    moves = waits.select(*place, F.explode(F.array_compact(F.array(came, went))).alias("m")).select(*place, "m.*")
    moves = moves.groupBy(*place, F.hour("at").alias("hour"), "at").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    hours = moves.groupBy(*place, "hour").agg(F.sum(F.col("came") - F.col("left")).alias("change"))
    earlier = Window.partitionBy(*place).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*place, "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    upto = F.sum(F.col("came") - F.col("left")).over(Window.partitionBy(*place, "hour").orderBy("at"))
    waiting = moves.withColumn("upto", upto).join(hours, [*place, "hour"]).withColumn("waiting", F.col("before") + F.col("upto") + F.col("left"))
    peaks = waiting.groupBy(*place).agg(F.max("waiting").alias("peak"), F.min_by("at", F.struct(-F.col("waiting"), "at")).alias("peak_at"))
    totals = days.groupBy(*place).agg(F.count_distinct("device_id").alias("n_vehicles"), F.count_if(F.to_date("stop_start") == F.col("day")).alias("n_arrivals"))
    return peaks.join(totals, place).select(*place, "peak", "peak_at", "n_vehicles", "n_arrivals")


def peak_waiting_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles stood at each place at once, at most, on each day: what parking bays and chargers must serve."""
    return peak_waiting(placed_stops(stops(depot_points(spark, data_dir), minute_bucket())))
