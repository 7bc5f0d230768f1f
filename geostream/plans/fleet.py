"""Jobs over the depot's vehicle tracks: home positions, a common clock, and trip logs.

A track row counts if it breaks none of the producer's rules and its timestamp
parses. Each vehicle's rows are ordered by event time, then partition, then
offset, with scans that stay parallel when one vehicle has most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.functions import rules
from geostream.functions.geo import grid_cell, haversine_km
from geostream.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE, ntz_from_micros, ntz_micros, parse_event_time
from geostream.operators.sequence import fill_forward, with_position, with_previous
from geostream.plans.analytics import travel_groups
from geostream.plans.device_reports import minute_bucket
from geostream.sources.tables import DEPOT_TRACKS, read_table
from geostream.streaming.stateful import stops

ORDER = ["event_time", "partition", "offset"]


def depot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The depot tracks that count, with their ``event_time``."""
    tracks = read_table(spark, data_dir, DEPOT_TRACKS).where(rules.is_valid())
    return tracks.withColumn("event_time", parse_event_time("timestamp")).where(F.col("event_time").isNotNull())


def depot_home_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group of vehicles that travel together is at home, and its members.

    Home is the 0.01-degree cell with most of the group's stops; ties go to the
    cell where more vehicles stop, then to the smaller cell numbers. A group
    that never stops has no position.
    """
    points = depot_points(spark, data_dir)
    members = travel_groups(points).select(F.col("node").alias("device_id"), F.col("component").alias("group_id"))
    cells = (
        stops(points, minute_bucket())
        .join(members, "device_id")
        .groupBy("group_id", grid_cell("latitude", 100).alias("cell_lat"), grid_cell("longitude", 100).alias("cell_lon"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("device_id").alias("n_devices"),
            F.avg(F.col("latitude").cast("double")).alias("latitude"),
            F.avg(F.col("longitude").cast("double")).alias("longitude"),
        )
    )
    busiest_first = F.struct(-F.col("n"), -F.col("n_devices"), "cell_lat", "cell_lon")
    homes = cells.groupBy("group_id").agg(
        F.min_by(F.struct("latitude", "longitude", "n"), busiest_first).alias("home"), F.sum("n").alias("n_stops")
    )
    groups = members.groupBy("group_id").agg(F.array_sort(F.collect_set("device_id")).alias("devices"))
    return groups.join(homes, "group_id", "left").select(
        "group_id",
        F.col("home.latitude").alias("home_latitude"),
        F.col("home.longitude").alias("home_longitude"),
        F.coalesce("home.n", F.lit(0)).cast("long").alias("n_home_stops"),
        F.coalesce("n_stops", F.lit(0)).cast("long").alias("n_stops"),
        "devices",
    )


def shortest_turn(start: Column, end: Column) -> Column:
    """Degrees of longitude from ``start`` to ``end`` the shorter way round, eastwards if both are equal."""
    turn = end - start
    return F.when(turn > 180, turn - 360).when(turn <= -180, turn + 360).otherwise(turn)


def wrapped(longitude: Column) -> Column:
    """A longitude brought into [-180, 180)."""
    return F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)


def fleet_minute_positions(spark: SparkSession, data_dir: str, max_gap_minutes: int = 10) -> DataFrame:
    """Each vehicle's position at every full minute, for replay on a map.

    A report exactly on the minute gives its own position (the last one, if
    several share the time). Other minutes are interpolated in time between the
    reports around them, unless these are more than ``max_gap_minutes`` apart.
    """
    points = depot_points(spark, data_dir).select(
        "device_id", *ORDER, ntz_micros("event_time").alias("at"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
    )
    step = F.lit(MICROS_PER_MINUTE)
    exact = (
        points.where(F.pmod("at", step) == 0)
        .groupBy("device_id", F.col("at").alias("minute"))
        .agg(F.max_by(F.struct("lat", "lon"), F.struct("partition", "offset")).alias("p"))
        .select("device_id", "minute", "p.lat", "p.lon")
    )
    pairs = with_previous(points, ["device_id"], ORDER, minute_bucket(), carry=["at", "lat", "lon"])
    first = (F.floor(F.col("prev_at") / step) + 1) * step
    last = F.floor((F.col("at") - 1) / step) * step
    between = pairs.where((F.col("at") - F.col("prev_at") <= max_gap_minutes * MICROS_PER_MINUTE) & (first <= last))
    share = (F.col("minute") - F.col("prev_at")) / (F.col("at") - F.col("prev_at"))
    moving = between.withColumn("minute", F.explode(F.sequence(first, last, step.cast("long")))).select(
        "device_id", "minute",
        (F.col("prev_lat") + share * (F.col("lat") - F.col("prev_lat"))).alias("lat"),
        (F.col("prev_lon") + share * shortest_turn(F.col("prev_lon"), F.col("lon"))).alias("lon"),
    )
    return exact.unionByName(moving).select(
        "device_id", ntz_from_micros("minute").alias("minute"), F.col("lat").alias("latitude"), wrapped(F.col("lon")).alias("longitude")
    )


def vehicle_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle's trips from one stop to the next: times, places and kilometres driven.

    A stop is a run of two or more reports with zero speed. A trip leaves with
    the last report of a stop and arrives with the first report of the next.
    """
    points = depot_points(spark, data_dir).select(
        "device_id", *ORDER, "latitude", "longitude", (F.col("speed") == 0).alias("still")
    )
    p = with_previous(
        points, ["device_id"], ORDER, minute_bucket(), carry=["latitude", "longitude", "still"], following=["still"]
    )
    was_still, stays_still = F.coalesce("prev_still", F.lit(False)), F.coalesce("next_still", F.lit(False))
    here = F.struct(*ORDER, "latitude", "longitude")
    p = p.select(
        "device_id", *ORDER,
        (F.col("still") & was_still).alias("waiting"),
        F.when(F.col("still") & was_still & ~stays_still, here).alias("leaves"),
        F.when(F.col("still") & ~was_still & stays_still, here).alias("arrives"),
        haversine_km(*[F.col(c).cast("double") for c in ("prev_latitude", "prev_longitude", "latitude", "longitude")]).alias("km"),
    )
    # Each report after a stop belongs to the trip that left there; those of the next stop after its first don't.
    p = fill_forward(p, ["device_id"], ORDER, minute_bucket(), value="leaves", out="origin")
    trips = (
        p.where(F.col("origin").isNotNull() & ~F.col("waiting"))
        .groupBy("device_id", "origin")
        .agg(F.max("arrives").alias("goal"), F.sum("km").alias("distance_km"))
        .where(F.col("goal").isNotNull())
        .select(
            "device_id",
            F.col("origin.event_time").alias("trip_start"), F.col("goal.event_time").alias("trip_end"),
            F.col("origin.latitude").alias("from_latitude"), F.col("origin.longitude").alias("from_longitude"),
            F.col("goal.latitude").alias("to_latitude"), F.col("goal.longitude").alias("to_longitude"),
            "distance_km", "origin",
        )
    )
    day = F.floor(ntz_micros("trip_start") / F.lit(MICROS_PER_DAY))
    numbered = with_position(trips, ["device_id"], ["origin"], day, "trip_no")
    return numbered.select("device_id", "trip_no", *[c for c in trips.columns if c not in ("device_id", "origin")])
