"""Analytics over valid reports: hotspots, co-located device groups, vehicle-type prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.functions.geo import grid_cell
from geostream.functions.vehicle import known_vehicle_type
from geostream.operators import topic as tv
from geostream.operators.classify import movement_profiles, train_and_predict
from geostream.operators.clustering import KMEANS_SCHEMA, connected_components, kmeans, star_edges
from geostream.plans.device_reports import minute_bucket
from geostream.plans.topic_reports import topic_table
from geostream.session import run_folder
from geostream.sources.sink import write_parquet


def initial_centres(valid: DataFrame, k: int) -> list[tuple[float, float]]:
    """Positions of the records with the ``k`` smallest distinct ids, in id order.

    When an id has several records, its first (smallest partition, offset) is used.
    """
    ids = valid.select("id").distinct().orderBy("id").limit(k)
    # ``ids`` has at most k rows, so broadcasting it is safe.
    rows = (
        valid.join(F.broadcast(ids), on="id")
        .groupBy("id")
        .agg(F.min_by(F.struct("latitude", "longitude"), F.struct("partition", "offset")).alias("p"))
        .orderBy("id")
        .collect()
    )
    return [(float(r["p"]["latitude"]), float(r["p"]["longitude"])) for r in rows]


def kmeans_hotspots(spark: SparkSession, data_dir: str, k: int = 20, max_rounds: int = 20) -> DataFrame:
    """Twenty hotspots of valid report positions by k-means (Euclidean in degrees)."""
    # Decoded once into the shared folder; every round then needs two columns.
    folder = f"{run_folder(spark, 'hotspots')}/points"
    points = tv.valid_records(topic_table(spark, data_dir)).select(
        "id", "partition", "offset",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    )
    write_parquet(points, folder)
    valid = spark.read.parquet(folder)
    start = initial_centres(valid, k)
    centres, counts, _ = kmeans(valid, start, max_rounds, x="latitude", y="longitude")
    rows = [(i, c[0], c[1], int(n)) for i, (c, n) in enumerate(zip(centres, counts))]
    return spark.createDataFrame(rows, KMEANS_SCHEMA)


def travel_groups(points: DataFrame) -> DataFrame:
    """``node`` (a device) and ``component`` for devices linked by being in one 0.01-degree cell in the same minute."""
    met = points.select(
        "device_id",
        grid_cell("latitude", 100).alias("cell_lat"),
        grid_cell("longitude", 100).alias("cell_lon"),
        minute_bucket().alias("minute"),
    )
    return connected_components(points.sparkSession, star_edges(met, ["cell_lat", "cell_lon", "minute"], "device_id"))


def colocated_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen in the same 0.01-degree cell in the same minute, grouped transitively.

    Each device with a link gets its component's smallest device id and size.
    """
    comp = travel_groups(tv.valid_points(topic_table(spark, data_dir)))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("device_id"), F.col("component").alias("group_id"), "group_size"
    )


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out devices' vehicle type from their movement profile (random forest).

    Training devices have ids ending in 0-b; the others are predicted, with
    their true label for scoring.
    """
    valid = tv.valid_records(topic_table(spark, data_dir))
    records = valid.withColumn("vehicle_type_norm", known_vehicle_type("vehicle_type"))
    # The forest passes over the profiles many times; written once, they don't decode the topic again.
    profiles = f"{run_folder(spark, 'profiles')}/devices"
    write_parquet(movement_profiles(records), profiles)
    return train_and_predict(spark.read.parquet(profiles))
