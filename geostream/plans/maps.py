"""Maps of the traffic that can be shown to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.functions.vehicle import normalize_vehicle_type
from geostream.operators import topic as tv
from geostream.operators.quadtree import MAX_LEVEL, MIN_DEVICES, density_cells
from geostream.plans.topic_reports import topic_table


def shareable_density_map(spark: SparkSession, data_dir: str, min_devices: int = MIN_DEVICES, max_level: int = MAX_LEVEL) -> DataFrame:
    """Valid records and devices per map cell, cells as small as possible with ``min_devices`` devices or more in each.

    Spellings of a device id that differ in case, outer blanks or letter width
    count as one device, so none of them makes a cell look busier than it is.
    """
    d = tv.valid_records(topic_table(spark, data_dir), meta=("partition", "offset"))
    place = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    # Counted by raw spelling first: fewer texts are left to normalise.
    spots = d.groupBy("device_id", *place).agg(F.count(F.lit(1)).alias("n_records"))
    points = spots.select(normalize_vehicle_type("device_id").alias("device"), "latitude", "longitude", "n_records")
    return density_cells(points, min_devices, max_level)
