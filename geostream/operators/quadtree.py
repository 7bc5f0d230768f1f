"""Counts on a map whose cells are as small as privacy allows.

The map starts as one cell. A cell is cut into four quarters if every quarter
that holds a record holds enough different devices, so no cell, however small,
tells where a few of them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostream.session import run_folder
from geostream.sources.sink import write_parquet

MIN_DEVICES = 5
MAX_LEVEL = 16
#: Up to so many cells (8 bytes each) are sent to every task to pick the records inside.
BROADCAST_CELLS = 1_000_000
_CELLS = "cell long, n_devices long, n_records long"


def _strip(degrees: Column, low: int, span: int, level: int) -> Column:
    """Which of 2**level equal strips from ``low`` on holds a coordinate; one on a cut belongs to the upper strip.

    Cuts are exact in binary, but ``degrees - low`` may be rounded onto one, so
    the result is compared with its own lower edge.
    """
    n = 1 << level
    guess = F.least(F.floor((degrees - low) * n / span), F.lit(n - 1))
    return F.when(degrees < guess * (span / n) + low, guess - 1).otherwise(guess)


def _interleaved(y: Column, x: Column) -> Column:
    """The number of a cell, two bits (y, x) for each level: a shift by two bits gives the larger cell around it."""
    spread = lambda c: F.conv(F.bin(c), 4, 10).cast("long")  # binary digits read as digits of base 4
    return spread(y) * 2 + spread(x)


def _axis(cell: Column, digits: str) -> Column:
    """One coordinate of an interleaved cell number; ``digits`` has its bit for each digit of base 4."""
    return F.conv(F.translate(F.conv(cell.cast("string"), 10, 4), "0123", digits), 2, 10).cast("long")


def _first_seen(points: DataFrame, max_level: int) -> DataFrame:
    """``spot, since, n_records``: a cell at any level holds as many devices as it has rows with ``since`` up to that level.

    With a device's spots in the order of their numbers, a spot opens a new cell
    for the device from the level on where it parts from the spot before. Spots
    are compared within tiles first and then from tile to tile, so that no task
    has to sort all spots of a busy device.
    """
    y, x = _strip(F.col("latitude"), -90, 180, max_level), _strip(F.col("longitude"), -180, 360, max_level)
    spots = points.select("device", _interleaved(y, x).alias("spot"), "n_records")
    spots = spots.withColumn("tile", F.shiftright("spot", 2 * (max_level - max_level // 2))).repartition("device", "tile")
    spots = spots.groupBy("device", "tile", "spot").agg(F.sum("n_records").alias("n_records"))
    spots = spots.withColumn("before", F.lag("spot").over(Window.partitionBy("device", "tile").orderBy("spot")))
    parted = max_level - F.shiftright(F.length(F.bin(F.col("spot").bitwiseXOR(F.col("before")))) - 1, 1)
    tiles = spots.where("before IS NULL AND device IS NOT NULL")
    tiles = tiles.withColumn("before", F.lag("spot").over(Window.partitionBy("device").orderBy("tile")))
    return spots.select("spot", F.when(F.col("device").isNotNull(), parted).alias("since"), "n_records").unionByName(
        tiles.select("spot", F.coalesce(parted, F.lit(0)).alias("since"), F.lit(0).cast("long").alias("n_records"))
    )


def density_cells(points: DataFrame, min_devices: int = MIN_DEVICES, max_level: int = MAX_LEVEL) -> DataFrame:
    """``level, south, west, n_devices, n_records`` of each uncut cell that holds records.

    ``points`` has ``latitude`` and ``longitude`` (64-bit, in range), ``device``
    and ``n_records``. A null device adds records but counts as no device. With
    fewer than ``min_devices`` in all, the result is empty.

    Cells are cut level by level, and only records in cells that were made by a
    cut are counted again for the next level.
    """
    spark = points.sparkSession
    folder = run_folder(spark, "density")
    write_parquet(_first_seen(points, max_level), f"{folder}/spots")
    spots = spark.read.parquet(f"{folder}/spots")
    inside = spots
    for level in range(max_level + 1):
        up = 2 * (max_level - level)
        cells = inside.groupBy(F.shiftright("spot", up).alias("cell")).agg(
            F.count(F.when(F.col("since") <= level, 1)).alias("n_devices"), F.sum("n_records").alias("n_records")
        )
        fewest = F.min("n_devices").over(Window.partitionBy(F.shiftright("cell", 2)))
        path = f"{folder}/cells/level={level}"
        write_parquet(cells.withColumn("fewest", fewest).where(F.col("fewest") >= min_devices).drop("fewest"), path)
        made = spark.read.schema(_CELLS).parquet(path).select("cell")
        n_made = made.count()
        if not n_made:
            break
        made = F.broadcast(made) if n_made <= BROADCAST_CELLS else made
        inside = spots.join(made, F.shiftright("spot", up) == F.col("cell"), "left_semi")
    cells = spark.read.schema(f"{_CELLS}, level int").parquet(f"{folder}/cells")
    cut = cells.where("level > 0").select((F.col("level") - 1).alias("level"), F.shiftright("cell", 2).alias("cell")).distinct()
    size = F.pow(F.lit(2.0), F.col("level"))
    south, west = _axis(F.col("cell"), "0011") * 180 / size - 90, _axis(F.col("cell"), "0101") * 360 / size - 180
    return cells.join(cut, ["level", "cell"], "left_anti").select("level", south.alias("south"), west.alias("west"), "n_devices", "n_records")
