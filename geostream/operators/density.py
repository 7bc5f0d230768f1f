"""Density clustering of positions on the globe.

Space is cut into cubes with a diagonal of one reach, so all positions in a cube
are within reach of each other. A cube with enough rows is dense as a whole and
needs no comparisons, however crowded it is; only the few rows of thin cubes are
compared with their surroundings. Cubes have neither poles nor a date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostream.functions.geo import EARTH_RADIUS_KM, haversine_km
from geostream.operators.clustering import connected_components
from geostream.session import shared_root

#: Bits for a cube's number along each axis; enough for reaches from 50 m on.
AXIS_BITS = 20


def _axes(lat: Column, lon: Column, side_km: float) -> list[Column]:
    """Position in cube sides along three axes through the Earth's centre, all positive."""
    p, q = F.radians(lat), F.radians(lon)
    middle = 1 << (AXIS_BITS - 1)
    return [c * (EARTH_RADIUS_KM / side_km) + middle for c in (F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))]


def _around(cube: Column) -> Column:
    """The cubes that can hold positions within reach, the cube itself excepted."""
    near = range(-2, 3)
    steps = [(x << 2 * AXIS_BITS) + (y << AXIS_BITS) + z for x in near for y in near for z in near if (x, y, z) != (0, 0, 0)]
    return F.transform(F.array(*[F.lit(s).cast("long") for s in steps]), lambda s: s + cube)


def dense_groups(rows: DataFrame, tie: list[str], reach_km: float = 0.1, least: int = 5) -> DataFrame:
    """``latitude, longitude, group``: the group of each position; positions in none are left out.

    A row is dense if ``least`` rows, itself included, lie within ``reach_km``.
    Dense rows within reach of each other share a group, transitively. Another
    row joins its nearest dense row within reach; ties go to the smaller ``tie``
    columns. Rows at the same position share their group.
    """
    shared_root(rows.sparkSession)  # names the folder for checkpoints
    side = reach_km * 0.999 / 3**0.5
    axes = _axes(F.col("latitude"), F.col("longitude"), side)
    cube = sum(F.floor(a) * F.lit(1 << AXIS_BITS * i) for a, i in zip(axes, (2, 1, 0)))
    spots = rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*tie)).alias("tie"))
    spots = spots.withColumn("cube", cube.cast("long")).checkpoint()
    cubes = spots.groupBy("cube").agg(F.sum("n").alias("all"))
    thin = spots.join(cubes.where(F.col("all") < least), "cube")
    km = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")

    # A thin cube has fewer than ``least`` rows, so each position meets a bounded number of them.
    meets = thin.withColumn("other", F.explode(_around(F.col("cube")))).alias("a").join(spots.alias("b"), F.col("a.other") == F.col("b.cube")).where(km <= reach_km)
    more = meets.groupBy("a.latitude", "a.longitude").agg(F.sum("b.n").alias("more"))
    lone = thin.join(more, ["latitude", "longitude"], "left").where(F.col("all") + F.coalesce("more", F.lit(0)) < least).select("latitude", "longitude")
    dense = spots.join(lone, ["latitude", "longitude"], "left_anti").checkpoint()

    links = _linked_cubes(dense, side, reach_km)
    groups = connected_components(rows.sparkSession, links).select(F.col("node").alias("cube"), "component")
    grouped = dense.join(groups, "cube", "left").withColumn("group", F.coalesce("component", "cube"))
    near = F.concat(F.array("cube"), _around(F.col("cube")))
    others = spots.join(lone, ["latitude", "longitude"], "left_semi").withColumn("other", F.explode(near))
    joined = others.alias("a").join(grouped.alias("b"), F.col("a.other") == F.col("b.cube")).withColumn("km", km).where(F.col("km") <= reach_km)
    joined = joined.groupBy("a.latitude", "a.longitude").agg(F.min_by("b.group", F.struct("km", "b.tie")).alias("group"))
    return grouped.select("latitude", "longitude", "group").unionByName(joined)


def _linked_cubes(dense: DataFrame, side: float, reach_km: float) -> DataFrame:
    """``src, dst``: neighbouring cubes with dense positions within reach of each other.

    Each cube first offers its position nearest to the other cube's middle,
    which links nearly all crowded neighbours. Only for the others are positions
    compared, and only those within reach of the other cube's walls.
    """
    cubes = dense.select("cube").distinct()
    pairs = cubes.withColumn("other", F.explode(_around(F.col("cube")))).join(cubes.select(F.col("cube").alias("other")), "other")
    mask = (1 << AXIS_BITS) - 1
    walls = [F.shiftright("other", AXIS_BITS * i).bitwiseAND(F.lit(mask)) for i in (2, 1, 0)]
    axes = _axes(F.col("latitude"), F.col("longitude"), side)
    square = lambda parts: sum((p * p for p in parts), F.lit(0.0))
    to_walls = square([F.greatest(w - a, a - w - 1, F.lit(0.0)) for a, w in zip(axes, walls)])
    to_middle = square([a - w - 0.5 for a, w in zip(axes, walls)])
    close = dense.join(pairs, "cube").where(to_walls <= (reach_km * 1.001 / side) ** 2).select("cube", "other", "latitude", "longitude", to_middle.alias("off"))
    first = close.groupBy("cube", "other").agg(F.min_by(F.struct("latitude", "longitude"), F.struct("off", "latitude", "longitude")).alias("p")).select("cube", "other", "p.*")

    def within(sides: DataFrame) -> DataFrame:
        both = (F.col("a.cube") == F.col("b.other")) & (F.col("a.other") == F.col("b.cube")) & (F.col("a.cube") < F.col("b.cube"))
        near = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= reach_km
        return sides.alias("a").join(sides.alias("b"), both).where(near).select(F.col("a.cube").alias("src"), F.col("b.cube").alias("dst")).distinct()

    linked = within(first).checkpoint()
    known = linked.select(F.col("src").alias("cube"), F.col("dst").alias("other"))
    known = known.unionByName(known.select(F.col("other").alias("cube"), F.col("cube").alias("other")))
    return linked.unionByName(within(close.join(known, ["cube", "other"], "left_anti")))
