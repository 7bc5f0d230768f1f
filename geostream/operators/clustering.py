"""Iterative jobs: k-means over positions and connected components over links.

Both keep the per-round work in Spark and move only bounded data to the
driver: k-means collects k centres per round; connected components collects
one count per round to test convergence.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.session import run_folder, session_settings

log = logging.getLogger("geostream.clustering")


def nearest_centre(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index (0-based) of each point's nearest centre (rows of x, y); ties go to the lower index."""
    dx, dy = x - centres[:, :1], y - centres[:, 1:]
    return (dx * dx + dy * dy).argmin(axis=0)


def _cluster_sums(centres: np.ndarray, previous: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds up one task's points (``x``, ``y``) by nearest centre: at most a row for each cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centres)
        sx, sy, n, moved = np.zeros(k), np.zeros(k), np.zeros(k, "int64"), np.zeros(k, "int64")
        for batch in batches:
            x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
            near = nearest_centre(x, y, centres)
            sx += np.bincount(near, x, k)
            sy += np.bincount(near, y, k)
            n += np.bincount(near, minlength=k)
            changed = near if previous is None else near[near != nearest_centre(x, y, previous)]
            moved += np.bincount(changed, minlength=k)
        yield pa.RecordBatch.from_pydict({"c": np.arange(k), "sx": sx, "sy": sy, "n": n, "moved": moved})

    return add_up


def kmeans(
    points: DataFrame,
    initial: Sequence[tuple[float, float]],
    max_rounds: int = 20,
    x: str = "x",
    y: str = "y",
) -> tuple[list[tuple[float, float]], list[int], int]:
    """Lloyd's k-means from ``initial`` centres.

    Each round assigns every point to its nearest centre and moves each centre
    to the mean of its points (an empty cluster keeps its centre). It stops
    after ``max_rounds`` rounds or when no assignment changes. One aggregation
    pass per round also counts changed assignments: each task adds up its points
    by cluster, batch by batch, and hands on k rows. Points without a coordinate
    are left out. Returns the centres, the points per cluster in the last
    assignment, and the rounds run.
    """
    if not initial:
        return [], [], 0
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Each round aggregates into k groups; adaptive re-planning only adds latency there.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            centres, counts, rounds = _lloyd_rounds(pts, [tuple(map(float, c)) for c in initial], max_rounds)
    finally:
        pts.unpersist()
    log.info("k-means stopped after %s rounds", rounds)
    return centres, counts, rounds


def _lloyd_rounds(pts: DataFrame, centres: list, max_rounds: int):
    k = len(centres)
    previous = None
    counts = [0] * k
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        add_up = _cluster_sums(np.array(centres), None if previous is None else np.array(previous))
        sums_of_tasks = pts.mapInArrow(add_up, "c long, sx double, sy double, n long, moved long")
        rows = sums_of_tasks.groupBy("c").agg(*[F.sum(c).alias(c) for c in ("sx", "sy", "n", "moved")]).collect()
        counts = [0] * k
        sums = {}
        changed = 0
        for r in rows:
            counts[r["c"]] = int(r["n"])
            sums[r["c"]] = (r["sx"], r["sy"])
            changed += int(r["moved"])
        if previous is not None and changed == 0:
            break
        previous = centres
        centres = [(sums[i][0] / counts[i], sums[i][1] / counts[i]) if counts[i] else centres[i] for i in range(k)]
    return centres, counts, rounds


def star_edges(members: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Links among the nodes sharing a group, as a star to the group's smallest node.

    A star keeps the group connected with one edge per member instead of one
    per pair. Members are de-duplicated first, so a group's size is its
    distinct nodes, not its rows.
    """
    m = members.select(*group, node).distinct()
    hub = F.min(node).over(Window.partitionBy(*group))
    return m.withColumn("hub", hub).where(F.col(node) != F.col("hub")).select(F.col("hub").alias("src"), F.col(node).alias("dst")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour (large star), then its smaller ones
    (small star). Long chains shorten by more than half each round, so rounds
    grow with the logarithm of a component's length. Each step's links are
    written to the shared folder and read back, so plans stay small and a lost
    executor costs one step at most. Self links and repeated links don't matter.
    """
    folder = run_folder(spark, "components")
    src, dst = F.col("src"), F.col("dst")
    links = edges.where(src != dst).select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct()
    links = _written(links, f"{folder}/0")
    state = _signature(links)
    rnd = 0
    while state[0]:
        rnd += 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, both.where("v > u"))
        links = _written(large, f"{folder}/{rnd}-large")
        small = _to_smallest(links, links).unionByName(links.groupBy("u").agg(F.min("v").alias("v")))
        links = _written(small.distinct(), f"{folder}/{rnd}")
        before, state = state, _signature(links)
        log.info("components round %s: %s links", rnd, state[0])
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each ``v`` of ``moved (u, v)`` to the smallest of ``u`` and its ``neighbours``."""
    smallest = neighbours.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return moved.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _signature(links: DataFrame) -> tuple[int, int]:
    """The number of links and a hash of their set."""
    row = links.agg(F.count(F.lit(1)), F.expr("coalesce(bit_xor(xxhash64(u, v)), 0)")).first()
    return int(row[0]), int(row[1])


KMEANS_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("center_lat", T.DoubleType(), False),
        T.StructField("center_lon", T.DoubleType(), False),
        T.StructField("n_points", T.LongType(), False),
    ]
)
