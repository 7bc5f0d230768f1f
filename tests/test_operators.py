"""Operators checked against brute-force Python on small built inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geostream.operators.clustering import _cluster_sums, connected_components, kmeans, nearest_centre, star_edges
from geostream.operators.landed import copy_free_files, pick_latest_per_id
from geostream.operators.ranks import nearest_rank
from geostream.operators.sequence import fill_forward, with_previous
from geostream.operators.sketches import bernoulli_keep, misra_gries
from geostream.schema import LOCATION_FIELDS


def _seq_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        t = rnd.randrange(0, 60)  # many ties and gaps
        rows.append((key, t, i, rnd.choice([None, float(rnd.randrange(5))])))
    return rows


def test_with_previous_matches_sorted_scan(spark):
    rows = _seq_rows()
    df = spark.createDataFrame(rows, "k string, t long, o long, v double")
    out = with_previous(df, key=["k"], order=["t", "o"], bucket=F.floor(F.col("t") / 7), carry=["v", "o"]).collect()
    got = {r["o"]: (r["prev_v"], r["prev_o"]) for r in out}
    by_key = defaultdict(list)
    for k, t, o, v in rows:
        by_key[k].append((t, o, v))
    for k, items in by_key.items():
        items.sort()
        prev = (None, None)
        for t, o, v in items:
            assert got[o] == prev, (k, t, o)
            prev = (v, o)


def test_fill_forward_matches_sorted_scan(spark):
    rows = _seq_rows(seed=5)
    df = spark.createDataFrame(rows, "k string, t long, o long, v double")
    out = fill_forward(df, key=["k"], order=["t", "o"], bucket=F.floor(F.col("t") / 5), value="v", out="f").collect()
    got = {r["o"]: r["f"] for r in out}
    by_key = defaultdict(list)
    for k, t, o, v in rows:
        by_key[k].append((t, o, v))
    for items in by_key.values():
        items.sort()
        last = None
        for t, o, v in items:
            last = v if v is not None else last
            assert got[o] == last


def test_nearest_rank_exact(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["d1", "d2", "d3"]), rnd.choice([rnd.randrange(-10**12, 10**12), rnd.randrange(-5, 5), 1_000_000]))
            for _ in range(3000)]
    rows += [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v long")
    probs = {"p50": 0.5, "p99": 0.99, "p0": 0.0001, "p100": 1.0}
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", probs).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            k = max(1, math.ceil(p * len(vals)))
            assert got[g][name] == vals[k - 1], (g, name)


def test_misra_gries_bound(spark):
    rnd = random.Random(2)
    items = ["hot"] * 3000 + [f"w{rnd.randrange(40)}" for _ in range(4000)] + [f"u{i}" for i in range(3000)] + [None] * 500
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(5)
    k = 50
    got = {r["item"]: r for r in misra_gries(df, "item", k=k).collect()}
    exact = Counter(x for x in items if x is not None)
    n = len(items)
    assert all(r["n_total"] == n for r in got.values())
    for item, r in got.items():
        assert 0 <= exact[item] - r["count_estimate"] <= n / (k + 1)
    for item, c in exact.items():
        if c > n / (k + 1):
            assert item in got


def test_bernoulli_is_repeatable_and_close(spark):
    df = spark.range(20000).withColumnRenamed("id", "o")
    a = df.where(bernoulli_keep(7, 0.1, "o"))
    b = df.repartition(13).where(bernoulli_keep(7, 0.1, "o"))
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9) + 1


def _landed_rows(file, rows):
    return [tuple(list(r) + [file]) for r in rows]


def test_copy_free_files(spark):
    # Made-up landed batches: a copy written later, a restarted batch id with other rows,
    # a file with repeats and all-null rows, and a near copy that differs in one value.
    r1 = ("a", "t1", 1.0, 2.0, 3.0, 4.0, 5.0, "d", "car")
    r2 = ("b", None, None, 2.5, None, 0.0, 1.0, "d", None)
    nul = tuple([None] * 9)
    rows = (
        _landed_rows("locations_20260301_000000_1.parquet", [r1, r2, r2, nul])
        + _landed_rows("locations_20260302_000000_1.parquet", [r2, r1, nul, r2])
        + _landed_rows("locations_20260303_000000_1.parquet", [r1, r2, nul])
        + _landed_rows("locations_20260304_000000_1.parquet", [r1, r2, r2, nul[:-1] + ("bus",)])
        + _landed_rows("locations_20260305_000000_2.parquet", [r1])
        + _landed_rows("locations_20260306_000000_3.parquet", [r1])
    )
    schema = ", ".join(f"{f} {'float' if f in ('latitude', 'longitude', 'elevation', 'speed', 'direction') else 'string'}" for f in LOCATION_FIELDS)
    df = spark.createDataFrame(rows, schema + ", source_file string")
    kept = sorted(r[0] for r in copy_free_files(df).collect())
    assert kept == [
        "locations_20260301_000000_1.parquet",
        "locations_20260303_000000_1.parquet",
        "locations_20260304_000000_1.parquet",
        "locations_20260305_000000_2.parquet",
        "locations_20260306_000000_3.parquet",
    ]


def test_pick_latest_per_id(spark):
    fields = "timestamp string, latitude float, longitude float, elevation float, speed float, direction float, device_id string, vehicle_type string"
    landed = spark.createDataFrame(
        [
            ("x", "t0", 1.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260301_000000_5.parquet"),
            ("x", "t1", 2.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260302_000000_1.parquet"),
            ("y", "t9", 1.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260302_000000_1.parquet"),
            ("y", None, 5.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260302_000000_1.parquet"),
            ("z", "t1", 1.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260302_000000_1.parquet"),
            (None, "t1", 1.0, 1.0, 1.0, 1.0, 1.0, "d", "car", "locations_20260302_000000_1.parquet"),
        ],
        f"id string, {fields}, source_file string",
    )
    topic = spark.createDataFrame(
        [
            (0, 5, "2026-03-01 00:00:00", "z", "old", 0.0, 0.0, 0.0, 0.0, 0.0, "d", "bus"),
            (1, 2, "2026-03-01 00:00:00", "z", "new", 0.0, 0.0, 0.0, 0.0, 0.0, "d", "bus"),
            (2, 9, "2026-03-02 00:00:00", "w", "only", 0.0, 0.0, 0.0, 0.0, 0.0, "d", "bus"),
        ],
        f"partition int, offset long, record_time string, id string, {fields}",
    ).withColumn("record_time", F.to_timestamp("record_time"))
    got = {r["id"]: (r["timestamp"], r["source"]) for r in pick_latest_per_id(landed, topic).collect()}
    assert got == {"x": ("t1", "landed"), "y": (None, "landed"), "z": ("new", "topic"), "w": ("only", "topic")}


def _lloyd(points, centres, rounds):
    pts = np.array(points)
    cs = np.array(centres, dtype=float)
    prev = None
    for _ in range(rounds):
        d = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
        for i in range(len(cs)):
            if (assign == i).any():
                cs[i] = pts[assign == i].mean(axis=0)
    counts = np.bincount(assign, minlength=len(cs))
    return cs, counts


def test_kmeans_matches_numpy(spark):
    rnd = np.random.default_rng(4)
    pts = np.concatenate([rnd.normal(c, 3.0, size=(150, 2)) for c in ([0, 0], [40, 40], [-50, 60], [10, -70])])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    start = [tuple(pts[i]) for i in (0, 1, 2, 3, 600 - 1)]
    centres, counts, _ = kmeans(df, start, 20)
    want_c, want_n = _lloyd(pts, start, 20)
    assert counts == list(want_n)
    assert np.allclose(np.array(centres), want_c, atol=1e-9)


def test_each_task_adds_up_its_points_by_nearest_centre():
    centres = np.array([(0.0, 0.0), (2.0, 0.0), (9.0, 9.0)])
    x, y = np.array([1.0, 1.5, -1.0, 2.0]), np.zeros(4)
    assert nearest_centre(x, y, centres).tolist() == [0, 1, 0, 1]  # the first point is as near to both
    batches = [pa.RecordBatch.from_pydict({"x": x[i : i + 2], "y": y[i : i + 2]}) for i in (0, 2)]
    (sums,) = _cluster_sums(centres, centres[::-1])(iter(batches))
    assert sums.to_pydict() == {"c": [0, 1, 2], "sx": [0.0, 3.5, 0.0], "sy": [0.0] * 3, "n": [2, 2, 0], "moved": [2, 0, 0]}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    members = [(rnd.randrange(30), f"n{rnd.randrange(60):02d}") for _ in range(140)]
    df = spark.createDataFrame(members, "g int, node string")
    got = {r["node"]: r["component"] for r in connected_components(spark, star_edges(df, ["g"], "node")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = defaultdict(set)
    for g, n in members:
        groups[g].add(n)
    linked = set()
    for nodes in groups.values():
        nodes = sorted(nodes)
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
            linked.update((nodes[0], n))
    comps = defaultdict(set)
    for n in linked:
        comps[find(n)].add(n)
    want = {n: min(c) for c in comps.values() for n in c}
    assert got == want


def test_hot_key_spreads_over_tasks(spark):
    # One made-up device with 90 % of the rows, spread over 200 minutes.
    rows = [("hot" if i % 10 else f"d{i % 7}", i * 1_000_000, i) for i in range(12000)]
    df = spark.createDataFrame(rows, "k string, t long, o long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        out = with_previous(df, key=["k"], order=["t", "o"], bucket=F.floor(F.col("t") / 60_000_000), carry=["t"])
        parts = out.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        prev = {r["o"]: r["prev_t"] for r in out.where("k = 'hot'").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert parts >= 4
    hot = sorted((t, o) for k, t, o in rows if k == "hot")
    assert prev[hot[0][1]] is None
    assert all(prev[o] == t0 for (t0, _), (_, o) in zip(hot, hot[1:]))
