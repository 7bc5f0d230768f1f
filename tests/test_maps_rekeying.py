"""The privacy-aware density map and the topic keyed by device, against brute force on made-up records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from geostream.operators.quadtree import _first_seen, density_cells
from geostream.plans.maps import shareable_density_map
from geostream.plans.rekeying import rekey_topic_by_device
from geostream.schema import TOPIC_RECORD_SCHEMA


def _map(points, least, deepest, level=0, south=-90.0, west=-180.0):
    """The uncut cells below one cell, by plain recursion."""
    half_lat, half_lon = 90.0 / 2**level, 180.0 / 2**level
    quarters = {}
    for p in points:
        quarters.setdefault((p[0] >= south + half_lat, p[1] >= west + half_lon), []).append(p)
    if level < deepest and all(len({p[2] for p in q} - {None}) >= least for q in quarters.values()):
        return {
            k: v for (north, east), q in quarters.items()
            for k, v in _map(q, least, deepest, level + 1, south + north * half_lat, west + east * half_lon).items()
        }
    n = len({p[2] for p in points} - {None})
    return {(level, south, west): (n, sum(p[3] for p in points))} if n >= least else {}


def test_density_cells_equal_plain_recursion(spark):
    rng = random.Random(5)
    spots = [(rng.gauss(10, 3), rng.gauss(20, 3)) for _ in range(900)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    spots += [(10.0, 20.0)] * 60  # one crowded spot, down to the last level
    spots += [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-1e-30, -1e-30), (45.0, -90.0)] * 8  # corners and cuts
    points = [(*s, rng.choice([None, *"abcdefghijklmn"]), rng.randint(1, 3)) for s in spots]
    df = spark.createDataFrame(points, "latitude double, longitude double, device string, n_records long")
    for least, deepest in ((5, 16), (2, 6), (14, 16)):
        got = {(r["level"], r["south"], r["west"]): (r["n_devices"], r["n_records"]) for r in density_cells(df, least, deepest).collect()}
        assert got == _map(points, least, deepest)
    assert density_cells(df, 15).count() == 0 and density_cells(df.limit(0)).count() == 0


def test_devices_per_cell_add_up_from_one_or_two_rows_a_spot(spark):
    rng = random.Random(8)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.choice([None, "a", "b", "c"]), 1) for _ in range(300)]
    rows = _first_seen(spark.createDataFrame(points, "latitude double, longitude double, device string, n_records long"), 4).collect()
    cells = {((int((p[0] + 90) * 16 // 180), int((p[1] + 180) * 16 // 360)), p[2]) for p in points}
    assert len(rows) <= 2 * len(cells) and sum(r["n_records"] for r in rows) == 300
    for level in range(5):
        wanted = {((y >> 4 - level, x >> 4 - level), device) for (y, x), device in cells if device}
        assert sum(r["since"] is not None and r["since"] <= level for r in rows) == len(wanted)


def test_density_map_of_the_topic_keeps_all_records(spark, small_dir):
    rows = shareable_density_map(spark, small_dir).collect()
    assert rows and min(r["n_devices"] for r in rows) >= 5
    assert len({(r["level"], r["south"], r["west"]) for r in rows}) == len(rows)


def test_topic_keyed_by_device_keeps_each_devices_order(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    rng = random.Random(3)
    payloads = [json.dumps({"device_id": d}).encode() for d in ("a", "a", "a", "b", "B ", "c")] + [b"not json", b"", None, b'{"id": "x"}']
    rows = []
    for i in range(400):  # few different times, so old places decide between many records
        rows.append((b"k", rng.choice(payloads), "locations", i % 4, i // 4, start + dt.timedelta(milliseconds=rng.randrange(12) * 400), 0))
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    out = rekey_topic_by_device(spark, scratch).collect()
    old = {(r[3], r[4]): r for r in rows}
    assert {(r["source_partition"], r["source_offset"]) for r in out} == set(old) and len(out) == len(rows)
    seen = Counter()
    for r in sorted(out, key=lambda r: (r["timestamp"], r["source_partition"], r["source_offset"])):
        was = old[r["source_partition"], r["source_offset"]]
        device = json.loads(was[1]).get("device_id") if was[1] and was[1][:1] == b"{" else None
        assert (r["key"] and bytes(r["key"])) == (device and device.encode()) and r["timestamp"] == was[5]
        assert (None if r["value"] is None else bytes(r["value"])) == was[1]
        seen[device] += 1
        assert r["device_seq"] == (seen[device] if device else None)
    assert len({(r["partition"], r["offset"]) for r in out}) == len(out) and {r["partition"] for r in out} <= {0, 1, 2}
    for device in filter(None, seen):
        own = sorted((r for r in out if r["key"] == device.encode()), key=lambda r: r["device_seq"])
        assert len({r["partition"] for r in own}) == 1
        assert [r["offset"] for r in own] == sorted(r["offset"] for r in own)
