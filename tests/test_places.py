"""Stopping places and waiting vehicles against brute force, on stops made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from geostream.plans.places import dense_stop_places, peak_waiting, peak_waiting_by_place, placed_stops

DAY = dt.timedelta(days=1)


def _km(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _places(stops, reach=0.1, least=5):
    """Each stop's place, named by the place's earliest stop; comparing all pairs."""
    near = [[j for j, b in enumerate(stops) if _km(a, b) <= reach] for a in stops]
    dense = {i for i, own in enumerate(near) if len(own) >= least}
    group = {}
    for i in dense:
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += [k for k in near[j] if k in dense]
    for i in set(range(len(stops))) - dense:
        close = [j for j in near[i] if j in dense]
        if close:
            group[i] = group[min(close, key=lambda j: (_km(stops[i], stops[j]), stops[j][0], stops[j][1]))]
    members = defaultdict(list)
    for i, g in group.items():
        members[g].append(stops[i])
    return {min((s[1], s[0]) for s in own): own for own in members.values()}


@pytest.fixture(scope="module")
def made_up_stops():
    rng, start = random.Random(11), dt.datetime(2026, 3, 1)
    out = []
    for lat, lon in ((10.0, 20.0), (0.0, 180.0), (-60.0, 5.0), (89.9995, 0.0)):
        metre = 1 / 111_195
        for n, spread in ((40, 25), (60, 260), (25, 600)):
            for _ in range(n):
                y, x = lat + rng.gauss(0, spread) * metre, lon + rng.gauss(0, spread) * metre / math.cos(math.radians(lat))
                at = start + dt.timedelta(minutes=rng.randrange(4000))
                out.append((f"v{rng.randrange(25)}", at, at + dt.timedelta(minutes=rng.choice([0, 5, 60, 3000])), min(y, 90.0), (x + 180) % 360 - 180))
    out += [("v1", start, start + DAY, 10.0, 20.0), ("v1", start + DAY, start + 2 * DAY, 10.0, 20.0)]  # meet at midnight
    return list({(s[0], s[1]): s for s in out}.values())


def test_places_and_waiting_equal_brute_force(spark, made_up_stops):
    df = spark.createDataFrame(made_up_stops, "device_id string, stop_start timestamp_ntz, stop_end timestamp_ntz, latitude double, longitude double")
    member = placed_stops(df)
    got = defaultdict(set)
    for r in member.collect():
        got[r["first_stop"], r["first_device"]].add((r["device_id"], r["stop_start"]))
    places = _places(made_up_stops)
    assert len(places) >= 8 and got == {k: {(s[0], s[1]) for s in own} for k, own in places.items()}

    want = {}
    for (first_stop, first_device), own in places.items():
        for n in range(12):
            day = dt.datetime(2026, 3, 1) + n * DAY
            today = [s for s in own if s[1] < day + DAY and s[2] >= day]
            if today:
                moments = sorted({max(s[1], day) for s in today})
                count = {m: len({s[0] for s in today if s[1] <= m <= s[2]}) for m in moments}
                peak = max(count.values())
                want[first_device, first_stop, day.date()] = (
                    peak, min(m for m in moments if count[m] == peak), len({s[0] for s in today}), sum(s[1] >= day for s in today),
                )
    assert {tuple(r)[:3]: tuple(r)[3:] for r in peak_waiting(member).collect()} == want
    assert peak_waiting(placed_stops(df.limit(0))).count() == 0


def test_places_of_the_fleet(spark, small_dir):
    places = {(r["first_device"], r["first_stop"]): r for r in dense_stop_places(spark, small_dir).collect()}
    assert places and all(r["n_stops"] >= 5 and -180 <= r["longitude"] < 180 for r in places.values())
    arrivals = defaultdict(int)
    for r in peak_waiting_by_place(spark, small_dir).collect():
        assert 1 <= r["peak"] <= r["n_vehicles"]
        arrivals[r["first_device"], r["first_stop"]] += r["n_arrivals"]
    assert arrivals == {k: r["n_stops"] for k, r in places.items()}
