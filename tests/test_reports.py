"""Topic and device reports against brute-force pandas over the decoded records.

Decoding itself is covered by ``test_codec``; here the decoded records are
pulled into pandas once and each report is recomputed row by row.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geostream.functions.vehicle import normalize_text
from geostream.operators import topic as tv
from geostream.plans import device_reports as dr
from geostream.plans import landed_reports as lr
from geostream.plans import topic_reports as tr
from geostream.schema import KNOWN_VEHICLE_TYPES

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    t = tr.topic_table(spark, folder)
    wide = tv.decoded(t, meta=("partition", "offset", "record_time", "key", "value"), numbers="double")
    pdf = wide.withColumn("record_micros", F.unix_micros("record_time")).drop("record_time").toPandas()
    # Stored values: the 64-bit decode narrowed to 32 bits, as the jobs do after validation
    # (values beyond the float range become infinity, as in Spark).
    with np.errstate(over="ignore"):
        for c in ("latitude", "longitude", "elevation", "speed", "direction"):
            pdf[c + "32"] = pdf[c].astype("float64").astype("float32").astype("float64")
    pdf["day"] = pd.to_datetime(pdf["record_micros"], unit="us").dt.date
    pdf["valid"] = _valid(pdf)
    return folder, pdf


def _valid(p: pd.DataFrame) -> pd.Series:
    fields = ["id", "timestamp", "latitude", "longitude", "elevation", "speed", "direction", "device_id", "vehicle_type"]
    ok = p[fields].notna().all(axis=1)
    lat, lon, sp, di = (p[c].astype("float64") for c in ("latitude", "longitude", "speed", "direction"))
    ok &= lat.between(-90, 90) & lon.between(-180, 180) & (sp >= 0) & (di >= 0) & (di < 360)
    return ok.fillna(False)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_hourly_active_devices(spark, case):
    folder, p = case
    got = {r["hour"].replace(tzinfo=None): (r["n_records"], r["n_devices"]) for r in dr.hourly_active_devices(spark, folder).collect()}
    hour = pd.to_datetime(p["record_micros"], unit="us").dt.floor("h")
    want = {h.to_pydatetime(): (len(g), g["device_id"].dropna().nunique()) for h, g in p.groupby(hour)}
    got = {pd.Timestamp(k).tz_localize(None).to_pydatetime() if getattr(k, "tzinfo", None) else k: v for k, v in got.items()}
    assert len(got) == len(want)
    assert sorted(got.values()) == sorted(want.values())


def test_top_devices_daily(spark, case):
    folder, p = case
    got = _sorted((r["day"], r["rank"], r["device_id"], r["n_records"]) for r in dr.top_devices_daily(spark, folder).collect())
    want = []
    for day, g in p[p["device_id"].notna()].groupby("day"):
        counts = g["device_id"].value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(day, i + 1, d, int(n)) for i, (d, n) in enumerate(ranked)]
    assert got == _sorted(want)


def test_geo_grid_density(spark, case):
    folder, p = case
    got = _sorted(tuple(r) for r in dr.geo_grid_density(spark, folder).collect())
    v = p[p["valid"]].copy()
    v["cl"] = np.floor(v["latitude32"]).astype(int)
    v["co"] = np.floor(v["longitude32"]).astype(int)
    want = _sorted(
        (d, int(a), int(b), len(g), g["device_id"].nunique()) for (d, a, b), g in v.groupby(["day", "cl", "co"])
    )
    assert got == want


def test_speed_stats_by_type(spark, case):
    folder, p = case
    got = {r["vehicle_type"]: r for r in dr.speed_stats_by_type(spark, folder).collect()}
    v = p[p["valid"]].copy()
    norm = v["vehicle_type"].map(normalize_text)
    v["g"] = np.where(norm.isin(KNOWN_VEHICLE_TYPES), norm, "other")
    assert set(got) == set(v["g"])
    for g, grp in v.groupby("g"):
        s = grp["speed32"].astype("float64")
        r = got[g]
        assert r["n"] == len(s)
        assert r["min_speed"] == s.min() and r["max_speed"] == s.max()
        assert math.isclose(r["mean_speed"], s.mean(), rel_tol=1e-9, abs_tol=1e-9)
        if len(s) > 1:
            assert math.isclose(r["stddev_speed"], s.std(ddof=1), rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert r["stddev_speed"] is None


def test_device_daily_distance(spark, case):
    folder, p = case
    from geostream.functions.timecols import EVENT_TIME_PATTERN

    v = p[p["valid"]].copy()
    v = v[v["timestamp"].str.match(EVENT_TIME_PATTERN.replace("\\d", "[0-9]").replace("\\z", "$"))]
    v["et"] = pd.to_datetime(v["timestamp"], format="ISO8601", errors="coerce")
    v = v[v["et"].notna()]
    want = {}
    for (dev, day), g in v.groupby(["device_id", v["et"].dt.date]):
        g = g.sort_values(["et", "partition", "offset"])
        lat, lon = np.radians(g["latitude32"].to_numpy()), np.radians(g["longitude32"].to_numpy())
        dist = 0.0
        for i in range(1, len(g)):
            a = math.sin((lat[i] - lat[i - 1]) / 2) ** 2 + math.cos(lat[i - 1]) * math.cos(lat[i]) * math.sin((lon[i] - lon[i - 1]) / 2) ** 2
            dist += 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
        want[(dev, day)] = (len(g), dist)
    got = {(r["device_id"], r["day"]): (r["n_points"], r["distance_km"]) for r in dr.device_daily_distance(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-6), k


def test_key_payload_mismatch(spark, case):
    folder, p = case
    got = _sorted(tuple(r) for r in tr.key_payload_mismatch(spark, folder).collect())
    key = p["key"].map(lambda b: None if b is None else bytes(b).decode("utf-8"))
    want = []
    for part, off, k, i in zip(p["partition"], p["offset"], key, p["id"]):
        reason = "key_null" if k is None else "id_null" if i is None else "different" if k != i else None
        if reason:
            want.append((part, off, k, i, reason))
    assert got == _sorted(want)


def test_duplicate_messages_report(spark, case):
    folder, p = case
    got = {r["id"]: (r["n_records"], r["n_distinct_values"], r["n_partitions"]) for r in tr.duplicate_messages_report(spark, folder).collect()}
    want = {}
    for i, g in p[p["id"].notna()].groupby("id"):
        if len(g) >= 2:
            want[i] = (len(g), g["value"].map(lambda b: None if b is None else bytes(b)).nunique(), g["partition"].nunique())
    assert got == want


def test_message_quality_summary(spark, case):
    folder, p = case
    got = {r["partition"]: r for r in tr.message_quality_summary(spark, folder).collect()}
    for part, g in p.groupby("partition"):
        r = got[part]
        empty = g["value"].map(lambda b: b is None or len(b) == 0)
        assert r["n_records"] == len(g) and r["n_empty"] == int(empty.sum())
        assert r["n_valid"] == int(g["valid"].sum()) and r["n_invalid"] == len(g) - int(g["valid"].sum())
        keys = g["key"].dropna().map(bytes)
        assert r["n_duplicate_keys"] == len(keys) - keys.nunique()


def test_partition_balance(spark, case):
    folder, p = case
    got = {r["partition"]: r for r in tr.partition_balance(spark, folder).collect()}
    for part, g in p.groupby("partition"):
        r = got[part]
        assert r["n_records"] == len(g) and math.isclose(r["share"], len(g) / len(p))
        counts = g["device_id"].dropna().value_counts()
        if len(counts):
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            assert r["top_device"] == top[0] and math.isclose(r["top_device_share"], top[1] / len(g))


def test_event_time_lag_stats(spark, case):
    folder, p = case
    from geostream.functions.timecols import EVENT_TIME_PATTERN

    v = p[p["timestamp"].notna()].copy()
    v = v[v["timestamp"].str.match(EVENT_TIME_PATTERN.replace("\\d", "[0-9]").replace("\\z", "$"))]
    v["et"] = pd.to_datetime(v["timestamp"], format="ISO8601", errors="coerce")
    v = v[v["et"].notna()]
    et_us = (v["et"] - pd.Timestamp("1970-01-01")) // pd.Timedelta(microseconds=1)
    v["lag"] = (v["record_micros"] - et_us) / 1e6
    got = {r["day"]: r for r in tr.event_time_lag_stats(spark, folder).collect()}
    assert len(got) == v["day"].nunique()
    for day, g in v.groupby("day"):
        lags = np.sort(g["lag"].to_numpy())
        r = got[day]
        assert r["n"] == len(lags) and r["n_negative"] == int((lags < 0).sum())
        for name, q in (("p50", 0.5), ("p99", 0.99)):
            assert math.isclose(r[name], lags[max(1, math.ceil(q * len(lags))) - 1], abs_tol=1e-6)
        assert math.isclose(r["max_lag"], lags[-1], abs_tol=1e-6)


def test_approximate_reports_within_bounds(spark, case):
    folder, p = case
    dev = p[p["device_id"].notna()]
    est = {r["day"]: r for r in dr.approx_distinct_devices_daily(spark, folder).collect()}
    for day, g in dev.groupby("day"):
        exact = g["device_id"].nunique()
        assert est[day]["n_records"] == len(g)
        assert abs(est[day]["n_devices_estimate"] - exact) <= 0.05 * exact
    n = len(p)
    hh = {r["device_id"]: r["count_estimate"] for r in dr.heavy_hitter_devices(spark, folder).collect()}
    exact = p["device_id"].value_counts()
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in hh
    for d, c in hh.items():
        assert exact[d] >= 0.005 * n and abs(exact[d] - c) <= 0.005 * n
    v = p[p["valid"]].copy()
    norm = v["vehicle_type"].map(normalize_text)
    v["g"] = np.where(norm.isin(KNOWN_VEHICLE_TYPES), norm, "other")
    for r in dr.approx_speed_quantiles(spark, folder).collect():
        s = np.sort(v.loc[v["g"] == r["vehicle_type"], "speed32"].to_numpy())
        assert r["n"] == len(s)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = r[name]
            assert x in set(s.tolist())
            assert (s < x).mean() <= q + 0.01 and (s <= x).mean() >= q - 0.01


def test_sample_by_vehicle_type(spark, case):
    folder, p = case
    a = dr.sample_by_vehicle_type(spark, folder, fraction=0.2, seed=5).collect()
    b = dr.sample_by_vehicle_type(spark, folder, fraction=0.2, seed=5).collect()
    assert sorted(a) == sorted(b)
    v = p[p["valid"]].copy()
    v["g"] = v["vehicle_type"].map(normalize_text)
    v = v[v["g"].isin(KNOWN_VEHICLE_TYPES)]
    keys = set(zip(v["partition"], v["offset"]))
    assert all((r["partition"], r["offset"]) in keys for r in a)
    for g, grp in v.groupby("g"):
        n, k = len(grp), sum(1 for r in a if r["vehicle_type"] == g)
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_vehicle_type_cleanup(spark, case):
    folder, p = case
    got = {r["raw"]: (r["normalized"], r["known"], r["n_records"]) for r in tr.vehicle_type_cleanup(spark, folder).collect()}
    want = {raw: (normalize_text(raw), normalize_text(raw) in KNOWN_VEHICLE_TYPES, int(n)) for raw, n in p["vehicle_type"].dropna().value_counts().items()}
    assert got == want


def test_landed_topic_overlap(spark, case):
    folder, p = case
    landed = set(lr.landed_table(spark, folder).where(F.col("id").isNotNull()).select("id").toPandas()["id"])
    first = p[p["id"].notna()].groupby("id")["record_micros"].min()
    days = pd.to_datetime(first, unit="us").dt.date
    want = {}
    for i, d in days.items():
        t, l_ = want.get(d, (0, 0))
        want[d] = (t + 1, l_ + (i in landed))
    got = {r["day"]: (r["n_topic_ids"], r["n_landed"]) for r in lr.landed_topic_overlap(spark, folder).collect()}
    assert got == want


def test_device_report_gaps(spark, case):
    folder, p = case
    from geostream.functions.timecols import EVENT_TIME_PATTERN

    v = p[p["valid"]].copy()
    v = v[v["timestamp"].str.match(EVENT_TIME_PATTERN.replace("\\d", "[0-9]").replace("\\z", "$"))]
    v["et"] = pd.to_datetime(v["timestamp"], format="ISO8601", errors="coerce")
    v = v[v["et"].notna()]
    want = []
    for dev, g in v.groupby("device_id"):
        g = g.sort_values(["et", "partition", "offset"])
        times = list(g["et"])
        for a, b in zip(times, times[1:]):
            secs = (b - a) / pd.Timedelta(seconds=1)
            if secs > 3600:
                want.append((dev, a.to_pydatetime(), b.to_pydatetime(), round(secs, 6)))
    got = [(r["device_id"], r["gap_start"], r["gap_end"], round(r["gap_seconds"], 6)) for r in dr.device_report_gaps(spark, folder).collect()]
    assert _sorted(got) == _sorted(want)


def _points(p):
    from geostream.functions.timecols import EVENT_TIME_PATTERN

    v = p[p["valid"]].copy()
    v = v[v["timestamp"].str.match(EVENT_TIME_PATTERN.replace("\\d", "[0-9]").replace("\\z", "$"))]
    v["et"] = pd.to_datetime(v["timestamp"], format="ISO8601", errors="coerce")
    return v[v["et"].notna()]


def _as_rows(rows):
    return _sorted((d, pd.Timestamp(a), pd.Timestamp(b), int(n)) for d, a, b, n in rows)


def test_device_sessions_and_stops(spark, case):
    from geostream.plans import streams

    folder, p = case
    v = _points(p)
    want_sessions, want_stops = [], []
    for dev, g in v.groupby("device_id"):
        g = g.sort_values(["et", "partition", "offset"])
        times, speeds = list(g["et"]), list(g["speed32"])
        start = prev = None
        n = 0
        for t in times:
            if prev is not None and (t - prev) > pd.Timedelta(minutes=10):
                want_sessions.append((dev, start, prev, n))
                start, n = None, 0
            start = t if start is None else start
            n += 1
            prev = t
        want_sessions.append((dev, start, prev, n))
        run = []
        for t, s in list(zip(times, speeds)) + [(None, 1.0)]:
            if s == 0:
                run.append(t)
                continue
            if len(run) >= 2:
                want_stops.append((dev, run[0], run[-1], len(run)))
            run = []
    got_sessions = [(r["device_id"], r["session_start"], r["session_end"], r["n_points"]) for r in streams.device_sessions(spark, folder).collect()]
    assert _as_rows(got_sessions) == _as_rows(want_sessions)
    got_stops = [(r["device_id"], r["stop_start"], r["stop_end"], r["n_points"]) for r in streams.device_stop_events(spark, folder).collect()]
    assert _as_rows(got_stops) == _as_rows(want_stops)


def test_colocated_device_groups(spark, case):
    from geostream.plans import analytics

    folder, p = case
    v = _points(p).copy()
    v["cl"] = np.floor(v["latitude32"].astype("float64") * 100).astype("int64")
    v["co"] = np.floor(v["longitude32"].astype("float64") * 100).astype("int64")
    v["minute"] = v["et"].dt.floor("min")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for _, g in v.groupby(["cl", "co", "minute"]):
        devs = sorted(set(g["device_id"]))
        for d in devs[1:]:
            parent[find(d)] = find(devs[0])
            linked.update((devs[0], d))
    comps = defaultdict(set)
    for d in linked:
        comps[find(d)].add(d)
    want = {d: (min(c), len(c)) for c in comps.values() for d in c}
    got = {r["device_id"]: (r["group_id"], r["group_size"]) for r in analytics.colocated_device_groups(spark, folder).collect()}
    assert got == want


def test_kmeans_hotspots(spark, case):
    from geostream.plans import analytics

    folder, p = case
    v = p[p["valid"]].copy()
    firsts = v.sort_values(["partition", "offset"]).groupby("id").first().sort_index()
    start = firsts[["latitude32", "longitude32"]].head(20).to_numpy(dtype="float64")
    pts = v[["latitude32", "longitude32"]].to_numpy(dtype="float64")
    cs, prev = start.copy(), None
    for _ in range(20):
        assign = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        prev = assign
        for i in range(len(cs)):
            if (assign == i).any():
                cs[i] = pts[assign == i].mean(axis=0)
    counts = np.bincount(assign, minlength=20)
    got = sorted(analytics.kmeans_hotspots(spark, folder).collect(), key=lambda r: r["cluster"])
    assert [r["n_points"] for r in got] == list(counts)
    assert np.allclose([[r["center_lat"], r["center_lon"]] for r in got], cs, atol=1e-9)


def test_stream_results_match_batch_brute_force(spark, case):
    from geostream.plans import streams

    folder, p = case
    v = _points(p)
    latest = {r["device_id"]: r for r in streams.device_latest_position(spark, folder).collect()}
    for dev, g in v.groupby("device_id"):
        best = g.sort_values(["et", "record_micros", "partition", "offset"]).iloc[-1]
        assert latest[dev]["n_records"] == len(g)
        assert latest[dev]["latitude"] == pytest.approx(best["latitude32"], abs=0)
    assert set(latest) == set(v["device_id"])

    d = p[p["timestamp"].notna() & p["vehicle_type"].notna()].copy()
    d = d[d["timestamp"].str.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")]
    d["et"] = pd.to_datetime(d["timestamp"], format="ISO8601", errors="coerce")
    d = d[d["et"].notna()]
    want = Counter(zip(d["et"].dt.floor("h"), d["vehicle_type"]))
    got = {(pd.Timestamp(r["window_start"]), r["vehicle_type"]): r["n_records"] for r in streams.vehicle_type_counts_tumbling(spark, folder).collect()}
    assert got == dict(want)

    s = v.copy()
    s["g"] = s["vehicle_type"].map(normalize_text)
    s = s[s["g"].isin(KNOWN_VEHICLE_TYPES)]
    slide = defaultdict(list)
    for t, g, sp in zip(s["et"], s["g"], s["speed32"]):
        first = t.floor("5min")
        for start in (first - pd.Timedelta(minutes=5), first):
            slide[(start, g)].append(float(sp))
    got = {(pd.Timestamp(r["window_start"]), r["vehicle_type"]): r for r in streams.sliding_speed_by_type(spark, folder).collect()}
    assert set(got) == set(slide)
    for k, speeds in slide.items():
        assert got[k]["n"] == len(speeds) and got[k]["max_speed"] == max(speeds)
        assert math.isclose(got[k]["avg_speed"], sum(speeds) / len(speeds), rel_tol=1e-9)

    a = p[p["timestamp"].notna() & p["device_id"].notna()].copy()
    a = a[a["timestamp"].str.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")]
    a["et"] = pd.to_datetime(a["timestamp"], format="ISO8601", errors="coerce")
    a = a[a["et"].notna()]
    active = {pd.Timestamp(r["window_start"]): r for r in streams.stream_approx_active_devices(spark, folder).collect()}
    for hour, g in a.groupby(a["et"].dt.floor("h")):
        exact = g["device_id"].nunique()
        assert active[hour]["n_records"] == len(g)
        assert abs(active[hour]["n_devices_estimate"] - exact) <= 0.05 * exact


def test_reconcile_produced_landed(spark, case):
    from geostream.plans import producer
    from geostream.sources.tables import read_table

    folder, p = case
    reports = read_table(spark, folder, "delivery_reports").where("error IS NULL").toPandas()
    landed = Counter(r[0] for r in lr.landed_table(spark, folder).where("id IS NOT NULL").select("id").collect())
    records = defaultdict(list)
    for rec in p.itertuples():
        records[(rec.partition, rec.offset)].append(rec)

    def key_text(b):
        return None if b is None else bytes(b).decode("utf-8")

    want = []
    for r in reports.itertuples():
        recs = records.get((r.partition, r.offset), []) if not (pd.isna(r.partition) or pd.isna(r.offset)) else []
        if not recs:
            recs = [None]
        for rec in recs:
            found = rec is not None and key_text(rec.key) == r.key
            ok = rec is not None and rec.id == r.key and bool(rec.valid)
            n = landed.get(r.key, 0)
            status = "missing" if not found else "invalid" if not ok else "landed" if n else "not_landed"
            want.append((r.report_id, r.key, found, ok, n, status))
    named = {(int(r.partition), int(r.offset)) for r in reports.itertuples() if not (pd.isna(r.partition) or pd.isna(r.offset))}
    for (part, off), recs in records.items():
        if (part, off) in named:
            continue
        for rec in recs:
            k = key_text(rec.key)
            if k is not None:
                want.append((None, k, True, rec.id == k and bool(rec.valid), landed.get(k, 0), "unreported"))
    got = [
        (r["report_id"], r["key"], r["topic_found"], r["payload_ok"], r["landed_count"], r["status"])
        for r in producer.reconcile_produced_landed(spark, folder).collect()
    ]
    assert _sorted(got) == _sorted(want)
