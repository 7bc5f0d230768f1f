"""Depot fleet jobs, the history table, replay, field drift and position changes, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from geostream.functions.vehicle import known_vehicle_type, normalize_text
from geostream.plans import streams
from geostream.plans.fleet import depot_home_positions, fleet_minute_positions, vehicle_trip_log
from geostream.plans.landed_reports import landed_table
from geostream.plans.topic_reports import payload_field_drift, topic_table
from geostream.schema import KNOWN_VEHICLE_TYPES, TOPIC_RECORD_SCHEMA
from geostream.sources.transport import folder_transport

START = dt.datetime(2026, 3, 1, 12, 0)
TRACKS = (
    "partition int, offset long, id string, timestamp string, latitude float, longitude float, elevation float, "
    "speed float, direction float, device_id string, vehicle_type string"
)


def _track(offset, device, seconds, speed=10.0, lat=10.0, lon=20.0, partition=0):
    at = (START + dt.timedelta(seconds=seconds)).isoformat(timespec="microseconds")
    return (partition, offset, f"id-{offset}", at, lat, lon, 1.0, speed, 90.0, device, "car")


def _depot(spark, folder, rows):
    spark.createDataFrame(rows, TRACKS).repartition(3).write.parquet(f"{folder}/depot_tracks.parquet")
    return folder


def test_minute_positions_interpolate_and_cross_the_date_line(spark, scratch):
    rows = [
        _track(1, "a", 0, lon=179.0), _track(2, "a", 0, lon=179.5),  # same time: the greater offset counts
        _track(3, "a", 120, lat=12.0, lon=-179.5),
        _track(4, "a", 721, lat=12.0, lon=-179.5),  # one second more than ten minutes later
        _track(5, "b", 30), _track(6, "c", 60, lon=180.0), _track(7, "c", 61, speed=-1.0),
    ]
    got = {(r["device_id"], r["minute"]): (r["latitude"], r["longitude"]) for r in fleet_minute_positions(spark, _depot(spark, scratch, rows)).collect()}
    minute = [START + dt.timedelta(minutes=m) for m in range(3)]
    assert got == {
        ("a", minute[0]): (10.0, 179.5), ("a", minute[1]): (11.0, -180.0), ("a", minute[2]): (12.0, -179.5),
        ("c", minute[1]): (10.0, -180.0),
    }


def test_trips_run_from_stop_to_stop(spark, scratch):
    speeds = [5, 0, 0, 0, 7, 0, 7, 0, 0, 3, 0, 0, 2]  # the single zero is no stop
    rows = [_track(i, "a", 50 * i, speed=float(s), lat=float(i)) for i, s in enumerate(speeds)]
    rows += [_track(99, "b", 0, speed=0.0), _track(100, "b", 1, speed=0.0)]  # one stop: no trip
    got = vehicle_trip_log(spark, _depot(spark, scratch, rows)).orderBy("trip_no").collect()
    at = [START + dt.timedelta(seconds=50 * i) for i in range(len(speeds))]
    assert [(r["trip_no"], r["trip_start"], r["trip_end"], r["from_latitude"], r["to_latitude"]) for r in got] == [
        (1, at[3], at[7], 3.0, 7.0), (2, at[8], at[10], 8.0, 10.0),
    ]
    degree = math.radians(1) * 6371.0
    assert [r["distance_km"] for r in got] == pytest.approx([4 * degree, 2 * degree])


def test_home_is_the_cell_with_most_stops(spark, scratch):
    rows, n = [], 0
    for device in ("a", "b"):
        for k, lat in enumerate((10.0, 11.0, 11.0)):
            for speed in (0.0, 0.0, 9.0):
                n += 1
                rows.append(_track(n, device, 600 * k + n % 3, speed=speed, lat=lat))
    rows += [_track(100, "x", 0, lat=50.0), _track(101, "y", 0, lat=50.0)]  # travel together, never stop
    got = {r["group_id"]: r.asDict() for r in depot_home_positions(spark, _depot(spark, scratch, rows)).collect()}
    assert got["a"] == {"group_id": "a", "home_latitude": 11.0, "home_longitude": 20.0, "n_home_stops": 4, "n_stops": 6, "devices": ["a", "b"]}
    assert got["x"] == {"group_id": "x", "home_latitude": None, "home_longitude": None, "n_home_stops": 0, "n_stops": 0, "devices": ["x", "y"]}


def _topic(spark, values, day=1, first=0):
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode(), "locations", 0, first + i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_field_drift_tells_types_as_written(spark, scratch):
    # Made-up payloads: repeated names, quoted numbers, number tokens, and texts that aren't complete objects.
    values = [
        '{"id": 1, "id": "x", "speed": "3", "more": {"k": 1, "k": 2}, "ID": [1], "latitude": null}',
        "{'speed': NaN, 'more': true} and more", "{}", '{"id": "cut', "[]", "null", " ", "", None,
    ]
    _topic(spark, values).write.parquet(f"{scratch}/topic_messages.parquet")
    got = {(r["field"], r["json_type"]): r["n_records"] for r in payload_field_drift(spark, scratch).collect()}
    expected = {
        ("id", "string"): 1, ("id", "missing"): 2, ("speed", "string"): 1, ("speed", "number"): 1, ("speed", "missing"): 1,
        ("more", "object"): 1, ("more", "boolean"): 1, ("ID", "array"): 1, ("latitude", "null"): 1, ("latitude", "missing"): 2,
    }
    others = ("timestamp", "longitude", "elevation", "direction", "device_id", "vehicle_type")
    assert got == expected | {(f, "missing"): 3 for f in others}


def test_position_changes_are_published_once(spark, scratch):
    def value(device, minute, lat, speed=1.0):
        at = (START + dt.timedelta(minutes=minute)).isoformat()
        return json.dumps({"id": f"{device}{minute}", "timestamp": at, "latitude": lat, "longitude": 2.0, "elevation": 0.0,
                           "speed": speed, "direction": 0.0, "device_id": device, "vehicle_type": "car"})

    source, target = folder_transport(f"{scratch}/source"), folder_transport(f"{scratch}/target")
    days = [
        [value("a", 1, 1.5), value("a", 5, 2.5), value("b", 1, 7.0, float("inf")), "not json"],
        [value("a", 3, 9.0), value("b", 9, 7.0)],  # a's report is late
        [value("b", 9, 7.0)],  # nothing differs
    ]
    sent = []
    for i, values in enumerate(days):
        _topic(spark, values, i + 1, 10 * i).write.mode("append").parquet(source.path)
        sent.append(streams.publish_position_changes(spark, source, target, f"{scratch}/state", dt.date(2026, 3, i + 1)))
    sent.append(streams.publish_position_changes(spark, source, target, f"{scratch}/state", dt.date(2026, 3, 4)))
    assert sent == [2, 1, 0, 0]
    got = sorted((r["run_day"].day, r["device_id"], r["event_time"].minute, r["latitude"], r["speed"]) for r in streams.read_position_changes(spark, target).collect())
    assert got == [(1, "a", 5, 2.5, 1.0), (1, "b", 1, 7.0, float("inf")), (2, "b", 9, 7.0, 1.0)]
    published = spark.read.parquet(target.path)
    assert published.select("partition", "offset").distinct().count() == 3
    assert {bytes(r["key"]) for r in published.collect()} == {b"a", b"b"}


def test_known_types_need_no_python_step(spark):
    texts = ["car", " Bus ", "ｃａｒ", "\U0001d41c\U0001d41a\U0001d42b", "　truck\x85", "cár", "car​", "c ar", "", None, "biᶜycle", "van"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", known_vehicle_type("raw").alias("known"))
    for r in df.collect():
        n = normalize_text(r["raw"])
        assert r["known"] == (n if n in KNOWN_VEHICLE_TYPES else None), r
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
