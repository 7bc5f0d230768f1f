"""Streaming jobs on small topics built by the tests (file transport)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from geostream.operators.codec import decode
from geostream.plans import streams
from geostream.schema import LOCATION_FIELDS, TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _payload(i, device, minute, speed=10.0, lat=10.0, lon=20.0, vtype="car", ts=None):
    et = ts if ts is not None else (dt.datetime(2026, 3, 1, 12, 0) + dt.timedelta(minutes=minute)).isoformat(timespec="microseconds")
    rec = {"id": f"id-{i}", "timestamp": et, "latitude": lat, "longitude": lon, "elevation": 5.0,
           "speed": speed, "direction": 90.0, "device_id": device, "vehicle_type": vtype}
    return json.dumps(rec)


def _records(spark, rows):
    """rows: (partition, offset, record minute, payload text or None)."""
    data = [
        (None if p is None else p.split('"id": "')[1].split('"')[0].encode() if p and '"id": "' in p else None,
         None if p is None else p.encode(), "locations", part, off, T0 + dt.timedelta(minutes=m), 0)
        for part, off, m, p in rows
    ]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


def _add(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def topic_rows():
    # Made-up topic: repeats, a malformed payload, a tombstone and an out-of-range speed.
    rows = [(0, i, i, _payload(i, "device-a", i)) for i in range(6)]
    rows += [(1, 10, 1, _payload(1, "device-a", 1)), (1, 11, 2, "not json"), (1, 12, 3, None), (2, 5, 4, _payload(50, "device-b", 2, speed=-1.0))]
    return rows


def _write_topic_table(spark, scratch, rows):
    _records(spark, rows).write.parquet(f"{scratch}/topic_messages.parquet")
    return scratch


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 12, 0) + dt.timedelta(minutes=minute)


def test_sessions_and_stops(spark, scratch):
    minutes = [0, 5, 15, 25.0001, 26, 40, 50]
    speeds = [0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 1.0]
    rows = [(0, i, i, _payload(i, "device-a", m, speed=s)) for i, (m, s) in enumerate(zip(minutes, speeds))]
    # A late zero-speed report that joins the first stop, and another device with one report.
    rows += [(1, 0, 60, _payload(99, "device-a", 2, speed=0.0)), (1, 1, 61, _payload(98, "device-b", 0))]
    d = _write_topic_table(spark, scratch, rows)
    sessions = sorted((r["device_id"], r["session_start"], r["session_end"], r["n_points"]) for r in streams.device_sessions(spark, d).collect())
    assert sessions == [
        ("device-a", at(0), at(15), 4),
        ("device-a", at(25.0001), at(26), 2),
        ("device-a", at(40), at(50), 2),
        ("device-b", at(0), at(0), 1),
    ]
    stops = sorted((r["device_id"], r["stop_start"], r["stop_end"], r["n_points"]) for r in streams.device_stop_events(spark, d).collect())
    assert stops == [("device-a", at(0), at(5), 3), ("device-a", at(25.0001), at(40), 3)]


def test_latest_position_and_dedupe(spark, scratch):
    rows = [
        (0, 0, 0, _payload(1, "device-a", 10, lat=1.0)),
        (0, 1, 1, _payload(2, "device-a", 30, lat=2.0)),
        (0, 2, 2, _payload(3, "device-a", 20, lat=3.0)),  # late: older event time
        (1, 0, 3, _payload(1, "device-a", 10, lat=1.0)),  # producer retry of id-1
        (1, 1, 0, _payload(4, "device-b", 5, lat=4.0)),
        (2, 7, 0, _payload(4, "device-c", 5, lat=5.0)),  # reused id-4, same record time, later partition
    ]
    d = _write_topic_table(spark, scratch, rows)
    latest = {r["device_id"]: (r["latitude"], r["n_records"]) for r in streams.device_latest_position(spark, d).collect()}
    assert latest == {"device-a": (2.0, 4), "device-b": (4.0, 1), "device-c": (5.0, 1)}
    kept = sorted((r["id"], r["partition"], r["offset"]) for r in streams.dedupe_messages_stream(spark, d).collect())
    assert kept == [("id-1", 0, 0), ("id-2", 0, 1), ("id-3", 0, 2), ("id-4", 1, 1)]


def test_window_counts(spark, scratch):
    rows = [(0, i, i, _payload(i, "device-a", m, vtype=v)) for i, (m, v) in enumerate([(0, "car"), (59, "car"), (60, "car"), (61, "bus"), (7, "Car")])]
    d = _write_topic_table(spark, scratch, rows)
    got = sorted((r["window_start"].hour, r["vehicle_type"], r["n_records"]) for r in streams.vehicle_type_counts_tumbling(spark, d).collect())
    assert got == [(12, "Car", 1), (12, "car", 2), (13, "bus", 1), (13, "car", 1)]
    slide = {(r["window_start"].strftime("%H:%M"), r["vehicle_type"]): r["n"] for r in streams.sliding_speed_by_type(spark, d).collect()}
    assert slide[("11:55", "car")] == 1 and slide[("12:00", "car")] == 2 and slide[("12:05", "car")] == 1
    active = {r["window_start"].hour: (r["n_records"], r["n_devices_estimate"]) for r in streams.stream_approx_active_devices(spark, d).collect()}
    assert active == {12: (3, 1.0), 13: (2, 1.0)}


def test_kafka_options(monkeypatch):
    from geostream.sources.transport import kafka_read_options, kafka_transport

    # Made-up broker addresses for the test.
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "kafka-a:9092,kafka-b:9092")
    t = kafka_transport("locations")
    assert kafka_read_options(t, True, 1000) == {
        "kafka.bootstrap.servers": "kafka-a:9092,kafka-b:9092",
        "subscribe": "locations",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert kafka_read_options(kafka_transport("other", "b:1"), False)["endingOffsets"] == "latest"
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS")
    assert kafka_transport().servers == "broker:9092"


def test_flatten_and_batch_counts(spark):
    from geostream.operators.codec import decode_struct, flatten
    from geostream.operators.metrics import batch_row_counts

    df = spark.createDataFrame([(1, b'{"id": "a"}'), (1, b"not json"), (2, None)], "b long, value binary")
    flat = flatten(df.select("b", decode_struct("value").alias("r")), "r")
    assert flat.columns == ["b", *LOCATION_FIELDS]
    got = {r["b"]: (r["n_rows"], r["n_null_rows"]) for r in batch_row_counts(flat, "b").collect()}
    assert got == {1: (2, 1), 2: (1, 1)}
