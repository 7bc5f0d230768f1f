"""Column functions: validation rules, event-time parsing, zone-free time helpers,
vehicle-type normalisation, produce-request validation and hash-derived fields."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geostream.functions import rules
from geostream.functions.requests import request_outcome_col, request_outcome
from geostream.functions.timecols import event_time_shape, parse_event_time, utc_date, utc_hour, zoneless_of, instant_of
from geostream.functions.vehicle import normalize_text, normalize_vehicle_type
from geostream.schema import LOCATION_FIELDS

VALID = {
    "id": "a", "timestamp": "t", "latitude": 0.0, "longitude": 0.0, "elevation": 0.0,
    "speed": 1.0, "direction": 0.0, "device_id": "d", "vehicle_type": "car",
}
NAN = float("nan")
BOUNDARIES = [
    ("latitude", [-90.0, 0.0, 90.0], [-90.000001, 90.000001, NAN, None]),
    ("longitude", [-180.0, 180.0], [-180.000001, 180.000001, NAN, None]),
    ("elevation", [-400.0, 9000.0, NAN, float("inf")], [None]),
    ("speed", [0.0, 500.0], [-0.001, NAN, None]),
    ("direction", [0.0, 359.999999], [-0.001, 360.0, NAN, None]),
    ("vehicle_type", ["car", "tram", ""], [None]),
    ("id", ["", "x"], [None]),
]


def test_validation_boundaries(spark):
    rows, expect = [], []
    for field, accept, reject in BOUNDARIES:
        for v, ok in [(a, True) for a in accept] + [(r, False) for r in reject]:
            rows.append({**VALID, field: v})
            expect.append((field, v, ok))
    schema = ", ".join(f"{f} {'double' if f in ('latitude', 'longitude', 'elevation', 'speed', 'direction') else 'string'}" for f in LOCATION_FIELDS)
    df = spark.createDataFrame([tuple(r[f] for f in LOCATION_FIELDS) for r in rows], schema)
    got = df.select(rules.violations().alias("v"), rules.is_valid().alias("ok")).collect()
    for (field, v, ok), r in zip(expect, got):
        assert (len(r["v"]) == 0) is ok, (field, v, r["v"])
        assert r["ok"] is ok, (field, v)
        if not ok:
            assert r["v"] == [f"{field}_missing" if v is None else f"{field}_range"]


def test_all_null_record_lists_nine_missing(spark):
    schema = ", ".join(f"{f} string" for f in LOCATION_FIELDS)
    r = spark.createDataFrame([tuple([None] * 9)], schema).select(rules.violations()).first()[0]
    assert r == [f"{f}_missing" for f in LOCATION_FIELDS]


@pytest.mark.parametrize(
    "text, expected, shape",
    [
        ("2026-03-01T10:11:12", dt.datetime(2026, 3, 1, 10, 11, 12), "whole_seconds"),
        ("2026-03-01T10:11:12.5", dt.datetime(2026, 3, 1, 10, 11, 12, 500000), "fraction"),
        ("2026-03-01T10:11:12.123456", dt.datetime(2026, 3, 1, 10, 11, 12, 123456), "fraction"),
        ("2026-03-01T10:11:12.1234567", None, "other"),
        ("2026-02-30T10:11:12", None, "other"),
        ("2026-03-01T24:00:00", None, "other"),
        ("2026-03-01 10:11:12", None, "other"),
        ("2026-03-01T10:11:12Z", None, "other"),
        ("2026-03-01T10:11:12+02:00", None, "other"),
        ("2026-03-01", None, "other"),
        ("1772359872000", None, "other"),
        (" 2026-03-01T10:11:12", None, "other"),
        (None, None, "missing"),
    ],
)
def test_parse_event_time(spark, text, expected, shape):
    r = spark.createDataFrame([(text,)], "t string").select(
        parse_event_time("t").alias("e"), event_time_shape("t").alias("s")
    ).first()
    assert r["e"] == expected
    assert r["s"] == shape


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08T06:30:00.000001",)], "t string").select(parse_event_time("t").alias("e"))
    df = df.select("e", instant_of("e").alias("i")).select("e", "i", zoneless_of("i").alias("back"), utc_date("i").alias("d"), utc_hour("i").alias("h"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select("e", "back", "d", F.unix_micros("h").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = df.select("e", "back", "d", F.unix_micros("h").alias("h")).first()
    assert ny == utc
    assert utc["back"] == utc["e"]
    assert utc["d"] == dt.date(2026, 3, 8)
    assert utc["h"] == int(dt.datetime(2026, 3, 8, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


VEHICLE_TEXTS = [
    "car", "Car", " truck ", "TRUCK\t", "ｂｕｓ", "car​", "bi cycle", " bus　", "e-scooter",
    "\x1ccar\x1f", "", "İ", None,
]


def test_vehicle_normalisation_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in VEHICLE_TEXTS], "raw string")
    got = [r[0] for r in df.select(normalize_vehicle_type("raw")).collect()]
    assert got == [normalize_text(t) for t in VEHICLE_TEXTS]
    assert normalize_text("ｂｕｓ") == "bus" and normalize_text("car​") == "car​"


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=12))
def test_normalisation_is_idempotent(text):
    once = normalize_text(text)
    assert normalize_text(once) == once
    assert once == unicodedata.normalize("NFKC", text).strip().lower()


REQUESTS = [
    ("application/json", '{"num_messages": 5}', 200, 5),
    ("Application/JSON; charset=utf-8", '{"num_messages": 40.0}', 200, 40),
    ("application/json", '{"num_messages": "12"}', 200, 12),
    ("application/json", '{"num_messages": true}', 200, 1),
    ("application/json", "{}", 200, 10),
    ("application/json", "null", 200, 10),
    ("application/json", "[]", 200, 10),
    ("application/json", '""', 200, 10),
    ("application/json", "0", 200, 10),
    ("application/json", '{"NUM_MESSAGES": 3}', 200, 10),
    ("application/json", '{"num_messages": 10, "topic": "other"}', 200, 10),
    ("application/json", "  {\"num_messages\": 2}  ", 200, 2),
    ("application/json", '{"num_messages": 9223372036854775807}', 200, 9223372036854775807),
    ("application/json", '{"num_messages": 9223372036854775808}', 400, None),
    ("application/json", '{"num_messages": 0}', 400, None),
    ("application/json", '{"num_messages": -1}', 400, None),
    ("application/json", '{"num_messages": 2.5}', 400, None),
    ("application/json", '{"num_messages": "ten"}', 400, None),
    ("application/json", '{"num_messages": " 5"}', 400, None),
    ("application/json", '{"num_messages": false}', 400, None),
    ("application/json", '{"num_messages": null}', 400, None),
    ("application/json", '{"num_messages": [3]}', 400, None),
    ("application/json", '[{"num_messages": 3}]', 400, None),
    ("application/json", '"x"', 400, None),
    ("application/json", '{"num_messages": 10', 500, None),
    ("application/json", '{"num_messages": 5} x', 500, None),
    ("application/json", "num_messages=10", 500, None),
    ("application/json", "", 500, None),
    ("application/json", None, 500, None),
    ("text/plain", '{"num_messages": 5}', 500, None),
    (None, '{"num_messages": 5}', 500, None),
]


def test_produce_request_rules(spark):
    for ct, body, status, n in REQUESTS:
        assert request_outcome(ct, body) == (status, n), (ct, body)
    df = spark.createDataFrame([(ct, b) for ct, b, *_ in REQUESTS], "ct string, body string")
    got = [(r["j"]["status"], r["j"]["num_messages"]) for r in df.select(request_outcome_col("ct", "body").alias("j")).collect()]
    assert got == [(s, n) for *_, s, n in REQUESTS]
