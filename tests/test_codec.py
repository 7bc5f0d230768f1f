"""Decoding, corrupt flags, encoding and payload text on hand-built messages."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geostream.operators.codec import decode, decode_flagged, encode, payload_text
from geostream.schema import LOCATION_FIELDS

GOOD = (
    '{"id": "a", "timestamp": "2026-03-01T10:00:00.000001", "latitude": 1.5, "longitude": 2.5, '
    '"elevation": 3.0, "speed": 4.0, "direction": 5.0, "device_id": "device-0000000a", "vehicle_type": "car"}'
)

# (payload, expected id, expected latitude, expected speed, corrupt?)
CASES = [
    (GOOD, "a", 1.5, 4.0, False),
    ('{"id": "a", "latitude": 1.5}', "a", 1.5, None, False),
    ("  ", None, None, None, True),
    ("\n", None, None, None, True),
    (" \t\r\n", None, None, None, True),
    ('{"id": "a", "latitude": null, "speed": 2}', "a", None, 2.0, False),
    ('{"id": "a", "latitude": 1.5, "speed": 2, "extra": 1}', "a", 1.5, 2.0, False),
    ('{"id": "a", "latitude": "fast", "speed": 2}', "a", None, 2.0, True),
    ('{"id": "a", "latitude": "12.5", "speed": 2}', "a", None, 2.0, True),
    ('{"id": 7, "latitude": 1, "speed": 2}', "7", 1.0, 2.0, False),
    ('{"ID": "a", "latitude": 1, "speed": 2}', None, 1.0, 2.0, False),
    ('{"id": "a", "latitude": 1, "latitude": 3, "speed": 2}', "a", 3.0, 2.0, False),
    ("{'id': 'a', 'latitude': 1, 'speed': 2}", "a", 1.0, 2.0, False),
    ('{"id": "a", "latitude": 1, "speed": 2} tail', "a", 1.0, 2.0, False),
    ('{"id": "a", "latitude": NaN, "speed": Infinity}', "a", "nan", math.inf, False),
    ('{"id": "a", "latitude": 1e39, "speed": 359.999999}', "a", math.inf, 360.0, False),
    ('{"id": {"k": [1, 2]}, "latitude": true}', '{"k":[1,2]}', None, None, True),
    ("{}", None, None, None, False),
    ('{"id": "a", "latitude": 1.5, "speed"', None, None, None, True),
    ("not json", None, None, None, True),
    ("null", None, None, None, True),
    ('[{"id": "a"}]', None, None, None, True),
    ("", None, None, None, False),
    (None, None, None, None, False),
]


@pytest.fixture(scope="module")
def messages(spark):
    # Made-up payloads covering the permissive decoding rules.
    rows = [(i, None if p is None else p.encode("utf-8")) for i, (p, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "i int, value binary")


def _same(got, want):
    if want == "nan":
        return got is not None and math.isnan(got)
    return got == want


def test_decode_permissive(messages):
    out = {r["i"]: r for r in decode(messages, keep=("i",)).collect()}
    assert len(out) == len(CASES)
    for i, (payload, want_id, want_lat, want_speed, _) in enumerate(CASES):
        r = out[i]
        assert r["id"] == want_id, payload
        assert _same(r["latitude"], want_lat), payload
        assert _same(r["speed"], want_speed), payload


def test_corrupt_flag_keeps_raw_text(messages):
    out = {r["i"]: r for r in decode_flagged(messages, keep=("i",)).collect()}
    for i, (payload, *_mid, corrupt) in enumerate(CASES):
        assert out[i]["corrupt"] is corrupt, payload
        assert out[i]["raw_value"] == (payload if corrupt else None), payload


def test_decode_keeps_one_row_per_message(messages):
    assert decode(messages, keep=("i",)).count() == messages.count()


def test_numbers_narrow_to_float32(spark):
    df = spark.createDataFrame([(b'{"latitude": 179.123456, "direction": 359.999999}',)], "value binary")
    r = decode(df, keep=()).first()
    assert r["direction"] == 360.0
    assert abs(r["latitude"] - 179.12345886230469) < 1e-9
    wide = decode(df, keep=(), numbers="double").first()
    assert wide["direction"] == 359.999999


def test_encode_round_trip(spark):
    # Made-up rows, including nulls, NaN and infinities.
    rows = [
        ("a", "2026-03-01T00:00:00.000000", 1.25, -2.5, 100.0, 0.0, 359.5, "device-0000000a", "car"),
        ("b", None, float("nan"), float("inf"), float("-inf"), None, 0.1, None, "Bus "),
        (None, None, None, None, None, None, None, None, None),
    ]
    schema = ", ".join(f"{f} {'float' if f in ('latitude', 'longitude', 'elevation', 'speed', 'direction') else 'string'}" for f in LOCATION_FIELDS)
    src = spark.createDataFrame(rows, schema)
    msgs = encode(src)
    assert msgs.where(F.col("key").isNull()).count() == 1
    back = decode(msgs, keep=())
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0
    text = msgs.select(payload_text("value").alias("t")).collect()
    assert all(t["t"].startswith('{"id":') for t in text)
    assert '"device_id":null' in text[1]["t"]


def test_payload_text_unchanged(spark):
    # Made-up payloads: blanks and case must survive untouched.
    df = spark.createDataFrame([(b"  {A}  ",), (b"",), (None,)], "value binary")
    assert [r[0] for r in df.select(payload_text()).collect()] == ["  {A}  ", "", None]


_texts = st.one_of(st.none(), st.text(max_size=20))
_floats = st.one_of(st.none(), st.floats(width=32, allow_nan=True, allow_infinity=True))
_rows = st.lists(
    st.tuples(_texts, _texts, _floats, _floats, _floats, _floats, _floats, _texts, _texts), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None)
@given(_rows)
def test_encode_then_decode_is_identity(spark, rows):
    schema = ", ".join(f"{f} {'float' if f in ('latitude', 'longitude', 'elevation', 'speed', 'direction') else 'string'}" for f in LOCATION_FIELDS)
    src = spark.createDataFrame(rows, schema)
    back = decode(encode(src), keep=())
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0
