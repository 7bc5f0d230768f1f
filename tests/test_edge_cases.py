"""Legal but unusual input: late and split batches, long chains, second runs, blanks, infinities."""

from __future__ import annotations

import json
import logging
import os
import random
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from geostream.functions.requests import request_outcome
from geostream.functions.timecols import parse_event_time
from geostream.functions.vehicle import normalize_vehicle_type
from geostream.operators.clustering import connected_components
from geostream.operators.sketches import approx_distinct
from geostream.plans import device_reports, landed_reports, streams
from geostream.schema import TOPIC_RECORD_SCHEMA
from geostream.sources.transport import folder_transport, kafka_transport, write_topic


def record(offset: int, second: int, **fields) -> tuple:
    """A topic record made up for the tests; ``second`` is when it was stored."""
    import datetime as dt

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    event = {"id": "i", "timestamp": "2026-03-01T00:00:00", "latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "speed": 4.0, "direction": 5.0, "device_id": "d", "vehicle_type": "car", **fields}
    return b"k", json.dumps(event).encode(), "locations", 0, offset, at, 0


def table(spark, folder: str, records: list) -> str:
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


def test_first_copies_do_not_depend_on_batches_and_a_second_run_goes_on(spark, scratch):
    r = random.Random(2)
    records = [record(n, r.randrange(10 * 86_400), id=f"i{n % 7}") for n in range(30)]
    first = {}
    for rec in sorted(records, key=lambda x: (x[5], x[4])):
        first.setdefault(json.loads(rec[1])["id"], rec[4])
    topic = folder_transport(f"{scratch}/topic", maxFilesPerTrigger="1")
    for part in range(2):
        for n in range(part * 15, part * 15 + 15, 5):
            spark.createDataFrame(records[n : n + 5], TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        kept = streams.dedupe_messages_stream(spark, scratch, topic, folder=f"{scratch}/job").collect()
        latest = streams.vehicle_type_counts_tumbling(spark, scratch, topic, folder=f"{scratch}/counts").collect()
        assert sum(x["n_records"] for x in latest) == 15 * (part + 1)
    assert {x["id"]: x["offset"] for x in kept} == first
    assert len([x for x in os.listdir(f"{scratch}/job/landed") if x.startswith("batch_id=")]) == 6  # nothing was read twice


def test_long_chains_are_one_component_in_few_rounds(spark, caplog):
    edges = spark.createDataFrame([(f"n{1_000 - i:04d}", f"n{999 - i:04d}") for i in range(1_000)], "src string, dst string")
    with caplog.at_level(logging.INFO, "geostream.clustering"):
        found = connected_components(spark, edges).collect()
    assert len(found) == 1_001 and {r["component"] for r in found} == {"n0000"}
    assert len([r for r in caplog.records if "components round" in r.message]) <= 20


@pytest.mark.parametrize(
    "count, status",
    [("9" * 5_000, 400), ('"' + "9" * 5_000 + '"', 400), ("-" + "9" * 5_000, 400), ('"' + "0" * 5_000 + '7"', 200), ("9223372036854775807", 200), ("9223372036854775808", 400), ("[" * 100_000, 500)],
)
def test_every_request_gets_a_status(count, status):
    assert request_outcome("application/json", '{"num_messages": ' + count + "}")[0] == status


def test_line_breaks_at_the_end(spark):
    breaks = ["\n", "\r", "\u0085", " ", " "]
    df = spark.createDataFrame([(b,) for b in breaks], "b string")
    got = df.select(normalize_vehicle_type(F.concat(F.lit("Car"), "b")).alias("t"), parse_event_time(F.concat(F.lit("2026-03-01T00:00:00"), "b")).alias("e")).collect()
    assert [tuple(r) for r in got] == [("car", None)] * len(breaks)


def test_the_empty_text_is_a_device(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("a",)], "device_id string")
    assert df.agg(approx_distinct("device_id")).first()[0] == 2.0


def test_outliers(spark, scratch):
    cars = [record(n, n, speed=10.0 + n % 2) for n in range(40)] + [record(40, 40, speed=500.0)]
    buses = [record(50 + n, n, vehicle_type="bus", speed=float("inf") if n == 3 else 1.0 * n) for n in range(21)]
    found = device_reports.speed_outliers(spark, table(spark, scratch, cars + buses)).collect()
    assert [(r["offset"], r["vehicle_type"], r["speed"]) for r in found] == [(40, "car", 500.0)]


def test_devices_seen_and_their_conflicting_types(spark, scratch):
    rows = [record(0, 5, device_id="a"), record(1, 9, device_id="a", vehicle_type="Bus "), record(2, 7, device_id="a", vehicle_type="bus"), record(3, 1, device_id="b"), record(4, 2, device_id="b", vehicle_type="CAR")]
    d = table(spark, scratch, rows)
    seen = {r["device_id"]: r.asDict() for r in device_reports.device_first_last_seen(spark, d).collect()}
    assert set(seen) == {"a", "b"}
    times = [v for v in seen["a"].values() if hasattr(v, "second")]
    assert sorted(t.second for t in times) == [5, 9]
    assert ["Bus ", "bus", "car"] in [list(v) for v in seen["a"].values() if isinstance(v, list)]
    conflicts = device_reports.device_type_conflicts(spark, d).collect()
    assert conflicts and {r["device_id"] for r in conflicts} == {"a"}


def test_publishing_twice(spark, small_dir, scratch):
    first = landed_reports.write_topic_messages(spark, small_dir, f"{scratch}/t").count()
    assert landed_reports.write_topic_messages(spark, small_dir, f"{scratch}/t").count() == first
    both = spark.read.parquet(f"{scratch}/t")
    assert both.count() == both.select("partition", "offset").distinct().count() == 2 * first
    copies = [landed_reports.republish_exactly_once(spark, small_dir, f"{scratch}/c").count() for _ in range(2)]
    assert copies == [landed_reports.landed_table(spark, small_dir).count()] * 2


def test_kafka_gets_its_options():
    rows = MagicMock(columns=["key", "value", "other"])
    write_topic(rows, kafka_transport("t", servers="a:1,b:2", **{"kafka.acks": "all"}))
    rows.select.assert_called_once_with("key", "value")
    writer = rows.select.return_value.write.format
    writer.assert_called_once_with("kafka")
    writer.return_value.option.assert_called_once_with("kafka.bootstrap.servers", "a:1,b:2")
    writer.return_value.option.return_value.option.assert_called_once_with("topic", "t")


def test_many_tiny_files_become_large_ones(spark, medium_dir, scratch):
    rows = landed_reports.landed_table(spark, medium_dir)
    rows.repartition(200).write.parquet(f"{scratch}/small")
    for target in (30_000, 300_000):
        version = landed_reports.compact_files(spark, f"{scratch}/small", f"{scratch}/t{target}", target)
        sizes = [os.path.getsize(f"{version}/{f}") for f in os.listdir(version) if f.endswith(".parquet")]
        assert sum(s < target / 2 for s in sizes) <= 1
        assert spark.read.parquet(version).count() == rows.count()
