"""Jobs that write and read back: produce, compaction, upsert, quarantine, publishing, reconciliation."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from geostream.functions.requests import request_outcome
from geostream.operators import topic as tv
from geostream.operators.codec import decode
from geostream.plans import landed_reports as lr
from geostream.plans import producer
from geostream.plans import topic_reports as tr
from geostream.schema import KNOWN_VEHICLE_TYPES, LOCATION_FIELDS
from geostream.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_produce_locations(spark, folder):
    out = producer.produce_locations(spark, folder, seed=11)
    rows = out.collect()
    reqs = read_table(spark, folder, "produce_requests").select("request_id", "content_type", "body").collect()
    want = {r["request_id"]: request_outcome(r["content_type"], r["body"])[1] for r in reqs}
    got = {}
    for r in rows:
        got[r["request_id"]] = got.get(r["request_id"], 0) + 1
    assert got == {k: v for k, v in want.items() if v}
    assert len({bytes(r["key"]) for r in rows}) == len(rows)
    decoded = decode(out, keep=("key",), numbers="double")
    from geostream.functions.rules import is_valid

    assert decoded.where(~is_valid() | (F.col("key").cast("string") != F.col("id"))).count() == 0
    sample = json.loads(bytes(rows[0]["value"]).decode())
    assert list(sample) == list(LOCATION_FIELDS)
    assert sample["vehicle_type"] in KNOWN_VEHICLE_TYPES and sample["device_id"].startswith("device-")
    assert decoded.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0


def test_compaction_keeps_every_row(spark, folder):
    src = lr.landed_table(spark, folder)
    back = lr.compact_landed_files(spark, folder)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_upsert_newest_wins(spark, folder):
    merged = {r["id"]: r for r in lr.upsert_locations_by_id(spark, folder).collect()}
    topic = tv.decoded(tr.topic_table(spark, folder), meta=("partition", "offset", "record_time")).where("id IS NOT NULL").toPandas()
    landed_ids = {r[0] for r in lr.landed_table(spark, folder).where("id IS NOT NULL").select("id").distinct().collect()}
    assert set(merged) == set(topic["id"]) | landed_ids
    topic = topic.sort_values(["record_time", "partition", "offset"])
    for i, g in topic.groupby("id"):
        best = g.iloc[-1]
        assert merged[i]["source"] == "topic"
        assert merged[i]["timestamp"] == best["timestamp"] and merged[i]["device_id"] == best["device_id"]
    for i in landed_ids - set(topic["id"]):
        assert merged[i]["source"] == "landed"


def test_write_topic_messages(spark, folder):
    back = lr.write_topic_messages(spark, folder)
    rows = lr.landed_table(spark, folder).where("id IS NOT NULL")
    assert back.count() == rows.count()
    assert back.select("partition", "offset").distinct().count() == back.count()
    assert back.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    decoded = decode(back, keep=()).select(*LOCATION_FIELDS)
    expected = rows.select(*LOCATION_FIELDS)
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_reconcile_statuses(spark, folder):
    out = producer.reconcile_produced_landed(spark, folder)
    reports = read_table(spark, folder, "delivery_reports").where("error IS NULL").count()
    assert out.where("report_id IS NOT NULL").count() == reports
    assert out.where("status = 'unreported'").where("report_id IS NOT NULL").count() == 0
    assert set(r[0] for r in out.select("status").distinct().collect()) <= {"missing", "invalid", "landed", "not_landed", "unreported"}
    bad = out.where("(status = 'landed' AND landed_count = 0) OR (status = 'missing' AND topic_found)")
    assert bad.count() == 0


def test_generate_locations_matches_formulas(spark):
    import datetime as dt
    import hashlib

    from geostream.functions.rules import is_valid

    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    a = producer.generate_locations(spark, 500, seed=42, start=start)
    b = producer.generate_locations(spark, 500, seed=42, start=start).repartition(7)
    assert a.exceptAll(b).count() == 0 and a.count() == 500
    assert a.where(~is_valid()).count() == 0
    assert a.select("id").distinct().count() == 500
    rows = {r["id"]: r for r in a.collect()}
    m = hashlib.md5(b"42:id:3").hexdigest()
    uid = "-".join([m[0:8], m[8:12], "4" + m[13:16], "8" + m[17:20], m[20:32]])
    r = rows[uid]
    u = int(hashlib.md5(b"42:latitude:3").hexdigest()[:13], 16) / 2**52
    assert r["latitude"] == -90 + 180 * u
    assert r["device_id"] == "device-" + hashlib.md5(b"42:device_id:3").hexdigest()[:8]
    assert r["timestamp"] == "2026-03-01T00:00:00.003000"
    with pytest.raises(ValueError):
        producer.generate_locations(spark, 0)


def test_generate_location_stream(spark):
    stream = producer.generate_location_stream(spark, rows_per_batch=25)
    q = stream.writeStream.format("memory").queryName("generated_locations").trigger(once=True).start()
    q.awaitTermination(120)
    got = spark.sql("SELECT * FROM generated_locations")
    from geostream.functions.rules import is_valid

    assert got.count() == 25 and got.where(~is_valid()).count() == 0


def test_throughput_operator(spark):
    from geostream.operators.metrics import throughput

    df = spark.createDataFrame(
        [("a", "2026-03-01 00:00:00"), ("a", "2026-03-01 00:00:02.5"), ("b", "2026-03-01 00:00:00")], "g string, t string"
    ).withColumn("t", F.to_timestamp("t"))
    got = {r["g"]: (r["n_messages"], r["seconds"], r["per_second"]) for r in throughput(df, "t", by=("g",)).collect()}
    assert got == {"a": (2, 2.5, 0.8), "b": (1, 0.0, None)}
    total = throughput(df, "t").first()
    assert total["n_messages"] == 3 and total["seconds"] == 2.5


def test_encoded_landed_rows_decode_back(spark, folder):
    msgs = lr.encode_location_messages(spark, folder)
    rows = lr.landed_table(spark, folder).select(*LOCATION_FIELDS)
    back = decode(msgs, keep=())
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert msgs.where(F.col("key").isNull()).count() == rows.where("id IS NULL").count()


def test_batch_write_replaces_folder(spark, folder, scratch):
    import os

    out = f"{scratch}/batch"
    first = lr.write_batch_parquet(spark, folder, output=out).count()
    again = lr.write_batch_parquet(spark, folder, output=out)
    assert again.count() == first == tr.topic_table(spark, folder).count()
    names = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert names and all(f.endswith(".snappy.parquet") for f in names)
    assert dict(again.dtypes)["latitude"] == "float"


def test_late_arrival_report(spark, folder):
    from geostream.functions.timecols import ntz_micros, parse_event_time

    got = tr.late_arrival_report(spark, folder, threshold_s=300.0)
    d = tv.decoded(tr.topic_table(spark, folder), meta=("partition", "offset", "record_time"))
    d = d.withColumn("et", parse_event_time("timestamp")).where("et IS NOT NULL")
    lag = (F.unix_micros("record_time") - ntz_micros("et")) / 1_000_000
    want = d.where(lag > 300).select("partition", "offset")
    assert got.select("partition", "offset").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("partition", "offset")).count() == 0
    assert got.where("lag_seconds <= 300").count() == 0


def test_compaction_bin_packs_small_files(spark, scratch, data_root):
    import os

    from geostream.sources.sink import read_current

    src = f"{scratch}/small"
    rows = lr.landed_table(spark, f"{data_root}/sf0.01")
    rows.repartition(40).write.parquet(src)
    target = 24 * 1024
    version = lr.compact_files(spark, src, f"{scratch}/table", target_file_bytes=target)
    sizes = [os.path.getsize(os.path.join(version, f)) for f in os.listdir(version) if f.endswith(".parquet")]
    assert len(sizes) < 40
    assert sum(1 for s in sizes if s < target / 2) <= 1
    back = read_current(spark, f"{scratch}/table")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_vehicle_type_classifier_beats_majority(spark, medium_dir):
    from collections import Counter

    from geostream.functions.rules import is_valid
    from geostream.functions.vehicle import normalize_text
    from geostream.plans import analytics

    out = analytics.vehicle_type_classifier(spark, medium_dir).toPandas()
    assert len(out) > 0 and out["predicted"].isin(KNOWN_VEHICLE_TYPES).all()
    assert not out["device_id"].str[-1].isin(list("0123456789ab")).any()
    accuracy = (out["predicted"] == out["label"]).mean()
    majority = out["label"].value_counts(normalize=True).max()
    assert accuracy >= majority + 0.05
    # Labels: each device's most frequent known type among its valid records, ties to the smaller text.
    v = tv.decoded(tr.topic_table(spark, medium_dir), meta=(), numbers="double").where(is_valid())
    rows = v.select("device_id", "vehicle_type").toPandas()
    rows["t"] = rows["vehicle_type"].map(normalize_text)
    rows = rows[rows["t"].isin(KNOWN_VEHICLE_TYPES)]
    for dev, label in zip(out["device_id"], out["label"]):
        counts = Counter(rows.loc[rows["device_id"] == dev, "t"])
        assert label == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def _ascending_nulls_first(v):
    """Sort key for one field: nulls first, then values; NaN sorts after every number, as in Spark."""
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def test_upsert_landed_tie_breaks(spark, folder):
    import re

    landed = lr.landed_table(spark, folder).where("id IS NOT NULL").toPandas().astype(object)
    landed = landed.where(landed.notna(), None)
    topic_ids = {r[0] for r in tv.decoded(tr.topic_table(spark, folder), meta=()).where("id IS NOT NULL").select("id").distinct().collect()}
    merged = {r["id"]: r for r in lr.upsert_locations_by_id(spark, folder).collect()}
    fields = ["timestamp", "latitude", "longitude", "elevation", "speed", "direction", "device_id", "vehicle_type"]

    def rank(row):
        m = re.search(r"(\d{8})_(\d{6})_(\d+)\.parquet$", row["source_file"] or "")
        stamp = int(m.group(1) + m.group(2)) if m else -1
        batch = int(m.group(3)) if m else -1
        return (-stamp, -batch, tuple(_ascending_nulls_first(row[f]) for f in fields))

    for i, g in landed.groupby("id"):
        if i in topic_ids:
            continue
        best = min((dict(zip(g.columns, vals)) for vals in g.itertuples(index=False)), key=rank)
        got = merged[i]
        assert got["source"] == "landed"
        assert got["timestamp"] == best["timestamp"] and got["device_id"] == best["device_id"], i


def test_quarantine_clean_part_is_the_dropped_view(spark, folder, tmp_path):
    out = f"{tmp_path}/checked"
    tr.quarantine_invalid_locations(spark, folder, out)
    want = tr.validate_locations_drop(spark, folder)
    clean = spark.read.parquet(f"{out}/part=clean").select(*want.columns)
    assert clean.exceptAll(want).isEmpty() and want.exceptAll(clean).isEmpty()


def test_republished_batches_replace_earlier_ones(spark, tmp_path):
    rows = [("a", "locations_20240101_000000_1.parquet"), ("b", "locations_20240101_000100_1.parquet")]
    rows += [("c", "locations_20240101_000200_1.parquet")] * 2 + [("d", "locations_20240101_000000_2.parquet")]
    numbers = ("latitude", "longitude", "elevation", "speed", "direction")
    empty = [F.lit(None).cast("float" if f in numbers else "string").alias(f) for f in LOCATION_FIELDS[1:]]
    table = spark.createDataFrame(rows, "id string, source_file string").select("id", *empty, "source_file")
    table.write.parquet(f"{tmp_path}/landed_locations.parquet")
    got = {tuple(r) for r in lr.publish_batch_by_id(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {(1, rows[2][1], 2), (2, rows[4][1], 1)}
    assert sorted(r["id"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["c", "c", "d"]


def test_duplicates_report_copies_no_record(spark, folder):
    plan = tr.duplicate_messages_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
