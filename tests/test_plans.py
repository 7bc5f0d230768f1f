"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from geostream.operators import topic as tv
from geostream.operators.codec import decode
from geostream.plans import device_reports, topic_reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_payload_parsed_once_under_filters(spark, small_dir):
    valid = tv.valid_points(topic_reports.topic_table(spark, small_dir))
    plan = plan_of(valid)
    assert plan.count("from_json(") == 1
    assert "Generate" in plan


def test_landing_decode_stays_in_the_jvm(spark, small_dir):
    plan = plan_of(decode(topic_reports.topic_table(spark, small_dir), keep=()))
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(device_reports.hourly_active_devices(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<value:binary,timestamp:timestamp>"]


def test_validation_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(topic_reports.topic_table(spark, small_dir).where("partition = 1").select("offset"))
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,1)]" in plan


def test_ordered_scan_is_bucketed(spark, small_dir):
    plan = plan_of(device_reports.device_daily_distance(spark, small_dir))
    # Rows are sorted per (device and day, minute bucket); only per-bucket summaries
    # and partial aggregates are partitioned by the key alone.
    assert re.search(r"hashpartitioning\(__key#\d+, __bucket#\d+", plan)
