"""Jobs whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from geostream.plans import deliveries, lag, landed_reports, producer, topic_reports

CASES = [
    (topic_reports.payload_text_report, topic_reports.PAYLOAD_TEXT_SQL),
    (topic_reports.read_topic_envelopes, topic_reports.READ_TOPIC_ENVELOPES_SQL),
    (topic_reports.producer_throughput, topic_reports.PRODUCER_THROUGHPUT_SQL),
    (topic_reports.offset_gap_report, topic_reports.OFFSET_GAP_REPORT_SQL),
    (landed_reports.read_landed_with_batch, landed_reports.READ_LANDED_WITH_BATCH_SQL),
    (landed_reports.batch_row_counts, landed_reports.BATCH_ROW_COUNTS_SQL),
    (landed_reports.batch_labels, landed_reports.BATCH_LABELS_SQL),
    (landed_reports.landed_quality_summary, landed_reports.LANDED_QUALITY_SUMMARY_SQL),
    (landed_reports.dedupe_landed_batches, landed_reports.DEDUPE_LANDED_BATCHES_SQL),
    (landed_reports.publish_batch_by_id, landed_reports.PUBLISH_BATCH_BY_ID_SQL),
    (landed_reports.single_file_per_batch, landed_reports.SINGLE_FILE_PER_BATCH_SQL),
    (landed_reports.landed_batch_delay, landed_reports.LANDED_BATCH_DELAY_SQL),
    (producer.locations_from_events, producer.LOCATIONS_FROM_EVENTS_SQL),
    (producer.delivery_failure_summary, producer.DELIVERY_FAILURE_SUMMARY_SQL),
    (deliveries.confirmed_deliveries_stream, deliveries.CONFIRMED_DELIVERIES_SQL),
    (lag.consumer_lag_hourly, lag.CONSUMER_LAG_HOURLY_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return folder, con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, tables, job, sql):
    folder, con = tables
    ours = _rows(job(spark, folder).collect())
    theirs = _rows(con.execute(sql).fetchall())
    assert len(ours) == len(theirs)
    assert ours == theirs
