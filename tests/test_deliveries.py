"""Delivery reports joined with the topic while both arrive in several batches."""

from __future__ import annotations

import datetime as dt

import pytest

from geostream.plans.deliveries import confirm_deliveries, final_status

T0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
REPORTS = "report_id long, key string, topic string, partition int, offset long, error string, reported_at timestamp"
RECORDS = "key binary, topic string, partition int, offset long, timestamp timestamp"


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made up: a report every 20 minutes, most with a record a second before it.
REPORTED = [(i, f"k{i}", "t", i % 2, i, None, at(20 * i)) for i in range(30)]
STORED = [(f"k{i}".encode(), "t", i % 2, i, at(20 * i - 1 / 60)) for i in range(30) if i % 5]
ODD_REPORTS = [
    (100, "k1", "t", 1, 1, "timed out", at(20)),  # failed, so not a delivery
    (101, "other", "t", 1, 1, None, at(20)),  # another key at this offset
    (102, "k1", "t", 1, 1, None, at(24.9)),  # a second report of one record
    (103, "k1", "t", 1, 1, None, at(25.1)),  # too long after it
    (104, "k2", "t", None, None, None, at(40)),
]


def batches(spark, folder, rows, schema, order):
    """Rows written as three files that a stream reads one by one."""
    for k in order:
        spark.createDataFrame(rows[k * len(rows) // 3 : (k + 1) * len(rows) // 3], schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_any_batches_give_the_same_status(spark, scratch, order):
    reported = REPORTED + ODD_REPORTS
    reports = batches(spark, f"{scratch}/reports", reported, REPORTS, order)
    records = batches(spark, f"{scratch}/records", STORED, RECORDS, order)
    confirm_deliveries(reports, records, f"{scratch}/run")
    got = final_status(spark.createDataFrame(reported, REPORTS), spark.createDataFrame(STORED, RECORDS), f"{scratch}/run").collect()
    confirmed = {i for i in range(30) if i % 5} | {102}
    assert {r["report_id"]: r["status"] == "confirmed" for r in got} == {r[0]: r[0] in confirmed for r in reported if r[5] is None}
    assert len(got) == len(reported) - 1
    assert {round(r["delay_seconds"]) for r in got if r["report_id"] < 30 and r["delay_seconds"] is not None} == {1}
