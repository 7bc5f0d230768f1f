"""Confirming the producer's delivery reports while producer and topic run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostream.session import run_folder
from geostream.sources.tables import DELIVERY_REPORTS, read_table, stream_table, topic_transport
from geostream.sources.transport import Transport, read_topic
from geostream.streaming.joins import CONFIRMED, delivered, delivery_status
from geostream.streaming.sinks import batch_writer, read_batches, run_stream


def confirm_deliveries(reports: DataFrame, records: DataFrame, folder: str, limit: str = "5 minutes", lateness: str = "1 hour") -> None:
    """Join the two streams until both are read to their end, and append each report's status to ``folder``.

    A run with the same folder goes on where the last one ended, and no report is
    written twice. Rows more than ``lateness`` behind the newest ones of their
    stream are too late to find a partner here.
    """
    status = delivery_status(delivered(reports).withWatermark("reported_at", lateness), records.withWatermark("timestamp", lateness), limit)
    run_stream(status, batch_writer(f"{folder}/status"), f"{folder}/checkpoint", "append")


def final_status(reports: DataFrame, records: DataFrame, folder: str, limit: str = "5 minutes") -> DataFrame:
    """The status of all delivery reports so far: what the stream has confirmed, and the rest looked up once more.

    The rest are reports that the stream found no record for, still keeps
    waiting, or got too late. So the result doesn't depend on which stream
    delivered first, or in what batches.
    """
    schema = delivery_status(delivered(reports), records, limit).schema
    # A record that the topic holds in two copies confirms its report once.
    confirmed = read_batches(reports.sparkSession, f"{folder}/status", schema).drop("batch_id").where(F.col("status") == CONFIRMED).dropDuplicates(["report_id"])
    waiting = delivered(reports).join(confirmed.select("report_id"), "report_id", "left_anti")
    return confirmed.unionByName(delivery_status(waiting, records, limit).dropDuplicates(["report_id"]))


def confirmed_deliveries_stream(spark: SparkSession, data_dir: str, limit: str = "5 minutes", transport: Transport | None = None, folder: str | None = None) -> DataFrame:
    """Every successful delivery report with the record it names, or flagged as unconfirmed."""
    source, run = transport or topic_transport(spark, data_dir), folder or run_folder(spark, "deliveries")
    confirm_deliveries(stream_table(spark, data_dir, DELIVERY_REPORTS), read_topic(spark, source), run, limit)
    return final_status(read_table(spark, data_dir, DELIVERY_REPORTS), read_topic(spark, source, streaming=False), run, limit)


CONFIRMED_DELIVERIES_SQL = """
WITH found AS (
  SELECT r.report_id, min(m.timestamp) AS record_time
  FROM delivery_reports r JOIN topic_messages m
    ON r.topic = m.topic AND r.partition = m.partition AND r."offset" = m."offset" AND r.key = decode(m.key)
   AND m.timestamp BETWEEN r.reported_at - INTERVAL 5 MINUTE AND r.reported_at + INTERVAL 5 MINUTE
  WHERE r.error IS NULL
  GROUP BY r.report_id)
SELECT r.report_id, r.key, r.partition, r."offset", r.reported_at, found.record_time,
       (epoch_us(r.reported_at) - epoch_us(found.record_time)) / 1e6 AS delay_seconds,
       CASE WHEN found.report_id IS NULL THEN 'unconfirmed' ELSE 'confirmed' END AS status
FROM delivery_reports r LEFT JOIN found USING (report_id)
WHERE r.error IS NULL
"""
