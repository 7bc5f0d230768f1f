"""Two streams joined in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.functions.timecols import seconds_between

CONFIRMED, UNCONFIRMED = "confirmed", "unconfirmed"


def delivered(reports: DataFrame) -> DataFrame:
    """The reports of deliveries that succeeded."""
    return reports.where("error IS NULL").select("report_id", "key", "topic", "partition", "offset", "reported_at")


def delivery_status(reports: DataFrame, records: DataFrame, limit: str = "5 minutes") -> DataFrame:
    """Each delivery report with its record in the topic, or as unconfirmed.

    A report names its record by topic, partition, offset and key, and the two
    are at most ``limit`` apart in time, whichever comes first. Nulls match
    nothing. Both sides may be streams with watermarks; then the time limit lets
    Spark forget every row that can no longer find a partner, and a report comes
    out as unconfirmed once that is certain.
    """
    stored = records.select(
        F.col("topic").alias("r_topic"), F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset"),
        F.col("key").cast("string").alias("r_key"), F.col("timestamp").alias("record_time"),
    )
    span = F.expr(f"INTERVAL {limit}")
    same = [F.col(c) == F.col(f"r_{c}") for c in ("topic", "partition", "offset", "key")]
    near = F.col("record_time").between(F.col("reported_at") - span, F.col("reported_at") + span)
    joined = reports.join(stored, (same[0] & same[1] & same[2] & same[3]) & near, "left")
    return joined.select(
        "report_id", "key", "partition", "offset", "reported_at", "record_time",
        seconds_between(F.unix_micros("reported_at"), F.unix_micros("record_time")).alias("delay_seconds"),
        F.when(F.col("record_time").isNull(), UNCONFIRMED).otherwise(CONFIRMED).alias("status"),
    )
