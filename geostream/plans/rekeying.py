"""Republish the topic under another key, so that each device's records share a partition and keep their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geostream.operators import topic as tv
from geostream.operators.sequence import with_position
from geostream.plans.topic_reports import topic_table
from geostream.schema import TOPIC_RECORD_WITH_HEADERS_SCHEMA
from geostream.session import run_folder
from geostream.sources.transport import Transport, folder_transport, read_topic, write_placed

#: A record's order on the topic: by time, then by its old place.
ORDER = ["record_time", "partition", "offset"]


def placed_by_device(topic: DataFrame, partitions: int = 3) -> DataFrame:
    """``partition, offset`` of each record with its new ``key``, ``device_seq``, ``new_partition`` and ``new_offset``.

    The key is the payload's device id, null if it has none. Offsets of a new
    partition count from 0 in the order of the records' times, so they rise with
    ``device_seq``. Both are numbered in one-second buckets: neither a busy device
    nor a partition with most of the records is sorted by one task.
    """
    rows = tv.decoded(topic, meta=("partition", "offset", "record_time"))
    rows = rows.select(*ORDER, F.col("device_id").cast("binary").alias("key"))
    second = F.floor(F.unix_micros("record_time") / 1_000_000)
    spread = F.coalesce(F.xxhash64("key"), F.lit(0)) + F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(0)
    rows = rows.withColumn("new_partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    rows = with_position(rows, ["key"], ORDER, second, "device_seq")
    rows = with_position(rows, ["new_partition"], ORDER, second, "new_offset")
    return rows.select(
        "partition", "offset", "key", F.when(F.col("key").isNotNull(), F.col("device_seq")).alias("device_seq"),
        "new_partition", (F.col("new_offset") - 1).alias("new_offset"),
    )


def _header(name: str) -> Column:
    return F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string").cast("long")


def rekey_topic_by_device(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """Every record of the topic in a new topic keyed by device; the new records read back with their old places.

    The target is a new folder or any ``transport``, Kafka included. Headers
    carry a record's old partition and offset, its time and its number among
    the device's records. If the topic holds fewer records than were sent, the
    job fails with the number lost.
    """
    transport = transport or folder_transport(f"{run_folder(spark, 'by-device')}/topic", schema=TOPIC_RECORD_WITH_HEADERS_SCHEMA)
    topic = tv.with_record_time(topic_table(spark, data_dir))
    # Numbering moves places only; each payload is shuffled once, to meet its place.
    places = placed_by_device(topic, transport.partitions)
    rows = topic.select("partition", "offset", "value", "record_time").join(places, ["partition", "offset"])
    notes = {"source_partition": "partition", "source_offset": "offset", "source_micros": F.unix_micros("record_time"), "device_seq": "device_seq"}
    as_header = lambda name, c: F.struct(F.lit(name).alias("key"), (F.col(c) if isinstance(c, str) else c).cast("string").cast("binary").alias("value"))
    records = rows.select(
        "key", "value", F.array(*[as_header(n, c) for n, c in notes.items()]).alias("headers"),
        F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), F.col("record_time").alias("timestamp"),
    )
    sent = Observation("rekeyed")
    write_placed(records.observe(sent, F.count(F.lit(1)).alias("n")), transport)
    back = read_topic(spark, transport.with_options(includeHeaders="true") if transport.kind == "kafka" else transport, streaming=False)
    if transport.kind == "folder":
        n_sent, n_back = int(sent.get["n"]), back.count()
        if n_back < n_sent:
            raise RuntimeError(f"{n_sent - n_back} of {n_sent} records were not delivered")
    return back.select(
        _header("source_partition").cast("int").alias("source_partition"), _header("source_offset").alias("source_offset"),
        "key", "value", F.timestamp_micros(_header("source_micros")).alias("timestamp"), _header("device_seq").alias("device_seq"), "partition", "offset",
    )
