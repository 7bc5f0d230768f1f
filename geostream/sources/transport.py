"""Topic transports: where messages are read from and published to.

A transport is a Spark source/sink format plus its options. In production it
is Kafka (``spark-sql-kafka-0-10`` on the classpath); a folder of Parquet files
holding the same columns (at least ``key`` and ``value``) is the file transport,
read by Spark's file stream source with the same semantics for the jobs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.schema import DEFAULT_TOPIC, ENVELOPE_SCHEMA, TOPIC_RECORD_SCHEMA
from geostream.sources.sink import is_folder

DEFAULT_SERVERS = "broker:9092"


@dataclass(frozen=True)
class Transport:
    """``kind`` is ``"kafka"`` or ``"folder"``."""

    kind: str
    topic: str = DEFAULT_TOPIC
    servers: str | None = None
    path: str | None = None
    file_glob: str | None = None
    schema: T.StructType = TOPIC_RECORD_SCHEMA
    options: dict = field(default_factory=dict)
    partitions: int = 3

    def with_options(self, **options) -> "Transport":
        return replace(self, options={**self.options, **options})


def kafka_transport(topic: str = DEFAULT_TOPIC, servers: str | None = None, **options) -> Transport:
    """Kafka topic; servers default to ``KAFKA_BOOTSTRAP_SERVERS`` (else ``broker:9092``)."""
    servers = servers or os.environ.get("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS)
    return Transport("kafka", topic=topic, servers=servers, options=dict(options))


def folder_transport(
    path: str,
    file_glob: str | None = None,
    schema: T.StructType = TOPIC_RECORD_SCHEMA,
    **options,
) -> Transport:
    """A folder of Parquet files with topic-record (or only envelope) columns."""
    return Transport("folder", path=path, file_glob=file_glob, schema=schema, options=dict(options))


def envelope_folder(path: str, **options) -> Transport:
    """A folder of envelope files (``key``, ``value``)."""
    return folder_transport(path, schema=ENVELOPE_SCHEMA, **options)


def kafka_read_options(transport: Transport, streaming: bool = True, max_records_per_trigger: int | None = None) -> dict:
    """Kafka source options: subscribe from the earliest offset and skip offsets that expired."""
    opts = {
        "kafka.bootstrap.servers": transport.servers,
        "subscribe": transport.topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if not streaming:
        opts["endingOffsets"] = "latest"
    if streaming and max_records_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
    opts.update(transport.options)
    return opts


def read_topic(
    spark: SparkSession,
    transport: Transport,
    streaming: bool = True,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the topic from the earliest retained offset.

    Kafka: subscribes with ``startingOffsets=earliest`` and
    ``failOnDataLoss=false``, so offsets that expired before they were read are
    skipped rather than fatal. Folder: reads every file with the declared schema
    (no inference), optionally one file at a time per micro-batch.
    """
    if transport.kind == "kafka":
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**kafka_read_options(transport, streaming, max_records_per_trigger)).load()
    if transport.kind == "folder":
        opts = dict(transport.options)
        if transport.file_glob:
            opts["pathGlobFilter"] = transport.file_glob
        if streaming and max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
        reader = spark.readStream if streaming else spark.read
        return reader.schema(transport.schema).options(**opts).parquet(transport.path)
    raise ValueError(f"unknown transport kind {transport.kind!r}")


def next_offset(spark: SparkSession, transport: Transport) -> int:
    """The first offset after those that a folder topic holds (0 for a new one)."""
    if not is_folder(spark, transport.path):
        return 0
    last = spark.read.schema(transport.schema).parquet(transport.path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def write_topic(envelopes: DataFrame, transport: Transport) -> int | None:
    """Publish ``key``/``value`` (and ``headers`` if present) rows to the topic.

    Returns the first offset of this run if the transport assigns offsets here (a
    folder of topic records); a later run into the same folder continues them.

    Kafka: Spark's Kafka sink; a failed send fails its task, so the job fails
    instead of silently dropping messages. Folder: appends new files through
    Spark's commit protocol, so a retried task never publishes twice.
    """
    cols = [c for c in ("key", "value", "headers") if c in envelopes.columns]
    out = envelopes.select(*cols)
    if transport.kind == "kafka":
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", transport.servers)
            .option("topic", transport.topic)
            .options(**transport.options)
            .save()
        )
        return None
    if transport.kind == "folder":
        first = None
        if "partition" in transport.schema.fieldNames():
            first = next_offset(envelopes.sparkSession, transport)
            out = as_topic_records(out, transport, first)
        out.write.mode("append").option("compression", "snappy").parquet(transport.path)
        return first
    raise ValueError(f"unknown transport kind {transport.kind!r}")


def write_placed(records: DataFrame, transport: Transport) -> None:
    """Publish topic records that already have their ``partition``, ``offset`` and ``timestamp``.

    Folder: they are stored as given, so the folder must be new. Kafka: the
    broker gives offsets and times itself; each key's records are sent by one
    task in the given order.
    """
    if transport.kind == "kafka":
        ordered = records.repartition("partition", "key").sortWithinPartitions("partition", "offset")
        kafka = ordered.select("key", "value", "headers", "partition").write.format("kafka")
        kafka.option("kafka.bootstrap.servers", transport.servers).option("topic", transport.topic).options(**transport.options).save()
    elif transport.kind == "folder":
        stored = records.withColumns({"topic": F.lit(transport.topic), "timestampType": F.lit(0)})
        stored.select(*transport.schema.fieldNames()).write.mode("error").parquet(transport.path)
    else:
        raise ValueError(f"unknown transport kind {transport.kind!r}")


def as_topic_records(envelopes: DataFrame, transport: Transport, first_offset: int = 0) -> DataFrame:
    """Envelopes as stored topic records: equal keys share a partition, every record gets a unique offset.

    The partition is a hash of the key (a null key is spread by its value);
    offsets start at ``first_offset``, are unique and increase within each
    writing task, as a broker's would within a partition's append order.
    """
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(transport.partitions)).cast("int")
    return envelopes.select(
        "key",
        "value",
        F.lit(transport.topic).alias("topic"),
        part.alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
