"""Readers for the tables a deployment keeps as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geostream.sources.sink import is_folder
from geostream.sources.transport import Transport, folder_transport

TOPIC_MESSAGES = "topic_messages"
LANDED_LOCATIONS = "landed_locations"
DELIVERY_REPORTS = "delivery_reports"
PRODUCE_REQUESTS = "produce_requests"
EVENTS = "events"
LANDED_OFFSETS = "landed_offsets"
DEPOT_TRACKS = "depot_tracks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def topic_transport(spark: SparkSession, data_dir: str) -> Transport:
    """The topic table under ``data_dir`` as a folder transport.

    The table may be one Parquet file (read from ``data_dir`` through a file
    name filter) or a folder of part files (read as the folder itself).
    """
    path = table_path(data_dir, TOPIC_MESSAGES)
    if is_folder(spark, path):
        return folder_transport(path)
    return folder_transport(data_dir.rstrip("/"), file_glob=f"{TOPIC_MESSAGES}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a stream of its files, whether it is one Parquet file or a folder of part files."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
