"""The location record and the envelope that carries it.

The record is declared once here; the wire form (JSON numbers read as 64-bit
doubles) and the stored form (32-bit floats, as landed in Parquet) are derived
from one field list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a location event, in wire and storage order.
TEXT_FIELDS = ("id", "timestamp", "device_id", "vehicle_type")
NUMBER_FIELDS = ("latitude", "longitude", "elevation", "speed", "direction")
LOCATION_FIELDS = (
    "id",
    "timestamp",
    "latitude",
    "longitude",
    "elevation",
    "speed",
    "direction",
    "device_id",
    "vehicle_type",
)

# The five vehicle types the producer draws from, in its own order.
KNOWN_VEHICLE_TYPES = ("car", "truck", "motorcycle", "bicycle", "bus")

DEFAULT_TOPIC = "locations"


def location_schema(number_type: T.DataType = T.FloatType()) -> T.StructType:
    """Schema of the location record; numbers default to 32-bit floats (stored form)."""
    return T.StructType(
        [
            T.StructField(name, number_type if name in NUMBER_FIELDS else T.StringType(), True)
            for name in LOCATION_FIELDS
        ]
    )


STORED_SCHEMA = location_schema(T.FloatType())
WIRE_SCHEMA = location_schema(T.DoubleType())

# Key and value of a message; the minimum a folder transport must hold.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType(), True), T.StructField("value", T.BinaryType(), True)]
)

# Envelope plus Kafka record headers (name and bytes), as Spark's Kafka sink takes them.
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)])
)
ENVELOPE_WITH_HEADERS_SCHEMA = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField("headers", HEADERS_TYPE, True)])

# A topic record as Spark's Kafka source yields it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Topic records that carry headers.
TOPIC_RECORD_WITH_HEADERS_SCHEMA = T.StructType(list(TOPIC_RECORD_SCHEMA.fields) + [T.StructField("headers", HEADERS_TYPE, True)])

LANDED_SCHEMA = T.StructType(
    list(STORED_SCHEMA.fields) + [T.StructField("source_file", T.StringType(), True)]
)
