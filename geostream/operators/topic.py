"""Views of topic records used by the reports: decoded, checked and valid points.

All of them are lazy projections over one scan; Catalyst prunes the parsed
schema to the fields a report uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostream.functions import rules
from geostream.functions.timecols import parse_event_time
from geostream.operators.codec import decode
from geostream.schema import NUMBER_FIELDS

# Record metadata kept by default; the record's own ``timestamp`` is renamed
# ``record_time`` because the payload has a ``timestamp`` field of its own.
META = ("partition", "offset", "record_time")


def with_record_time(topic: DataFrame) -> DataFrame:
    if "record_time" in topic.columns:
        return topic
    return topic.withColumnRenamed("timestamp", "record_time")


def decoded(topic: DataFrame, meta: Sequence[str] = META, numbers: str = "float") -> DataFrame:
    """``meta`` columns plus the nine decoded fields."""
    return decode(with_record_time(topic), keep=meta, numbers=numbers)


def checked(topic: DataFrame, meta: Sequence[str] = META) -> DataFrame:
    """Decoded with 64-bit numbers plus ``violations`` (array) and ``valid``."""
    d = decoded(topic, meta, numbers="double")
    return d.withColumn("violations", rules.violations()).withColumn("valid", F.size("violations") == 0)


def narrow(df: DataFrame, fields: Sequence[str] = NUMBER_FIELDS) -> DataFrame:
    """Numbers narrowed to 32-bit floats, as they are stored."""
    return df.select(*[F.col(c).cast("float").alias(c) if c in fields else F.col(c) for c in df.columns])


def valid_records(topic: DataFrame, meta: Sequence[str] = META) -> DataFrame:
    """Records that break no rule, with 32-bit numbers (rules checked on 64-bit values first)."""
    d = decoded(topic, meta, numbers="double").where(rules.is_valid())
    return narrow(d)


def valid_points(topic: DataFrame, meta: Sequence[str] = META) -> DataFrame:
    """Valid records with a parsed ``event_time``."""
    d = valid_records(topic, meta).withColumn("event_time", parse_event_time("timestamp"))
    return d.where(F.col("event_time").isNotNull())
