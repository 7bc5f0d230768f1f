"""Batch id and write stamp carried by a landed file name.

Files are named ``locations_<yyyyMMdd_HHmmss>_<batch id>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geostream.functions.timecols import col

_BATCH_ID = r"_(\d+)\.parquet$"
_STAMP = r"(\d{8}_\d{6})_\d+\.parquet$"


def batch_id_of(source_file: str | Column) -> Column:
    """The integer after the last underscore and before ``.parquet``."""
    return F.regexp_extract(col(source_file), _BATCH_ID, 1).try_cast("long")


def stamp_text_of(source_file: str | Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` part of the name, as text (sorts like the time)."""
    s = F.regexp_extract(col(source_file), _STAMP, 1)
    return F.when(s != "", s)


def written_at_of(source_file: str | Column) -> Column:
    """The stamp read as a zone-less time; null when it is not a valid time."""
    s = stamp_text_of(source_file)
    iso = F.concat(
        F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2),
        F.lit("T"), F.substring(s, 10, 2), F.lit(":"), F.substring(s, 12, 2), F.lit(":"), F.substring(s, 14, 2),
    )
    return iso.try_cast("timestamp_ntz")


def stamp_day_of(source_file: str | Column) -> Column:
    """The date of the stamp's ``yyyyMMdd`` part."""
    return written_at_of(source_file).cast("date")
