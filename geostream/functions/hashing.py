"""Repeatable pseudo-random location fields derived from a seed, a tag and a row key.

Each value comes from the MD5 of ``"<seed>:<tag>:<key>"``, so it does not depend
on partitioning, task retries or the number of executors (``rand(seed)`` does).
The first 13 hex digits (52 bits) give an integer ``h`` and a uniform ``u`` in [0, 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geostream.functions.timecols import col, ntz_micros
from geostream.schema import KNOWN_VEHICLE_TYPES

TWO_POW_52 = float(2**52)


def digest(key: str | Column, seed: int, tag: str) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<tag>:<key>"`` with the key in decimal."""
    return F.md5(F.concat(F.lit(f"{seed}:{tag}:"), col(key).cast("string")))


def hash52(key: str | Column, seed: int, tag: str) -> Column:
    """The first 13 hex digits of the digest as a non-negative 52-bit integer."""
    return F.conv(F.substring(digest(key, seed, tag), 1, 13), 16, 10).cast("long")


def uniform(key: str | Column, seed: int, tag: str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Uniform double in [lo, hi) (``lo + (hi - lo) * u``)."""
    u = hash52(key, seed, tag).cast("double") / F.lit(TWO_POW_52)
    if lo == 0.0:
        return F.lit(float(hi)) * u
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * u


def uuid4_text(key: str | Column, seed: int, tag: str = "id") -> Column:
    """UUID version 4 text (version nibble 4, variant nibble 8) from the digest."""
    m = digest(key, seed, tag)
    return F.concat_ws(
        "-",
        F.substring(m, 1, 8),
        F.substring(m, 9, 4),
        F.concat(F.lit("4"), F.substring(m, 14, 3)),
        F.concat(F.lit("8"), F.substring(m, 18, 3)),
        F.substring(m, 21, 12),
    )


def device_id(key: str | Column, seed: int, tag: str = "device_id") -> Column:
    """``device-`` plus 8 lower-case hex digits."""
    return F.concat(F.lit("device-"), F.substring(digest(key, seed, tag), 1, 8))


def choice(key: str | Column, seed: int, tag: str, values: Sequence[str] = KNOWN_VEHICLE_TYPES) -> Column:
    """Equal-weight pick among ``values``: element ``h mod len(values)``, counting from 0."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(hash52(key, seed, tag), F.lit(len(values))) + 1).cast("int"))


def iso_text(ntz: str | Column) -> Column:
    """Zone-less ISO-8601 text ``yyyy-MM-ddTHH:mm:ss.ffffff`` (always six fraction digits)."""
    c = col(ntz)
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_format(c.cast("date"), "yyyy-MM-dd"),
        F.hour(c),
        F.minute(c),
        F.second(c),
        F.pmod(ntz_micros(c), F.lit(1_000_000)),
    )
    return F.when(c.isNotNull(), text)


def location_columns(key: str | Column, seed: int, event_time: Column, device_key: str | Column | None = None) -> list[Column]:
    """The nine location fields (numbers as doubles), hash-derived from ``key``.

    ``device_key`` picks the key for ``device_id``; the producer draws a new
    device per event, so it defaults to ``key``.
    """
    dkey = key if device_key is None else device_key
    return [
        uuid4_text(key, seed, "id").alias("id"),
        iso_text(event_time).alias("timestamp"),
        uniform(key, seed, "latitude", -90.0, 90.0).alias("latitude"),
        uniform(key, seed, "longitude", -180.0, 180.0).alias("longitude"),
        uniform(key, seed, "elevation", 0.0, 2000.0).alias("elevation"),
        uniform(key, seed, "speed", 0.0, 120.0).alias("speed"),
        uniform(key, seed, "direction", 0.0, 359.99).alias("direction"),
        device_id(dkey, seed, "device_id").alias("device_id"),
        choice(key, seed, "vehicle_type").alias("vehicle_type"),
    ]
