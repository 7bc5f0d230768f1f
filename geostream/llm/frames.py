"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    name = f"__{base}"
    while name.lower() in taken:
        name += "_"
    return name


def id_bucket(doc_id: str, buckets: int) -> Column:
    """CRC-32 of an id written as text, modulo ``buckets``: a split that never changes. A null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(buckets))


def keep_rate(key: Column, rate: Column, seed: int) -> Column:
    """True for about ``rate`` of the rows, chosen by a hash of ``key``, so a second run chooses the same rows."""
    steps = 1_000_000
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(steps)) < rate * steps
