"""Message codec: payload text, permissive JSON decode, corrupt-record flag, encode.

Decoding is Spark's ``from_json`` in permissive mode against the fixed location
schema. It keeps one row per message: unknown keys are ignored, a repeated key
keeps its last value, a non-string JSON value in a text field becomes its JSON
text, an unconvertible value in a number field is null while the other fields
keep their values, and a payload that is not a JSON object yields nine nulls.
Single quotes and NaN/Infinity tokens are accepted, and text after the first
complete object is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.functions.timecols import col
from geostream.schema import LOCATION_FIELDS, STORED_SCHEMA, WIRE_SCHEMA

_CORRUPT = "_corrupt_record"


def payload_text(value: str | Column = "value") -> Column:
    """The message value as UTF-8 text, unchanged; null stays null, empty stays empty."""
    return col(value).cast("string")


def decode_struct(value: str | Column = "value", schema: T.StructType = STORED_SCHEMA) -> Column:
    """Permissively parsed payload as a struct (null for a null or empty payload)."""
    return F.from_json(payload_text(value), schema)


def decode(
    df: DataFrame,
    value: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
    numbers: str = "float",
) -> DataFrame:
    """``keep`` columns plus the nine fields decoded from ``value``.

    ``numbers='float'`` gives the stored 32-bit form; ``numbers='double'`` keeps
    64-bit values, so validation rules apply before narrowing.
    """
    schema = STORED_SCHEMA if numbers == "float" else WIRE_SCHEMA
    # inline(array(...)) flattens the parsed struct in a generator, which filters
    # cannot be pushed below: the payload is parsed once per record, not once per
    # field a later filter mentions. A null struct still yields one row of nulls.
    return df.select(*keep, F.inline(F.array(decode_struct(value, schema))))


def flatten(df: DataFrame, column: str) -> DataFrame:
    """Expand struct ``column`` into top-level columns in schema order, keeping the other columns.

    A generator does the expansion, so later filters cannot copy the struct's
    expression (for example a JSON parse) once per referenced field.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.inline(F.array(F.col(column))))


def decode_flagged(
    df: DataFrame,
    value: str = "value",
    keep: Sequence[str] = ("partition", "offset"),
    numbers: str = "float",
) -> DataFrame:
    """Like ``decode`` plus ``corrupt`` and ``raw_value``.

    ``corrupt`` is true for a non-empty payload that is not one complete JSON
    object, or that holds a value the schema cannot take (text, object, list or
    boolean where a number is due). It is false for a null or empty payload,
    ``{}``, missing, extra, repeated or null fields, and numbers in text fields.
    """
    base = STORED_SCHEMA if numbers == "float" else WIRE_SCHEMA
    schema = T.StructType(list(base.fields) + [T.StructField(_CORRUPT, T.StringType(), True)])
    text = payload_text(value)
    rec = F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    blank_only = text.rlike(r"\A\s+\z")
    corrupt = F.col(_CORRUPT).isNotNull() | F.coalesce(F.col("__blank"), F.lit(False))
    return (
        df.select(*keep, text.alias("__text"), blank_only.alias("__blank"), F.inline(F.array(rec)))
        .select(
            *keep,
            *LOCATION_FIELDS,
            corrupt.alias("corrupt"),
            F.when(corrupt, F.col("__text")).alias("raw_value"),
        )
    )


def encode(df: DataFrame, key: str = "id", fields: Sequence[str] = LOCATION_FIELDS) -> DataFrame:
    """Keyed messages: ``key`` is the id as UTF-8 bytes, ``value`` one JSON object of the fields in order.

    Null fields are written as JSON null. Spark writes NaN and infinities as the
    quoted tokens ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``, which ``decode``
    reads back as those numbers, so decoding a value returns the row exactly.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("binary").alias("key"), body.cast("binary").alias("value"))


def all_fields_null(fields: Sequence[str] = LOCATION_FIELDS) -> Column:
    """True when every location field of the row is null."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNull()
    return cond
