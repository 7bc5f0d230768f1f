"""Validation of raw produce requests, as the producer's HTTP endpoint applies it.

The body is read as JSON only for content type ``application/json`` (case and
``;`` parameters ignored); otherwise the endpoint answers 500. A null, empty or
unreadable body (not exactly one JSON value, blanks aside) also gives 500. A
falsy JSON value (null, false, 0, "", []) counts as ``{}``; any other
non-object gives 400. Only the key ``num_messages`` (exact case) matters; when
it is missing the request asks for 10. Accepted counts: integers from 1 to
2**63-1, numbers with a zero fraction in that range, texts of decimal digits
only in that range, and ``true`` (as 1). Anything else gives 400.

Parsing uses Python's ``json`` module in a vectorised pandas UDF: its grammar
(trailing text rejected, last of repeated keys wins, NaN accepted) is the
endpoint's, which Spark's JSON functions do not reproduce.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NUM_MESSAGES = 10
MAX_COUNT = 2**63 - 1
_MAX_DIGITS = len(str(MAX_COUNT))

_RESULT = T.StructType([T.StructField("status", T.IntegerType()), T.StructField("num_messages", T.LongType())])


def _whole_number(digits: str) -> int:
    """A JSON integer; beyond the accepted range only its sign matters, so long ones are not converted."""
    return int(digits) if len(digits) <= _MAX_DIGITS + 1 else (-1 if digits[0] == "-" else 1) * 10**_MAX_DIGITS


def _count_of(value) -> int | None:
    """The accepted message count of a ``num_messages`` JSON value, or None when it is rejected."""
    if isinstance(value, bool):
        n = 1 if value else 0
    elif isinstance(value, int):
        n = value
    elif isinstance(value, float):
        if not math.isfinite(value) or value != math.floor(value):
            return None
        n = int(value)
    elif isinstance(value, str):
        if not value or not all("0" <= ch <= "9" for ch in value):
            return None
        digits = value.lstrip("0") or "0"
        if len(digits) > _MAX_DIGITS:
            return None
        n = int(digits)
    else:
        return None
    return n if 1 <= n <= MAX_COUNT else None


def request_outcome(content_type: str | None, body: str | None) -> tuple[int, int | None]:
    """``(status, num_messages)`` for one request; ``num_messages`` is None unless accepted."""
    mime = (content_type or "").split(";", 1)[0].strip().lower()
    if mime != "application/json" or body is None or not body.strip():
        return 500, None
    try:
        data = json.loads(body, parse_int=_whole_number)
    except (ValueError, RecursionError):  # a body nested too deeply can't be read either
        return 500, None
    if not data:
        data = {}
    if not isinstance(data, dict):
        return 400, None
    if "num_messages" not in data:
        return 200, DEFAULT_NUM_MESSAGES
    n = _count_of(data["num_messages"])
    return (200, n) if n is not None else (400, None)


def _outcome_series(content_type: pd.Series, body: pd.Series) -> pd.DataFrame:
    out = [request_outcome(c if isinstance(c, str) else None, b if isinstance(b, str) else None) for c, b in zip(content_type, body)]
    return pd.DataFrame(
        {
            "status": pd.Series([s for s, _ in out], dtype="int32"),
            "num_messages": pd.Series([n for _, n in out], dtype="Int64"),
        }
    )


# Marked non-deterministic so a filter on the outcome cannot make the optimizer evaluate it twice.
_outcome_udf = F.pandas_udf(_outcome_series, _RESULT).asNondeterministic()


def request_outcome_col(content_type: str | Column, body: str | Column) -> Column:
    """Struct ``(status int, num_messages long)`` per request."""
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    b = F.col(body) if isinstance(body, str) else body
    return _outcome_udf(ct, b)
