"""Vehicle type normalisation: Unicode NFKC, trim white space at both ends, lower-case.

For ASCII text NFKC changes nothing, so the rule is plain JVM string functions.
Spark SQL has no NFKC function, so text with other characters (full-width
letters, non-breaking spaces) goes through a vectorised pandas UDF. The UDF is
handed null for every ASCII row, so the Python side only does real work on the
rare non-ASCII texts and the column still needs a single pass over the data.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostream.functions.timecols import col
from geostream.schema import KNOWN_VEHICLE_TYPES

# ASCII characters that Python's str.strip() removes: space, \t \n \v \f \r and \x1c-\x1f.
_ASCII_BLANKS = r"[\t\n\x0B\f\r\x1C-\x1F ]"
_ASCII_ONLY = r"^[\x00-\x7F]*\z"


def normalize_text(s: str | None) -> str | None:
    """NFKC, then strip white space at both ends, then lower-case. Invisible characters stay."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().lower()


def _normalize_series(raw: pd.Series) -> pd.Series:
    return raw.map(normalize_text, na_action="ignore")


# Marked non-deterministic so the optimizer never copies the call into a pushed-down
# filter, which would run the Python side twice per row.
_normalize_udf = F.pandas_udf(_normalize_series, T.StringType()).asNondeterministic()


def normalize_vehicle_type(raw: str | Column) -> Column:
    """Normalised vehicle type text; null for null."""
    c = col(raw)
    ascii_only = c.rlike(_ASCII_ONLY)
    jvm = F.lower(F.regexp_replace(c, f"^{_ASCII_BLANKS}+|{_ASCII_BLANKS}+\\z", ""))
    python = _normalize_udf(F.when(~ascii_only, c))
    return F.when(ascii_only, jvm).otherwise(python)


@cache
def _ascii_forms() -> tuple[str, str]:
    """Non-ASCII characters that normalise to one ASCII character or are white space, and what each becomes.

    All compatibility forms of letters lie in the first two Unicode planes.
    """
    forms = {}
    for c in map(chr, range(0x80, 0x20000)):
        n = unicodedata.normalize("NFKC", c)
        if n.isspace():
            forms[c] = " "
        elif len(n) == 1 and n.isascii():
            forms[c] = n
    return "".join(forms), "".join(forms.values())


def known_vehicle_type(raw: str | Column) -> Column:
    """The producer's type that a raw text normalises to; null for every other text.

    The five types are plain ASCII, so a text can only become one of them if each
    of its characters has an ASCII form: mapping characters is enough, and no row
    leaves the JVM. (No character that stands for several letters, such as a
    ligature, spells a part of these words.)
    """
    c = col(raw)
    plain = F.when(c.rlike(_ASCII_ONLY), c).otherwise(F.translate(c, *_ascii_forms()))
    name = F.lower(F.regexp_replace(plain, f"^{_ASCII_BLANKS}+|{_ASCII_BLANKS}+\\z", ""))
    return F.when(name.isin(*KNOWN_VEHICLE_TYPES), name)


def is_known_type(normalized: str | Column) -> Column:
    """True when the normalised text is one of the five producer types."""
    return col(normalized).isin(*KNOWN_VEHICLE_TYPES)
