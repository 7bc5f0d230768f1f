"""Time columns that do not depend on the session time zone.

Record times are instants (``timestamp``); event times are zone-less text that
the producer writes in UTC. Everything here computes from epoch microseconds or
zone-less fields, so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The two shapes the producer writes: whole seconds, or a dot and 1-6 digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def ntz_micros(ntz: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    c = col(ntz)
    seconds = F.date_part(F.lit("SECOND"), c)  # decimal(8,6): seconds with fraction
    return (
        F.unix_date(c.cast("date")).cast("long") * MICROS_PER_DAY
        + F.hour(c).cast("long") * MICROS_PER_HOUR
        + F.minute(c).cast("long") * MICROS_PER_MINUTE
        + (seconds * MICROS_PER_SECOND).cast("long")
    )


def ntz_from_micros(micros: str | Column) -> Column:
    """The zone-less time of a number of microseconds since the epoch."""
    seconds = (col(micros).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return F.lit("1970-01-01T00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_event_time(text: str | Column) -> Column:
    """Zone-less event time from ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]``.

    Null for any other shape (blanks, zone suffix, bare date, epoch numbers) and
    for impossible dates or times such as 30 February or 24:00.
    """
    t = col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def event_time_shape(text: str | Column) -> Column:
    """'fraction', 'whole_seconds', 'other' (unparsable text) or 'missing' (null)."""
    t = col(text)
    parsed = parse_event_time(t)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("other"))
        .when(t.contains("."), F.lit("fraction"))
        .otherwise(F.lit("whole_seconds"))
    )


def seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Difference of two epoch-microsecond columns in seconds, microsecond precision."""
    return (later_micros - earlier_micros).cast("double") / MICROS_PER_SECOND


def iso_text_from_micros(micros: Column) -> Column:
    """Zone-less ISO-8601 text with six fraction digits of a UTC epoch-microsecond value."""
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    rem = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(micros.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        (rem / MICROS_PER_HOUR).cast("int"),
        (F.pmod(rem, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("int"),
        (F.pmod(rem, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND).cast("int"),
        F.pmod(rem, F.lit(MICROS_PER_SECOND)),
    ))


def instant_of(ntz: str | Column) -> Column:
    """The instant (``timestamp``) of a zone-less UTC time; watermarks need this type."""
    return F.timestamp_micros(ntz_micros(ntz))


def zoneless_of(ts: str | Column) -> Column:
    """The zone-less UTC time (``timestamp_ntz``) of an instant."""
    return iso_text_from_micros(F.unix_micros(col(ts))).try_cast("timestamp_ntz")
