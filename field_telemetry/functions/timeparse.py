"""Zone-free timestamp parsing and epoch conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wall-clock text: YYYY-MM-DD hh:mm:ss, a space or T between date
# and time, and an optional fraction of one to six digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def wall_clock(value) -> Column:
    """A datetime, date or its text as a zone-free constant, whatever the session's time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse wall-clock text to ``timestamp_ntz`` exactly as written.

    NULL when the text is not of the accepted form or names an impossible
    date or time; there is never a session-zone shift.
    """
    cleaned = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(TIMESTAMP_TEXT), cleaned.try_cast("timestamp_ntz"))


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds (any fraction kept to the microsecond) as UTC wall time."""
    micros = F.round(seconds.cast("decimal(38,9)") * 1000000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


ZERO = "1970-01-01 00:00:00"


def micros_of(ts: Column) -> Column:
    """A zone-free time as microseconds since 1970, as written."""
    return F.timestamp_diff("MICROSECOND", wall_clock(ZERO), ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """The start of the stretch of ``seconds`` that a zone-free time lies in."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_of(ts), F.lit(seconds * 1_000_000)), ts)
