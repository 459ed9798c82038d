"""Event-time expressions.

Post times arrive as epoch milliseconds in text.  The rule: trim ASCII
whitespace; if what is left is a decimal number of ASCII digits with an
optional fractional part, its integer part is the millisecond count, and the
event time is that many whole seconds after the epoch.  Anything else has no
event time.  All expressions work on true instants and do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import ASCII_WS

# Decimal number: digits, optionally a point and more digits.
DECIMAL_MS = r"^([0-9]+)(\.[0-9]+)?\z"
# Only digits, as the validation jobs require.
DIGITS_ONLY = r"^[0-9]+\z"
# Fixed local offset of the dashboard: UTC-7 with no daylight saving.
LOCAL_OFFSET_HOURS = 7
# Largest second that a timestamp holds, which counts microseconds in 64 bits.
MAX_SECONDS = (2**63 - 1) // 1_000_000


def trim_ascii(c: Column) -> Column:
    """Trim ASCII whitespace from both ends."""
    return F.regexp_replace(c, rf"^{ASCII_WS}+|{ASCII_WS}+\z", "")


def epoch_seconds(ms_text: Column) -> Column:
    """Whole epoch seconds from millisecond text, or null when unusable."""
    s = trim_ascii(ms_text)
    ms = F.when(s.rlike(DECIMAL_MS), F.regexp_extract(s, DECIMAL_MS, 1).try_cast("bigint"))
    secs = F.floor(ms / F.lit(1000))
    return F.when(secs <= MAX_SECONDS, secs)


def event_time(ms_text: Column) -> Column:
    """Event time as a timestamp (an instant), or null."""
    return F.timestamp_seconds(epoch_seconds(ms_text))


def local_time(ts: Column) -> Column:
    """The fixed UTC-7 local clock reading of an instant."""
    return ts - F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def is_digit_time(ms_text: Column) -> Column:
    """True when the trimmed text is ASCII digits only (null for null input)."""
    return trim_ascii(ms_text).rlike(DIGITS_ONLY)
