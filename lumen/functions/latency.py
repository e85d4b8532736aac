"""Column expressions for client latency logs and time-of-day phases."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A client log line with a latency: its bracketed stamp, and the milliseconds further on.
LATENCY_LINE = r"\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\].*Response time: (\d+\.\d+) ms"

# Time of day that ends the cold-start phase unless another is given.
DEFAULT_CUTOFF = "16:08:52.262"


def is_latency_line(line: Column) -> Column:
    """True for a line holding a bracketed stamp and a 'Response time: N.N ms' entry."""
    return line.rlike(LATENCY_LINE)


def stamp_of(line: Column) -> Column:
    """The bracketed stamp as a zone-less timestamp with milliseconds (null if invalid)."""
    stamp = F.regexp_extract(line, LATENCY_LINE, 1)
    return F.translate(stamp, ",", ".").try_cast("timestamp_ntz")


def latency_of(line: Column) -> Column:
    """The latency in ms of a latency line, as a double."""
    return F.regexp_extract(line, LATENCY_LINE, 2).try_cast("double")


def seconds_of_day(ts: Column) -> Column:
    """Time of day of a timestamp as exact decimal seconds (microsecond precision)."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(12,6)") + F.extract(
        F.lit("SECOND"), ts)


def cutoff_seconds(cutoff: str) -> Decimal:
    """Parse ``HH:mm:ss[.SSS]`` (or with a comma) into decimal seconds of the day."""
    m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})(?:[.,](\d{1,6}))?", cutoff.strip())
    if not m:
        raise ValueError(f"cutoff must look like HH:mm:ss.SSS, got {cutoff!r}")
    h, mi, s, frac = m.groups()
    return Decimal(int(h) * 3600 + int(mi) * 60 + int(s)) + Decimal("0." + (frac or "0"))


def phase_of(ts: Column, cutoff: str = DEFAULT_CUTOFF) -> Column:
    """``cold`` when the time of day is at or before ``cutoff``, else ``warm``; date ignored."""
    limit = F.lit(cutoff_seconds(cutoff)).cast("decimal(12,6)")
    return F.when(seconds_of_day(ts) <= limit, F.lit("cold")).otherwise(F.lit("warm"))


def utc_text(ts: Column, fmt: str) -> Column:
    """Format a TIMESTAMP as its UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def plus_millis(ts: Column, millis: Column) -> Column:
    """``ts + millis`` milliseconds, to the nearest microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(millis * 1000).cast("long"))
