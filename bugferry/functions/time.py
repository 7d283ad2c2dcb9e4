"""Column expressions for the source tracker's wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as 'yyyy-MM-dd HH:mm:ss', fractions dropped; null stays null.

    The value's own text is used: formatting functions go through the session's time zone,
    which has no such clock time where summer time begins."""
    return F.left(ts.cast("string"), F.lit(19))


def utc_offset_seconds(ts: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in seconds, at the wall-clock time ``ts`` (TIMESTAMP_NTZ).

    ``convert_timezone`` reads the wall clock in ``zone`` (taking the earlier offset in a
    repeated hour) and gives the matching UTC wall clock; their difference is the offset.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return (ts - utc).cast("interval second").cast("bigint")


def offset_text(seconds: Column) -> Column:
    """Seconds east of UTC as '+hh:mm' / '-hh:mm'."""
    a = F.abs(seconds)
    return F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((a / 3600).cast("bigint").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((a % 3600) / 60).cast("bigint").cast("string"), 2, "0"),
    )


def iso_with_zone(ts: Column, zone: str) -> Column:
    """Wall clock ``ts`` as ISO 8601 with ``zone``'s offset attached; the clock is not shifted."""
    clock = F.replace(as_text(ts), F.lit(" "), F.lit("T"))
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.concat(clock, F.lit("+00:00"))
    return F.concat(clock, offset_text(utc_offset_seconds(ts, zone)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, exact whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """A TIMESTAMP as its UTC month 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")
