"""Wall-clock timestamps as numbers and text, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_minutes(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a timestamp, both read off the same clock on the wall.

    Built from the timestamp's own fields, so that no daylight saving gap moves it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp, both read off the same clock on the wall."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return wall_clock_minutes(ts) * 60_000_000 + (F.date_part(F.lit("SECONDS"), ts) * 1_000_000).cast("long")


def wall_clock_text(ts: Column | str) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 6, "0")
    return F.when(text.isNotNull(), F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction))
