"""Event-time lateness against the rows that arrived strictly earlier.

A row is late when its event time is more than a delay behind the greatest event time
among rows with a strictly smaller arrival time.  Rows that arrive at the same instant
do not see each other.  That running maximum is a prefix scan over arrival order,
which a single ordered window would compute in one task.  Here it is computed in
three bounded levels instead:

1. rows are collapsed to one row per distinct arrival instant (partial aggregation
   merges a burst of simultaneous arrivals inside each task);
2. prefix maxima over minutes (one row per minute), over the seconds of each minute (at
   most 60 rows per window partition) and over the instants of each second (at most
   1,000,000 microsecond values per window partition);
3. the levels are combined per instant and joined back to the rows on the arrival time;
   adaptive execution splits a skewed arrival instant.

To flag late rows, the maxima before and after each minute settle nearly all rows where
they are.  Only the few rows between the two need the maximum before their own instant,
so only they are moved and joined.

No window partition grows with the data volume, only with its time span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_tally.functions.time import wall_clock_micros, wall_clock_minutes

_BEFORE = Window.unboundedPreceding


def previous_max(
    df: DataFrame,
    order: str = "arrived_at",
    value: str = "event_time",
    out: str = "previous_max",
    initial: dt.datetime | None = None,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows with a strictly smaller ``order``.

    ``initial`` is a maximum carried in from earlier input (for example from earlier
    micro-batches of a stream); null when no earlier row exists.
    """
    timed = df.withColumn("__minute", wall_clock_minutes(order))
    earlier = F.greatest("__before", "__within").alias(out)
    per_instant = _within_minutes(timed, order, value).join(_minutes(timed, value, initial), "__minute")
    return df.join(per_instant.select(order, earlier), order)


def _minutes(timed: DataFrame, value: str, initial: dt.datetime | None) -> DataFrame:
    """Each minute with the max of ``value`` over rows before it and over rows up to its end.

    A year has half a million minutes, which every task can hold.
    """
    minutes = timed.groupBy("__minute").agg(F.max(value).alias("__own"))
    earlier = F.max("__own").over(Window.orderBy("__minute").rowsBetween(_BEFORE, -1))
    before = F.greatest(earlier, F.lit(initial).cast(timed.schema[value].dataType))
    return F.broadcast(minutes.select("__minute", before.alias("__before"), F.greatest(before, "__own").alias("__after")))


def _within_minutes(timed: DataFrame, order: str, value: str) -> DataFrame:
    """Each distinct ``order`` with the max of ``value`` over earlier rows of its minute."""
    second = F.floor(wall_clock_micros(order) / F.lit(1_000_000))
    instants = timed.groupBy("__minute", order).agg(F.max(value).alias("__m")).withColumn("__s", second)
    in_minute = Window.partitionBy("__minute").orderBy("__s").rowsBetween(_BEFORE, -1)
    seconds = instants.groupBy("__minute", "__s").agg(F.max("__m").alias("__ms"))
    seconds = seconds.select("__s", F.max("__ms").over(in_minute).alias("__ps"))
    in_second = Window.partitionBy("__s").orderBy(order).rowsBetween(_BEFORE, -1)
    within = instants.select("__minute", order, "__s", F.max("__m").over(in_second).alias("__pd"))
    return within.join(seconds, "__s").select("__minute", order, F.greatest("__ps", "__pd").alias("__within"))


def is_late(event_time: Column | str, previous: Column | str, delay_hours: int = 2) -> Column:
    """True when the event time is more than ``delay_hours`` behind the previous maximum."""
    e = F.col(event_time) if isinstance(event_time, str) else event_time
    p = F.col(previous) if isinstance(previous, str) else previous
    return F.coalesce(e < p - F.expr(f"INTERVAL {int(delay_hours)} HOURS"), F.lit(False))


def flag_late(
    df: DataFrame,
    delay_hours: int = 2,
    order: str = "arrived_at",
    value: str = "event_time",
    initial: dt.datetime | None = None,
    flag: str = "late",
) -> DataFrame:
    """Add a boolean ``flag`` column marking rows behind the event-time watermark."""
    timed = df.withColumn("__minute", wall_clock_minutes(order))
    bounded = timed.join(_minutes(timed, value, initial), "__minute")
    surely, perhaps = is_late(value, "__before", delay_hours), is_late(value, "__after", delay_hours)
    settled = bounded.where(surely == perhaps).withColumn(flag, surely)
    doubtful = bounded.where(surely != perhaps).join(_within_minutes(timed, order, value).drop("__minute"), order)
    doubtful = doubtful.withColumn(flag, is_late(value, F.greatest("__before", "__within"), delay_hours))
    columns = [order, *[c for c in df.columns if c != order], flag]
    return settled.select(columns).unionByName(doubtful.select(columns))


def hour_window(event_time: Column | str) -> Column:
    """Start of the wall-clock hour [h, h + 1 hour) holding the event time.

    Built from the timestamp's own fields, so no session time zone (and no daylight
    saving gap) can move a row to another hour.
    """
    e = F.col(event_time) if isinstance(event_time, str) else event_time
    return F.make_timestamp_ntz(F.year(e), F.month(e), F.dayofmonth(e), F.hour(e), F.lit(0), F.lit(0))
