"""Sessions: runs of events of one key, each at most a gap after the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_tally.functions.time import wall_clock_micros

GAP_MINUTES = 30


def merge_sessions(sessions: DataFrame, key: str = "feed", gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions of a key that overlap or lie at most the gap apart: key, session_start, session_end, n_lines."""
    in_order = Window.partitionBy(key).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("session_start") > reached + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    numbered = sessions.withColumn("__apart", apart.cast("int")).withColumn("__session", F.sum("__apart").over(in_order))
    return numbered.groupBy(key, "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_lines").alias("n_lines"),
    ).drop("__session")


def sessions_of(events: DataFrame, key: str = "feed", time: str = "event_time", gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The sessions of some events.

    Events of one key in the same slot, as long as the gap, always belong together.  They are added up first, so that a
    key's slots, whose number depends on the time span only, are all that is ever sorted in one task.
    """
    slot = F.floor(wall_clock_micros(time) / F.lit(gap_minutes * 60_000_000))
    slots = events.groupBy(key, slot.alias("__slot")).agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count(F.lit(1)).alias("n_lines")
    )
    return merge_sessions(slots.drop("__slot"), key, gap_minutes)
