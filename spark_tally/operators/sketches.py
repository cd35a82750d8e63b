"""Distinct words of any range of days, from one small summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tally.operators.words import words

#: Sketches have 2**15 registers: a standard error of about 0.6 % in 32 kB per day.
SKETCH_BITS = 15


def daily_sketches(lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return (day, sketch): a mergeable summary of the distinct words of each day of event_time; null without words."""
    days = lines.select(F.to_date("event_time").alias("day"), "line").where("day is not null")
    sketches = words(days, "line", ["day"]).groupBy("day").agg(F.hll_sketch_agg("word", bits).alias("sketch"))
    return days.select("day").distinct().join(sketches, "day", "left")


def rolling_distinct(sketches: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each day with a summary: distinct words of the last ``lengths`` days, as words_1, words_7 and so on.

    A day's summary is handed to the days that it counts for, so the work grows with the number of days only.
    """
    longest = max(lengths)
    handed = sketches.select(
        F.explode(F.sequence("day", F.date_add("day", longest - 1))).alias("until"), F.col("day").alias("of"), "sketch"
    )
    ranges = handed.join(sketches.select(F.col("day").alias("until")), "until")
    age = F.date_diff("until", "of")
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("sketch")))), F.lit(0)).alias(f"words_{n}")
        for n in lengths
    ]
    return ranges.groupBy(F.col("until").alias("day")).agg(*counts)
