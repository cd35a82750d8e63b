"""Row validation for survey extracts: a reason per bad row, checked in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tally.functions.survey import _quote, activity_columns, row_total

MINUTES_PER_DAY = 1440


def survey_reason(columns: Sequence[str]) -> Column:
    """The first failing rule of a survey row, or null for a valid row.

    Rules in order: status 1-5, sex 1-2, age 15-85, every activity cell present and
    not negative, and the activity minutes adding up to at most a day.
    """
    acts = activity_columns(columns)
    bad_minutes = F.lit(False)
    for c in acts:
        q = F.col(_quote(c))
        bad_minutes = bad_minutes | q.isNull() | (q < 0)
    telfs, tesex, teage = F.col("telfs"), F.col("tesex"), F.col("teage")
    return (
        F.when(telfs.isNull() | ~telfs.between(1, 5), F.lit("bad_telfs"))
        .when(tesex.isNull() | ~tesex.isin(1, 2), F.lit("bad_tesex"))
        .when(teage.isNull() | ~teage.between(15, 85), F.lit("bad_teage"))
        .when(bad_minutes, F.lit("bad_minutes"))
        .when(row_total(acts) > MINUTES_PER_DAY, F.lit("over_1440"))
    )


def split_valid(
    df: DataFrame, target: str, reason_column: str = "reason", valid_value: str = "valid"
) -> tuple[str, str]:
    """Write every row once, partitioned by its reason, and return the two table paths.

    A single pass writes ``<target>/reason=valid`` (the clean table: the input columns
    unchanged) and one partition per failure reason (the quarantine).  Reading a
    partition folder directly gives the rows without the partition column.
    """
    tagged = df.withColumn(reason_column, F.coalesce(survey_reason(df.columns), F.lit(valid_value)))
    tagged.write.mode("errorifexists").partitionBy(reason_column).parquet(target)
    return f"{target}/{reason_column}={valid_value}", target
