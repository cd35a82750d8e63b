"""Operators over the columns of a wide table: group totals, unpivots, profiles.

All of them are single projections or single aggregation passes, so a wide table is
scanned once and only the columns used are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.functions.survey import (
    TIME_USE_GROUPS,
    _quote,
    activity_columns,
    classify_columns,
    group_of,
    hours,
)


def column_groups_frame(
    spark: SparkSession,
    names: Sequence[str],
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
) -> DataFrame:
    """One row per classified column name: ``column_name, activity_group``."""
    groups = classify_columns(names, rules)
    rows = [(column, group) for group, columns in groups.items() for column in columns]
    return spark.createDataFrame(rows, "column_name string, activity_group string")


def group_hours_columns(
    names: Sequence[str],
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
) -> list[Column]:
    """One hours Column per group, named after it; raises if a group has no column."""
    groups = classify_columns(names, rules)
    return [hours(columns, group).alias(group) for group, columns in groups.items()]


def sum_column_groups(
    df: DataFrame,
    keep: Sequence[str] = (),
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
) -> DataFrame:
    """Total each row's minutes per column group, in hours, next to the ``keep`` columns."""
    return df.select(*[F.col(_quote(k)) for k in keep], *group_hours_columns(df.columns, rules))


def _group_lookup(columns: Sequence[str], rules) -> Column:
    """A literal map from column name to activity group (null if unmatched)."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.lit(group_of(c, rules)).cast("string")]
    return F.create_map(*pairs)


def unpivot_activities(
    df: DataFrame,
    ids: Sequence[str],
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row and activity column: ids, column_name, activity_group, minutes."""
    cols = list(columns) if columns is not None else activity_columns(df.columns)
    long = df.unpivot(list(ids), cols, "column_name", "minutes")
    return long.select(
        *ids,
        "column_name",
        _group_lookup(cols, rules)[F.col("column_name")].alias("activity_group"),
        "minutes",
    )


def _stack_single_row(agg_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with columns ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
        for n in names
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def activity_column_totals(
    df: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = TIME_USE_GROUPS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per activity column: group, non-null cells, total minutes and mean hours.

    Computed in one aggregation pass over the wide table (partial aggregates per task,
    one tiny final merge) and then turned into one row per column.
    """
    cols = list(columns) if columns is not None else activity_columns(df.columns)
    aggs = []
    for c in cols:
        q = F.col(_quote(c))
        aggs += [
            F.count(q).alias(f"{c}__n_rows"),
            F.coalesce(F.sum(q.cast("bigint")), F.lit(0).cast("bigint")).alias(f"{c}__total_minutes"),
        ]
    stacked = _stack_single_row(df.agg(*aggs), cols, ["n_rows", "total_minutes"])
    lookup = _group_lookup(cols, rules)
    return stacked.select(
        "column_name",
        lookup[F.col("column_name")].alias("activity_group"),
        "n_rows",
        "total_minutes",
        (F.try_divide(F.col("total_minutes").cast("double"), F.col("n_rows")) / F.lit(60.0))
        .alias("mean_hours"),
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: row count, nulls, negatives, minimum and maximum as DOUBLE.

    Each row is unfolded into (column_name, value) pairs that a five-aggregate hash
    aggregation collapses inside the task, so only one partial row per column and task
    is shuffled.  One aggregate per column and statistic in a single row would be more
    than whole-stage code generation accepts (100 fields) and run interpreted.
    """
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    cols = list(columns) if columns is not None else [
        n for n, t in df.dtypes if t in numeric or t.startswith("decimal")
    ]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_quote(c)).cast("double").alias("value"))
        for c in cols
    ])
    long = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    value = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count(value)).alias("n_null"),
        F.count_if(value < 0).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    # An empty table still gets one row per column, with zero counts.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("n_negative", zero).alias("n_negative"),
        "min_value",
        "max_value",
    )
