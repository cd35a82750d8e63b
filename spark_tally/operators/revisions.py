"""Keyed revisions: keep the latest row per key, and audit what changed between loads.

Survey extracts are loaded repeatedly: a respondent can come again with corrected
values and a later load time, and whole rows can be repeated.  Both operators first
collapse rows with an aggregation, whose map-side partial step merges the copies of a
hot key inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_tally.functions.survey import _quote


def latest_revision(
    df: DataFrame, key: str = "tucaseid", order: str = "loaded_at", keep: str = "last"
) -> DataFrame:
    """For each key, its row with the greatest (``keep="last"``) or smallest ``order``.

    Rows equal in key and order must be identical copies; one of them is kept.  No
    window and no sort of whole rows by key: the extreme ``order`` per key is found over the
    narrow (key, order) pairs, a left-semi join keeps the rows carrying it (Spark
    broadcasts that side only when its estimated size is under the broadcast
    threshold, and adaptive execution splits a skewed join partition), and the copies
    collapse in a partial aggregation before the wide rows are shuffled.  Plain
    equality lets the join's partitioning serve the last step too, so wide rows move once.
    Rows without a key or an order value are left out.
    """
    pick = F.max if keep == "last" else F.min
    extreme = df.groupBy(F.col(_quote(key)).alias("__revision_key")).agg(
        pick(_quote(order)).alias("__revision_order")
    )
    rows = df.alias("__revision_rows")
    matches = (F.col(f"__revision_rows.{_quote(key)}") == F.col("__revision_key")) & (
        F.col(f"__revision_rows.{_quote(order)}") == F.col("__revision_order")
    )
    kept = rows.join(extreme, matches, "left_semi")
    return kept.dropDuplicates([key, order]).select(*[_quote(c) for c in df.columns])


def revision_changes(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "tucaseid",
    order: str = "loaded_at",
) -> DataFrame:
    """Per key, compare each row with the previous one by ``order``; one row per changed cell.

    Exact repeats are collapsed first.  A null differs from any value and two nulls are
    equal.  Output: key, the newer row's order value, column_name, old_value, new_value.
    """
    times = df.groupBy(F.col(_quote(key)).alias("__again")).agg(F.min(order).alias("__a"), F.max(order).alias("__b"))
    again = times.where("__a < __b").select("__again")  # the few keys loaded more than once
    rows = df.select(key, order, *columns)
    distinct = rows.join(again, rows[key] == again["__again"], "left_semi").dropDuplicates([key, order])
    w = Window.partitionBy(key).orderBy(order)
    packed = F.struct(*[F.col(_quote(c)) for c in columns])
    paired = (
        distinct.select(key, order, packed.alias("new"))
        .withColumn("old", F.lag("new").over(w))
        .where(F.col("old").isNotNull())
    )
    changes = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("old")[c].alias("old_value"),
            F.col("new")[c].alias("new_value"),
        )
        for c in columns
    ])
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (
        paired.select(key, order, F.explode(changed).alias("c"))
        .select(key, order, "c.column_name", "c.old_value", "c.new_value")
    )
