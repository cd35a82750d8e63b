"""Weighted samples of a fixed size that give unbiased totals for any part of the population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tally.operators.aggregates import TWO_TO_32, seeded_number


def priority_sample(df: DataFrame, key: str, weight: str, size: int = 1_000, seed: int | str = 42) -> DataFrame:
    """The ``size`` rows of highest priority, with ``sample_weight``.

    A row's priority is its weight divided by a number between 0 and 1 that only depends on the seed and its key, so
    neither partitioning nor the order of rows matters.  With a sample weight of the row's own weight or the
    highest priority left out, whichever is greater, sums over the sample are unbiased estimates of sums
    over all rows.  Rows without a positive, finite weight are never drawn.  Keys must be unique.
    """
    w = F.col(weight).cast("double")
    usable = df.where((w > 0) & (w < float("inf")))
    ranked = usable.withColumn("__priority", w * F.lit(float(TWO_TO_32)) / (seeded_number(F.col(key), seed) + 1))
    order = [F.desc("__priority"), F.asc(key)]
    left_out = ranked.orderBy(*order).offset(size).limit(1)
    threshold = F.coalesce(left_out.agg(F.max("__priority")).scalar(), F.lit(0.0))
    return ranked.orderBy(*order).limit(size).withColumn("sample_weight", F.greatest(w, threshold)).drop("__priority")
