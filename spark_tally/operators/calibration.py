"""Calibrate weights so that their sums meet targets in two directions at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums are met within this relative error; rounds beyond the limit would not bring them closer.
TOLERANCE = 1e-12
MOST_ROUNDS = 100_000


def balance(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors of the rows and columns of ``cells`` with which they add up to ``rows`` and ``columns``.

    Both directions are scaled to their sums in turn until neither moves.
    """
    by_row, by_column = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(MOST_ROUNDS):
        by_row = rows / (cells @ by_column)
        sums = by_row @ cells
        if np.allclose(by_column * sums, columns, rtol=TOLERANCE, atol=0):
            break
        by_column = columns / sums
    return by_row, by_column


def equal_shares(df: DataFrame, weight: str, equal: str, kept: Column) -> Column:
    """A new weight with which every value of ``equal`` has the same total and every value of ``kept`` its old one.

    It is the old weight times a factor per value of ``equal`` and one per value of ``kept``.  These have few distinct
    values, such as days and population groups, without nulls; only their sums reach the driver.  Weights must be
    positive.
    """
    sums = df.groupBy(F.col(equal).alias("a"), kept.alias("b")).agg(F.sum(weight).alias("w")).toPandas()
    if sums.empty:
        return F.col(weight)
    cells = sums.pivot(index="a", columns="b", values="w").fillna(0.0)
    totals = cells.to_numpy().sum(0)
    factors = balance(cells.to_numpy(), np.full(len(cells), totals.sum() / len(cells)), totals)

    def factor(values, of: np.ndarray, column: Column) -> Column:
        pairs = [F.lit(x.item() if hasattr(x, "item") else x) for pair in zip(values, of) for x in pair]
        return F.create_map(*pairs)[column]

    return F.col(weight) * factor(cells.index, factors[0], F.col(equal)) * factor(cells.columns, factors[1], kept)
