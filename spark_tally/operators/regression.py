"""Ordinary least squares from sums of products: one pass over the rows, then a small exact solution."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The exact inverse, or None for a singular matrix."""
    size = len(matrix)
    rows = [row + [Fraction(i == j) for j in range(size)] for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def least_squares(df: DataFrame, outcome: Column, terms: dict[str, Column]) -> list[tuple[str, float, float]]:
    """Fit ``outcome`` as a linear function of ``terms`` plus an intercept; return (term, estimate, standard error).

    All columns must hold whole numbers without nulls.  Their products are added up as whole numbers and solved as
    fractions, so nothing is lost to rounding, and whether the solution is unique is decided exactly.  Without a
    unique solution, or without more rows than coefficients, the result is empty.
    """
    columns = {"intercept": F.lit(1)} | terms
    values = [c.cast("decimal(19,0)") for c in [*columns.values(), outcome]]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    sums = df.agg(*[F.sum(values[i] * values[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = {p: Fraction(int(s or 0)) for p, s in zip(pairs, sums)}
    size = len(columns)
    n = products[0, 0]
    inverse = _inverse([[products[max(i, j), min(i, j)] for j in range(size)] for i in range(size)])
    if inverse is None or n <= size:
        return []
    with_outcome = [products[size, i] for i in range(size)]
    estimates = [sum(a * b for a, b in zip(row, with_outcome)) for row in inverse]
    unexplained = products[size, size] - sum(a * b for a, b in zip(estimates, with_outcome))
    variance = unexplained / (n - size)
    return [(name, float(e), math.sqrt(variance * inverse[i][i])) for i, (name, e) in enumerate(zip(columns, estimates))]
