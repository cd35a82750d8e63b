"""Aggregations: counts per key, rounded and weighted means, shares and samples.

Every aggregate here is a built-in Spark aggregate with a partial (map-side) step, so
rows of a hot key are combined inside each task before the shuffle and no group is
ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296


def count_by_key(df: DataFrame, keys: Sequence[str] | str, name: str = "count") -> DataFrame:
    """Number of rows per key (a hash aggregation with partial counts)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] | dict[str, Column],
    digits: int | None = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Mean of each measure per group, skipping nulls, rounded half-up to ``digits``.

    ``measures`` is a list of column names or a mapping from output name to Column.
    An all-null measure gives null; groups with no rows are absent.
    """
    items = measures.items() if isinstance(measures, dict) else [(m, F.col(m)) for m in measures]
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    for name, c in items:
        mean = F.avg(c)
        aggs.append((F.round(mean, digits) if digits is not None else mean).alias(name))
    return df.groupBy(*keys).agg(*aggs)


INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def exact_rounded_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column],
    divisor: int = 1,
    digits: int = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Mean of integral measures divided by ``divisor``, rounded half away from zero, exactly.

    A floating-point mean can land just below a tie (7.3499999... for 7.35) and round
    the wrong way.  Here each group keeps an exact BIGINT sum and count, and the
    rounding is done with integer division: sign(s) * floor((2|s|*10^d + q*n) / (2*q*n))
    with q the divisor.  Nulls are skipped; a measure without values gives null.
    """
    scale = 10 ** digits
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    for i, (name, c) in enumerate(measures.items()):
        aggs += [F.sum(c.cast("bigint")).alias(f"__s{i}"), F.count(c).alias(f"__n{i}")]
    agg = df.groupBy(*keys).agg(*aggs)
    outs = []
    for i, name in enumerate(measures):
        s, n = f"__s{i}", f"__n{i}"
        rounded = F.expr(
            f"signum({s}) * div(2 * abs({s}) * {scale} + {divisor} * {n}, {2 * divisor} * {n})"
        )
        outs.append(F.when(F.col(n) > 0, rounded / F.lit(float(scale))).alias(name))
    return agg.select(*keys, *([count_as] if count_as else []), *outs)


def weighted_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weight: str,
    digits: int | None = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Weighted mean of each measure per group: sum(w * x) / sum(w) over non-null x.

    Null when no row has a value or the weights add up to zero.
    """
    w = F.col(weight)
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    for m in measures:
        x = F.col(m)
        value = F.try_divide(
            F.sum(w * x),
            F.sum(F.when(x.isNotNull(), w)),
        )
        aggs.append((F.round(value, digits) if digits is not None else value).alias(m))
    return df.groupBy(*keys).agg(*aggs)


def predicate_share(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row: n_rows, n_matches (a null predicate is a miss) and scale * matches / rows."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_matches"),
    ).select(
        "n_rows",
        "n_matches",
        (F.try_divide(F.col("n_matches").cast("double"), F.col("n_rows")) * F.lit(float(scale)))
        .alias("share"),
    )


def seeded_number(row_key: Column, seed: int | str) -> Column:
    """A number from 0 to 2^32 - 1 that any engine can recompute: the first eight hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sample_flag(row_key: Column, fraction: float, seed: int | str) -> Column:
    """True for rows in a reproducible sample of about ``fraction`` of the keys.

    A row is kept iff the first eight hex digits of md5('<seed>:<key>'), read as an
    unsigned number, are below fraction * 2^32.  Equal keys are sampled together and
    the choice does not depend on partitioning, so any engine can recompute it.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return seeded_number(row_key, seed) < F.lit(fraction * TWO_TO_32)


def sampled_share(
    df: DataFrame,
    predicate: Column,
    row_key: Column,
    fraction: float,
    seed: int | str,
    scale: float = 1.0,
) -> DataFrame:
    """:func:`predicate_share` over the reproducible sample of :func:`sample_flag`."""
    return predicate_share(df.where(sample_flag(row_key, fraction, seed)), predicate, scale)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: dict[str, float],
    count_as: str = "n",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with an exact count of non-null values.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group is
    summarized inside each task; the rank error is at most n / accuracy.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(value).alias(count_as),
        F.percentile_approx(value, qs, accuracy).alias("__q"),
    )
    return agg.select(
        *keys,
        count_as,
        *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def approx_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    count_as: str | None = None,
    rsd: float = 0.01,
) -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard deviation ``rsd``)."""
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    aggs.append(F.approx_count_distinct(value, rsd).alias(name))
    return df.groupBy(*keys).agg(*aggs)
