"""Confidence intervals of means by resampling, over values that are counted first."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4_000
_DRAWN_AT_ONCE = 2_000_000


def resampled_means(values: np.ndarray, counts: np.ndarray, resamples: int, rng: np.random.Generator) -> np.ndarray:
    """Means of random samples, each drawn with replacement and as large as the counted values are many."""
    n, step = int(counts.sum()), max(1, _DRAWN_AT_ONCE // len(values))
    drawn = (rng.multinomial(n, counts / n, size=min(step, resamples - i)) for i in range(0, resamples, step))
    return np.concatenate([d @ values for d in drawn]) / n


def mean_intervals(
    df: DataFrame, keys: Sequence[str], value: str, confidence: float = 0.95, resamples: int = RESAMPLES, seed: int = 42
) -> DataFrame:
    """Per group: n, mean, low and high, the bounds that hold the mean of a random resample with ``confidence``.

    Equal values are counted before they are shuffled, and a group's task receives its distinct values only, so the
    measure should be one that repeats, such as whole minutes.  Nulls do not count; a group of nulls has n = 0 and no
    mean.  Results depend on the seed and the group, not on partitioning.
    """
    shares = [50 - 50 * confidence, 50 + 50 * confidence]

    def interval(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna(subset=[value]).sort_values(value)
        if rows.empty:
            return pd.DataFrame([(*group, 0, None, None, None)], columns=columns)
        values, counts = rows[value].to_numpy(float), rows["__n"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32(repr(group).encode())])
        low, high = np.percentile(resampled_means(values, counts, resamples, rng), shares).clip(values[0], values[-1])
        return pd.DataFrame([(*group, counts.sum(), values @ counts / counts.sum(), low, high)], columns=columns)

    columns = [*keys, "n", "mean", "low", "high"]
    types = dict(df.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "n bigint, mean double, low double, high double"])
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    return counted.groupBy(*keys).applyInPandas(interval, schema)
