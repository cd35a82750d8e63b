"""Exact nearest neighbours of incomplete rows, found through a space-partitioning tree.

Median splits of a sample cut the space of complete rows into leaves.  Each incomplete row is first
compared with the leaf nearest to it; other leaves follow only if their bounding box is no further
away than the best row found so far.  Within a leaf, the few columns that vary most rule out nearly all
rows before the others are compared.  The sample decides speed alone, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tally.session import ensure_checkpoint_dir

MISSING = -1
SAMPLE_ROWS = 50_000
MOST_SPLITS = 12
BLOCK = 8
WIDE_COLUMNS = 8


def _splits(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """(dimension, median) of every inner node, level by level: the widest dimension of its rows is cut."""
    nodes, splits = [sample], []
    for at in range(2**depth - 1):
        rows = nodes[at]
        wide = int(np.argmax(rows.std(axis=0))) if len(rows) else 0
        cut = float(np.median(rows[:, wide])) if len(rows) else 0.0
        splits.append((wide, cut))
        nodes += [rows[rows[:, wide] <= cut], rows[rows[:, wide] > cut]]
    return splits


def _with_leaf(splits: list[tuple[int, float]]):
    dims, cuts = np.array([d for d, _ in splits], int), np.array([c for _, c in splits])

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaf = np.zeros(len(frame), int)
            if len(frame):
                cells = np.stack(frame["cells"])
                for _ in range((len(splits) + 1).bit_length() - 1):
                    leaf = 2 * leaf + 1 + (cells[np.arange(len(cells)), dims[leaf]] > cuts[leaf])
            yield frame.assign(leaf=leaf)

    return rows


def _leaves_to_search(leaves: np.ndarray, low: np.ndarray, high: np.ndarray, parts: np.ndarray):
    """Rows (leaf, part, cells, within): the nearest leaf of each row, or, once it has a distance, all others within it."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame) if len(leaves) else 0, BLOCK):
                block = frame.iloc[at : at + BLOCK]
                cells = np.stack(block["cells"]).astype(np.int64)[:, None]
                outside = np.maximum(np.maximum(low - cells, cells - high), 0)
                bound = np.where(cells == MISSING, 0, outside).sum(axis=2)
                nearest = np.arange(len(leaves)) == bound.argmin(axis=1)[:, None]
                known = block["distance"].to_numpy(float, na_value=np.nan)[:, None]
                row, leaf = np.nonzero(np.where(np.isnan(known), nearest, ~nearest & (bound <= known)))
                part = np.concatenate([np.arange(n) for n in parts[leaf]] or [leaf])
                row, leaf = np.repeat(row, parts[leaf]), np.repeat(leaf, parts[leaf])
                within = block["distance"].astype("Int64").array[row]
                yield pd.DataFrame({"leaf": leaves[leaf], "part": part, "cells": block["cells"].to_numpy()[row], "within": within})

    return rows


def _closest_row(donors: np.ndarray, wide: np.ndarray, cells: np.ndarray, within: float) -> tuple[int, int] | None:
    """(distance, place) of the first of the rows closest to ``cells``, if any is ``within`` that distance.

    ``wide`` names the columns, those that vary most first.  The distance over the first few is never more than the
    whole one, so only rows that it leaves within reach are compared in full.
    """
    known = wide[cells[wide] != MISSING]
    first, others = known[:WIDE_COLUMNS], known[WIDE_COLUMNS:]
    least = np.zeros(len(donors), np.int64)
    for column in first:
        least += np.abs(donors[:, column] - cells[column])
    likely = int(least.argmin())
    within = min(within, least[likely] + np.abs(donors[likely, others] - cells[others]).sum())
    near = np.flatnonzero(least <= within)
    if not len(near):
        return None
    far = least[near] + np.abs(donors[near][:, others] - cells[others]).sum(axis=1)
    best = int(far.argmin())
    return (int(far[best]), int(near[best])) if far[best] <= within else None


def _closest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The closest complete row of each group for its incomplete ones, which come behind them and have no id."""
    group, ids, donors, wide = None, np.empty(0, int), None, None
    for frame in frames:
        for key, rows in frame.groupby(["leaf", "part"], sort=False):
            complete = rows["id"].notna()
            if complete.any():
                own = rows["id"][complete].to_numpy(np.int64), np.stack(rows["cells"][complete]).astype(np.int64)
                ids, donors = (np.concatenate([ids, own[0]]), np.concatenate([donors, own[1]])) if key == group else own
                group, donors = key, np.asfortranarray(donors)  # columns are read one by one
                wide = np.argsort(-donors.std(axis=0), kind="stable")
            asked = rows[~complete] if key == group else rows[:0]
            limits = asked["within"].to_numpy(float, na_value=np.inf)
            found = [_closest_row(donors, wide, c.astype(np.int64), limit) for c, limit in zip(asked["cells"], limits)]
            hits = [(c, far, ids[at], donors[at]) for c, (far, at) in ((c, f) for c, f in zip(asked["cells"], found) if f)]
            yield pd.DataFrame(hits, columns=["cells", "distance", "donor_id", "donor"])


def nearest_complete(rows: DataFrame, leaf_rows: int = 4_096) -> DataFrame:
    """Return (id, cells, distance, donor_id, donor) for each incomplete row of ``rows`` (id, cells).

    ``cells`` are whole numbers from 0, or -1 where missing.  The donor is the complete row with the least sum of
    absolute differences over the cells that the incomplete row has; ties go to the smallest id.  Rows of equal
    cells are searched for once.  Without complete rows the result is empty.

    A task holds about ``leaf_rows`` complete rows at a time, twice as many at most on average, however many incomplete
    ones pass by them.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    missing = F.array_contains("cells", MISSING)
    donors = rows.where(~missing).groupBy("cells").agg(F.min("id").alias("id")).checkpoint()
    sample = donors.orderBy(F.xxhash64("cells")).limit(SAMPLE_ROWS).select("cells").toPandas()["cells"]
    depth = min(MOST_SPLITS, (donors.count() // leaf_rows).bit_length())
    splits = _splits(np.stack(sample), depth) if len(sample) else []
    donors = donors.mapInPandas(_with_leaf(splits), "cells array<int>, id long, leaf int").checkpoint()
    width = len(sample[0]) if len(sample) else 0
    ends = [f(F.col("cells")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(width)]
    boxes = donors.groupBy("leaf").agg(F.count("*").alias("n"), *ends).toPandas().to_numpy(np.int64)  # a row per leaf
    leaves, parts = boxes[:, 0], -(-boxes[:, 1] // (2 * leaf_rows))
    search = _leaves_to_search(leaves, boxes[:, 2 : 2 + width], boxes[:, 2 + width :], parts)
    sizes = rows.sparkSession.createDataFrame(list(zip(leaves.tolist(), parts.tolist())), "leaf int, parts int")
    placed = donors.join(F.broadcast(sizes), "leaf").select(
        "leaf", F.expr("cast(pmod(xxhash64(cells), parts) as int)").alias("part"), "id", "cells", F.lit(None).cast("long").alias("within")
    )

    def closest(asked: DataFrame) -> DataFrame:
        pairs = asked.mapInPandas(search, "leaf int, part int, cells array<int>, within long")
        asking = pairs.select("leaf", "part", F.lit(None).cast("long"), "cells", "within")
        both = placed.union(asking).repartition("leaf", "part")
        return both.sortWithinPartitions("leaf", "part", F.col("id").asc_nulls_last()).mapInPandas(
            _closest, "cells array<int>, distance long, donor_id long, donor array<int>"
        )

    asked = rows.where(missing).select("cells").distinct().withColumn("distance", F.lit(None).cast("long"))
    first = closest(asked).groupBy("cells").agg(F.min(F.struct("distance", "donor_id", "donor")).alias("best"))
    first = first.select("cells", "best.*").checkpoint()
    found = first.union(closest(first.select("cells", "distance")))
    best = found.groupBy("cells").agg(F.min(F.struct("distance", "donor_id", "donor")).alias("best"))
    return rows.where(missing).join(best, "cells").select("id", "cells", "best.*")
