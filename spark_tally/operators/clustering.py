"""k-means clustering of numeric rows, run to a fixed point of Lloyd's iteration.

Spark ML's k-means|| picks the starting centers; the refinement then runs as plain
DataFrame passes.  Each pass assigns every row to its nearest center with a Column
expression (no Python per row) and recomputes the centers with one aggregation whose
result is k rows.  It stops when the centers no longer move, so every center is the
mean of its members and every row sits with its nearest center.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tally.session import ensure_checkpoint_dir


def _nearest(features: Sequence[str], centers: list[tuple[float, ...]]) -> tuple[Column, Column]:
    dists = [
        sum(((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)), F.lit(0.0))
        for c in centers
    ]
    arr = F.array(*dists)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def _initial_centers(points: DataFrame, features: Sequence[str], k: int, seed: int):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="__features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="__features", maxIter=5).fit(vec)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 42,
    tol: float = 1e-12,
    cluster_column: str = "cluster",
) -> DataFrame:
    """Add a cluster number in 0..k-1 to every row of ``points``.

    Rows must have non-null ``features``, and at least ``k`` of them must differ; otherwise
    a ValueError is raised.  Equal points are grouped and counted once, and the passes run over
    the groups until the centers rest, however many passes that takes.  The points are checkpointed once into the
    session's shared checkpoint folder so every pass rereads them instead of
    recomputing their lineage.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pts = points.checkpoint()
    groups = pts.groupBy(*features).agg(F.count(F.lit(1)).alias("__w")).checkpoint()
    distinct = groups.count()
    if distinct < k:
        raise ValueError(f"{k} clusters need as many distinct points; there are {distinct}")
    centers = _initial_centers(pts, features, k, seed)
    while len(centers) < k:  # the start found fewer: the empty clusters are seeded below
        centers.append(centers[-1])
    while True:
        cluster, dist = _nearest(features, centers)
        assigned = groups.select(*features, "__w", cluster.alias("__c"), dist.alias("__d"))
        stats = {
            r["__c"]: r
            for r in assigned.groupBy("__c")
            .agg(F.count(F.lit(1)).alias("__n"), *[(F.sum(F.col(f) * F.col("__w")) / F.sum("__w")).alias(f) for f in features])
            .collect()
        }
        new_centers = []
        empty = [j for j in range(k) if j not in stats]
        for j in range(k):
            if j in stats:
                new_centers.append(tuple(float(stats[j][f]) for f in features))
            else:
                new_centers.append(centers[j])
        if empty:
            # Reseed each empty cluster with the row farthest from its own center.
            far = assigned.orderBy(F.col("__d").desc()).limit(len(empty)).collect()
            for j, row in zip(empty, far):
                new_centers[j] = tuple(float(row[f]) for f in features)
            centers = new_centers
            continue
        moved = max(
            abs(a - b) / max(1.0, abs(a))
            for old, new in zip(centers, new_centers)
            for a, b in zip(old, new)
        )
        if moved <= tol:
            break
        centers = new_centers
    cluster, _ = _nearest(features, centers)
    return pts.withColumn(cluster_column, cluster)
