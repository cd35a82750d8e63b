"""Exactly-once table updates from ``foreachBatch``.

A micro-batch can run twice: after a failure Spark replays the last batch whose
commit it did not record.  Every write here is therefore keyed by the batch id and
replaces whatever an earlier attempt of the same batch wrote:

* per-batch outputs go to ``<root>/batch_id=<n>`` (an append-only table whose
  partitions are overwritten, never appended to);
* running tables are versioned: batch n reads version n - 1, merges its own rows and
  writes version n, so a replay recomputes the same version from the same input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.session import read_if_written


def write_batch_part(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as ``<root>/batch_id=<n>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_batch_parts(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All per-batch outputs under ``root`` with their ``batch_id``; None if none exist yet."""
    return read_if_written(spark, root, schema, basePath=root)


def _version_path(root: str, version: int) -> str:
    return f"{root}/version={version}"


def merge_version(
    spark: SparkSession,
    root: str,
    batch_id: int,
    delta: DataFrame,
    keys: Sequence[str],
    merge: dict[str, Callable[[str], Column]],
) -> None:
    """Write version ``batch_id`` of a keyed running table: version ``batch_id - 1`` merged with ``delta``.

    ``merge`` maps each value column to the aggregate combining old and new values
    (``F.sum`` for counts, ``F.max`` for maxima).  Batch ids of one query are
    consecutive, so the previous version is always ``batch_id - 1``; if it cannot be read,
    the batch fails instead of starting again from zero.
    """
    rows = delta.select(*keys, *merge)
    if batch_id > 0:
        previous = spark.read.parquet(_version_path(root, batch_id - 1)).select(*keys, *merge)
        rows = previous.unionByName(rows)
    merged = rows.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in merge.items()])
    merged.write.mode("overwrite").parquet(_version_path(root, batch_id))


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a running table, or None if none was written."""
    versions = read_if_written(spark, root)
    if versions is None:
        return None
    last = versions.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(_version_path(root, int(last)))
