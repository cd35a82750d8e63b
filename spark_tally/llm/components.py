"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored


def _hang_on_smallest(links: DataFrame, name: str) -> DataFrame:
    """Rows (u, v, low): every link with the smallest neighbour of u, or u itself if smaller.

    The minima are stored first: both sides of the join then come from plain exchanges,
    whose oversized partitions Spark splits, so a hub with most of the links is no hot spot.
    """
    low = stored(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), name)
    return links.join(low, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a and b, whole numbers).

    A component is named by its smallest node.  Links are rewritten in alternating
    steps, to the smallest neighbour among larger nodes and then among smaller ones, until
    every node hangs on the smallest of its component.  Only links are ever held, one row
    each.  Links with a null end, repeated links and links of a node to itself are fine;
    a node that has only such links is not returned.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        large = (
            _hang_on_smallest(both, "minima")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct()
        )
        large = stored(large, "links")
        small = _hang_on_smallest(large, "minima")
        edges = stored(
            small.select("u", F.col("low").alias("v"))
            .union(small.where("v > low").select("v", "low"))
            .distinct(),
            "links",
        )
