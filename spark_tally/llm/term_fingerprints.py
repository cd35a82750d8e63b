"""SimHash fingerprints by Spark functions alone, and the search for all within a radius.

The terms of a text are its pairs of neighbouring words, weighted by their letters.  Each term's
hash votes on 64 signed bits.  To look fingerprints up, their bits are cut into radius + 2 blocks,
and one table is kept for every pair of blocks, permuted to the front as the table's key: two
fingerprints within the radius differ in at most ``radius`` blocks, so they agree on some pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spark_tally.llm.tables import stored

RADIUS = 3
CHUNK = 512
_LANES = 0x0000000100000001


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def fingerprints(texts: DataFrame) -> DataFrame:
    """Return (id, print) for ``texts`` (id, text): one row per id and distinct text, as ``version``.

    ``version`` is the text's hash and tells rows of one id apart.  Letters count in lower case.
    Null texts count as empty; texts without words have fingerprint 0.  Equal texts
    have equal fingerprints.  Each term is one row until it is summed within its task.
    """
    text = F.coalesce("text", F.lit(""))
    words = texts.select(
        "id",
        F.xxhash64(text).alias("version"),
        F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "").alias("words"),
    )
    pairs = F.zip_with(
        "words",
        F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))),
        lambda a, b: F.struct(
            F.xxhash64(a, b).alias("h"), (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("long").alias("w")
        ),
    )
    terms = words.select("id", "version", F.explode_outer(pairs).alias("term")).select(
        "id", "version", F.coalesce("term.h", F.lit(0)).alias("h"), F.coalesce("term.w", F.lit(0)).alias("w")
    )
    # Two 32-bit counters share each sum: bit j below, bit j + 32 above.
    votes = [
        F.sum(F.shiftrightunsigned("h", j).bitwiseAND(F.lit(_LANES)) * F.col("w")).alias(f"v{j}") for j in range(32)
    ]
    summed = terms.groupBy("id", "version").agg(F.sum("w").alias("all"), *votes)

    def bit(j: int) -> Column:
        votes = F.shiftrightunsigned(f"v{j % 32}", 32) if j >= 32 else F.col(f"v{j}").bitwiseAND(F.lit(2**32 - 1))
        return F.when(votes * 2 > F.col("all"), F.lit(_signed(1 << j))).otherwise(F.lit(0).cast("long"))

    return summed.select("id", "version", reduce(Column.bitwiseOR, map(bit, range(64))).alias("print"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / F.lit(64.0)


def _table_masks(radius: int) -> list[int]:
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct ``print`` of ``queries``: ``near``, the ids that stand for all prints within ``radius``.

    ``prints`` has id and print.  Equal fingerprints are collapsed into the smallest id before
    the search, so copies are found through it.  Crowded keys are read in chunks of
    bounded size, and matches are filtered inside a chunk: pairs never become rows.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("m")) for i, m in enumerate(_table_masks(radius))]))
    key = F.col("print").bitwiseAND(F.col("mask.m"))

    def tabled(df: DataFrame) -> DataFrame:
        return df.select("*", masks.alias("mask")).select("*", F.col("mask.t").alias("t"), key.alias("key"))

    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "prints")
    place = F.row_number().over(Window.partitionBy("t", "key").orderBy("print"))
    chunks = (
        tabled(distinct)
        .withColumn("chunk", F.floor((place - 1) / CHUNK))
        .groupBy("t", "key", "chunk")
        .agg(F.collect_list(F.struct("print", "id")).alias("members"))
    )
    asked = tabled(queries.select("print").distinct())
    near = F.filter("members", lambda m: F.bit_count(m["print"].bitwiseXOR(F.col("print"))) <= radius)
    return (
        asked.join(chunks, ["t", "key"])
        .select("print", F.transform(near, lambda m: m["id"]).alias("near"))
        .groupBy("print")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"))
    )
