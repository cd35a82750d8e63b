"""Near copies of documents: SimHash fingerprints linked through pivot distance tables.

A fingerprint is made of 64 majority votes over the hashes of all word shingles of a text.
Two fingerprints are linked when they differ in at most ``radius`` bits, and linked
documents form groups.

Equal fingerprints are collapsed first.  The distinct ones meet in buckets: split the
bits into radius + 1 blocks, and two fingerprints within the radius agree on a whole block.
Inside a bucket the Hamming distances to a set of reference fingerprints (pivots) are
tabled once.  By the triangle inequality a pair whose distances to any pivot differ by
more than the radius is no link; the pairs that survive all pivots are verified bit by bit.
A bucket with too many members for one task is dealt again by a further block of the bits
left, which loses no link either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.components import connected_components
from spark_tally.llm.tables import stored
from spark_tally.session import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BUCKET_ROWS = 65_536
PIVOTS = np.random.default_rng(1).integers(0, 2**64, 16, dtype=np.uint64)
_CHUNK = 65_536


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words; ASCII letters count in lower case."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    line = b" ".join(parts)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)][min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends)], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit fingerprint, as a signed number: a bit is set if over half the hashes have it."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a 64-bit number; texts without words, and nulls, get 0."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(shingle_hashes(t or "", words)) for t in texts], dtype="int64")

    return fingerprints(text)


def _survivors(prints: np.ndarray, table: np.ndarray, i, j, radius: int) -> np.ndarray:
    """Which of the pairs (i, j) are links: pivots discard most, the bits decide on the rest."""
    near = (np.abs(table[i] - table[j]) <= radius).all(axis=-1)
    near[near] = np.bitwise_count((prints[i] ^ prints[j])[near]) <= radius
    return near


def bucket_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect whatever is connected inside each bucket; rows come sorted by key.

    Small buckets test every pair.  In larger ones each member found is compared only with
    those not yet connected to it, so a bucket full of near copies takes linear time.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, 32):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(i):
            break
        i = i[_survivors(prints, table, i, i + step, radius)]
        found.append(np.stack([prints[i], prints[i + step]], 1))
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        left = np.arange(start, start + size)
        while len(left):
            todo, left = [left[0]], left[1:]
            while todo and len(left):
                i = todo.pop()
                near = _survivors(prints, table, left, np.full(len(left), i), radius)
                found.append(np.stack([prints[left[near]], np.full(near.sum(), prints[i])], 1))
                todo.extend(left[near])
                left = left[~near]
    return np.concatenate(found) if found else np.empty((0, 2), np.uint64)


def _search(radius: int, most: int):
    """Per partition, sorted by (mask, key): links, and the members of buckets over ``most``."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            one = pd.factorize(pd.MultiIndex.from_frame(rows[["mask", "key"]]))[0]
            pairs = bucket_links(one, rows["print"].to_numpy().view(np.uint64), radius).view(np.int64)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "mask": np.int64(0), "again": False})

        def again(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"a": rows["print"], "b": rows["print"], "mask": rows["mask"], "again": True})

        held, over = None, None
        for frame in frames:
            if not len(frame):
                continue
            if over is not None:  # the bucket that is being passed on
                same = (frame["mask"] == over[0]) & (frame["key"] == over[1])
                yield again(frame[same])
                frame = frame[~same]
                if not len(frame):
                    continue
                over = None
            rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = rows.iloc[-1]
            tail = (rows["mask"] == last["mask"]) & (rows["key"] == last["key"])
            yield links(rows[~tail])
            held = rows[tail]
            if len(held) > most and ~int(last["mask"]) != 0:
                yield again(held)
                held, over = None, (last["mask"], last["key"])
        if held is not None:
            yield links(held)

    return search


def _split_rest(mask: int, parts: int) -> list[int]:
    """The mask with each of ``parts`` blocks of its unset bits added, as signed numbers."""
    rest = [b for b in range(64) if not mask >> b & 1]
    wider = [(mask & (2**64 - 1)) | sum(1 << int(b) for b in block) for block in np.array_split(rest, parts)]
    return [m - 2**64 if m >> 63 else m for m in wider]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, most: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between the distinct values of column ``print``, enough to connect all groups."""
    spark = prints.sparkSession
    todo, found = prints.select("print", F.lit(0).cast("long").alias("mask")), None
    masks = [0]
    while masks:
        # At most (radius + 1) ** depth masks, whatever the number of documents.
        wider = spark.createDataFrame(
            [(m, w) for m in masks for w in _split_rest(m, radius + 1)], "mask long, wider long"
        )
        dealt = (
            todo.join(F.broadcast(wider), "mask")
            .select(F.col("wider").alias("mask"), F.col("print").bitwiseAND(F.col("wider")).alias("key"), "print")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "print")
        )
        out = stored(
            dealt.mapInPandas(_search(radius, most), "a long, b long, mask long, again boolean"), "near"
        )
        links = out.where("not again").select("a", "b")
        found = links if found is None else found.union(links)
        todo = out.where("again").select(F.col("a").alias("print"), "mask")
        masks = [r.mask for r in todo.select("mask").distinct().collect()]
    return found


def near_copy_groups(
    prints: DataFrame, radius: int = RADIUS, most: int = BUCKET_ROWS
) -> DataFrame:
    """Group fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has the columns id and print, one row per document.  Returns, per distinct
    print: print, first_id (its smallest id), component (smallest id in its group) and
    keeper (true for the one print that holds the group's smallest id, ties by print).
    Null ids count as larger than all others.
    """
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "prints")
    groups = connected_components(fingerprint_links(nodes, radius, most))
    rooted = stored(
        nodes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
            "print", "first_id", F.coalesce("component", "print").alias("root")
        ),
        "rooted",
    )
    order = F.struct(F.col("first_id").isNull().alias("none"), "first_id", "print")
    best = rooted.groupBy("root").agg(F.min(order).alias("best"))
    return rooted.join(best, "root").select(
        "print",
        "first_id",
        F.col("best.first_id").alias("component"),
        (F.col("best.print") == F.col("print")).alias("keeper"),
    )


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hex digits.  Null and wordless texts have fingerprint
    zero and are linked like any other.  Repeated rows come back as often as they came in.
    A group of rows without any id has a null component.  Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("print")), "simhash")
    groups = near_copy_groups(prints, radius).select("print", "component")
    return prints.join(groups, "print").select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id.

    Where the smallest id comes more than once with one fingerprint, any one of its rows stays.
    All columns are returned as they are.
    """
    tagged = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("print")
    )
    prints = stored(tagged.select("id", "print"), "simhash")
    keep = near_copy_groups(prints, radius).where("keeper").select("print", F.col("first_id").alias("id"))
    on = [tagged["print"] == keep["print"], tagged["id"].eqNullSafe(keep["id"])]
    return tagged.join(keep, on, "left_semi").dropDuplicates(["id", "print"]).select("row.*")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
