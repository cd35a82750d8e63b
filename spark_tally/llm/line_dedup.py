"""Remove lines that repeat, nearly or exactly, an earlier line of any document.

A line is the set of its lower-case words, and two lines match at a Jaccard similarity of 0.8 or
more.  This is an exact set-similarity join.  The words of each line are ordered by rarity in
the corpus, so that matching lines share one of their first few words (the prefix filter).  Lines that
meet in such a word are compared if their sizes are close enough (length filter) and the word's
place leaves room for enough overlap (positional filter), and verified on all their words.

Each line's set is built once and stored, in blocks of many lines at a time.  Lines of equal sets are
one line from then on.  Before any set is moved, lines without a partner are sorted out by 128 parity bits
each: two sets differ in at least as many words as these differ in bits.  A word that very many lines
share is spread over tasks by pairs of parts.

Words are told apart by 64 bits where sets are equal and by 32 bits where they are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored
from spark_tally.session import read_table

SIMILARITY = 0.8
GROUP_ROWS = 8_192
BLOCK_CHARS = 250_000
KNOWN_LINES = 500_000
BUCKET_BITS = 18
COUNT_PARTS = 256
BASE = 0x9E3779B97F4A7C15

LINES = "doc_id long, version long, at int, line long, low long, high long, size int, rarest array<int>, words binary"


@cache
def _word_characters() -> np.ndarray:
    """For every code point, whether words are made of it: letters, digits and the underscore."""
    return np.fromiter((chr(c).isalnum() or c == ord("_") for c in range(0x110000)), bool, 0x110000)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The powers 0 to 2**bits - 1 of ``base``, modulo 2**64."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(BASE)
    return numbers ^ (numbers >> np.uint64(29))


def word_numbers(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number, index of its line) of every word of ``lines``, in order; equal words have equal numbers.

    The number is a polynomial in the word's characters, taken from running sums over the whole block.
    """
    codes = np.frombuffer("\n".join(map(str.lower, lines)).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.flatnonzero(np.diff(_word_characters()[codes], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bits = len(codes).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, bits)[: len(codes)], dtype=np.uint64)])
    numbers = (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), bits)[starts]
    before = np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))  # words before each line's end
    return _mixed(numbers), np.repeat(np.arange(len(before) + 1), np.diff(before, prepend=0, append=len(starts)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list, list[str]]]:
    """The lines of all texts as lists (doc_id, version, place in the text, line), a bounded number of characters at a time."""
    block, chars = ([], [], [], []), 0
    for batch in batches:
        names = batch.schema.names
        ids, versions = (batch.column(names.index(c)).to_pylist() for c in ("doc_id", "version"))
        for doc, version, text in zip(ids, versions, batch.column(names.index("text"))):
            for at, line in enumerate((text.as_py() or "").split("\n")):
                for values, value in zip(block, (doc, version, at, line)):
                    values.append(value)
                chars += len(line) + 1
                if chars >= BLOCK_CHARS:
                    yield block
                    block, chars = ([], [], [], []), 0
    if chars:
        yield block


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for *_, lines in _blocks(batches):
        numbers, _ = word_numbers(lines)
        counts += np.bincount((numbers >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
    parts = [part.tobytes() for part in counts.reshape(COUNT_PARTS, -1)]
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts)], ["part", "counts"])


def _add_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals = {}
    for frame in frames:
        for part, counts in zip(frame["part"], frame["counts"]):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pd.DataFrame({"part": list(totals), "counts": [t.tobytes() for t in totals.values()]})


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """How many words of the corpus fall into each of 2**18 buckets; a word is as rare as its bucket.

    Every task hands in its counts as a few runs of neighbouring buckets, not as a row for each bucket.
    """
    schema = "part int, counts binary"
    counts = texts.mapInArrow(_count_buckets, schema).repartition("part").mapInPandas(_add_counts, schema)
    frequencies = np.zeros((COUNT_PARTS, (1 << BUCKET_BITS) // COUNT_PARTS), np.int64)
    for r in counts.collect():
        frequencies[r.part] = np.frombuffer(r.counts, np.int64)
    return frequencies.ravel()


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _line_sets(frequencies: np.ndarray, least: float):
    """Rows of LINES for every line with a word.

    The words come rarest first.  They and the parity bits are left out if the task has already given them for
    an equal line, or if the line is so short that only equal sets reach the similarity.  The first few, which
    any match shares one of, are also given apart, so that the search for partners need not read whole sets.
    """

    ranks = np.empty(len(frequencies), np.uint64)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies), dtype=np.uint64) << np.uint64(28)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for docs, versions, places, lines in _blocks(batches):
            numbers, line = word_numbers(lines)
            if not len(numbers):
                continue
            # One sort by line (a block has fewer than 2**18), rarity and the word's last 28 bits.
            rank = ranks[(numbers >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
            order = np.argsort(line.astype(np.uint64) << np.uint64(46) | rank | numbers & np.uint64((1 << 28) - 1))
            numbers, line = numbers[order], line[order]
            new = np.ones(len(line), bool)
            new[1:] = (line[1:] != line[:-1]) | (numbers[1:] != numbers[:-1])
            numbers, line = numbers[new], line[new]
            kept, starts, sizes = np.unique(line, return_index=True, return_counts=True)
            keys = _mixed(np.add.reduceat(_mixed(numbers), starts)).view(np.int64)
            bits = np.uint64(1) << (numbers & np.uint64(63))
            upper = (numbers & np.uint64(64)) > 0
            low, high = (np.bitwise_xor.reduceat(np.where(part, bits, np.uint64(0)), starts) for part in (~upper, upper))
            wanted = sizes >= least * (sizes + 1) - 1e-9
            for i, key in enumerate(keys.tolist()):
                if key in known:
                    wanted[i] = False
                elif wanted[i]:
                    known.add(key)
            if len(known) > KNOWN_LINES:
                known = set()
            words = (numbers[np.repeat(wanted, sizes)] >> np.uint64(8)).astype(np.uint32).view(np.int32)
            sizes = sizes * wanted
            offsets = _offsets(sizes)
            rarest = wanted * (sizes - np.ceil(least * sizes - 1e-9).astype(int) + 1)
            first = np.arange(len(words)) - np.repeat(offsets[:-1], sizes) < np.repeat(rarest, sizes)
            own = kept.tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([docs[i] for i in own], pa.int64()),
                    pa.array([versions[i] for i in own], pa.int64()),
                    pa.array([places[i] for i in own], pa.int32()),
                    pa.array(keys),
                    pa.array(np.where(wanted, low.view(np.int64), 0)),
                    pa.array(np.where(wanted, high.view(np.int64), 0)),
                    pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(_offsets(rarest)), pa.array(words[first])),
                    pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(4 * offsets), pa.py_buffer(words)]),
                ],
                ["doc_id", "version", "at", "line", "low", "high", "size", "rarest", "words"],
            )

    return rows


def with_partner(rows: pd.DataFrame, least: float) -> np.ndarray:
    """Which rows, sorted by group and size, may match another one of their group, by size and parity bits."""
    group, size, low, high = (rows[c].to_numpy() for c in ("group", "size", "low", "high"))
    found, step, at = np.zeros(len(rows), bool), 0, np.arange(len(rows))
    while len(at):
        step += 1
        at = at[at + step < len(rows)]
        at = at[(group[at + step] == group[at]) & (size[at] >= least * size[at + step] - 1e-9)]
        other = at + step
        apart = np.bitwise_count(low[at] ^ low[other]).astype(int) + np.bitwise_count(high[at] ^ high[other])
        close = apart <= (1 - least) / (1 + least) * (size[at] + size[other]) + 1e-9
        found[at[close]] = found[other[close]] = True
    return found


def _partners(least: float, most: float):
    """The rows that may match another one of their word and part; rows come sorted by these.

    Rows of a word with more than ``most`` lines are all passed on.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in chain(frames, [None]):
            if frame is not None:
                crowded = frame["n"] > most
                yield frame[crowded]
                frame = frame[~crowded]
            rows = held if frame is None else pd.concat([held, frame], ignore_index=True)
            if rows.empty:
                continue
            new = (rows[["word", "part"]].diff() != 0).any(axis=1).to_numpy()
            end = len(rows) if frame is None else np.flatnonzero(new)[-1]  # the last group may go on
            held, rows = rows.iloc[end:], rows.iloc[:end].assign(group=np.cumsum(new)[:end])
            rows = rows.iloc[np.lexsort((rows["size"], rows["group"]))]
            yield rows[with_partner(rows, least)].drop(columns="group")

    return search


def _possible_matches(lines: DataFrame, least: float, most: int) -> DataFrame:
    """Rows (word, line): distinct lines that meet a possible match in one of their rarest words.

    A word with more than ``most`` lines is split into parts, and every two parts meet in a group of their own.
    """
    meetings = (
        lines.where("size > 0")
        .select("line", "low", "high", "size", F.explode("rarest").alias("word"))
        .repartition("word")
        .distinct()
        .withColumn("n", F.count("*").over(Window.partitionBy("word")))
        .where("n > 1")
        .select("word", F.lit(0).cast("long").alias("part"), "line", "low", "high", "size", "n")
    )
    first = stored(meetings.sortWithinPartitions("word").mapInPandas(_partners(least, most), meetings.schema), "partners")
    parts, other = F.ceil(2 * F.col("n") / most), F.col("other")
    own = F.pmod(F.xxhash64("line"), parts)
    pairs = (
        first.where(F.col("n") > most)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .withColumn("part", F.least(own, other) * parts + F.greatest(own, other))
        .select(meetings.columns)
        .repartition("word", "part")
        .sortWithinPartitions("word", "part")
    )
    second = pairs.mapInPandas(_partners(least, math.inf), meetings.schema)
    return first.where(F.col("n") <= most).union(second).select("word", "line")


def _has_match(earlier: list[tuple], place: int, words: set[int], least: float) -> bool:
    """Whether a line with the shared word at ``place`` matches one of the earlier (place, size, set)."""
    size, share = len(words), least / (1 + least)
    smallest, largest = least * size - 1e-9, (size + 1e-9) / least
    for at, other_size, other in earlier:
        if smallest <= other_size <= largest:  # length filter
            fewest = share * (size + other_size) - 1e-9
            # Positional filter: what can be shared before and from the common word on.
            before = at if at < place else place
            if before + min(other_size - at, size - place) >= fewest and len(words & other) >= fewest:
                return True
    return False


def _later_matches(least: float, most: int):
    """Per word, in order of first place: the lines that match an earlier one.

    At most ``most`` lines of a word are held at once.  Those behind them are compared with
    the held ones and passed on, to be compared with each other in the next run.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word, heads, matched = None, [], []
        for frame in frames:
            hit, again = [], []
            for key, own in zip(frame["word"], frame["words"]):
                if key != word:
                    word, heads, matched = key, [], []
                own = np.frombuffer(own, np.int32).tolist()
                place, words = own.index(key), set(own)
                found = _has_match(heads, place, words, least) or _has_match(matched, place, words, least)
                hit.append(found)
                again.append(len(heads) + len(matched) >= most)
                if not again[-1]:
                    (matched if found else heads).append((place, len(words), words))
            yield frame.assign(hit=hit, again=again)[["word", "line", "hit", "again"]]

    return search


def _repeats(shared: DataFrame, sets: DataFrame, least: float, most: int) -> DataFrame:
    """Distinct lines that match an earlier line; ``shared`` has the lines that meet in each word."""
    found = None
    while True:
        rows = (
            shared.join(sets, "line")
            .repartition("word")
            .sortWithinPartitions("word", "first", "line")
            .select("word", "line", "words")
        )
        out = stored(
            rows.mapInPandas(_later_matches(least, most), "word int, line long, hit boolean, again boolean"),
            "matches",
        )
        hits = out.where("hit").select("line")
        found = hits if found is None else found.union(hits)
        shared = out.where("again").select("word", "line")
        if shared.isEmpty():
            return found.distinct()


def _one_word_per_family(meetings: DataFrame) -> DataFrame:
    """Of words (word, line) in which the same lines meet, keep one, so that each family is compared about once.

    Words with the same lines are told by the lines' number and combined hashes.
    """
    lines = Window.partitionBy("word")
    return (
        meetings.distinct()
        .select("*", F.count("*").over(lines).alias("n"), F.sum(F.xxhash64("line") % 2**40).over(lines).alias("sign"),
                F.bit_xor(F.xxhash64("line")).over(lines).alias("mix"))
        .groupBy("n", "sign", "mix", "line")
        .agg(F.min("word").alias("word"))
        .select("word", "line")
    )


def remove_repeated_lines(docs: DataFrame, least: float = SIMILARITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Return all rows and columns of ``docs``, without the lines of ``text`` that match an earlier line.

    The column ``removed_lines`` is added (and replaces one of that name): the places, from 0,
    of the lines taken out.  Documents are ordered by ``doc_id``, nulls last, and lines by
    place.  Lines without a word, such as rulers and brackets, stay.  Rows of equal id and
    text are one document: each loses the same lines.  Null texts stay null, and a text
    all of whose lines are repeats becomes empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    lines = stored(texts.mapInArrow(_line_sets(word_frequencies(texts), least), LINES), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "version", "at")
    firsts = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")), "firsts")
    shared = stored(_one_word_per_family(_possible_matches(lines, least, group_rows)), "shared")
    sets = stored(
        lines.where("size > 0")
        .select("line", "words")
        .join(shared.select("line").distinct(), "line")
        .groupBy("line")
        .agg(F.first("words").alias("words"))
        .join(firsts.select("line", "first"), "line"),
        "sets",
    )
    repeats = _repeats(shared, sets, least, group_rows).withColumn("repeat", F.lit(True))
    decided = stored(
        firsts.join(repeats, "line", "left").where("n > 1 or repeat").select("line", "first", "repeat"), "decided"
    )
    drops = (
        lines.select("doc_id", "version", "at", "line", place.alias("place"))
        .join(decided, "line")
        .where(F.col("repeat") | (F.col("place") > F.col("first")))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("removed"))
    )
    drops = stored(drops, "drops")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"))
    on = [rows["doc_id"].eqNullSafe(drops["doc_id"]), rows["version"] == drops["version"]]
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")
    text = F.when(F.size(removed) == 0, F.col("row.text")).otherwise(kept)
    others = [F.col(f"row.`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "removed_lines"]
    return rows.join(drops, on, "left").select(*others, removed.alias("removed_lines"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
