"""Structured Streaming jobs over a feed of text lines landing as files.

Lines arrive as Parquet files in a landing folder, each file holding rows in arrival
order and files landing in arrival order.  Every job keeps its progress in a
checkpoint below its state folder, so stopping and starting it again neither skips
nor repeats a file, and writes its tables with the batch-keyed writers of
:mod:`spark_tally.streaming.sinks`.

Jobs:

* :func:`run_word_count` -- running word counts, every delivered row counted, or
  each line id once, by its first copy (``dedup=True``);
* :func:`run_ingest` -- an append-only ingest log of the lines, merged per line id;
* :func:`run_feed_totals` -- running rows, distinct lines and latest event time per feed;
* :func:`run_sessions` -- bursts of activity per feed, which late lines lengthen or join;
* :func:`run_watermark` -- splits rows into on-time rows and a quarantine of rows
  behind a two-hour event-time watermark, carrying the maximum across batches.

``files_per_batch`` sets how many landed files one micro-batch takes.  Lateness is
exact for any batch size, as long as rows arriving at the same instant land in the
same file.

Tables derived from the on-time rows (hourly distinct lines per feed, hourly word
counts) are read with :func:`hourly_feed_counts` and :func:`hourly_word_counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.operators.lateness import flag_late, hour_window
from spark_tally.operators.revisions import latest_revision
from spark_tally.operators.sessions import GAP_MINUTES, merge_sessions, sessions_of
from spark_tally.operators.words import word_count
from spark_tally.streaming.sinks import (
    latest_version,
    merge_version,
    read_batch_parts,
    write_batch_part,
)

FEED_SCHEMA = (
    "line_id BIGINT, feed STRING, seq BIGINT, event_time TIMESTAMP_NTZ, "
    "arrived_at TIMESTAMP_NTZ, line STRING"
)


# What a line carries besides its id; copies are expected to agree, and where they
# do not, the copy that arrived first is kept.
def _payload():
    return F.struct("feed", "seq", "event_time", "line")


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of rows, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def run_until_caught_up(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- first copies


def run_over_first_copies(spark: SparkSession, stream: DataFrame, state: str, columns: list[str], process) -> None:
    """Call ``process(rows, batch_id)`` with each line id's first copy, in the batch in which the id first came.

    The streaming state store keeps the first copy's ``columns`` per line id, and the times of the first and the last
    batch that had the id.  A batch brings up all ids that came, new ones and those that came again.
    """
    ids = f"{state}/ids"
    first = stream.withColumn("batch_time", F.current_timestamp()).groupBy("line_id").agg(
        F.min_by(F.struct(*columns), "arrived_at").alias("copy"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def pick(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch, ids, batch_id)  # read again below, so that the state is brought up to date once
        new = spark.read.schema(batch.schema).parquet(f"{ids}/batch_id={batch_id}").where("is_new")
        process(new.select("line_id", "copy.*"), batch_id)

    run_until_caught_up(first, pick, f"{state}/checkpoint", mode="update")


# ---------------------------------------------------------------- word counts


def run_word_count(
    spark: SparkSession, landing: str, state: str, dedup: bool = False, files_per_batch: int = 1
) -> DataFrame:
    """Keep a running word-count table; return its latest version (word, count)."""
    stream = feed_stream(spark, landing, files_per_batch)
    counts = f"{state}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = word_count(batch, "line")
        merge_version(spark, counts, batch_id, delta, ["word"], {"count": F.sum})

    if dedup:
        run_over_first_copies(spark, stream, state, ["line"], process)
    else:
        run_until_caught_up(stream, process, f"{state}/checkpoint")
    return word_counts_table(spark, state)


def word_counts_table(spark: SparkSession, state: str) -> DataFrame:
    table = latest_version(spark, f"{state}/counts")
    if table is None:
        return spark.createDataFrame([], "word string, count bigint")
    return table.select("word", F.col("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------- ingest


def run_ingest(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Append each batch's lines, one row per line id and batch, to an ingest log."""
    log = f"{state}/lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        per_line = batch.groupBy("line_id").agg(
            F.min_by(_payload(), F.col("arrived_at")).alias("p"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.count(F.lit(1)).alias("copies"),
        ).select("line_id", "p.*", "first_arrived_at", "copies")
        write_batch_part(per_line, log, batch_id)

    run_until_caught_up(feed_stream(spark, landing, files_per_batch), process, f"{state}/checkpoint")
    return ingested_lines(spark, state)


def ingested_lines(spark: SparkSession, state: str) -> DataFrame:
    """The ingest log merged per line id: first arrival and number of copies."""
    parts = read_batch_parts(spark, f"{state}/lines")
    if parts is None:
        return spark.createDataFrame(
            [], "line_id bigint, feed string, seq bigint, event_time timestamp_ntz, line string, "
            "first_arrived_at timestamp_ntz, copies bigint",
        )
    return parts.groupBy("line_id").agg(
        F.min_by(_payload(), F.col("first_arrived_at")).alias("p"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.sum("copies").cast("bigint").alias("copies"),
    ).select("line_id", "p.*", "first_arrived_at", "copies")


# ---------------------------------------------------------------- per-feed totals


def run_feed_totals(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Running rows and latest event time per feed, plus the feed's distinct line ids."""
    totals, ids = f"{state}/totals", f"{state}/line_ids"

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("feed").agg(
            F.count(F.lit(1)).alias("n_rows"), F.max("event_time").alias("last_event_time")
        )
        merge_version(spark, totals, batch_id, delta, ["feed"], {"n_rows": F.sum, "last_event_time": F.max})
        write_batch_part(batch.select("feed", "line_id").distinct(), ids, batch_id)

    run_until_caught_up(feed_stream(spark, landing, files_per_batch), process, f"{state}/checkpoint")
    return feed_totals(spark, state)


def feed_totals(spark: SparkSession, state: str) -> DataFrame:
    totals = latest_version(spark, f"{state}/totals")
    ids = read_batch_parts(spark, f"{state}/line_ids")
    if totals is None or ids is None:
        return spark.createDataFrame([], "feed string, n_rows bigint, n_lines bigint, last_event_time timestamp_ntz")
    lines = ids.groupBy("feed").agg(F.countDistinct("line_id").alias("n_lines"))
    return totals.join(lines, "feed").select(
        "feed", F.col("n_rows").cast("bigint"), "n_lines", "last_event_time"
    )


# ---------------------------------------------------------------- sessions


SESSION_SCHEMA = "feed string, session_start timestamp_ntz, session_end timestamp_ntz, n_lines bigint"


def run_sessions(
    spark: SparkSession, landing: str, state: str, gap_minutes: int = GAP_MINUTES, files_per_batch: int = 1
) -> DataFrame:
    """Keep the sessions of every feed, however late its lines come; return them.

    A batch writes the sessions of the feeds it has lines of anew: its own ones merged with those that stood before.
    """
    sessions = f"{state}/sessions"

    def process(lines: DataFrame, batch_id: int) -> None:
        own = sessions_of(lines, "feed", "event_time", gap_minutes)
        standing = feed_sessions(spark, state, before=batch_id).join(lines.select("feed").distinct(), "feed", "left_semi")
        write_batch_part(merge_sessions(own.unionByName(standing), "feed", gap_minutes), sessions, batch_id)

    run_over_first_copies(spark, feed_stream(spark, landing, files_per_batch), state, ["feed", "event_time"], process)
    return feed_sessions(spark, state)


def feed_sessions(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The sessions table: for each feed, what the last batch with lines of it has written."""
    parts = read_batch_parts(spark, f"{state}/sessions", f"{SESSION_SCHEMA}, batch_id int")
    if parts is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    parts = parts if before is None else parts.where(F.col("batch_id") < before)
    last = parts.groupBy("feed").agg(F.max("batch_id").alias("batch_id"))
    return parts.join(last, ["feed", "batch_id"], "left_semi").drop("batch_id")


# ---------------------------------------------------------------- watermark


def run_watermark(
    spark: SparkSession, landing: str, state: str, delay_hours: int = 2, files_per_batch: int = 1
) -> None:
    """Split the stream into on-time rows and a quarantine of late rows.

    The greatest event time of each batch is kept per batch id; batch n starts from
    the maximum over batches before n, so a replayed batch sees the same history.
    """
    rows, maxima = f"{state}/rows", f"{state}/maxima"

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = None
        previous = read_batch_parts(spark, maxima, "max_event_time timestamp_ntz, batch_id int")
        if previous is not None:
            carried = previous.where(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).first()[0]
        flagged = flag_late(batch, delay_hours, initial=carried)
        write_batch_part(flagged, rows, batch_id, partition_by=["late"])
        write_batch_part(batch.agg(F.max("event_time").alias("max_event_time")), maxima, batch_id)

    run_until_caught_up(feed_stream(spark, landing, files_per_batch), process, f"{state}/checkpoint")


def _rows(spark: SparkSession, state: str) -> DataFrame | None:
    return read_batch_parts(spark, f"{state}/rows", f"{FEED_SCHEMA}, batch_id INT, late BOOLEAN")


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    """The quarantine: one row per late input row."""
    rows = _rows(spark, state)
    if rows is None:
        return spark.createDataFrame([], "line_id bigint, feed string, event_time timestamp_ntz, arrived_at timestamp_ntz")
    return rows.where(F.col("late")).select("line_id", "feed", "event_time", "arrived_at")


def on_time_rows(spark: SparkSession, state: str) -> DataFrame:
    rows = _rows(spark, state)
    if rows is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return rows.where(~F.col("late")).drop("late", "batch_id")


def hourly_feed_counts(spark: SparkSession, state: str) -> DataFrame:
    """Distinct line ids with an on-time row, per feed and event-time hour."""
    return (
        on_time_rows(spark, state)
        .select("feed", hour_window("event_time").alias("window_start"), "line_id")
        .groupBy("feed", "window_start")
        .agg(F.countDistinct("line_id").alias("n_lines"))
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per line id: the copy that arrived first (hash aggregates and a semi join)."""
    first = latest_revision(rows.select("line_id", "feed", "seq", "event_time", "line", "arrived_at"),
                            "line_id", "arrived_at", keep="first")
    return first.select("line_id", "feed", "seq", "event_time", "line")


def hourly_word_counts(spark: SparkSession, state: str) -> DataFrame:
    """Word counts per event-time hour over lines with an on-time row, each line once."""
    lines = first_arrivals(on_time_rows(spark, state)).select(
        hour_window("event_time").alias("window_start"), "line"
    )
    return word_count(lines, "line", keys=["window_start"]).select("window_start", "word", "count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGESTED_LINES_SQL = """
SELECT line_id, p.feed, p.seq, p.event_time, p.line, first_arrived_at, copies
FROM (SELECT line_id,
             arg_min(struct_pack(feed := feed, seq := seq, event_time := event_time, line := line),
                     arrived_at) AS p,
             min(arrived_at) AS first_arrived_at, count(*) AS copies
      FROM line_feed GROUP BY line_id) g
"""

FEED_TOTALS_SQL = """
SELECT feed, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines, max(event_time) AS last_event_time
FROM line_feed GROUP BY feed
"""

FEED_SESSIONS_SQL = """
SELECT feed, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_lines
FROM (SELECT *, sum(apart) OVER (PARTITION BY feed ORDER BY event_time, line_id) AS session
      FROM (SELECT *, CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY feed ORDER BY event_time, line_id)
                                              + INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS apart
            FROM (SELECT line_id, arg_min(feed, arrived_at) AS feed, arg_min(event_time, arrived_at) AS event_time
                  FROM line_feed GROUP BY line_id) l) a) s
GROUP BY feed, session
"""

# Every row with its lateness: more than two hours behind the greatest event time of
# the rows that arrived strictly earlier (timestamps have microsecond precision).
FLAGGED_ROWS_SQL = """
SELECT *, coalesce(event_time < max(event_time) OVER (
         ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) - INTERVAL 2 HOURS, false) AS late
FROM line_feed
"""

LATE_ROWS_SQL = f"SELECT line_id, feed, event_time, arrived_at FROM ({FLAGGED_ROWS_SQL}) f WHERE late"

HOURLY_FEED_COUNTS_SQL = f"""
SELECT feed, date_trunc('hour', event_time) AS window_start, count(DISTINCT line_id) AS n_lines
FROM ({FLAGGED_ROWS_SQL}) f WHERE NOT late GROUP BY ALL
"""
