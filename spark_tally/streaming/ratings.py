"""Running averages of every item's ratings over the stream of changes to a ratings table.

Each batch keeps the newest change of every rating that it brought up to date, next to the one that this replaces.  A
newer change takes back what its predecessor added to an item and adds its own part, so each batch yields a few sums per
item, which are merged into the running table of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.streaming.feed import run_until_caught_up
from spark_tally.streaming.sinks import latest_version, merge_version, read_batch_parts, write_batch_part

CHANGES_SCHEMA = "change_id BIGINT, op STRING, rating_id BIGINT, item_id BIGINT, rating INT"
_NEWEST = "rating_id BIGINT, change_id BIGINT, item_id BIGINT, stars BIGINT, old_item_id BIGINT, old_stars BIGINT"


def _brought_up_to_date(changes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The ratings whose newest change is among ``changes``, with the item and stars that they had before."""
    rows = changes.withColumn("old_id", F.lit(None).cast("bigint"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*changes.columns, F.col("change_id").alias("old_id")))
    newest = rows.groupBy("rating_id").agg(
        F.max("change_id").alias("change_id"),
        F.max_by("item_id", "change_id").alias("item_id"),
        F.max_by("stars", "change_id").alias("stars"),
        F.max_by("item_id", "old_id").alias("old_item_id"),
        F.max_by("stars", "old_id").alias("old_stars"),
        F.max("old_id").alias("old_id"),
    )
    return newest.where(F.col("old_id").isNull() | (F.col("change_id") > F.col("old_id"))).drop("old_id")


def run_item_ratings(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Take in the changes that have landed as Parquet files; return the table of items.

    A change older than one already seen of the same rating changes nothing, nor does a repeated one.  Deleted
    ratings, and those without item or stars, do not count.
    """
    stream = (
        spark.readStream.schema(CHANGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )
    counts = (F.col("op") != "delete") & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    item, stars = F.when(counts, F.col("item_id")), F.when(counts, F.col("rating").cast("bigint"))
    changes = stream.select("rating_id", "change_id", item.alias("item_id"), stars.alias("stars"))
    ratings = f"{state}/ratings"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batch_parts(spark, ratings, f"{_NEWEST}, batch_id INT")
        earlier = None if earlier is None else earlier.where(F.col("batch_id") < batch_id)
        write_batch_part(_brought_up_to_date(batch, earlier), ratings, batch_id)
        new = spark.read.schema(_NEWEST).parquet(f"{ratings}/batch_id={batch_id}")
        given = new.select("item_id", F.lit(1).alias("n_ratings"), "stars")
        taken = new.select(F.col("old_item_id").alias("item_id"), F.lit(-1).alias("n_ratings"), (-F.col("old_stars")).alias("stars"))
        steps = given.union(taken).where(F.col("item_id").isNotNull())
        merge_version(spark, f"{state}/items", batch_id, steps, ["item_id"], {"n_ratings": F.sum, "stars": F.sum})

    run_until_caught_up(changes, process, f"{state}/checkpoint")
    return item_ratings(spark, state)


def item_ratings(spark: SparkSession, state: str) -> DataFrame:
    """Return (item_id, n_ratings, mean_rating) for each item that has ratings now."""
    items = latest_version(spark, f"{state}/items")
    if items is None:
        return spark.createDataFrame([], "item_id bigint, n_ratings bigint, mean_rating double")
    return items.where("n_ratings > 0").select("item_id", "n_ratings", (F.col("stars") / F.col("n_ratings")).alias("mean_rating"))
