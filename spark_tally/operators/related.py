"""Related items: which items the same users like or dislike together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Ratings of one user that meet in one task; busier users are spread over several.
SHARE_OF_USER = 1000


def related_items(ratings: DataFrame, n_items: int = 10, share: int = SHARE_OF_USER) -> DataFrame:
    """Return (item_id, rank, related_id, similarity): the ``n_items`` items most similar to each item.

    ``ratings`` has one (user_id, item_id, rating) per user and item.  What counts is how far a rating lies from
    the mean of its user: two items are as similar as the cosine between their columns of these deviations, rounded to
    six decimals.  Only similarities above 0 are returned; equal ones are ranked by the smaller id.  Rows with a null
    are left out.

    The products of each pair are summed before the shuffle.  The ratings of a user with more than ``share`` of them
    are dealt over several tasks, each of which meets all ratings of that user.
    """
    known = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")).dropna()
    users = known.groupBy("user_id").agg(
        F.avg("rating").alias("mean"), F.ceil(F.count("*") / share).cast("int").alias("parts")
    )
    deviations = known.join(users, "user_id").select(
        "user_id", "item_id", "parts", (F.col("rating") - F.col("mean")).alias("deviation")
    ).where("deviation != 0")
    lengths = deviations.groupBy("item_id").agg(F.sqrt(F.sum(F.col("deviation") ** 2)).alias("length"))
    weights = deviations.join(lengths, "item_id").select(
        "user_id", "item_id", "parts", (F.col("deviation") / F.col("length")).alias("weight")
    ).checkpoint()

    part = F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int")
    left = weights.select("user_id", part.alias("part"), F.col("item_id").alias("a"), F.col("weight").alias("of_a"))
    right = weights.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("item_id").alias("b"), F.col("weight").alias("of_b"),
    )
    pairs = left.join(right, ["user_id", "part"]).where("a < b").groupBy("a", "b").agg(
        F.round(F.sum(F.col("of_a") * F.col("of_b")), 6).alias("similarity")
    ).where("similarity > 0")

    ways = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_id")),
                             F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_id")))).alias("way")
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_id")
    return pairs.select(ways, "similarity").select("way.*", "similarity").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= n_items
    ).select("item_id", "rank", "related_id", "similarity")
