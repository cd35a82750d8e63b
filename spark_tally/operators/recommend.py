"""Recommend items from a latent-factor model of users' tastes.

Alternating least squares (Spark ML) learns factors of users and items from the ratings' distance to their
mean.  Ids of any size are numbered densely first, because that library takes 32-bit ids only.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_tally.session import ensure_checkpoint_dir

#: What is predicted while there are no ratings to learn from: the middle of one to five stars.
MIDDLE = 3.0


def dense_numbers(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return (column, name): a number from 0 for each distinct value, counted up across partitions."""
    values = df.select(column).distinct().checkpoint()
    placed = values.select(column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per partition
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = placed.join(F.broadcast(parts.select("part", earlier.alias("earlier"))), "part")
    return numbered.select(column, (F.expr("at & 8589934591") + F.col("earlier")).cast("int").alias(name)).checkpoint()


class TasteModel:
    """Predicts ratings from (user_id, item_id, rating) rows, which must hold no nulls."""

    def __init__(self, ratings: DataFrame, rank: int = 8, regularization: float = 0.1, seed: int = 42):
        ensure_checkpoint_dir(ratings.sparkSession)
        self.mean = ratings.agg(F.avg("rating")).first()[0]
        if self.mean is None:
            return
        self.users = dense_numbers(ratings, "user_id", "user")
        self.items = dense_numbers(ratings, "item_id", "item")
        distances = ratings.join(self.users, "user_id").join(self.items, "item_id").select(
            "user", "item", (F.col("rating") - self.mean).cast("float").alias("distance")
        )
        self.factors = ALS(
            rank=rank, regParam=regularization, seed=seed, userCol="user", itemCol="item", ratingCol="distance"
        ).fit(distances)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows with user_id and item_id; strangers to the model get the mean rating."""
        if self.mean is None:
            return pairs.withColumn("predicted", F.lit(MIDDLE))
        known = pairs.join(self.users, "user_id", "left").join(self.items, "item_id", "left")
        # Pairs of a known user and a known item are rated by the product of their factors.
        users = self.factors.userFactors.select(F.col("id").alias("user"), F.col("features").alias("tastes"))
        items = self.factors.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits"))
        products = F.zip_with("tastes", "traits", lambda a, b: a.cast("double") * b)
        distance = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        rated = known.join(users, "user", "left").join(items, "item", "left")
        return rated.select(*pairs.columns, (F.coalesce(distance, F.lit(0.0)) + self.mean).alias("predicted"))

    def recommend(self, rated: DataFrame, count: int = 10) -> DataFrame:
        """Return (user_id, rank, item_id, predicted): each known user's best items without those in ``rated``.

        A user who has rated n items needs at most n + ``count`` candidates.  Users are served in classes, each
        with up to twice the rated items of the one before, so few candidates are made in vain.
        """
        schema = "user_id bigint, rank int, item_id bigint, predicted double"
        if self.mean is None:
            return rated.sparkSession.createDataFrame([], schema)
        pairs = rated.select("user_id", "item_id").distinct()
        sizes = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(self.users, "user_id")
        sizes = sizes.select("user", F.ceil(F.log2("n")).cast("int").alias("class")).checkpoint()
        best = None
        for (size,) in sorted(sizes.select("class").distinct().collect()):  # at most 32 classes
            some = self.factors.recommendForUserSubset(sizes.where(F.col("class") == size), 2**size + count)
            best = some if best is None else best.union(some)
        candidates = best.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", "r.rating")
        named = candidates.join(self.users, "user").join(self.items, "item").join(pairs, ["user_id", "item_id"], "left_anti")
        order = Window.partitionBy("user_id").orderBy(F.desc("rating"), "item_id")  # a user's candidates
        ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        return ranked.select("user_id", "rank", "item_id", (F.col("rating") + self.mean).alias("predicted"))


def prediction_error(predictions: DataFrame, mean: float | None) -> DataFrame:
    """One row: n_ratings, the root mean squared error of ``predicted``, and that of always predicting ``mean``."""
    def error(guess):
        return F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2))))

    guess = F.lit(MIDDLE if mean is None else mean)
    return predictions.agg(F.count(F.lit(1)).alias("n_ratings"), error(F.col("predicted")).alias("error"), error(guess).alias("error_of_mean"))
