"""Helpers shared by the text-preparation operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spark_tally.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage, so that a result used several times is computed once, and a
    lost executor costs a reread instead of the whole chain.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
