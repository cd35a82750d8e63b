"""CSV sources for survey extracts.

Two readers: an exploratory one that infers column types from the text (an extra
pass over the files), and a strict one with the declared survey schema that checks
every file's header and fails on malformed values instead of turning them into nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from spark_tally.functions.survey import _quote
from spark_tally.functions.time import wall_clock_text

# The 42 activity columns of the survey extracts, in file order.
SURVEY_ACTIVITY_COLUMNS = (
    "t010101 t010102 t010201 t010301 t020101 t020201 t020301 t020902 t030101 t030201 "
    "t040101 t050101 t050102 t050201 t050301 t060101 t060301 t070101 t080101 t090101 "
    "t100101 t110101 t110281 t120101 t120303 t120312 t130101 t130202 t140101 t150101 "
    "t160101 t170101 t180101 t180381 t180501 t180589 t180701 t181201 t181501 t189999 "
    "t500101 t500105"
).split()

# Declared column types of a survey extract, in file order.
SURVEY_SCHEMA = ", ".join(
    [
        "tucaseid BIGINT",
        "survey_year INT",
        "tufinlwgt DOUBLE",
        "telfs INT",
        "tesex INT",
        "teage INT",
        "tudiaryday INT",
        "trholiday INT",
        *[f"{c} INT" for c in SURVEY_ACTIVITY_COLUMNS],
        "loaded_at TIMESTAMP_NTZ",
    ]
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: str | None = None) -> DataFrame:
    """Read CSV files with a header; infer column types unless a schema is given.

    Empty fields are nulls.  Column names keep their case and file order
    (``df.columns``).  Inference costs one extra pass over the files; pass a schema
    for production loads.  Times have no zone in the files and get none: they keep their
    wall-clock value whatever the session's time zone.
    """
    paths = list(paths) if not isinstance(paths, str) else paths
    reader = spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(paths).schema
        schema = StructType([
            StructField(f.name, TimestampNTZType() if isinstance(f.dataType, TimestampType) else f.dataType) for f in inferred
        ])
    return reader.schema(schema).option("inferSchema", False).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(paths)


def read_survey_csv(spark: SparkSession, paths: str | Sequence[str], schema: str = SURVEY_SCHEMA) -> DataFrame:
    """Read survey CSV extracts with the declared schema, failing on any bad file.

    ``enforceSchema=false`` makes Spark check each file's header against the schema's
    column names as it reads the file, and FAILFAST makes a value that does not parse
    as its declared type fail the job instead of becoming null.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(schema)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def write_csv(df: DataFrame, target: str) -> None:
    """Write a DataFrame as CSV part files with a header; nulls become empty fields."""
    out = df.select(*[
        wall_clock_text(F.col(_quote(n))).alias(n) if t.startswith("timestamp")
        else F.col(_quote(n))
        for n, t in df.dtypes
    ])
    out.write.option("header", True).option("nullValue", "").option("emptyValue", "").csv(target)


def write_partitioned_table(df: DataFrame, target: str, by: Sequence[str]) -> None:
    """Write a columnar (Parquet) table partitioned by ``by``; an existing target is an error.

    No shuffle: each task writes one file per partition value it holds.  Hashing rows
    by a low-cardinality column such as a year would send a whole year to one task.
    """
    df.write.partitionBy(*by).parquet(target)
