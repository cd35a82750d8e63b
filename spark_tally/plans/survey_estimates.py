"""Estimates from the survey: confidence intervals, a regression, sampled totals and calibrated weights.

Every job takes the latest row of each respondent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.functions.survey import (
    activity_columns,
    age_label,
    classify_columns,
    in_labor_force,
    is_employed,
    row_total,
    sex_label,
)
from spark_tally.operators.calibration import equal_shares
from spark_tally.operators.neighbours import MISSING, nearest_complete
from spark_tally.operators.regression import least_squares
from spark_tally.operators.resampling import mean_intervals
from spark_tally.operators.revisions import latest_revision
from spark_tally.operators.sampling import priority_sample
from spark_tally.plans.time_use import LABELS, label_columns, survey
from spark_tally.session import fresh_folder


def time_use_intervals(df: DataFrame) -> DataFrame:
    """Mean hours per employment, sex, age and activity group, with the bounds of 95 % of random resamples."""
    groups = {g: row_total(columns, "bigint") for g, columns in classify_columns(df.columns).items()}
    minutes = df.where(in_labor_force("telfs")).select(*label_columns(), *[total.alias(g) for g, total in groups.items()])
    long = minutes.unpivot(list(LABELS), list(groups), "measure", "minutes")
    intervals = mean_intervals(long, [*LABELS, "measure"], "minutes")
    return intervals.select(*LABELS, "measure", "n", *[(F.col(c) / 60).alias(c) for c in ("mean", "low", "high")])


def time_use_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far chance alone could move the averages of the time-use report."""
    return time_use_intervals(latest_revision(survey(spark, tables_dir)))


def sleep_regression(df: DataFrame) -> DataFrame:
    """Hours of sleep as a linear function of work hours, age, sex and days off: term, estimate, std_error.

    Rows with an unknown sex, an age outside 15 to 85, or missing minutes of sleep or work are left out.  There are no
    rows if the coefficients are not unique.
    """
    work = classify_columns(df.columns)["work"]
    known = F.col("tesex").isin(1, 2) & F.col("teage").between(15, 85)
    for column in ("t010101", *work):
        known &= F.col(column) >= 0
    day_off = F.col("tudiaryday").isin(1, 7) | F.coalesce(F.col("trholiday") == 1, F.lit(False))
    terms = {
        "work_hours": row_total(work, "bigint"),
        "age": F.col("teage"),
        "female": (F.col("tesex") == 2).cast("int"),
        "day_off": F.coalesce(day_off, F.lit(False)).cast("int"),
    }
    # Sleep and work are both fitted in whole minutes, so only the other terms' effects are turned into hours.
    fitted = least_squares(df.where(known), F.col("t010101"), terms)
    rows = [(t, e, s) if t == "work_hours" else (t, e / 60, s / 60) for t, e, s in fitted]
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double")


def sleep_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much sleep people give up per hour of work."""
    return sleep_regression(latest_revision(survey(spark, tables_dir)))


def sample_totals(df: DataFrame, target: str, size: int = 1_000, seed: int = 42) -> DataFrame:
    """Population and employed people per survey year, estimated from a weighted sample written to ``target``."""
    columns = df.select("tucaseid", "survey_year", "telfs", "tufinlwgt")
    priority_sample(columns, "tucaseid", "tufinlwgt", size, seed).write.parquet(target)
    sample = df.sparkSession.read.schema("tucaseid bigint, survey_year int, telfs int, tufinlwgt double, sample_weight double").parquet(target)
    employed = F.when(is_employed("telfs"), F.col("sample_weight")).otherwise(0.0)
    return sample.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("n_sampled"), F.sum("sample_weight").alias("population"), F.sum(employed).alias("employed")
    )


def sample_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per survey year from a sample of 1,000 respondents."""
    return sample_totals(latest_revision(survey(spark, tables_dir)), fresh_folder(spark, "weighted-sample"))


def calibrated_weights(df: DataFrame) -> DataFrame:
    """Weights with which every diary day counts equally and sex and age groups keep their share of the population.

    Respondents without a positive, finite weight are left out.
    """
    weight = F.col("tufinlwgt")
    labelled = df.where((weight > 0) & (weight < float("inf"))).select(
        "tucaseid", "tudiaryday", sex_label("tesex").alias("sex"), age_label("teage").alias("age"), "tufinlwgt"
    )
    balanced = equal_shares(labelled, "tufinlwgt", "tudiaryday", F.concat_ws(" ", "sex", "age"))
    return labelled.select("tucaseid", "tudiaryday", "sex", "age", balanced.alias("weight"))


def calibrated_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every respondent's weight, corrected for days of the week that were surveyed more often than others."""
    return calibrated_weights(latest_revision(survey(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SAMPLE_TOTALS_SQL = """
WITH latest AS (
  SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY loaded_at DESC) = 1),
ranked AS (
  SELECT *, tufinlwgt * 4294967296.0::DOUBLE / (('0x' || substr(md5('42:' || tucaseid), 1, 8))::BIGINT + 1) AS priority
  FROM latest WHERE isfinite(tufinlwgt) AND tufinlwgt > 0),
placed AS (SELECT *, row_number() OVER (ORDER BY priority DESC, tucaseid) AS place FROM ranked),
drawn AS (
  SELECT *, greatest(tufinlwgt, coalesce((SELECT max(priority) FROM placed WHERE place > 1000), 0)) AS sample_weight
  FROM placed WHERE place <= 1000)
SELECT survey_year, count(*) AS n_sampled, sum(sample_weight) AS population,
       sum(CASE WHEN telfs >= 1 AND telfs < 3 THEN sample_weight ELSE 0 END) AS employed
FROM drawn GROUP BY survey_year
"""


def filled_diaries(df: DataFrame, target: str) -> DataFrame:
    """Fill missing minutes from the complete respondent whose day was most alike, and write the table to ``target``.

    Returns a row per filled cell: tucaseid, column_name, minutes, donor_id, distance.  A cell is missing if it is null
    or negative.  Without a complete respondent nothing is filled.
    """
    names = activity_columns(df.columns)
    cells = F.array(*[F.when(F.col(c) >= 0, F.col(c)).otherwise(MISSING) for c in names])
    donors = nearest_complete(df.select(F.col("tucaseid").alias("id"), cells.alias("cells"))).checkpoint()
    given = donors.select(F.col("id").alias("tucaseid"), F.col("donor").alias("__donor"))
    minutes = {c: F.when(F.col(c) >= 0, F.col(c)).otherwise(F.coalesce(F.col("__donor")[i], c)) for i, c in enumerate(names)}
    df.join(given, "tucaseid", "left").withColumns(minutes).select(df.columns).write.parquet(target)
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("cells")[i].alias("own"), F.col("donor")[i].alias("minutes"))
                        for i, c in enumerate(names)])
    return (
        donors.select(F.col("id").alias("tucaseid"), "donor_id", "distance", F.inline(columns))
        .where(F.col("own") == MISSING)
        .select("tucaseid", "column_name", "minutes", "donor_id", "distance")
    )


def filled_diaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps of incomplete diaries, filled from the most similar complete ones."""
    return filled_diaries(latest_revision(survey(spark, tables_dir)), fresh_folder(spark, "filled-diaries"))
