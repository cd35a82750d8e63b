"""The time-use report: average daily hours on primary needs, work and other activities.

A wide survey table holds one diary day per respondent with one column of minutes per
activity.  The report classifies the activity columns by name prefix, labels each
respondent by employment, sex and age band, totals the minutes of each activity group
per row in hours, and averages those hours per label triple.

Plan shape: scan (only the columns used) -> filter ``telfs <= 4`` (pushed into the
scan) -> one projection -> partial hash aggregate -> shuffle of at most a few rows per
task -> final aggregate -> sort of at most 12 rows.  The report variants add a
``latest_revision`` aggregation first, or extra grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.functions.survey import (
    AGE_BANDS_AS_CODED,
    AGE_BANDS_DOCUMENTED,
    GROUP_NAMES,
    TIME_USE_GROUPS,
    Band,
    age_label,
    classify_columns,
    row_total,
    employment_label,
    in_labor_force,
    sex_label,
)
from spark_tally.operators.aggregates import (
    INTEGRAL_TYPES,
    count_by_key,
    exact_rounded_means,
    grouped_mean,
    weighted_mean,
)
from spark_tally.operators.columns import group_hours_columns
from spark_tally.operators.revisions import latest_revision
from spark_tally.session import read_table

LABELS = ("working", "sex", "age")


def label_columns(age_bands: Sequence[Band] = AGE_BANDS_AS_CODED):
    """The three label Columns of a respondent row."""
    return [
        employment_label("telfs").alias("working"),
        sex_label("tesex").alias("sex"),
        age_label("teage", age_bands).alias("age"),
    ]


def time_use_summary(
    df: DataFrame,
    rules=TIME_USE_GROUPS,
    age_bands: Sequence[Band] = AGE_BANDS_AS_CODED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per row in the labor-force universe: labels and hours per activity group.

    Rows with ``telfs <= 4`` are kept (null dropped); zero and negative codes stay as
    'not working'.  One null minute cell makes its group's hours null.
    """
    hours = group_hours_columns(df.columns, rules)
    return df.where(in_labor_force("telfs")).select(*keep, *label_columns(age_bands), *hours)


def time_use_report(summary: DataFrame, extra_keys: Sequence[str] = (), groups=GROUP_NAMES) -> DataFrame:
    """Mean hours per group and label triple, rounded half-up to one decimal, sorted."""
    keys = [*extra_keys, *LABELS]
    return grouped_mean(summary, keys, list(groups), digits=1).orderBy(*keys)


def _integral(df: DataFrame, rules=TIME_USE_GROUPS) -> bool:
    types = dict(df.dtypes)
    groups = classify_columns(df.columns, rules)
    return all(types[c] in INTEGRAL_TYPES for cols in groups.values() for c in cols)


def report(
    df: DataFrame,
    extra_keys: Sequence = (),
    age_bands: Sequence[Band] = AGE_BANDS_AS_CODED,
    rules=TIME_USE_GROUPS,
) -> DataFrame:
    """The time-use report of a survey DataFrame, optionally split by ``extra_keys``.

    With whole minutes (integer columns) the means are computed and rounded exactly
    from BIGINT minute totals; otherwise from the hours in floating point.
    """
    if not _integral(df, rules):
        summary = time_use_summary(df, rules, age_bands, keep=list(extra_keys))
        names = [k if isinstance(k, str) else summary.columns[i] for i, k in enumerate(extra_keys)]
        return time_use_report(summary, names, [g for g, _ in rules])
    groups = classify_columns(df.columns, rules)
    for group, columns in groups.items():
        if not columns:
            raise ValueError(f"activity group {group!r} has no columns")
    minutes = [row_total(cols, "bigint").alias(g) for g, cols in groups.items()]
    rows = df.where(in_labor_force("telfs")).select(*extra_keys, *label_columns(age_bands), *minutes)
    keys = [*rows.columns[: len(extra_keys)], *LABELS]
    means = exact_rounded_means(rows, keys, {g: F.col(g) for g in groups}, divisor=60, digits=1)
    return means.orderBy(*keys)


def report_from_table(df: DataFrame, age_bands: Sequence[Band] = AGE_BANDS_AS_CODED) -> DataFrame:
    """The time-use report of a survey DataFrame (from CSV, Parquet or anywhere)."""
    return report(df, age_bands=age_bands)


def diary_day_type():
    """'weekend' for a Sunday, Saturday or holiday diary day, else 'weekday'."""
    weekend = F.col("tudiaryday").isin(1, 7) | (F.col("trholiday") == 1)
    return F.when(weekend, F.lit("weekend")).otherwise(F.lit("weekday"))


# ---------------------------------------------------------------- jobs over a table folder


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def time_use_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible row of every load: labels and hours, unrounded."""
    return time_use_summary(survey(spark, tables_dir))


def time_use_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over every row of the survey table, repeats included."""
    return report_from_table(survey(spark, tables_dir))


def documented_bands_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the documented age bands: 22 is young and 55 is active."""
    return report_from_table(survey(spark, tables_dir), AGE_BANDS_DOCUMENTED)


def latest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the latest revision of each respondent."""
    return report_from_table(latest_revision(survey(spark, tables_dir)))


def report_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report split by survey year, over latest revisions."""
    return report(latest_revision(survey(spark, tables_dir)), extra_keys=["survey_year"])


def report_by_day_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report split into weekday and weekend-or-holiday diary days, over latest revisions."""
    return report(latest_revision(survey(spark, tables_dir)), extra_keys=[diary_day_type().alias("day_type")])


def weighted_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population estimate: means weighted by the final weight, with respondent counts."""
    summary = time_use_summary(latest_revision(survey(spark, tables_dir)), keep=["tufinlwgt"])
    report = weighted_mean(summary, list(LABELS), list(GROUP_NAMES), "tufinlwgt", 1, "respondents")
    return report.select(*LABELS, *GROUP_NAMES, "respondents").orderBy(*LABELS)


def respondent_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible rows per label triple: the group sizes behind the report."""
    df = survey(spark, tables_dir).where(in_labor_force("telfs")).select(*label_columns())
    return count_by_key(df, list(LABELS), "n_rows")


def preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` summary rows in case-id order (a top-n, not a full sort)."""
    summary = time_use_summary(survey(spark, tables_dir), keep=["tucaseid", "loaded_at"])
    return summary.orderBy("tucaseid", "loaded_at").limit(n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Per-row labels and hours of the time-use summary over a relation named ``src``.
SUMMARY_SQL_BODY = """
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage >= 15 AND teage < 22 THEN 'young'
       WHEN teage >= 23 AND teage < 55 THEN 'active' ELSE 'elder' END AS age,
  (t010101 + t010102 + t010201 + t010301 + t030101 + t030201 + t110101 + t110281
   + t180101 + t180381) / 60.0 AS primaryNeeds,
  (t050101 + t050102 + t050201 + t050301 + t180501 + t180589) / 60.0 AS work,
  (t020101 + t020201 + t020301 + t020902 + t040101 + t060101 + t060301 + t070101
   + t080101 + t090101 + t100101 + t120101 + t120303 + t120312 + t130101 + t130202
   + t140101 + t150101 + t160101 + t180701 + t181201 + t181501 + t189999) / 60.0 AS other
"""

LATEST_REVISION_SQL = """
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY loaded_at DESC) = 1
"""

TIME_USE_SUMMARY_SQL = f"SELECT {SUMMARY_SQL_BODY} FROM survey_responses WHERE telfs <= 4"

# Per-row labels and whole-minute group totals, for the report's exact rounding.
MINUTES_SQL_BODY = (
    SUMMARY_SQL_BODY.replace(") / 60.0 AS primaryNeeds", ") AS primaryNeeds")
    .replace(") / 60.0 AS work", ") AS work")
    .replace(") / 60.0 AS other", ") AS other")
)


def _exact_hours_sql(column: str) -> str:
    """Mean of whole minutes in hours, rounded half away from zero to one decimal, exactly."""
    return (
        f"CASE WHEN count({column}) > 0 THEN sign(sum({column})) * "
        f"((2 * abs(sum({column})) * 10 + 60 * count({column})) // (120 * count({column}))) / 10.0 END"
    )


_EXACT_MEASURES = ", ".join(f"{_exact_hours_sql(g)} AS {g}" for g in ("primaryNeeds", "work", "other"))

TIME_USE_REPORT_SQL = f"""
SELECT working, sex, age, {_EXACT_MEASURES}
FROM (SELECT {MINUTES_SQL_BODY} FROM survey_responses WHERE telfs <= 4) s
GROUP BY working, sex, age ORDER BY working, sex, age
"""

DOCUMENTED_BANDS_REPORT_SQL = TIME_USE_REPORT_SQL.replace(
    "teage >= 15 AND teage < 22", "teage >= 15 AND teage <= 22"
).replace("teage >= 23 AND teage < 55", "teage >= 23 AND teage <= 55")

LATEST_REPORT_SQL = f"""
SELECT working, sex, age, {_EXACT_MEASURES}
FROM (SELECT {MINUTES_SQL_BODY} FROM ({LATEST_REVISION_SQL}) l WHERE telfs <= 4) s
GROUP BY working, sex, age ORDER BY working, sex, age
"""

REPORT_BY_YEAR_SQL = f"""
SELECT survey_year, working, sex, age, {_EXACT_MEASURES}
FROM (SELECT survey_year, {MINUTES_SQL_BODY} FROM ({LATEST_REVISION_SQL}) l WHERE telfs <= 4) s
GROUP BY survey_year, working, sex, age ORDER BY survey_year, working, sex, age
"""

REPORT_BY_DAY_TYPE_SQL = f"""
SELECT day_type, working, sex, age, {_EXACT_MEASURES}
FROM (SELECT CASE WHEN tudiaryday IN (1, 7) OR trholiday = 1 THEN 'weekend' ELSE 'weekday' END
             AS day_type, {MINUTES_SQL_BODY}
      FROM ({LATEST_REVISION_SQL}) l WHERE telfs <= 4) s
GROUP BY day_type, working, sex, age ORDER BY day_type, working, sex, age
"""

WEIGHTED_REPORT_SQL = f"""
SELECT working, sex, age,
  round(sum(tufinlwgt * primaryNeeds) / nullif(sum(CASE WHEN primaryNeeds IS NOT NULL THEN tufinlwgt END), 0), 1) AS primaryNeeds,
  round(sum(tufinlwgt * work) / nullif(sum(CASE WHEN work IS NOT NULL THEN tufinlwgt END), 0), 1) AS work,
  round(sum(tufinlwgt * other) / nullif(sum(CASE WHEN other IS NOT NULL THEN tufinlwgt END), 0), 1) AS other,
  count(*) AS respondents
FROM (SELECT tufinlwgt, {SUMMARY_SQL_BODY} FROM ({LATEST_REVISION_SQL}) l WHERE telfs <= 4) s
GROUP BY working, sex, age ORDER BY working, sex, age
"""

RESPONDENT_COUNTS_SQL = f"""
SELECT working, sex, age, count(*) AS n_rows
FROM ({TIME_USE_SUMMARY_SQL}) s GROUP BY working, sex, age
"""

PREVIEW_SQL = f"""
SELECT tucaseid, loaded_at, {SUMMARY_SQL_BODY}
FROM survey_responses WHERE telfs <= 4 ORDER BY tucaseid, loaded_at LIMIT 20
"""
