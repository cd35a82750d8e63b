"""Jobs over the survey table: labels, profiles, shares, revisions, loads and clusters.

Each ``*_job(spark, tables_dir)`` reads ``survey_responses`` from a folder of Parquet
tables and returns a lazy DataFrame (jobs that must write tables write them under the
session's shared checkpoint folder and return what they wrote).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spark_tally.functions.survey import (
    TIME_USE_GROUPS,
    _quote,
    activity_columns,
    age_label,
    classify_columns,
    employment_label,
    hours,
    in_labor_force,
    is_employed,
    row_total,
    sex_label,
)
from spark_tally.functions.time import wall_clock_text
from spark_tally.operators.aggregates import (
    approx_distinct,
    approx_quantiles,
    exact_rounded_means,
    predicate_share,
    sampled_share,
)
from spark_tally.operators.clustering import kmeans
from spark_tally.operators.columns import (
    _group_lookup,
    activity_column_totals,
    column_groups_frame,
    column_profile,
    sum_column_groups,
    unpivot_activities,
)
from spark_tally.operators.revisions import latest_revision, revision_changes
from spark_tally.operators.validation import split_valid, survey_reason
from spark_tally.plans.time_use import LABELS, label_columns, survey, time_use_summary
from spark_tally.session import fresh_folder, read_if_written
from spark_tally.sources.csv import SURVEY_ACTIVITY_COLUMNS

CODE_COLUMNS = ("telfs", "tesex", "teage", "tudiaryday", "trholiday")


def classify_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey table's activity columns with their group, from its schema."""
    return column_groups_frame(spark, survey(spark, tables_dir).columns)


def label_employment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey(spark, tables_dir).select(
        "tucaseid", "loaded_at", "telfs", employment_label("telfs").alias("working")
    )


def label_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey(spark, tables_dir).select("tucaseid", "loaded_at", "tesex", sex_label("tesex").alias("sex"))


def label_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey(spark, tables_dir).select("tucaseid", "loaded_at", "teage", age_label("teage").alias("age"))


def sum_column_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_column_groups(survey(spark, tables_dir), keep=["tucaseid", "loaded_at"])


def filter_labor_force_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey(spark, tables_dir).where(in_labor_force("telfs")).select("tucaseid", "loaded_at", "telfs")


def sleep_eating_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sleep and eating hours per survey year and diary day, rounded to one decimal."""
    df = survey(spark, tables_dir)
    return exact_rounded_means(
        df,
        ["survey_year", "tudiaryday"],
        {"sleep": F.col("t010101"), "eating": F.col("t110101")},
        divisor=60,
        digits=1,
        count_as="n_rows",
    ).select("survey_year", "tudiaryday", "n_rows", "sleep", "eating")


def sort_by_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows ordered by status, sex, age, case id and load time, nulls first."""
    keys = ["telfs", "tesex", "teage", "tucaseid", "loaded_at"]
    return (
        survey(spark, tables_dir)
        .select("tucaseid", "loaded_at", "telfs", "tesex", "teage")
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def activity_minutes_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_activities(survey(spark, tables_dir), ["tucaseid", "loaded_at"])


def activity_column_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_column_totals(survey(spark, tables_dir).where(in_labor_force("telfs")))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = survey(spark, tables_dir)
    return column_profile(df, [c for c in df.columns if c != "loaded_at"])


def employed_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose respondent is employed, times a scale of 1."""
    return predicate_share(survey(spark, tables_dir), is_employed("telfs"), scale=1.0)


def survey_row_key():
    """The sampling key of a survey row: case id, a colon, the load time to microseconds."""
    return F.concat(
        F.col("tucaseid").cast("string"),
        F.lit(":"),
        wall_clock_text("loaded_at"),
    )


def sampled_employed_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employed share estimated from a seeded 25% sample any engine can recompute."""
    return sampled_share(survey(spark, tables_dir), is_employed("telfs"), survey_row_key(), 0.25, 42)


def day_over_limit_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows whose activity minutes add up to more than 1,440."""
    df = survey(spark, tables_dir)
    return predicate_share(df, row_total(activity_columns(df.columns)) > 1440)


def work_hours_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = survey(spark, tables_dir)
    work = hours(classify_columns(df.columns)["work"], "work")
    labelled = df.where(in_labor_force("telfs")).select(*label_columns(), work.alias("work"))
    return approx_quantiles(labelled, list(LABELS), F.col("work"), {"work_p50": 0.5, "work_p90": 0.9})


def approx_distinct_respondents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct(
        survey(spark, tables_dir), ["survey_year"], F.col("tucaseid"), "respondents", count_as="n_rows"
    ).select("survey_year", "n_rows", "respondents")


def latest_revision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_revision(survey(spark, tables_dir))


def revision_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = survey(spark, tables_dir)
    columns = [*CODE_COLUMNS, *activity_columns(df.columns)]
    return revision_changes(df, columns)


def activity_report_by_group(df: DataFrame, rules=TIME_USE_GROUPS) -> DataFrame:
    """Mean hours of every activity column per label triple, over eligible rows.

    One aggregation (label triple x 42 means) and then one row per column; no unpivot
    of the wide rows is needed.
    """
    acts = activity_columns(df.columns)
    labelled = df.where(in_labor_force("telfs"))
    agg = labelled.groupBy(*label_columns()).agg(*[F.avg(F.col(_quote(c))).alias(c) for c in acts])
    stacked = agg.select(
        *LABELS,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.col(_quote(c)) / F.lit(60.0)).alias("mean_hours"))
            for c in acts
        ])).alias("s"),
    )
    return stacked.select(
        *LABELS,
        "s.column_name",
        _group_lookup(acts, rules)[F.col("s.column_name")].alias("activity_group"),
        "s.mean_hours",
    )


def activity_report_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_report_by_group(latest_revision(survey(spark, tables_dir)))


def employment_rate_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employed share per survey year, raw and weighted by the final weight, latest revisions."""
    df = latest_revision(survey(spark, tables_dir)).where(F.col("telfs").between(1, 5))
    employed = F.col("telfs").isin(1, 2)
    return df.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(employed).alias("n_employed"),
        F.sum(F.when(employed, F.col("tufinlwgt")).otherwise(F.lit(0.0))).alias("__w_employed"),
        F.sum("tufinlwgt").alias("__w_all"),
    ).select(
        "survey_year",
        "n_rows",
        "n_employed",
        (F.col("n_employed") / F.col("n_rows")).alias("rate"),
        F.try_divide(F.col("__w_employed"), F.col("__w_all")).alias("weighted_rate"),
    )


def activity_participation(df: DataFrame) -> DataFrame:
    """Per activity column and sex: who did it that day, weighted, and for how long.

    A null or negative cell leaves its respondent out of that column's figures only.
    """
    cells = df.select(sex_label("tesex").alias("sex"), "tufinlwgt", *activity_columns(df.columns)).unpivot(
        ["sex", "tufinlwgt"], activity_columns(df.columns), "column_name", "minutes"
    )
    weight, took_part = F.col("tufinlwgt"), F.col("minutes") > 0
    return cells.groupBy("column_name", "sex").agg(
        F.count_if(took_part).alias("n_participants"),
        F.sum(F.when(took_part, weight).otherwise(0.0)).alias("__doing"),
        F.sum(F.when(F.col("minutes") >= 0, weight).otherwise(0.0)).alias("__valid"),
        F.sum(F.when(took_part, weight * F.col("minutes")).otherwise(0.0)).alias("__minutes"),
    ).select(
        "column_name",
        "sex",
        "n_participants",
        F.try_divide("__doing", "__valid").alias("participation"),
        (F.try_divide("__minutes", "__doing") / 60).alias("participant_hours"),
    )


def activity_participation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation in each activity by sex, over the latest row of every respondent."""
    return activity_participation(latest_revision(survey(spark, tables_dir)))


def time_use_clusters(df: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster eligible latest-revision respondents by their three group hours."""
    summary = time_use_summary(latest_revision(df), keep=["tucaseid"])
    points = summary.select("tucaseid", "primaryNeeds", "work", "other").dropna(
        subset=["primaryNeeds", "work", "other"]
    )
    return kmeans(points, ["primaryNeeds", "work", "other"], k=k, seed=seed).select(
        "tucaseid", "primaryNeeds", "work", "other", "cluster"
    )


def time_use_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_use_clusters(survey(spark, tables_dir))


def quarantine_by_load_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per load day and validation outcome ('valid' or the first failing rule).

    Tracks extract quality over time; one pass, one small aggregation.
    """
    df = survey(spark, tables_dir)
    outcome = F.coalesce(survey_reason(df.columns), F.lit("valid"))
    return df.groupBy(
        F.to_date("loaded_at").alias("load_day"), outcome.alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean rows and the quarantine in one pass; return the quarantine."""
    df = survey(spark, tables_dir)
    target = fresh_folder(spark, "survey-validation")
    _, root = split_valid(df, target)
    written = spark.read.parquet(root)
    return written.where(F.col("reason") != "valid").select("tucaseid", "loaded_at", "reason")


# ---------------------------------------------------------------- batch upserts


def upsert_batches(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    key: str = "tucaseid",
    order: str = "loaded_at",
    batch_of=None,
) -> DataFrame:
    """Merge ``source`` into a keyed table batch by batch; later ``order`` values win.

    Batches are the distinct values of ``batch_of`` (by default the calendar day of ``order``),
    merged in ascending order.  The table is a list of parts in merge order.  Merging a batch
    adds one part with the batch's latest row per key and then records it, with the number and
    checksum of the batch's rows; nothing merged before is rewritten.  At the end of a
    run the parts are merged into one, which the next run builds on.

    A batch whose record matches is skipped.  A late batch, or more rows for a batch
    merged before, is merged like any other.  A part without a record, left by a run that
    stopped, is overwritten.  Keeping the latest row per key is idempotent and free of
    order, so merging rows again changes nothing.
    """
    batch_col = batch_of if batch_of is not None else F.col(order).cast("date").cast("string")
    record = "part long, batch string, n long, sign long, base boolean"
    split = f"{target}/incoming-{uuid.uuid4().hex}"
    source.withColumn("__batch", batch_col).write.partitionBy("__batch").parquet(split)
    incoming = spark.read.schema(StructType([*source.schema, StructField("__batch", StringType())])).parquet(split)
    # A sum of hashes tells rows apart that come several times, where their exclusive or would cancel out.
    hashes = F.xxhash64(*map(_quote, source.columns)).cast("decimal(38,0)")
    checks = incoming.groupBy("__batch").agg(F.count("*"), F.xxhash64(F.sum(hashes)))

    known = read_if_written(spark, f"{target}/merged", record)
    done = known.collect() if known is not None else []  # a row per merged batch
    merged = {(r.batch, r.n, r.sign) for r in done}
    part = max((r.part for r in done), default=-1)
    first = max((r.part for r in done if r.base), default=0)

    def add(rows: DataFrame, batch: str | None, n: int, sign: int, base: bool) -> None:
        nonlocal part
        latest_revision(rows, key, order).write.mode("overwrite").parquet(f"{target}/part={part + 1}")
        part += 1
        spark.createDataFrame([(part, batch, n, sign, base)], record).write.mode("append").parquet(f"{target}/merged")

    def table() -> DataFrame:
        parts = [f"{target}/part={i}" for i in range(first, part + 1)]
        return spark.read.schema(source.schema).parquet(*parts) if parts else source.limit(0)

    for batch, n, sign in sorted(map(tuple, checks.collect()), key=lambda r: r[0] or ""):
        if (batch, n, sign) not in merged:
            same = F.col("__batch").eqNullSafe(F.lit(batch))
            add(incoming.where(same).drop("__batch"), batch, n, sign, False)
    if part > first:
        add(table(), None, 0, 0, True)
        first = part
    return table()


def upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_batches(spark, survey(spark, tables_dir), fresh_folder(spark, "survey-upsert"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_EMPLOYMENT_SQL = """
SELECT tucaseid, loaded_at, telfs,
       CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working
FROM survey_responses
"""

LABEL_SEX_SQL = """
SELECT tucaseid, loaded_at, tesex, CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex
FROM survey_responses
"""

LABEL_AGE_SQL = """
SELECT tucaseid, loaded_at, teage,
       CASE WHEN teage >= 15 AND teage < 22 THEN 'young'
            WHEN teage >= 23 AND teage < 55 THEN 'active' ELSE 'elder' END AS age
FROM survey_responses
"""

FILTER_LABOR_FORCE_SQL = "SELECT tucaseid, loaded_at, telfs FROM survey_responses WHERE telfs <= 4"

SLEEP_EATING_BY_DAY_SQL = """
SELECT survey_year, tudiaryday, count(*) AS n_rows,
       CASE WHEN count(t010101) > 0 THEN sign(sum(t010101))
            * ((2 * abs(sum(t010101)) * 10 + 60 * count(t010101)) // (120 * count(t010101))) / 10.0 END AS sleep,
       CASE WHEN count(t110101) > 0 THEN sign(sum(t110101))
            * ((2 * abs(sum(t110101)) * 10 + 60 * count(t110101)) // (120 * count(t110101))) / 10.0 END AS eating
FROM survey_responses GROUP BY survey_year, tudiaryday
"""

SORT_BY_KEYS_SQL = """
SELECT tucaseid, loaded_at, telfs, tesex, teage FROM survey_responses
ORDER BY telfs NULLS FIRST, tesex NULLS FIRST, teage NULLS FIRST, tucaseid, loaded_at
"""

EMPLOYED_SHARE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE telfs >= 1 AND telfs < 3) AS n_matches,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE telfs >= 1 AND telfs < 3))::DOUBLE / count(*) END AS share
FROM survey_responses
"""

SAMPLED_EMPLOYED_SHARE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE telfs >= 1 AND telfs < 3) AS n_matches,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE telfs >= 1 AND telfs < 3))::DOUBLE / count(*) END AS share
FROM survey_responses
WHERE substr(md5('42:' || CAST(tucaseid AS VARCHAR) || ':' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')), 1, 8)
      < '40000000'
"""

LATEST_REVISION_ROWS_SQL = """
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY loaded_at DESC) = 1
"""

EMPLOYMENT_RATE_BY_YEAR_SQL = f"""
SELECT survey_year, count(*) AS n_rows, count(*) FILTER (WHERE telfs IN (1, 2)) AS n_employed,
       (count(*) FILTER (WHERE telfs IN (1, 2)))::DOUBLE / count(*) AS rate,
       sum(CASE WHEN telfs IN (1, 2) THEN tufinlwgt ELSE 0 END) / nullif(sum(tufinlwgt), 0) AS weighted_rate
FROM ({LATEST_REVISION_ROWS_SQL}) l WHERE telfs BETWEEN 1 AND 5 GROUP BY survey_year
"""

def _unnest_sql(columns, value_type: str | None = None) -> str:
    """Two zipped unnests turning the given columns into (column_name, value) rows."""
    names = ", ".join(f"'{c}'" for c in columns)
    values = ", ".join(f"CAST({c} AS {value_type})" if value_type else c for c in columns)
    return f"unnest([{names}]) AS column_name, unnest([{values}]) AS value"


_PROFILED = ["tucaseid", "survey_year", "tufinlwgt", *CODE_COLUMNS, *SURVEY_ACTIVITY_COLUMNS]

COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (WHERE value < 0) AS n_negative,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT {_unnest_sql(_PROFILED, "DOUBLE")} FROM survey_responses) u
GROUP BY column_name
"""

# Activity group of a column name, by prefix in priority order.
ACTIVITY_GROUP_SQL_CASE = """
CASE WHEN column_name LIKE 't01%' OR column_name LIKE 't03%' OR column_name LIKE 't11%'
          OR column_name LIKE 't1801%' OR column_name LIKE 't1803%' THEN 'primaryNeeds'
     WHEN column_name LIKE 't05%' OR column_name LIKE 't1805%' THEN 'work'
     WHEN column_name LIKE 't02%' OR column_name LIKE 't04%' OR column_name LIKE 't06%'
          OR column_name LIKE 't07%' OR column_name LIKE 't08%' OR column_name LIKE 't09%'
          OR column_name LIKE 't10%' OR column_name LIKE 't12%' OR column_name LIKE 't13%'
          OR column_name LIKE 't14%' OR column_name LIKE 't15%' OR column_name LIKE 't16%'
          OR column_name LIKE 't18%' THEN 'other' END
"""

_ACTIVITIES = _unnest_sql(SURVEY_ACTIVITY_COLUMNS)

ACTIVITY_MINUTES_LONG_SQL = f"""
SELECT tucaseid, loaded_at, column_name, {ACTIVITY_GROUP_SQL_CASE} AS activity_group, value AS minutes
FROM (SELECT tucaseid, loaded_at, {_ACTIVITIES} FROM survey_responses) u
"""

ACTIVITY_PARTICIPATION_SQL = f"""
SELECT column_name, sex, count(*) FILTER (WHERE value > 0) AS n_participants,
       coalesce(sum(w) FILTER (WHERE value > 0), 0) / nullif(sum(w) FILTER (WHERE value >= 0), 0) AS participation,
       sum(w * value) FILTER (WHERE value > 0) / nullif(sum(w) FILTER (WHERE value > 0), 0) / 60 AS participant_hours
FROM (SELECT CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex, tufinlwgt AS w, {_ACTIVITIES}
      FROM ({LATEST_REVISION_ROWS_SQL}) r) u
GROUP BY column_name, sex
"""

ACTIVITY_COLUMN_TOTALS_SQL = f"""
SELECT column_name, {ACTIVITY_GROUP_SQL_CASE} AS activity_group, count(value) AS n_rows,
       coalesce(sum(value), 0) AS total_minutes,
       CASE WHEN count(value) > 0 THEN sum(value)::DOUBLE / count(value) / 60 END AS mean_hours
FROM (SELECT {_ACTIVITIES} FROM survey_responses WHERE telfs <= 4) u
GROUP BY column_name
"""

ACTIVITY_REPORT_BY_GROUP_SQL = f"""
SELECT working, sex, age, column_name, {ACTIVITY_GROUP_SQL_CASE} AS activity_group,
       avg(value) / 60 AS mean_hours
FROM (SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
             CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
             CASE WHEN teage >= 15 AND teage < 22 THEN 'young'
                  WHEN teage >= 23 AND teage < 55 THEN 'active' ELSE 'elder' END AS age,
             {_ACTIVITIES}
      FROM ({LATEST_REVISION_ROWS_SQL}) l WHERE telfs <= 4) u
GROUP BY working, sex, age, column_name
"""

SUM_COLUMN_GROUPS_SQL = """
SELECT tucaseid, loaded_at,
  (t010101 + t010102 + t010201 + t010301 + t030101 + t030201 + t110101 + t110281
   + t180101 + t180381) / 60.0 AS primaryNeeds,
  (t050101 + t050102 + t050201 + t050301 + t180501 + t180589) / 60.0 AS work,
  (t020101 + t020201 + t020301 + t020902 + t040101 + t060101 + t060301 + t070101
   + t080101 + t090101 + t100101 + t120101 + t120303 + t120312 + t130101 + t130202
   + t140101 + t150101 + t160101 + t180701 + t181201 + t181501 + t189999) / 60.0 AS other
FROM survey_responses
"""

DAY_OVER_LIMIT_SHARE_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE total > 1440) AS n_matches,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE total > 1440))::DOUBLE / count(*) END AS share
FROM (SELECT {" + ".join(f"CAST({c} AS BIGINT)" for c in SURVEY_ACTIVITY_COLUMNS)} AS total
      FROM survey_responses) t
"""

REVISION_CHANGES_SQL = f"""
WITH loads AS (SELECT DISTINCT * FROM survey_responses),
     cells AS (SELECT tucaseid, loaded_at, {_unnest_sql([*CODE_COLUMNS, *SURVEY_ACTIVITY_COLUMNS])}
               FROM loads),
     paired AS (
       SELECT tucaseid, loaded_at, column_name, value AS new_value,
              lag(value) OVER (PARTITION BY tucaseid, column_name ORDER BY loaded_at) AS old_value,
              row_number() OVER (PARTITION BY tucaseid, column_name ORDER BY loaded_at) AS n
       FROM cells)
SELECT tucaseid, loaded_at, column_name, old_value, new_value
FROM paired WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""

QUARANTINE_BY_LOAD_DAY_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_day,
       CASE WHEN telfs IS NULL OR telfs NOT BETWEEN 1 AND 5 THEN 'bad_telfs'
            WHEN tesex IS NULL OR tesex NOT IN (1, 2) THEN 'bad_tesex'
            WHEN teage IS NULL OR teage NOT BETWEEN 15 AND 85 THEN 'bad_teage'
            WHEN {" OR ".join(f"{c} IS NULL OR {c} < 0" for c in SURVEY_ACTIVITY_COLUMNS)} THEN 'bad_minutes'
            WHEN {" + ".join(SURVEY_ACTIVITY_COLUMNS)} > 1440 THEN 'over_1440'
            ELSE 'valid' END AS outcome,
       count(*) AS n_rows
FROM survey_responses GROUP BY ALL
"""

SURVEY_ROWS_SQL = "SELECT * FROM survey_responses"

VALIDATION_QUARANTINE_SQL = f"""
SELECT tucaseid, loaded_at, outcome AS reason
FROM ({QUARANTINE_BY_LOAD_DAY_SQL.replace("CAST(loaded_at AS DATE) AS load_day", "tucaseid, loaded_at")
       .replace("count(*) AS n_rows", "1 AS one").replace("GROUP BY ALL", "")}) v
WHERE outcome <> 'valid'
"""
