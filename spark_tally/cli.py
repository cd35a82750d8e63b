"""Command-line applications, for ``spark-submit`` or ``python -m spark_tally.cli``.

    time-use-report <survey.csv | folder> [--declared-schema]
        print the column names, 20 rows of the per-respondent summary (in case-id
        order when the file has case ids) and the sorted report
    line-count <folder>                     print the number of files and lines
    word-count <input folder> <output>      write '(word,count)' lines to a new folder

``--declared-schema`` reads survey extracts with their declared column types and
checks each file's header, instead of inferring types in an extra pass.  The master
and resources come from the submitter; the applications set none.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spark_tally.plans import text_jobs
from spark_tally.plans.time_use import report_from_table, time_use_summary
from spark_tally.sources.csv import read_csv, read_survey_csv


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spark_tally")
    sub = p.add_subparsers(dest="command", required=True)
    t = sub.add_parser("time-use-report", help="average daily hours by employment, sex and age")
    t.add_argument("path")
    t.add_argument("--declared-schema", action="store_true")
    c = sub.add_parser("line-count", help="count the lines of a folder of text files")
    c.add_argument("folder")
    w = sub.add_parser("word-count", help="count normalized words and write (word,count) lines")
    w.add_argument("source")
    w.add_argument("target")
    return p


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run one application in an existing session."""
    args = parser().parse_args(argv)
    if args.command == "time-use-report":
        survey = read_survey_csv(spark, args.path) if args.declared_schema else read_csv(spark, args.path)
        print(f"{len(survey.columns)} columns: {', '.join(survey.columns)}")
        keys = [c for c in ("tucaseid", "loaded_at") if c in survey.columns]
        summary = time_use_summary(survey, keep=keys)
        (summary.orderBy(*keys) if keys else summary).show(20)
        report_from_table(survey).show(20)
    elif args.command == "line-count":
        row = text_jobs.count_folder_lines(spark, args.folder).first()
        print(f"{row['n_lines']} lines in {row['n_files']} files")
    else:
        text_jobs.count_folder_words(spark, args.source, args.target)
        print(f"word counts written to {args.target}")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    command = parser().parse_args(argv).command
    spark = SparkSession.builder.appName(f"spark_tally {command}").getOrCreate()
    try:
        run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
