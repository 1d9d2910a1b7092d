"""Run one job from the command line.

    python -m caskworks daily_store_sales /data/sales --out /data/reports/daily
    spark-submit --py-files caskworks.zip caskworks/__main__.py daily_store_sales /data/sales --out ...

The job reads ``<folder>/<table>.parquet`` and writes its result as Parquet to
``--out`` (or shows the first rows when no output is given). Two jobs also run on a
sales table of the catalog or of a warehouse connector, given by name:

    python -m caskworks table_report --table project.sales.lines --format bigquery
    python -m caskworks load_and_answer_questions --table sales.lines --summary-table sales.summary --location hdfs:///tables
 Session settings come
from spark-submit; ``spark.checkpoint.dir`` must name shared storage for jobs that
write tables or checkpoint.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from caskworks import jobs
from caskworks.plans.summary import table_report
from caskworks.plans.whole_jobs import load_and_answer_questions


def available_jobs() -> dict:
    """Every public ``(spark, folder)`` job in :mod:`caskworks.jobs`."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


TABLE_JOBS = ("table_report", "load_and_answer_questions")


def on_named_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of TABLE_JOBS on the table that the arguments name."""
    source = {"format": args.format, **dict(option.split("=", 1) for option in args.option)}
    if args.job == "table_report":
        return table_report(spark, args.table, **source)
    return load_and_answer_questions(spark, args.table, args.summary_table, location=args.location, **source)


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="caskworks", description="Run a caskworks job over a folder of tables.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--table", help="name of the sales table to read instead")
    parser.add_argument("--format", help="data source of that table; the catalog's own by default")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that data source")
    parser.add_argument("--summary-table", help="name of the table that the summary is loaded into")
    parser.add_argument("--location", help="shared storage for the summary table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --out")
    args = parser.parse_args(argv)
    if (args.folder is None) == (args.table is None):
        parser.error("give either a folder or --table")
    if args.table and args.job not in TABLE_JOBS:
        parser.error(f"--table works with {' and '.join(TABLE_JOBS)}")
    if args.table and args.job == "load_and_answer_questions" and not (args.summary_table and args.location):
        parser.error("load_and_answer_questions needs --summary-table and --location")
    spark = SparkSession.builder.appName(f"caskworks-{args.job}").getOrCreate()
    result = on_named_table(spark, args) if args.table else found[args.job](spark, args.folder)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
