"""Run one job from the command line.

    python -m salescope JOB TABLES_FOLDER [--output PATH] [--format parquet|csv] [--rows N] [--ui]

``JOB`` is any function of ``salescope.jobs`` (``top_titles``, ``enriched_sales``,
``current_reports``, ...). Without ``--output`` the first rows are printed; with
it the whole result is written (replacing ``PATH``). Submit it with
``spark-submit`` to run on a cluster; the session comes from the environment.

Standard reports take their parameters with ``--set``, and the whole report run starts
from a headed CSV file:

    python -m salescope top_on_platform /data/sales --set platform=PS4 --set k=20
    python -m salescope run_sales_report /landing/sheet.csv --output /data/report-run
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salescope import jobs
from salescope.plans import ingest, reports, sheet
from salescope.sources.csv import write_csv
from salescope.sources.tables import read_sheet


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salescope", description="Run one salescope job.")
    parser.add_argument("job", help="job name; 'list' prints them all")
    parser.add_argument("tables", nargs="?", help="folder holding game_sales, sales_reports, platform_info")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="parameter of a standard report")
    parser.add_argument("--table", default="raw_sales", help="catalog table that run_sales_report loads the sheet into")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join([*job_names(), "run_sales_report"]))
        return 0
    whole_run = args.job == "run_sales_report"
    if whole_run and not (args.tables and args.output):
        parser.error("run_sales_report needs a CSV file and --output")
    given = dict(pair.split("=", 1) for pair in args.set)
    if given and not hasattr(reports, args.job):
        parser.error(f"{args.job} takes no parameters")
    if args.job not in job_names() and not whole_run or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    builder = SparkSession.builder.appName(f"salescope-{args.job}")
    spark = builder.config("spark.ui.enabled", str(args.ui).lower()).getOrCreate()
    if whole_run:
        ingest.run_sales_report(spark, args.tables, args.table, args.output).show(100, truncate=False)
        return 0
    if given:
        values = {name: int(value) if value.isdecimal() else value for name, value in given.items()}
        result = getattr(reports, args.job)(sheet.typed_sales(read_sheet(spark, args.tables)), **values)
    else:
        result = getattr(jobs, args.job)(spark, args.tables)
    if args.output is None:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
