"""Command line: run the daily KPI pipeline for a run date.

    spark-submit --py-files flowmetrics.zip flowmetrics/__main__.py \\
        --task all --run-date 2025-09-22 \\
        --raw /data/flow/passages.parquet --root /data/kpi_pipeline

(or `python -m flowmetrics ...` where PySpark is installed locally).

`--task` is ingestion, transformation, exposition or all (the three in that
order). Any error stops the run at its stage and exits with status 1, so no
later stage runs on stale data; a rerun for the same date replaces outputs.
"""

from __future__ import annotations

import argparse
import os
import sys
from datetime import date

from pyspark.sql import SparkSession

from flowmetrics.plans.jobs import STAGES, STANDARD_LAYER_FILES, PipelineLayout, run_daily_pipeline
from flowmetrics.sources.database import JdbcTarget


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Command-line options of the daily pipeline."""
    parser = argparse.ArgumentParser(prog="flowmetrics", description="Daily vehicle KPI pipeline")
    parser.add_argument("--task", choices=[*STAGES, "all"], default="all")
    parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    parser.add_argument("--raw", required=True, help="raw passages dataset")
    parser.add_argument("--root", required=True, help="folder for the layers, KPI file and archive")
    parser.add_argument("--standard-files", type=int, default=STANDARD_LAYER_FILES,
                        help="files of the standard layer; 0 leaves their number to Spark")
    parser.add_argument("--jdbc-url", help="database receiving the KPI table (optional)")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the chosen stage(s); return 0 on success and 1 when a stage fails."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("flowmetrics-daily-kpi").getOrCreate()
    target = None
    if args.jdbc_url:
        props = {"user": args.jdbc_user or ""}
        if args.jdbc_password_env:
            props["password"] = os.environ.get(args.jdbc_password_env, "")
        target = JdbcTarget(args.jdbc_url, props)
    try:
        rows = run_daily_pipeline(spark, PipelineLayout(args.raw, args.root), args.run_date,
                                 task=args.task, target=target,
                                  standard_files=args.standard_files or None)
        print(f"{args.task} done for {args.run_date}: {rows.count()} rows")
    except Exception as err:  # the failure is reported and turned into the exit status
        print(f"{args.task} failed for {args.run_date}: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
