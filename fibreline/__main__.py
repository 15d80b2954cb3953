"""Command line for the monthly jobs, for ``spark-submit`` or ``python -m fibreline``.

Examples::

    spark-submit --py-files fibreline.zip fibreline/__main__.py monthly \\
        --landing hdfs:///rollout/landing/2026-12 --store hdfs:///rollout/targets --run-date 2026-12-28
    python -m fibreline preview --landing /data/landing --store /data/targets --run-date 2026-12-28
    python -m fibreline check --landing /data/landing --out /data/checks/2026-12
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from fibreline.plans import jobs, monthly, quality
from fibreline.sources.extracts import Extracts
from fibreline.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fibreline", description="Monthly roll-out jobs")
    sub = p.add_subparsers(dest="command", required=True)
    for name, text in (
        ("monthly", "works, then each brand's contract history, for one run date"),
        ("works", "works sync, port ledger and occupancy registry"),
        ("billing", "contract history of each brand over the current port ledger"),
        ("close", "publish the monthly billing closes that are due"),
        ("fx", "load the rate of the day before the run date"),
        ("preview", "list the changes a monthly run would make, writing nothing"),
    ):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--landing", required=True, help="folder of the raw extracts")
        cmd.add_argument("--store", required=True, help="root folder of the published targets")
        cmd.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    check = sub.add_parser("check", help="count key, duplicate and dangling-reference violations")
    check.add_argument("--landing", required=True)
    check.add_argument("--out", required=True, help="new folder for the check table and quarantine")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or (
        SparkSession.builder.appName(f"fibreline-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    )
    sources = Extracts(spark, args.landing)
    if args.command == "check":
        quality.check_extracts(spark, args.landing, args.out).show(200, truncate=False)
        return 0
    store = TableStore(spark, args.store)
    if args.command == "monthly":
        jobs.run_monthly(store, sources, args.run_date)
    elif args.command == "works":
        jobs.run_monthly_works(store, sources, run_date=args.run_date)
    elif args.command == "billing":
        jobs.run_monthly_billing(store, sources, args.run_date)
    elif args.command == "close":
        jobs.close_billing(store, sources, args.run_date)
    elif args.command == "fx":
        store.publish(jobs.load_fx_rates(store, sources, args.run_date), job="load_fx_rates", run_date=args.run_date)
    elif args.command == "preview":
        targets = jobs.run_monthly_works(store, sources, dry_run=True)
        changes = monthly.preview_monthly_run(store, sources, args.run_date, targets)
        changes.groupBy("target", "action").count().orderBy("target", "action").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
