"""Command line: run a named job, the daily run, a backfill or a full layer build.

Examples (with ``spark-submit`` or plain ``python -m ledgerlake``)::

    python -m ledgerlake job gold_customer_risk --tables /data/bank --out /data/out/risk
    python -m ledgerlake daily-run --landing s3a://landing --raw s3a://bank/raw \\
        --warehouse s3a://bank/warehouse --ds 2024-03-31
    python -m ledgerlake backfill --landing /landing --raw /raw --first 2024-03-01 --last 2024-03-31 \\
        --progress /state/backfill
    python -m ledgerlake build --raw /raw --warehouse /warehouse
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.plans.daily import backfill_days, daily_run
from ledgerlake.plans.models import build_models
from ledgerlake.session import apply_recommended_conf
from ledgerlake.sources.landing import read_landed


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run a named job over a folder of tables and write its result")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True, help="folder holding the raw tables, landed_feeds and dq_rules")
    job.add_argument("--out", required=True, help="where to write the result (must not exist yet)")
    job.add_argument("--format", default="parquet")

    daily = sub.add_parser("daily-run", help="load one run date and rebuild every layer")
    daily.add_argument("--landing", required=True, help="landing root with bronze/<entity>/<ds>/*.json")
    daily.add_argument("--raw", required=True, help="folder of the raw tables")
    daily.add_argument("--warehouse", required=True, help="folder for the published layers")
    daily.add_argument("--ds", required=True, help="run date, YYYY-MM-DD")

    backfill = sub.add_parser("backfill", help="reload a range of run dates, resumably")
    backfill.add_argument("--landing", required=True)
    backfill.add_argument("--raw", required=True)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)
    backfill.add_argument("--progress", required=True, help="folder recording finished dates")

    build = sub.add_parser("build", help="rebuild and publish bronze, silver and gold")
    build.add_argument("--raw", required=True)
    build.add_argument("--warehouse", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlake {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "job":
        result = getattr(jobs, args.name)(spark, args.tables)
        result.write.mode("errorifexists").format(args.format).save(args.out)
    elif args.command == "daily-run":
        daily_run(spark, read_landed(spark, args.landing), args.raw, args.warehouse, args.ds)
    elif args.command == "backfill":
        statuses = backfill_days(spark, read_landed(spark, args.landing), args.raw, args.first, args.last, args.progress)
        failed = statuses.where("status <> 'loaded'").count()
        if failed:
            print(f"{failed} run dates failed to load; their previous rows were kept", file=sys.stderr)
            return 1
    elif args.command == "build":
        build_models(spark, args.raw, args.warehouse)
    return 0


if __name__ == "__main__":
    sys.exit(main())
