"""Command line: run a warehouse refresh, or any job and print or store its rows.

    python -m immolake ingest --warehouse ROOT FILE...
    python -m immolake refresh --warehouse ROOT --staged PATH [--as-of YYYY-MM-DD] [--purge]
    python -m immolake run JOB --data DIR [--out PATH] [--show N]
    python -m immolake jobs
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ("report_jobs", "analysis_jobs", "warehouse_jobs", "feed_jobs", "learning_jobs", "grouping_jobs")


def job_table() -> dict:
    """Every job function taking (spark, data_dir), by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"immolake.plans.{module_name}")
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="immolake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean the staged records and reload the star schema")
    refresh.add_argument("--warehouse", required=True, help="warehouse root folder")
    refresh.add_argument("--staged", help="staged records (Parquet); default: the warehouse staging table")
    refresh.add_argument("--as-of", help="run date for imputed publication dates (YYYY-MM-DD)")
    refresh.add_argument("--purge", action="store_true", help="empty staging after a successful load")
    ingest = sub.add_parser("ingest", help="load delivered CSV files into the staging table")
    ingest.add_argument("--warehouse", required=True, help="warehouse root folder")
    ingest.add_argument("files", nargs="+", help="CSV files or folders of them")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables as Parquet")
    run.add_argument("--out", help="write the rows as Parquet here instead of printing them")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list the runnable jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(job_table().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from immolake.session import build_session

    spark = build_session("immolake-cli")
    if args.command == "ingest":
        from immolake.plans import ingestion
        from immolake.session import shared_dir
        from immolake.sources import feed
        from immolake.sources.warehouse import Warehouse

        shared_dir(spark)
        staged = ingestion.ingest_files(Warehouse(spark, args.warehouse), feed.read_delivered_files(spark, args.files))
        print(f"{staged.count()} records staged")
        return 0
    if args.command == "refresh":
        import datetime as dt

        from immolake.config import rules_as_of
        from immolake.plans import pipelines
        from immolake.sources.warehouse import Warehouse

        wh = Warehouse(spark, args.warehouse)
        staged = spark.read.parquet(args.staged) if args.staged else None
        rules = rules_as_of(args.as_of or dt.date.today().isoformat())
        pipelines.refresh_warehouse(wh, rules, staged=staged, purge_staging=args.purge).show(truncate=False)
        return 0
    result = job_table()[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
