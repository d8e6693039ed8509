"""Command line for running the queries and the refresh job.

    python -m terrapulse list
    python -m terrapulse run fatality_trend --data s3://bucket/raw --set country='"Mali"' --show 20
    python -m terrapulse run vulnerable_regions --data DIR --set n=5 --out s3://bucket/answers/q1
    python -m terrapulse refresh --data s3://bucket/raw --out s3://bucket/prepared
    python -m terrapulse run fatality_trend --prepared s3://bucket/prepared --set country='"Mali"'

Parameters given with --set are JSON values (numbers, quoted text, lists
for ranges such as years=[2010,2018]). With spark-submit, pass this file or
the package's __main__ module as the application.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrapulse.plans import bundle, conflict, crossdomain, incidents, prepare, risk, series, streams, survey, trends
from terrapulse.plans.dashboard import PreparedTables
from terrapulse.session import build_session

MODULES = (conflict, incidents, trends, survey, series, risk, crossdomain, prepare, bundle, streams)


def runners() -> dict[str, Callable[..., DataFrame]]:
    """Every ``run_<name>(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        parsed = json.loads(value)
        out[key] = tuple(parsed) if isinstance(parsed, list) else parsed
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terrapulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of <table>.parquet files")
    source.add_argument("--prepared", help="root folder that 'refresh' wrote to; its newest run answers")
    run.add_argument("--set", action="append", default=[], metavar="KEY=JSON", help="query parameter")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    refresh = sub.add_parser("refresh", help="rewrite every prepared table")
    refresh.add_argument("--data", required=True)
    refresh.add_argument("--out", required=True, help="root folder of the prepared table runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(runners()):
            print(name)
        return 0
    spark = spark or build_session()
    if args.command == "refresh":
        prepare.refresh_dashboard_tables(spark, args.data, args.out).show(truncate=False)
        return 0
    table = runners().get(args.name)
    if table is None:
        parser.error(f"unknown query {args.name}; see 'list'")
    params = _params(args.set)
    if args.prepared:
        try:
            df = PreparedTables(spark, args.prepared).answer(args.name, **params)
        except KeyError as missing:
            parser.error(missing.args[0])
    else:
        df = table(spark, args.data, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0
