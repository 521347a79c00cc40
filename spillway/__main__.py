"""Run one job from the command line and store its result as Parquet.

    python -m spillway list
    python -m spillway run weather.forecast_etl /data/raw /data/out/forecast

A job is named ``<domain>.<job>`` after the ``*_job`` functions of
:mod:`spillway.plans` (``weather.forecast_etl`` is
``spillway.plans.weather.forecast_etl_job``).  Session settings come from
``spark-submit`` / ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

DOMAINS = ["weather", "marketing", "orders", "profiles", "ticker", "migration", "warehouse", "lake"]


def jobs() -> dict[str, object]:
    found = {}
    for domain in DOMAINS:
        module = importlib.import_module(f"spillway.plans.{domain}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[f"{domain}.{name[:-4]}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spillway", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the input tables")
    run.add_argument("out", help="folder for the result (must not exist)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m spillway list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spillway {args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
