"""Run one job from the command line and show its result.

    python -m tessera JOB TABLES_FOLDER [--rows 20] [--out FOLDER] [--master local[8]]

JOB is a job name such as ``log_status_class_counts``, ``battles_top_attackers`` or
``weather_ingest_stream``; ``--list`` prints them all.  With ``--out`` the result is
also written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tessera.plans import access_logs, battles, log_archive, weather
from tessera.streaming import logs as stream_logs
from tessera.streaming import weather as stream_weather

MODULES = (access_logs, log_archive, battles, weather, stream_logs, stream_weather)
PREFIXES = ("log_", "battles_", "weather_")


def jobs() -> dict[str, object]:
    """Every job of the form ``job(spark, tables_folder, ...)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(PREFIXES) and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    builder = (SparkSession.builder.appName(f"tessera-{args.job}")
               .config("spark.ui.enabled", "false"))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
