"""Run one query from the command line (or with spark-submit).

    python -m logwarden brute_force_logins --tables /data/security \\
        --as-of 2026-03-30T00:00:00Z --output /data/findings/brute_force

Without ``--output`` the first rows are printed.  The session is the one
spark-submit provides (or a local one), with the library's settings applied.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from logwarden import jobs
from logwarden.session import configure


def available_jobs() -> dict:
    """Every job of ``logwarden.jobs``: public functions taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"] and name != "store_for":
            found[name] = fn
    return found


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="logwarden", description="Run one security-log query.")
    parser.add_argument("query", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="directory holding <table>.parquet")
    parser.add_argument("--as-of", help="evaluation instant, ISO-8601 (default: the job's)")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder) instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"logwarden-{args.query}").getOrCreate())
    if args.as_of:
        spark.conf.set(jobs.AS_OF_CONF, args.as_of)
    result = registry[args.query](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
