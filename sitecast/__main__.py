"""Run one job from the command line.

    spark-submit -m sitecast JOB DATA_DIR [--store DIR] [--out PATH] [--show N]
    python -m sitecast daily_occupancy /data/landing --out /data/reports/occupancy

The job's result is written as Parquet to ``--out`` (which must not exist
yet) or printed (``--show`` rows, default 20). Jobs that write to a warehouse take ``--store``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from sitecast.jobs import allocation, backlog, daily, features, model, monitoring, quality, refresh, retraining
from sitecast.session import build_session
from sitecast.streaming import daily_streams

MODULES = (features, monitoring, quality, allocation, daily, backlog, refresh, model, retraining, daily_streams)


def available_jobs() -> dict:
    """Public job functions taking (spark, data_dir, ...) by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="sitecast", description="Run one sitecast job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--store", help="warehouse folder for jobs that write")
    parser.add_argument("--day", help="business date for jobs that take one (YYYY-MM-DD)")
    parser.add_argument("--version", help="version label for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.store and "store_dir" in params:
        kwargs["store_dir"] = args.store
    if args.day:
        for key in ("day", "date"):
            if key in params:
                kwargs[key] = args.day
    if args.version and "version" in params:
        kwargs["version"] = args.version
    spark = build_session(args.master, f"sitecast-{args.job}")
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
