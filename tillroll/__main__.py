"""Run one job from the command line and write its result as Parquet.

    python -m tillroll customer_report /data/star /data/out/customer_report

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from tillroll import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, for example local[*]")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, metavar="YYYY-MM-DD",
                        help="reporting date, for jobs with ages or recency")
    args = parser.parse_args(argv)
    job, options = getattr(jobs, args.job), {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no reporting date")
        options["as_of"] = args.as_of
    created = SparkSession.getActiveSession() is None
    spark = build_session(args.master, f"tillroll-{args.job}")
    try:
        job(spark, args.folder, **options).write.mode("errorifexists").parquet(args.output)
    finally:
        if created:
            spark.stop()


if __name__ == "__main__":
    main()
