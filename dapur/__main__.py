"""Command line: run one job over a table location and print or save its result.

    python -m dapur sales_trend /data/pos
    python -m dapur top_items /data/pos --out /data/reports/top_items
    python -m dapur --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dapur import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dapur", description="Run a point-of-sale analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. sales_trend")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder instead of printing")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.location:
        parser.error("give a job from --list and a table location")
    spark = SparkSession.builder.appName(f"dapur-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.location)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
