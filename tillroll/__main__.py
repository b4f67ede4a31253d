"""Command line: ``python -m tillroll <job> <folder> [--out FOLDER] [--rows N]``.

Runs one job from :mod:`tillroll.jobs` over the shop tables in ``folder``
and prints its first rows; ``report`` prints the three standard reports.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillroll import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__)
    parser.add_argument("job", choices=["report", *_job_names()])
    parser.add_argument("folder", help="folder holding shoppers, products, purchases and vocab")
    parser.add_argument("--out", help="output folder for jobs that write tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.job == "report":
        jobs.report_suite(spark, args.folder, args.out, show=True)
        return
    job = getattr(jobs, args.job)
    takes_out = "out_dir" in inspect.signature(job).parameters
    result = job(spark, args.folder, out_dir=args.out) if takes_out and args.out else job(spark, args.folder)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
