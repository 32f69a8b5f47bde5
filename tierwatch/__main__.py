"""Run one job over a tables folder and write its result.

    python -m tierwatch <job> <tables_dir> <output> [--format parquet|csv|json]
    python -m tierwatch --list

The session comes from ``spark-submit`` or the environment; jobs that keep
checkpoints use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierwatch.jobs import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list:
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tierwatch-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
