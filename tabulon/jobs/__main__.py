"""Command line: ``python -m tabulon.jobs JOB --tables DIR --out PATH``."""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import SparkSession

from tabulon.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabulon.jobs", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output location (replaced if it exists)")
    parser.add_argument("--version", type=int, help="table version to write, for jobs that merge a batch")
    parser.add_argument("--shards", type=int, help="most output files of a sharded job")
    parser.add_argument("--width", type=int, help="ids per output bucket of a bucketed job")
    parser.add_argument("--k", type=int, help="rows that a top-k job keeps")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    given = {name: getattr(args, name) for name in ("version", "shards", "width", "k")}
    options = {name: value for name, value in given.items() if value is not None}
    for name, value in options.items():
        if name not in signature(job).parameters:
            parser.error(f"{args.job} has no option --{name}")
        if value < 1:
            parser.error(f"--{name} must be at least 1")
    if "version" in signature(job).parameters and args.version is None:
        parser.error(f"{args.job} needs --version")
    spark = SparkSession.builder.appName(f"tabulon-{args.job}").getOrCreate()
    job(spark, args.tables, args.out, **options)


if __name__ == "__main__":
    main()
