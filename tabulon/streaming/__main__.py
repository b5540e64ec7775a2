"""Command line for the streaming jobs.

``python -m tabulon.streaming JOB --source DIR --out PATH --checkpoint PATH
[--lookup PATH] [--state-partitions N] [--rocksdb-state]
[--every "1 minute" | --available-now]``

``--source`` is the folder where Parquet files of the job's table arrive;
``--lookup`` is the department lookup (a Parquet table) for the jobs that
join staff records to it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabulon.sources.tables import SCHEMAS
from tabulon.streaming import queries
from tabulon.streaming.io import read_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# job name -> (input table, start function, needs the department lookup)
JOBS = {
    "population_by_state": ("census_rows", queries.start_population_by_state, False),
    "census_reports_once": ("census_rows", queries.start_census_reports_once, False),
    "census_daily_population": ("census_rows", queries.start_census_daily_population, False),
    "census_validate": ("census_rows", queries.start_census_validate, False),
    "line_dedupe_counts": ("text_lines", queries.start_line_dedupe_counts, False),
    "customer_first_by_id": ("cust_lines", queries.start_customer_first_by_id, False),
    "customer_lines_validate": ("cust_lines", queries.start_customer_lines_validate, False),
    "staff_dept_lookup_join": ("staff", queries.start_staff_dept_lookup_join, True),
    "dept_salary_totals": ("staff", queries.start_dept_salary_totals, True),
    "top5_salaries": ("staff", queries.start_top5_salaries, False),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabulon.streaming", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--lookup", help="department lookup table (Parquet)")
    parser.add_argument("--state-partitions", type=int, help="shuffle/state partitions of a new query")
    parser.add_argument(
        "--rocksdb-state", action="store_true", help="keep operator state in RocksDB (large or unbounded key sets)"
    )
    when = parser.add_mutually_exclusive_group()
    when.add_argument("--every", default="1 minute", help="processing-time trigger interval")
    when.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    table, start, needs_lookup = JOBS[args.job]
    spark = SparkSession.builder.appName(f"tabulon-stream-{args.job}").getOrCreate()
    if args.rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.every}
    stream = read_stream(spark, args.source, table)
    if needs_lookup:
        if not args.lookup:
            parser.error(f"{args.job} needs --lookup")
        lookup = spark.read.schema(SCHEMAS["depts"]).parquet(args.lookup)
        started = start(stream, lookup, args.out, args.checkpoint, trigger, state_partitions=args.state_partitions)
    else:
        started = start(stream, args.out, args.checkpoint, trigger, state_partitions=args.state_partitions)
    started = started if isinstance(started, list) else [started]
    while any(query.isActive for query in started):
        spark.streams.awaitAnyTermination()  # raises as soon as one of them fails
        spark.streams.resetTerminated()
    for query in started:
        query.awaitTermination()


if __name__ == "__main__":
    main()
