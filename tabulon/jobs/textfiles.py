"""Jobs over headerless, unquoted comma-separated text files.

These read raw lines (``scan_text_lines``), pick fields by position with
strict number parsing (``scan_delimited``) and write delimited text, replacing
any previous output.  Survivors that depend on file order (the last lookup
line per key, the first customer line per id) are chosen by the position of
the line in its file, never by shuffle arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import split_fields, strict_int, text_or_null
from tabulon.operators.aggregates import agg_dedupe_count, agg_first_per_key, agg_group_sum, agg_int_average
from tabulon.operators.joins import join_broadcast_lookup, join_shuffle_left
from tabulon.operators.ordering import sort_by_key, sort_by_value_desc, topk_global
from tabulon.operators.records import filter_nonempty, project_key_record, project_trim
from tabulon.sinks.text import key_value_line, sink_hash_sharded, sink_key_value, sink_range_bucketed, sink_value_only
from tabulon.sources.delimited import Field, scan_delimited
from tabulon.sources.text import scan_text_lines

OVERWRITE = "overwrite"
Paths = str | Sequence[str]


def group_sum_job(spark: SparkSession, cities: Paths, out: str) -> None:
    """``country,state,city,population`` lines -> ``country:state<TAB>total``,
    ascending by country then state."""
    layout = [Field("country", 0), Field("state", 1), Field("population", 3, "int")]
    totals = agg_group_sum(scan_delimited(cities, layout, spark=spark), ["country", "state"], "population")
    sink_key_value(sort_by_key(totals, ["country", "state"]), out, ["country", "state"], "total", mode=OVERWRITE)


def mean_job(spark: SparkSession, records: Paths, out: str, index: int = 1) -> None:
    """One ``n<TAB>mean`` line: the count of field ``index`` and its mean
    truncated toward zero."""
    values = scan_delimited(records, [Field("value", index, "long")], spark=spark)
    sink_key_value(agg_int_average(values, "value"), out, "n", "mean", mode=OVERWRITE)


def dedupe_job(spark: SparkSession, lines: Paths, out: str, shards: int = 2) -> None:
    """Distinct trimmed lines with counts, ``line<TAB>n`` over at most
    ``shards`` key-sorted files."""
    counts = agg_dedupe_count(project_trim(scan_text_lines(spark, lines)), "line")
    sink_hash_sharded(counts, out, ["line"], key_value_line("line", "n"), n=shards, mode=OVERWRITE)


def top_job(spark: SparkSession, records: Paths, out: str, k: int = 5) -> None:
    """The ``k`` highest distinct ``name,value`` pairs (value as a double) as
    ``name:value`` lines; lines with an empty name are skipped."""
    layout = [Field("name", 0), Field("score", 1, "double")]
    pairs = filter_nonempty(scan_delimited(filter_nonempty(scan_text_lines(spark, records), "line"), layout), "name")
    top = topk_global(pairs, "name", "score", k).orderBy("rn")
    sink_value_only(top, out, ["name", "score"], sep=":", mode=OVERWRITE)


def _lookup(spark: SparkSession, paths: Paths, trim: bool, key_type: str) -> DataFrame:
    lines = scan_text_lines(spark, paths, with_pos=True)
    if trim:
        lines = project_trim(lines)
    return scan_delimited(lines, [Field("k", 0, key_type), Field("label", 1)], keep=["pos"])


def lookup_join_job(spark: SparkSession, facts: Paths, lookup: Paths, out: str) -> None:
    """Inner join of ``name,key`` fact lines to a ``key,label`` lookup, keys
    compared as text; the lookup's last line per key wins and an empty label
    is a miss.  Writes ``key<TAB>name<TAB>label`` ascending by key as text."""
    fact_rows = scan_delimited(project_trim(scan_text_lines(spark, facts)), [Field("name", 0), Field("k", 1)])
    fact_rows = filter_nonempty(fact_rows, "k")
    joined = join_broadcast_lookup(fact_rows, _lookup(spark, lookup, trim=False, key_type="string"), "k", "label", ["pos"])
    line = F.concat_ws("\t", "k", "name", "label")
    ordered = sort_by_key(joined.select("k", line.alias("value")), ["k", "value"])
    sink_value_only(ordered, out, "value", mode=OVERWRITE)


def left_join_job(spark: SparkSession, left: Paths, right: Paths, out: str) -> None:
    """Distinct ``(key, name)`` pairs of ``name,key`` lines joined to the
    latest label of a ``key,label`` file, keys parsed as integers.  Writes
    ``key,name,label`` (``null`` when unmatched) ascending by key, then line."""
    pairs = scan_delimited(project_trim(scan_text_lines(spark, left)), [Field("name", 0), Field("k", 1, "long")])
    joined = join_shuffle_left(pairs, _lookup(spark, right, trim=True, key_type="long"), "k", "name", "label", ["pos"])
    line = F.concat_ws(",", *[text_or_null(c) for c in ["k", "name", "label"]])
    ordered = sort_by_key(joined.select("k", line.alias("value")), ["k", "value"])
    sink_value_only(ordered, out, "value", mode=OVERWRITE)


def value_sort_job(spark: SparkSession, records: Paths, out: str, index: int = 1) -> None:
    """Every non-empty line, sorted by its integer field ``index``
    descending, ties by the line; the lines are written unchanged."""
    keyed = project_key_record(filter_nonempty(scan_text_lines(spark, records), "line"), index)
    sink_value_only(sort_by_value_desc(keyed, "k", ["line"]), out, "line", mode=OVERWRITE)


def customer_sort_job(spark: SparkSession, records: Paths, out: str, index: int = 3, width: int = 12) -> None:
    """The first line (in file order) of every integer id in field ``index``,
    as ``id<TAB>line`` in folder ``bucket=<id div width>``, id-ascending."""
    lines = scan_text_lines(spark, records, with_pos=True)
    keyed = lines.select(strict_int(F.get(split_fields("line"), index)).alias("k"), "line", "pos")
    first = agg_first_per_key(keyed, ["k"], ["pos"])
    sink_range_bucketed(first, out, "k", key_value_line("k", "line"), width=width, mode=OVERWRITE)


# job name -> (function, takes a second input)
TEXT_JOBS = {
    "group_sum": (group_sum_job, False),
    "mean": (mean_job, False),
    "dedupe": (dedupe_job, False),
    "top": (top_job, False),
    "lookup_join": (lookup_join_job, True),
    "left_join": (left_join_job, True),
    "value_sort": (value_sort_job, False),
    "customer_sort": (customer_sort_job, False),
}


def main(argv: list[str] | None = None) -> None:
    """``python -m tabulon.jobs.textfiles JOB --input PATH [--lookup PATH] --out PATH``."""
    import argparse

    parser = argparse.ArgumentParser(prog="python -m tabulon.jobs.textfiles", description=main.__doc__)
    parser.add_argument("job", choices=sorted(TEXT_JOBS))
    parser.add_argument("--input", required=True, nargs="+", help="input text file(s) or folder(s)")
    parser.add_argument("--lookup", nargs="+", help="second input of the join jobs")
    parser.add_argument("--out", required=True, help="output location (replaced if it exists)")
    args = parser.parse_args(argv)
    job, two_inputs = TEXT_JOBS[args.job]
    spark = SparkSession.builder.appName(f"tabulon-{args.job}").getOrCreate()
    if two_inputs:
        if not args.lookup:
            parser.error(f"{args.job} needs --lookup")
        job(spark, args.input, args.lookup, args.out)
    else:
        job(spark, args.input, args.out)


if __name__ == "__main__":
    main()
