"""Runnable jobs: read the raw tables from an input folder, write text or
typed tables to an output location, replacing any previous output there.

Each job is a function ``(spark, tables_dir, out)``; ``python -m tabulon.jobs``
runs one by name.  Text outputs are globally sorted with Spark's range
partitioning, so part files read in name order form one total order without
funnelling the data through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import text_or_null
from tabulon.operators.ordering import sort_by_key
from tabulon.plans import census, customers, staff, text
from tabulon.plans.merge import merge_city_batch
from tabulon.plans.periods import merge_period_batch
from tabulon.sinks.text import (
    key_value_line,
    sink_hash_sharded,
    sink_key_value,
    sink_range_bucketed,
    sink_value_only,
)
from tabulon.sources.delimited import rejected_lines
from tabulon.sources.tables import read_table
from tabulon.sources.text import lines_of_files

OVERWRITE = "overwrite"


def _state_lines(totals: DataFrame, out: str) -> None:
    ordered = sort_by_key(totals, ["country", "state"])
    sink_key_value(ordered, out, ["country", "state"], "total", mode=OVERWRITE)


def population_by_state(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``country:state<TAB>total`` lines ascending by country, then state (null last)."""
    _state_lines(census.population_by_state(spark, tables_dir), out)


def population_by_composite_key(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The composite-key twin of ``population_by_state``, same output layout."""
    _state_lines(census.population_by_composite_key(spark, tables_dir), out)


def census_hash_sharded_export(spark: SparkSession, tables_dir: str, out: str, shards: int = 2) -> None:
    """``country:state<TAB>total`` lines in at most ``shards`` files, each key
    in one file, each file ascending by country then state."""
    totals = census.population_by_state(spark, tables_dir)
    line = key_value_line(["country", "state"], "total")
    sink_hash_sharded(totals, out, ["country", "state"], line, n=shards, mode=OVERWRITE)


def census_by_population_desc(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``country,state,city,population`` lines, largest population first."""
    reports = census.census(spark, tables_dir)
    ordered = reports.orderBy(*census.population_desc())
    sink_value_only(ordered, out, ["country", "state", "city", "population"], mode=OVERWRITE)


def census_validate(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Each distinct report once, with its ``problem``, in one pass: clean
    reports under ``out/outcome=clean`` and flawed ones under
    ``out/outcome=quarantine`` (Parquet, partitioned by outcome)."""
    classified = census.classify_reports(census.once_per_report(census.census(spark, tables_dir)))
    outcome = F.when(F.col("problem") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    classified.withColumn("outcome", outcome).write.mode(OVERWRITE).partitionBy("outcome").parquet(out)


def census_publish_population(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``country:state<TAB>total`` lines of the publishable population under
    ``out/states``, ascending; flawed reports, each once with its ``problem``,
    under ``out/quarantine`` (Parquet)."""
    checked = census.checked_reports(census.census(spark, tables_dir))
    _state_lines(census.publishable_totals(checked), f"{out}/states")
    checked.filter(F.col("problem") != "ok").write.mode(OVERWRITE).parquet(f"{out}/quarantine")


def salary_mean_truncated(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One ``n<TAB>mean`` line (no line when no record has a salary)."""
    sink_key_value(staff.salary_mean_truncated(spark, tables_dir), out, "n", "mean", mode=OVERWRITE)


def top5_salaries(spark: SparkSession, tables_dir: str, out: str, k: int = 5) -> None:
    """``emp_name:salary`` lines in rank order, salary printed as a double."""
    top = staff.top5_salaries(spark, tables_dir, k).orderBy("rn")
    sink_value_only(top, out, ["emp_name", "salary"], sep=":", mode=OVERWRITE)


def staff_dept_lookup_join(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``dept_id<TAB>emp_name<TAB>dept_name`` lines, ascending by dept_id
    compared as decimal text (1, 12, 123, 23), then by the whole line."""
    joined = staff.staff_dept_lookup_join(spark, tables_dir)
    line = F.concat_ws("\t", *[text_or_null(c) for c in ["dept_id", "emp_name", "dept_name"]])
    ordered = joined.select(F.col("dept_id").cast("string").alias("_key"), line.alias("value"))
    sink_value_only(sort_by_key(ordered, ["_key", "value"]), out, "value", mode=OVERWRITE)


def staff_lookup_join_text_keys(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``dept_id<TAB>emp_name<TAB>dept_name`` lines under ``out/joined``, ascending by
    dept_id as text, then by the whole line.  The lines of both inputs that have
    too few fields go to ``out/rejected_staff`` and ``out/rejected_depts``."""
    joined = staff.staff_lookup_join_text_keys(spark, tables_dir)
    line = F.concat_ws("\t", "dept_id", "emp_name", "dept_name")
    sink_value_only(
        sort_by_key(joined.select("dept_id", line.alias("value")), ["dept_id", "value"]), f"{out}/joined", "value", mode=OVERWRITE
    )
    people = staff.checked_staff_lines(read_table(spark, tables_dir, "staff_lines"))
    names = staff.checked_dept_lines(read_table(spark, tables_dir, "dept_lines"))
    rejected_lines(people, ["line_id"]).write.mode(OVERWRITE).parquet(f"{out}/rejected_staff")
    rejected_lines(names, ["line_no"]).write.mode(OVERWRITE).parquet(f"{out}/rejected_depts")


def staff_dept_left_join(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``dept_id,emp_name,dept_name`` lines (null as ``null``), ascending by
    dept_id as a number with nulls last, then by the whole line."""
    joined = staff.staff_dept_left_join(spark, tables_dir)
    line = F.concat_ws(",", *[text_or_null(c) for c in ["dept_id", "emp_name", "dept_name"]])
    ordered = joined.select("dept_id", line.alias("value"))
    sink_value_only(sort_by_key(ordered, ["dept_id", "value"]), out, "value", mode=OVERWRITE)


def staff_by_salary_desc(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``emp_name,salary`` lines (null as ``null``), highest salary first."""
    records = staff.staff(spark, tables_dir).orderBy(*staff.salary_desc())
    sink_value_only(records, out, ["emp_name", "salary"], mode=OVERWRITE)


def staff_records_once(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The staff table with redelivered copies removed, as typed Parquet."""
    staff.staff_records_once(spark, tables_dir).write.mode(OVERWRITE).parquet(out)


def line_dedupe_counts(spark: SparkSession, tables_dir: str, out: str, shards: int = 2) -> None:
    """``line<TAB>n`` lines in at most ``shards`` files, each distinct line in
    one file, each file ascending by line in binary order."""
    counts = text.line_dedupe_counts(spark, tables_dir)
    sink_hash_sharded(counts, out, ["line"], key_value_line("line", "n"), n=shards, mode=OVERWRITE)


def customer_lines_validate(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Accepted lines as a typed table under ``out/accepted``; rejected lines
    with ``line_id, src_file, line, status`` under ``out/quarantine``."""
    classified = customers.classify_lines(read_table(spark, tables_dir, "cust_lines"))
    ok = F.col("status") == "ok"
    accepted = classified.filter(ok).select("line_id", "customer_id", *customers.NAME_FIELDS)
    accepted.write.mode(OVERWRITE).parquet(f"{out}/accepted")
    rejected = classified.filter(~ok).select("line_id", "src_file", "line", "status")
    rejected.write.mode(OVERWRITE).parquet(f"{out}/quarantine")


def customer_first_by_id_buckets(
    spark: SparkSession, tables_dir: str, out: str, width: int = customers.BUCKET_WIDTH
) -> None:
    """The first valid line of every customer id as ``customer_id<TAB>line``
    under ``out/buckets/bucket=<id div width>``, ascending by id within each
    bucket; invalid lines (a negative id among them) go to ``out/quarantine``
    with their line_id and reason."""
    lines = read_table(spark, tables_dir, "cust_lines")
    first = customers.first_line_per_id(lines, width)
    line = key_value_line("customer_id", "line")
    sink_range_bucketed(first, f"{out}/buckets", "customer_id", line, width=width, mode=OVERWRITE)
    rejected = customers.classify_lines(lines).filter(F.col("status") != "ok")
    rejected.select("line_id", "src_file", "line", F.col("status").alias("reason")).write.mode(
        OVERWRITE
    ).parquet(f"{out}/quarantine")


def customer_records_secondary_sort(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``customer_id<TAB>line`` of every valid line, each customer's lines in one
    file; files ascend by customer id, then by line."""
    records = customers.valid_lines(customers.cust_lines(spark, tables_dir))
    ordered = records.repartitionByRange("customer_id").sortWithinPartitions("customer_id", "line", "line_id")
    sink_key_value(ordered, out, "customer_id", "line", mode=OVERWRITE)


def customer_register_lookup(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The lookup as a typed table under ``out/towns``; the invalid lines of the
    records and of the register, with a reason, under ``out/rejected_records`` and
    ``out/rejected_register``."""
    customers.customer_register_lookup(spark, tables_dir).write.mode(OVERWRITE).parquet(f"{out}/towns")
    inputs = {
        "records": (customers.cust_lines(spark, tables_dir), ["src_file", "line_id"]),
        "register": (lines_of_files(read_table(spark, tables_dir, "cust_files")), ["file_name", "line_no"]),
    }
    for name, (lines, place) in inputs.items():
        rejected = customers.classify_lines(lines).filter(F.col("status") != "ok")
        rejected.select(*place, "line", F.col("status").alias("reason")).write.mode(OVERWRITE).parquet(f"{out}/rejected_{name}")


def customer_phone_groups(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Every customer id of the text files with its phone group, as a typed table."""
    customers.customer_phone_groups(spark, tables_dir).write.mode(OVERWRITE).parquet(out)


def customer_first_by_id_file_order(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``customer_id<TAB>line`` of the first valid line of every customer in the text
    files under ``out/first``, ascending by id; invalid lines with ``file_name``,
    ``line_no`` and ``reason`` under ``out/quarantine``."""
    first = sort_by_key(customers.customer_first_by_id_file_order(spark, tables_dir), ["customer_id"])
    sink_key_value(first, f"{out}/first", "customer_id", "line", mode=OVERWRITE)
    lines = customers.classify_lines(lines_of_files(read_table(spark, tables_dir, "cust_files")))
    rejected = lines.filter(F.col("status") != "ok")
    rejected.select("file_name", "line_no", "line", F.col("status").alias("reason")).write.mode(OVERWRITE).parquet(
        f"{out}/quarantine"
    )


def staff_sources_reconcile(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The counts of both sources under ``out/counts``; unusable staff lines with
    ``line_id`` and ``reason`` under ``out/rejected_lines``."""
    staff.staff_sources_reconcile(spark, tables_dir).write.mode(OVERWRITE).parquet(f"{out}/counts")
    lines = staff.classify_staff_lines(read_table(spark, tables_dir, "staff_lines")).filter("reason IS NOT NULL")
    lines.select("line_id", "line", "reason").write.mode(OVERWRITE).parquet(f"{out}/rejected_lines")


def text_word_index(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The word index as a table sorted by word and line; a word on very many
    lines spans several files.  ``plans.text.lines_with_word`` looks words up."""
    index = text.text_word_index(spark, tables_dir)
    ordered = index.repartitionByRange("word", "line_id").sortWithinPartitions("word", "line_id")
    ordered.write.mode(OVERWRITE).parquet(out)


def city_latest_population_merge(spark: SparkSession, tables_dir: str, out: str, version: int = 1) -> None:
    """Merge the census reports in ``tables_dir`` into the city table at
    ``out`` as ``version`` (1 for the first batch); re-running a merge
    rewrites the same version with the same rows."""
    merge_city_batch(spark, out, census.census(spark, tables_dir), version)


def city_population_periods(spark: SparkSession, tables_dir: str, out: str, version: int = 1) -> None:
    """Merge the census reports in ``tables_dir`` into the table of validity periods at
    ``out`` as ``version``, as ``city_latest_population_merge`` does for its table."""
    merge_period_batch(out, census.census(spark, tables_dir), version)


JOBS = {
    "population_by_state": population_by_state,
    "population_by_composite_key": population_by_composite_key,
    "census_hash_sharded_export": census_hash_sharded_export,
    "census_by_population_desc": census_by_population_desc,
    "census_publish_population": census_publish_population,
    "census_validate": census_validate,
    "salary_mean_truncated": salary_mean_truncated,
    "top5_salaries": top5_salaries,
    "staff_dept_lookup_join": staff_dept_lookup_join,
    "staff_lookup_join_text_keys": staff_lookup_join_text_keys,
    "staff_dept_left_join": staff_dept_left_join,
    "staff_by_salary_desc": staff_by_salary_desc,
    "staff_records_once": staff_records_once,
    "staff_sources_reconcile": staff_sources_reconcile,
    "text_word_index": text_word_index,
    "line_dedupe_counts": line_dedupe_counts,
    "customer_lines_validate": customer_lines_validate,
    "customer_first_by_id_buckets": customer_first_by_id_buckets,
    "customer_register_lookup": customer_register_lookup,
    "customer_first_by_id_file_order": customer_first_by_id_file_order,
    "customer_records_secondary_sort": customer_records_secondary_sort,
    "customer_phone_groups": customer_phone_groups,
    "city_latest_population_merge": city_latest_population_merge,
    "city_population_periods": city_population_periods,
}
