"""Readers that turn the outputs of the streaming queries into their current
result tables (batch DataFrames).  The reader of the daily population, whose
output is a changelog, accepts a ``snapshot`` written by ``io.compact_changelog``
to skip the batches it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.ordering import topk_global
from tabulon.plans.customers import NAME_FIELDS
from tabulon.sinks.keyed import read_keyed
from tabulon.streaming.io import read_appended, read_last_batch, read_latest


def population_by_state(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out).select("country", "state", "total")


def census_reports_once(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out).select("rec_id", "country", "state", "city", "population", "reported_at")


def census_daily_population(spark: SparkSession, out: str, snapshot: str | None = None) -> DataFrame:
    return read_latest(spark, out, ["report_day"], snapshot).select("report_day", "reports", "total")


def census_validate(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out).select("rec_id", "problem")


def line_dedupe_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out).select("line", "n")


def customer_first_by_id(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/first").select("customer_id", "bucket", "line")


def customer_lines_validate(spark: SparkSession, out: str) -> DataFrame:
    accepted = read_appended(spark, f"{out}/accepted").select(
        "line_id", F.lit("ok").alias("status"), "customer_id", *NAME_FIELDS
    )
    rejected = read_appended(spark, f"{out}/quarantine").select(
        "line_id",
        "status",
        F.lit(None).cast("int").alias("customer_id"),
        *[F.lit(None).cast("string").alias(c) for c in NAME_FIELDS],
    )
    return accepted.unionByName(rejected)


def staff_dept_lookup_join(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out).select("dept_id", "emp_name", "dept_name")


def dept_salary_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out).select("dept_id", "dept_name", "n", "total")


def top5_salaries(spark: SparkSession, out: str, k: int = 5) -> DataFrame:
    return topk_global(read_last_batch(spark, out), "emp_name", "salary", k)
