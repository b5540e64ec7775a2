"""Validity periods agree with SQL over all reports, whatever the batches and partitions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabulon.plans.census import CITY_KEY, city_latest_population
from tabulon.plans.periods import (
    CITY_POPULATION_PERIODS_SQL,
    LARGE_CITY,
    REPORT,
    city_periods,
    merge_period_batch,
    read_periods,
)
from tabulon.sources.tables import CENSUS_ROWS, read_table
from tests.compare import assert_same_rows, duckdb_result


@pytest.fixture()
def many_partitions(spark):
    """Small partitions stay apart, so that periods reach over several."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_periods_of_tables(spark, request, out_dir, many_partitions, tables):
    folder = request.getfixturevalue(tables)
    reports = read_table(spark, folder, "census_rows")
    for version, part in enumerate([1, 0, 1], start=1):
        merge_period_batch(out_dir, reports.filter(f"rec_id % 2 = {part}"), version, buckets=4)
    periods = read_periods(spark, out_dir)
    assert_same_rows(periods, duckdb_result(folder, CITY_POPULATION_PERIODS_SQL))
    last = periods.filter("valid_to IS NULL").select("country", "state", "city", "population")
    latest = city_latest_population(spark, folder).select(*last.columns)
    assert last.exceptAll(latest).isEmpty() and latest.exceptAll(last).isEmpty()


def periods_by_loop(reports):
    found = []
    ordered = sorted(set(reports), key=lambda r: (str(r[1:4]), r[5], r[0]))
    for _, of_city in groupby(ordered, key=lambda r: r[1:4]):
        runs = [list(run) for _, run in groupby(of_city, key=lambda r: r[4])]
        for run, after in zip(runs, [*runs[1:], None]):
            found.append((run[0][0], *run[0][1:6], after[0][5] if after else None, len(run)))
    return sorted(found)


def test_late_reports_split_extend_and_join_periods(spark, out_dir, many_partitions):
    merge_late_reports(spark, out_dir, LARGE_CITY)


def test_periods_of_large_cities_reach_over_hours(spark, out_dir, many_partitions):
    merge_late_reports(spark, out_dir, large_city=100)


def test_a_merge_shuffles_reports_once(spark):
    batch = spark.createDataFrame([(1, "VRD", None, "Steady", 10, dt.datetime(2026, 3, 1))], CENSUS_ROWS)
    reports = batch.select(*CITY_KEY, F.array(F.struct(*REPORT.names)).alias("reports"))
    for large_city in (LARGE_CITY, 1):
        periods = city_periods(reports, F.hash(*CITY_KEY).alias("bucket"), large_city)
        assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def merge_late_reports(spark, out_dir, large_city):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)

    def report(number, city, population, hour):
        return (number, "VRD", None, city, population, start + dt.timedelta(hours=hour))

    steady = [report(n, "Steady", 10, n) for n in range(400)]
    mixed = [report(1000 + n, "Mixed", rng.choice([1, 1, 1, 2, None]), rng.randrange(60)) for n in range(300)]
    small = [report(2000, "Small", 5, 1), report(2001, "Small", 5, 9), report(2002, "Small", None, 10)]
    late = [
        report(3000, "Steady", 11, 200),  # splits a period, at the time of another report
        report(3001, "Small", 5, 0),  # extends one to the front
        report(3002, "Small", 6, 5),
        report(2001, "Small", 5, 9),  # a copy
    ]
    held = []
    for version, batch in enumerate([steady + mixed[::2] + small, late, [], mixed[1::2], late], start=1):
        merge_period_batch(out_dir, spark.createDataFrame(batch, CENSUS_ROWS), version, buckets=3, large_city=large_city)
        held += batch
        assert sorted(tuple(r) for r in read_periods(spark, out_dir).collect()) == periods_by_loop(held)
