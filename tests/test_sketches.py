"""The approximate queries stay within their stated error of the exact
answers, computed here by brute force over the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabulon.functions.text import trim_control
from tabulon.plans import census, staff, text
from tabulon.sources.tables import read_table


@pytest.fixture(params=["sf001", "sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_lines(spark, tables):
    estimate = text.approx_distinct_lines(spark, tables).first()["distinct_lines"]
    exact = text.line_dedupe_counts(spark, tables).count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_cities_per_state(spark, tables):
    est = census.approx_distinct_cities_per_state(spark, tables)
    exact = (
        read_table(spark, tables, "census_rows")
        .groupBy("country", "state")
        .agg(F.countDistinct("city").alias("exact"))
    )
    rows = est.join(exact, est.country.eqNullSafe(exact.country) & est.state.eqNullSafe(exact.state), "full_outer")
    bad = rows.filter(
        F.col("cities").isNull() | F.col("exact").isNull() | (F.abs(F.col("cities") - F.col("exact")) > F.col("exact") * 0.05)
    )
    assert bad.count() == 0
    assert est.count() == exact.count()


def test_approx_salary_quantiles(spark, tables):
    est = {r.dept_id: r for r in staff.approx_salary_quantiles(spark, tables).collect()}
    records = read_table(spark, tables, "staff").filter(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    by_dept: dict[int, list[int]] = {}
    for r in records.select("dept_id", "salary").collect():
        by_dept.setdefault(r.dept_id, []).append(r.salary)
    assert set(est) == set(by_dept)
    for dept, values in by_dept.items():
        values.sort()
        n = len(values)
        assert est[dept].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, est[dept].p50), (0.9, est[dept].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, f"dept {dept}: {got} is not one of its salaries"
            assert min(abs(p - target) for p in positions) <= slack


def test_approx_top_lines(spark, tables):
    lines = read_table(spark, tables, "text_lines")
    total = lines.count()
    exact = {r.line: r.n for r in lines.groupBy(trim_control("line").alias("line")).count().withColumnRenamed("count", "n").collect()}
    reported = {r.line: r.n_est for r in text.approx_top_lines(spark, tables).collect()}
    for line, n in exact.items():
        if n >= 0.01 * total:
            assert line in reported, f"frequent line {line!r} missing"
        if n < 0.005 * total:
            assert line not in reported, f"rare line {line!r} reported"
    for line, n_est in reported.items():
        assert abs(n_est - exact[line]) <= 0.001 * total
