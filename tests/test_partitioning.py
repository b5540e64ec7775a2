"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from tabulon.plans import census, customers, staff, text

QUERIES = [
    census.population_by_state,
    census.city_latest_population,
    census.city_top_population_per_state,
    census.country_avg_of_state_avg_population,
    census.census_by_population_desc,
    staff.dept_avg_of_avg_salary,
    staff.top5_salaries,
    staff.staff_dept_left_join,
    staff.staff_by_salary_desc,
    text.line_top_counts,
    customers.customer_first_by_id_buckets,
    customers.customer_duplicate_ids,
    customers.customer_records_secondary_sort,
]


def collect_with(spark, partitions, query, tables):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(k) for k in keys]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return sorted(repr(tuple(r)) for r in query(spark, tables).collect())
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_for_1_and_13_partitions(spark, odd, query):
    assert collect_with(spark, 1, query, odd) == collect_with(spark, 13, query, odd)
