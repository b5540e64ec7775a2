"""Every exact query agrees with its expected-result SQL (run by DuckDB) on the
regular tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

from functools import partial

import pytest

from tabulon.plans import census, customers, staff, text
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "population_by_state": (census.population_by_state, census.POPULATION_BY_STATE_SQL),
    "population_by_composite_key": (census.population_by_composite_key, census.POPULATION_BY_STATE_SQL),
    "population_by_country": (census.population_by_country, census.POPULATION_BY_COUNTRY_SQL),
    "population_rollup": (census.population_rollup, census.POPULATION_ROLLUP_SQL),
    "population_by_state_once": (census.population_by_state_once, census.POPULATION_BY_STATE_ONCE_SQL),
    "population_by_state_normalized": (
        census.population_by_state_normalized,
        census.POPULATION_BY_STATE_NORMALIZED_SQL,
    ),
    "population_by_state_latest": (census.population_by_state_latest, census.POPULATION_BY_STATE_LATEST_SQL),
    "city_top_population_per_state": (
        census.city_top_population_per_state,
        census.CITY_TOP_POPULATION_PER_STATE_SQL,
    ),
    "country_avg_of_state_avg_population": (
        census.country_avg_of_state_avg_population,
        census.COUNTRY_AVG_OF_STATE_AVG_POPULATION_SQL,
    ),
    "census_validate": (census.census_validate, census.CENSUS_VALIDATE_SQL),
    "city_first_report": (census.city_first_report, census.CITY_FIRST_REPORT_SQL),
    "city_latest_population": (census.city_latest_population, census.CITY_LATEST_POPULATION_SQL),
    "census_by_population_desc": (census.census_by_population_desc, census.CENSUS_BY_POPULATION_DESC_SQL),
    "salary_mean_truncated": (staff.salary_mean_truncated, staff.SALARY_MEAN_TRUNCATED_SQL),
    "dept_salary_mean": (staff.dept_salary_mean, staff.DEPT_SALARY_MEAN_SQL),
    "dept_avg_of_avg_salary": (staff.dept_avg_of_avg_salary, staff.DEPT_AVG_OF_AVG_SALARY_SQL),
    "top5_salaries": (staff.top5_salaries, staff.TOP5_SALARIES_SQL),
    "top5_salaries_per_dept": (staff.top5_salaries_per_dept, staff.TOP5_SALARIES_PER_DEPT_SQL),
    "staff_dept_tagged_union": (staff.staff_dept_tagged_union, staff.STAFF_DEPT_TAGGED_UNION_SQL),
    "dept_latest_name": (staff.dept_latest_name, staff.CURRENT_DEPT_NAMES_SQL),
    "dept_distinct_staff": (staff.dept_distinct_staff, staff.DEPT_DISTINCT_STAFF_SQL),
    "staff_dept_lookup_join": (staff.staff_dept_lookup_join, staff.STAFF_DEPT_LOOKUP_JOIN_SQL),
    "staff_dept_left_join": (staff.staff_dept_left_join, staff.STAFF_DEPT_LEFT_JOIN_SQL),
    "staff_by_salary_desc": (staff.staff_by_salary_desc, staff.STAFF_BY_SALARY_DESC_SQL),
    "dept_salary_totals": (staff.dept_salary_totals, staff.DEPT_SALARY_TOTALS_SQL),
    "dept_headcount": (staff.dept_headcount, staff.DEPT_HEADCOUNT_SQL),
    "staff_unknown_dept": (staff.staff_unknown_dept, staff.STAFF_UNKNOWN_DEPT_SQL),
    "staff_records_once": (staff.staff_records_once, staff.STAFF_RECORDS_ONCE_SQL),
    "dept_name_changes": (staff.dept_name_changes, staff.DEPT_NAME_CHANGES_SQL),
    "text_lines_nonempty_trimmed": (text.text_lines_nonempty_trimmed, text.TEXT_LINES_NONEMPTY_TRIMMED_SQL),
    "line_dedupe_counts": (text.line_dedupe_counts, text.LINE_DEDUPE_COUNTS_SQL),
    "line_top_counts": (text.line_top_counts, text.LINE_TOP_COUNTS_SQL),
    "customer_lines_validate": (customers.customer_lines_validate, customers.CUSTOMER_LINES_VALIDATE_SQL),
    "customer_first_by_id_buckets": (
        customers.customer_first_by_id_buckets,
        customers.CUSTOMER_FIRST_BY_ID_BUCKETS_SQL,
    ),
    "customer_bucket_counts": (customers.customer_bucket_counts, customers.CUSTOMER_BUCKET_COUNTS_SQL),
    "customer_duplicate_ids": (customers.customer_duplicate_ids, customers.CUSTOMER_DUPLICATE_IDS_SQL),
    "population_by_state_history": (census.population_by_state_history, census.POPULATION_BY_STATE_HISTORY_SQL),
    "city_spelling_map": (census.city_spelling_map, census.CITY_SPELLING_MAP_SQL),
    "census_publish_population": (census.census_publish_population, census.CENSUS_PUBLISH_POPULATION_SQL),
    "customer_first_by_id_file_order": (
        customers.customer_first_by_id_file_order,
        customers.CUSTOMER_FIRST_BY_ID_FILE_ORDER_SQL,
    ),
    "customer_register_lookup": (customers.customer_register_lookup, customers.CUSTOMER_REGISTER_LOOKUP_SQL),
    "customer_register_lookup_shuffled": (
        partial(customers.customer_register_lookup, max_lookup_rows=5),
        customers.CUSTOMER_REGISTER_LOOKUP_SQL,
    ),
    "staff_lookup_join_text_keys": (staff.staff_lookup_join_text_keys, staff.STAFF_LOOKUP_JOIN_TEXT_KEYS_SQL),
    "customer_records_secondary_sort": (
        customers.customer_records_secondary_sort,
        customers.CUSTOMER_RECORDS_SECONDARY_SORT_SQL,
    ),
    "census_implausible_reports": (census.census_implausible_reports, census.CENSUS_IMPLAUSIBLE_REPORTS_SQL),
    "staff_sources_reconcile": (staff.staff_sources_reconcile, staff.STAFF_SOURCES_RECONCILE_SQL),
    "text_word_index": (text.text_word_index, text.TEXT_WORD_INDEX_SQL),
    "city_population_change": (census.city_population_change, census.CITY_POPULATION_CHANGE_SQL),
    "report_lines": (census.report_lines, census.REPORT_LINES_SQL),
    "census_daily_population": (census.census_daily_population, census.CENSUS_DAILY_POPULATION_SQL),
    "population_by_state_sorted": (census.population_by_state_sorted, census.POPULATION_BY_STATE_SORTED_SQL),
    "named_staff": (staff.named_staff, staff.NAMED_STAFF_SQL),
    "staff_sorted_by_salary": (staff.staff_sorted_by_salary, staff.STAFF_SORTED_BY_SALARY_SQL),
    "trimmed_lines": (text.trimmed_lines, text.TRIMMED_LINES_SQL),
    "customer_key_records": (customers.customer_key_records, customers.CUSTOMER_KEY_RECORDS_SQL),
    "census_problems_by_country": (census.census_problems_by_country, census.CENSUS_PROBLEMS_BY_COUNTRY_SQL),
    "customer_lines_status_by_file": (
        customers.customer_lines_status_by_file,
        customers.CUSTOMER_LINES_STATUS_BY_FILE_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), duckdb_result(odd, sql))
