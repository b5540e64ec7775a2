"""Physical plan shapes that the queries rely on for scale."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tabulon.plans import census, customers, staff, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def batch_queries():
    for module in (census, staff, text, customers):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                if name in {"census", "staff", "depts", "text_lines", "cust_lines"}:
                    continue
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


QUERIES = dict(batch_queries())


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = plan_of(QUERIES[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lookup_join_broadcasts_the_lookup(spark, sf0001):
    plan = plan_of(staff.staff_dept_lookup_join(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_global_topk_is_a_per_partition_topk(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(staff.top5_salaries(spark, sf0001))


def test_per_group_topk_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(census.city_top_population_per_state(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(census.population_by_state(spark, sf0001))
    assert "ReadSchema: struct<country:string,state:string,population:int>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(staff.dept_salary_mean(spark, sf0001))
    assert "PushedFilters: [IsNotNull(dept_id)" in plan


def test_aggregations_combine_map_side(spark, sf0001):
    plan = plan_of(census.population_by_country(spark, sf0001))
    assert "partial_sum" in plan
    plan = plan_of(text.approx_top_lines(spark, sf0001))
    assert "partial_approx_top_k" in plan


def test_unknown_departments_probe_before_shuffling(spark, sf0001):
    plan = plan_of(staff.staff_unknown_dept(spark, sf0001))
    physical = plan.split("\n\n")[0]
    # The broadcast probe sits below the de-duplicating aggregate.
    assert physical.index("HashAggregate") < physical.index("BroadcastHashJoin")
