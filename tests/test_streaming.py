"""Streaming jobs: fed in chunks with a restart after each, their final
results equal the batch queries; late, redelivered and replayed input is
handled as promised."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import census, customers, staff, text
from tabulon.sources.tables import SCHEMAS, read_table
from tabulon.streaming import queries as q
from tabulon.streaming import results
from tabulon.streaming.io import read_stream

ONCE = {"availableNow": True}
ARRIVAL = {"census_rows": "rec_id", "staff": "rec_id", "text_lines": "line_id", "cust_lines": "line_id"}


def run_chunks(spark, chunks, table, folder, start):
    """Write each chunk into the feed, then run the query until it has caught
    up and stop it; the next chunk is read by a restarted query."""
    feed, out, ckpt = (os.path.join(folder, x) for x in ("feed", "out", "ckpt"))
    for chunk in chunks:
        chunk.write.mode("append").parquet(feed)
        started = start(read_stream(spark, feed, table), out, ckpt)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
            assert query.exception() is None
    return out


def table_chunks(spark, tables, table, n=3):
    df = read_table(spark, tables, table)
    col = ARRIVAL[table]
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) // n + 1
    return [df.filter((F.col(col) >= lo + i * width) & (F.col(col) < lo + (i + 1) * width)) for i in range(n)]


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


CASES = {
    "population_by_state": ("census_rows", q.start_population_by_state, results.population_by_state, census.population_by_state),
    "census_reports_once": (
        "census_rows", q.start_census_reports_once, results.census_reports_once,
        lambda s, t: census.census(s, t).distinct(),
    ),
    "census_validate": ("census_rows", q.start_census_validate, results.census_validate, census.census_validate),
    "census_daily_population": (
        "census_rows", q.start_census_daily_population, results.census_daily_population,
        census.census_daily_population,
    ),
    "line_dedupe_counts": ("text_lines", q.start_line_dedupe_counts, results.line_dedupe_counts, text.line_dedupe_counts),
    "customer_lines_validate": (
        "cust_lines", q.start_customer_lines_validate, results.customer_lines_validate,
        customers.customer_lines_validate,
    ),
    "customer_first_by_id": (
        "cust_lines", q.start_customer_first_by_id, results.customer_first_by_id,
        customers.customer_first_by_id_buckets,
    ),
    "top5_salaries": ("staff", q.start_top5_salaries, results.top5_salaries, staff.top5_salaries),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_on_odd_tables(spark, odd, out_dir, name):
    table, start, result, batch = CASES[name]
    out = run_chunks(spark, table_chunks(spark, odd, table), table, out_dir, lambda s, o, c: start(s, o, c, ONCE))
    same(result(spark, out), batch(spark, odd))


@pytest.mark.parametrize("kind", ["lookup_join", "salary_totals"])
def test_stream_static_joins(spark, odd, out_dir, kind):
    depts = read_table(spark, odd, "depts")
    if kind == "lookup_join":
        start, result, batch = q.start_staff_dept_lookup_join, results.staff_dept_lookup_join, staff.staff_dept_lookup_join
    else:
        start, result, batch = q.start_dept_salary_totals, results.dept_salary_totals, staff.dept_salary_totals
    out = run_chunks(spark, table_chunks(spark, odd, "staff"), "staff", out_dir, lambda s, o, c: start(s, depts, o, c, ONCE))
    same(result(spark, out), batch(spark, odd))


def _reports(spark, rows):
    # Made-up census reports: (rec_id, country, state, city, population, reported_at).
    return spark.createDataFrame(rows, SCHEMAS["census_rows"])


def test_daily_totals_count_late_reports_and_copies(spark, out_dir):
    t = dt.datetime(2026, 3, 20, 12, tzinfo=dt.timezone.utc)
    first = _reports(spark, [(1, "AAA", "BB", "x", 10, t), (2, "AAA", "BB", "y", None, t)])
    # Five days late, plus a redelivered copy of report 1 (copies each count here).
    second = _reports(
        spark,
        [(3, "AAA", "BB", "z", 7, t - dt.timedelta(days=5)), (1, "AAA", "BB", "x", 10, t), (4, "CCC", "DD", "w", 1, t + dt.timedelta(days=1))],
    )
    third = _reports(spark, [(5, "CCC", "DD", "v", 2, t - dt.timedelta(days=4, hours=23))])
    out = run_chunks(spark, [first, second, third], "census_rows", out_dir, lambda s, o, c: q.start_census_daily_population(s, o, c, ONCE))
    got = {r.report_day.isoformat(): (r.reports, r.total) for r in results.census_daily_population(spark, out).collect()}
    assert got == {"2026-03-15": (2, 9), "2026-03-20": (3, 20), "2026-03-21": (1, 1)}


def test_reports_once_across_restarts(spark, out_dir):
    t = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    row = (1, "AAA", "BB", "x", 5, t)
    chunks = [_reports(spark, [row, row]), _reports(spark, [row, (2, "AAA", "BB", "y", 6, t)])]
    out = run_chunks(spark, chunks, "census_rows", out_dir, lambda s, o, c: q.start_census_reports_once(s, o, c, ONCE))
    assert sorted(r.rec_id for r in results.census_reports_once(spark, out).collect()) == [1, 2]


def test_first_line_per_id_is_never_replaced(spark, out_dir):
    schema = SCHEMAS["cust_lines"]
    # Made-up customer lines; id 7 appears in both chunks, twice in the first.
    first = spark.createDataFrame([(2, "f", "b,t,p,7"), (1, "f", "a,t,p,7"), (3, "f", "c,t,p,-7")], schema)
    second = spark.createDataFrame([(4, "f", "d,t,p,7"), (5, "f", "e,t,p,8")], schema)
    out = run_chunks(spark, [first, second], "cust_lines", out_dir, lambda s, o, c: q.start_customer_first_by_id(s, o, c, ONCE))
    got = sorted(tuple(r) for r in results.customer_first_by_id(spark, out).collect())
    assert got == [(7, 0, "a,t,p,7"), (8, 0, "e,t,p,8")]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert [(r.line_id, r.reason) for r in quarantine.collect()] == [(3, "negative_id")]


def test_late_lines_still_bring_new_ids(spark, out_dir):
    # Made-up customer lines; those of the second chunk have lower line ids, and none is rejected.
    schema = SCHEMAS["cust_lines"]
    chunks = [spark.createDataFrame([(9, "f", "a,t,p,7")], schema), spark.createDataFrame([(1, "f", "b,t,p,7"), (2, "f", "c,t,p,30")], schema)]
    out = run_chunks(spark, chunks, "cust_lines", out_dir, lambda s, o, c: q.start_customer_first_by_id(s, o, c, ONCE))
    got = sorted(tuple(r) for r in results.customer_first_by_id(spark, out).collect())
    assert got == [(7, 0, "a,t,p,7"), (30, 2, "c,t,p,30")]


def test_no_rejected_line_leaves_a_readable_result(spark, out_dir):
    # Made-up customer line.
    chunk = spark.createDataFrame([(1, "f", "a,t,p,7")], SCHEMAS["cust_lines"])
    out = run_chunks(spark, [chunk], "cust_lines", out_dir, lambda s, o, c: q.start_customer_lines_validate(s, o, c, ONCE))
    assert [(r.line_id, r.status) for r in results.customer_lines_validate(spark, out).collect()] == [(1, "ok")]


def test_top_pairs_batch_replay_is_idempotent(spark, out_dir):
    out = os.path.join(out_dir, "top")
    writer = q.top_pairs_writer(out, 2)
    schema = SCHEMAS["staff"]
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up staff records.
    b0 = spark.createDataFrame([(1, "a", 1, 10, t), (2, "b", 1, 30, t)], schema)
    b1 = spark.createDataFrame([(3, "c", 1, 20, t), (4, "", 1, 99, t)], schema)
    writer(b0, 0)
    writer(b1, 1)
    writer(b1, 1)
    got = [(r.rn, r.emp_name, r.salary) for r in results.top5_salaries(spark, out, k=2).orderBy("rn").collect()]
    assert got == [(1, "b", 30.0), (2, "c", 20.0)]


def test_command_line_available_now(spark, odd, out_dir):
    from tabulon.streaming.__main__ import main

    feed, out, ckpt = (os.path.join(out_dir, x) for x in ("feed", "out", "ckpt"))
    read_table(spark, odd, "staff").write.parquet(feed)
    lookup = os.path.join(odd, "depts.parquet")
    main(["dept_salary_totals", "--source", feed, "--lookup", lookup, "--out", out, "--checkpoint", ckpt,
          "--available-now", "--state-partitions", "4"])
    same(results.dept_salary_totals(spark, out), staff.dept_salary_totals(spark, odd))


def test_changelog_compaction(spark, out_dir):
    from tabulon.streaming.io import compact_changelog, read_latest, write_batch

    log = os.path.join(out_dir, "log")
    schema = "k string, v long"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), log, 0)
    write_batch(spark.createDataFrame([("a", 2)], schema), log, 1)
    snap1 = os.path.join(out_dir, "snap1")
    compact_changelog(spark, log, ["k"], snap1)
    write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), log, 2)
    want = [("a", 2), ("b", 3), ("c", 1)]
    assert sorted(tuple(r) for r in read_latest(spark, log, ["k"]).collect()) == want
    assert sorted(tuple(r) for r in read_latest(spark, log, ["k"], snapshot=snap1).collect()) == want
    snap2 = os.path.join(out_dir, "snap2")
    compact_changelog(spark, log, ["k"], snap2, previous=snap1)
    write_batch(spark.createDataFrame([("a", 9)], schema), log, 3)
    got = sorted(tuple(r) for r in read_latest(spark, log, ["k"], snapshot=snap2).collect())
    assert got == [("a", 9), ("b", 3), ("c", 1)]


def test_rocksdb_state_store(spark, odd, out_dir):
    from tabulon.streaming.__main__ import main

    feed, out, ckpt = (os.path.join(out_dir, x) for x in ("feed", "out", "ckpt"))
    read_table(spark, odd, "text_lines").write.parquet(feed)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        main(["line_dedupe_counts", "--source", feed, "--out", out, "--checkpoint", ckpt, "--available-now",
              "--rocksdb-state", "--state-partitions", "4"])
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    same(results.line_dedupe_counts(spark, out), text.line_dedupe_counts(spark, odd))
