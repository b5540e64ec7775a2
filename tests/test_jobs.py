"""Jobs write the documented text layout, order and sharding, and a rerun
replaces the previous output."""

from __future__ import annotations

import glob
import os
import re

import pytest

from pyspark.sql import functions as F

from tabulon import jobs
from tabulon.plans import census, customers, staff, text
from tests.compare import duckdb_result
from tests.files import lines_in_order, lines_of_file, part_files


def _utf8(s: str) -> bytes:
    return s.encode("utf-8")


def test_population_by_state_lines_sorted(spark, sf001, out_dir):
    out = os.path.join(out_dir, "states")
    jobs.population_by_state(spark, sf001, out)
    got = lines_in_order(out)
    rows = duckdb_result(sf001, census.POPULATION_BY_STATE_SQL)
    rows = rows.astype(object).where(rows.notna(), None)
    keyed = sorted(
        rows.itertuples(index=False),
        key=lambda r: (_utf8(r.country), r.state is None, _utf8(r.state or "")),
    )
    want = [f"{r.country}:{'null' if r.state is None else r.state}\t{'null' if r.total is None else int(r.total)}" for r in keyed]
    assert got == want
    # A rerun replaces the output instead of failing or appending.
    jobs.population_by_state(spark, sf001, out)
    assert lines_in_order(out) == want


def test_composite_key_job_same_lines(spark, sf0001, out_dir):
    a, b = os.path.join(out_dir, "a"), os.path.join(out_dir, "b")
    jobs.population_by_state(spark, sf0001, a)
    jobs.population_by_composite_key(spark, sf0001, b)
    assert lines_in_order(a) == lines_in_order(b)


def _check_sharded(out: str, shards: int, key_of) -> list[str]:
    files = part_files(out)
    assert 1 <= len(files) <= shards
    seen = {}
    everything = []
    for path in files:
        lines = lines_of_file(path)
        keys = [key_of(line) for line in lines]
        assert keys == sorted(keys), f"{path} is not sorted"
        for k in keys:
            assert seen.setdefault(k, path) == path, f"key {k!r} in two files"
        everything.extend(lines)
    return everything


def test_line_dedupe_counts_sharded(spark, sf001, out_dir):
    out = os.path.join(out_dir, "dedupe")
    jobs.line_dedupe_counts(spark, sf001, out)
    lines = _check_sharded(out, 2, lambda s: _utf8(s.rsplit("\t", 1)[0]))
    want = duckdb_result(sf001, text.LINE_DEDUPE_COUNTS_SQL)
    assert sorted(lines) == sorted(f"{r.line}\t{r.n}" for r in want.itertuples())


def _state_line_keys(tables_dir: str) -> dict[str, tuple]:
    rows = duckdb_result(tables_dir, census.POPULATION_BY_STATE_SQL)
    rows = rows.astype(object).where(rows.notna(), None)
    return {
        f"{r.country}:{'null' if r.state is None else r.state}\t{'null' if r.total is None else int(r.total)}": (
            _utf8(r.country),
            r.state is None,
            _utf8(r.state or ""),
        )
        for r in rows.itertuples(index=False)
    }


def test_census_hash_sharded_export(spark, sf001, out_dir):
    out = os.path.join(out_dir, "export")
    jobs.census_hash_sharded_export(spark, sf001, out, shards=3)
    keys = _state_line_keys(sf001)
    lines = _check_sharded(out, 3, lambda s: keys[s])
    assert sorted(lines) == sorted(keys)
    # The reported shard column names the file each key was written to.
    shards = census.census_hash_sharded_export(spark, sf001, shards=3).collect()
    shard_of_line = {
        f"{r.country}:{'null' if r.state is None else r.state}\t{'null' if r.total is None else r.total}": r.shard
        for r in shards
    }
    for path in part_files(out):
        number = int(os.path.basename(path).split("-")[1])
        assert {shard_of_line[line] for line in lines_of_file(path)} == {number}


def test_top5_salaries_lines(spark, sf001, out_dir):
    out = os.path.join(out_dir, "top")
    jobs.top5_salaries(spark, sf001, out)
    want = duckdb_result(sf001, staff.TOP5_SALARIES_SQL)
    got = lines_in_order(out)
    assert len(got) == 5
    for line, row in zip(got, want.itertuples()):
        name, salary = line.rsplit(":", 1)
        assert name == row.emp_name and float(salary) == row.salary
        assert "." in salary or "E" in salary


def test_staff_by_salary_desc_total_order(spark, sf001, out_dir):
    out = os.path.join(out_dir, "sorted")
    jobs.staff_by_salary_desc(spark, sf001, out)
    got = lines_in_order(out)
    want = duckdb_result(sf001, staff.STAFF_BY_SALARY_DESC_SQL).sort_values("pos")
    want = want.astype(object).where(want.notna(), None)
    assert got == [f"{r.emp_name},{'null' if r.salary is None else int(r.salary)}" for r in want.itertuples()]


def test_census_by_population_desc_total_order(spark, sf001, out_dir):
    out = os.path.join(out_dir, "sorted")
    jobs.census_by_population_desc(spark, sf001, out)
    got = lines_in_order(out)
    assert len(got) == 39140
    pops = [line.rsplit(",", 1)[1] for line in got]
    values = [int(p) for p in pops if p != "null"]
    assert values == sorted(values, reverse=True)
    assert all(p == "null" for p in pops[len(values):])


def test_lookup_join_text_order(spark, sf001, out_dir):
    out = os.path.join(out_dir, "lookup")
    jobs.staff_dept_lookup_join(spark, sf001, out)
    got = lines_in_order(out)
    keys = [_utf8(line.split("\t", 1)[0]) for line in got]
    assert keys == sorted(keys)
    assert len(got) == duckdb_result(sf001, staff.STAFF_DEPT_LOOKUP_JOIN_SQL).shape[0]


def test_left_join_numeric_order(spark, sf001, out_dir):
    out = os.path.join(out_dir, "left")
    jobs.staff_dept_left_join(spark, sf001, out)
    got = lines_in_order(out)
    ids = [line.split(",", 1)[0] for line in got]
    numbers = [int(i) for i in ids if i != "null"]
    assert numbers == sorted(numbers)
    assert all(i == "null" for i in ids[len(numbers):])
    assert len(got) == duckdb_result(sf001, staff.STAFF_DEPT_LEFT_JOIN_SQL).shape[0]


def test_salary_mean_line(spark, sf001, out_dir):
    out = os.path.join(out_dir, "mean")
    jobs.salary_mean_truncated(spark, sf001, out)
    want = duckdb_result(sf001, staff.SALARY_MEAN_TRUNCATED_SQL).iloc[0]
    assert lines_in_order(out) == [f"{want.n}\t{want['mean']}"]


def test_customer_buckets_layout(spark, sf001, out_dir):
    out = os.path.join(out_dir, "cust")
    jobs.customer_first_by_id_buckets(spark, sf001, out)
    folders = sorted(glob.glob(os.path.join(out, "buckets", "bucket=*")))
    total = 0
    for folder in folders:
        bucket = int(folder.rsplit("=", 1)[1])
        files = part_files(folder)
        assert len(files) == 1, "a bucket is written by one task"
        ids = [int(line.split("\t", 1)[0]) for line in lines_of_file(files[0])]
        assert ids == sorted(ids) and all(i // 12 == bucket for i in ids)
        total += len(ids)
    want = duckdb_result(sf001, customers.CUSTOMER_FIRST_BY_ID_BUCKETS_SQL)
    assert total == len(want)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(quarantine.columns) == {"line_id", "src_file", "line", "reason"}
    status = duckdb_result(sf001, customers.CUSTOMER_LINES_VALIDATE_SQL)
    assert quarantine.count() == int((status.status != "ok").sum())


def test_customer_validate_outputs(spark, sf001, out_dir):
    out = os.path.join(out_dir, "validate")
    jobs.customer_lines_validate(spark, sf001, out)
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    rejected = spark.read.parquet(os.path.join(out, "quarantine"))
    assert dict(accepted.dtypes)["customer_id"] == "int"
    assert accepted.count() + rejected.count() == 10000
    assert rejected.filter(F.col("status") == "ok").count() == 0


def test_census_validate_outputs(spark, sf001, out_dir):
    out = os.path.join(out_dir, "census")
    jobs.census_validate(spark, sf001, out)
    written = spark.read.parquet(out)
    clean = written.filter(F.col("outcome") == "clean")
    assert clean.filter(F.col("problem") != "ok").count() == 0
    assert written.count() == written.select("rec_id").distinct().count()
    want = duckdb_result(sf001, census.CENSUS_VALIDATE_SQL)
    assert clean.count() == int((want.problem == "ok").sum())


def test_staff_records_once_table(spark, sf001, out_dir):
    out = os.path.join(out_dir, "once")
    jobs.staff_records_once(spark, sf001, out)
    jobs.staff_records_once(spark, sf001, out)
    table = spark.read.parquet(out)
    assert table.count() == table.select("rec_id").distinct().count() == 20000


def test_command_line_runs_a_job(spark, sf0001, out_dir):
    from tabulon.jobs.__main__ import main

    out = os.path.join(out_dir, "cli")
    main(["salary_mean_truncated", "--tables", sf0001, "--out", out])
    want = duckdb_result(sf0001, staff.SALARY_MEAN_TRUNCATED_SQL).iloc[0]
    assert lines_in_order(out) == [f"{want.n}\t{want['mean']}"]


def test_command_line_options_reach_their_jobs(spark, sf0001, out_dir):
    from tabulon.jobs.__main__ import main

    top, sharded = os.path.join(out_dir, "top"), os.path.join(out_dir, "sharded")
    main(["top5_salaries", "--tables", sf0001, "--out", top, "--k", "2"])
    assert len(lines_in_order(top)) == 2
    main(["line_dedupe_counts", "--tables", sf0001, "--out", sharded, "--shards", "5"])
    assert len(part_files(sharded)) == 5
    for wrong in (["--width", "3"], ["--k", "0"]):
        with pytest.raises(SystemExit):
            main(["top5_salaries", "--tables", sf0001, "--out", top, *wrong])


def test_merge_command_line_is_idempotent(spark, odd, out_dir):
    from tabulon.jobs.__main__ import main
    from tabulon.plans.merge import read_city_table

    table = os.path.join(out_dir, "cities")
    main(["city_latest_population_merge", "--tables", odd, "--out", table, "--version", "1"])
    main(["city_latest_population_merge", "--tables", odd, "--out", table, "--version", "2"])
    got = read_city_table(spark, table, 2)
    want = census.city_latest_population(spark, odd)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_period_and_group_jobs_write_their_tables(spark, sf0001, out_dir):
    from tabulon.jobs.__main__ import main
    from tabulon.plans.periods import read_periods

    main(["city_population_periods", "--tables", sf0001, "--out", f"{out_dir}/periods", "--version", "1"])
    reports = read_periods(spark, f"{out_dir}/periods").agg({"reports": "sum"}).first()[0]
    assert reports == census.census(spark, sf0001).select("rec_id").distinct().count()
    with pytest.raises(SystemExit):
        main(["city_population_periods", "--tables", sf0001, "--out", f"{out_dir}/periods"])
    main(["customer_phone_groups", "--tables", sf0001, "--out", f"{out_dir}/groups"])
    groups = spark.read.parquet(f"{out_dir}/groups")
    assert groups.filter("group_id = customer_id").agg({"customers": "sum"}).first()[0] == groups.count() > 0


def test_merge_needs_the_version_before(spark, sf0001, out_dir):
    from pyspark.errors import AnalysisException

    from tabulon.plans.merge import merge_city_batch, read_city_table
    from tabulon.sources.tables import read_table

    reports = read_table(spark, sf0001, "census_rows")
    merge_city_batch(spark, out_dir, reports.limit(0), 1)
    merge_city_batch(spark, out_dir, reports, 2)
    cities = read_city_table(spark, out_dir, 2).count()
    merge_city_batch(spark, out_dir, reports.limit(0), 3)
    merge_city_batch(spark, out_dir, reports.limit(0), 3)
    assert read_city_table(spark, out_dir, 3).count() == cities > 0
    with pytest.raises(AnalysisException):
        merge_city_batch(spark, out_dir, reports, 5)


def test_missing_column_is_an_error(spark, sf0001, out_dir):
    from tabulon.sources.tables import read_table

    read_table(spark, sf0001, "staff").withColumnRenamed("salary", "pay").write.parquet(f"{out_dir}/staff.parquet")
    with pytest.raises(ValueError, match="salary"):
        read_table(spark, out_dir, "staff")


def test_large_keys_and_empty_values(spark):
    from pyspark.sql import functions as F

    from tabulon.operators.sketches import distinct_estimate
    from tabulon.sinks.text import bucket_of

    row = spark.range(1).select(bucket_of(F.lit(2**53 - 1), 2**33).alias("b")).first()
    assert row.b == (2**53 - 1) // 2**33
    blank = spark.createDataFrame([("",), ("",), (None,)], "line string")
    assert blank.agg(distinct_estimate("line")).first()[0] == 1


def test_secondary_sort_keeps_each_customer_in_one_file(spark, sf001, out_dir):
    out = os.path.join(out_dir, "records")
    for _ in range(2):  # a rerun replaces the output
        jobs.customer_records_secondary_sort(spark, sf001, out)
    wanted = duckdb_result(sf001, f"{customers.CUSTOMER_RECORDS_SECONDARY_SORT_SQL} ORDER BY customer_id, seq")
    assert lines_in_order(out) == [f"{r.customer_id}\t{r.line}" for r in wanted.itertuples()]
    owners = [{line.split("\t")[0] for line in lines_of_file(path)} for path in part_files(out)]
    assert sum(map(len, owners)) == wanted.customer_id.nunique()


def test_publishable_population_and_its_quarantine(spark, sf001, out_dir):
    jobs.census_publish_population(spark, sf001, out_dir)
    totals = duckdb_result(sf001, f"SELECT * FROM ({census.CENSUS_PUBLISH_POPULATION_SQL}) ORDER BY country, state")
    assert lines_in_order(f"{out_dir}/states") == [f"{r.country}:{r.state}\t{r.total}" for r in totals.itertuples()]
    flawed = spark.read.parquet(f"{out_dir}/quarantine")
    assert flawed.count() == flawed.select("rec_id").distinct().count() > 0
    assert flawed.filter("problem NOT IN ('bad_country', 'bad_state', 'bad_population')").count() == 0


def test_first_lines_of_text_files(spark, odd, out_dir):
    jobs.customer_first_by_id_file_order(spark, odd, out_dir)
    first = duckdb_result(odd, f"SELECT * FROM ({customers.CUSTOMER_FIRST_BY_ID_FILE_ORDER_SQL}) ORDER BY customer_id")
    assert lines_in_order(f"{out_dir}/first") == [f"{r.customer_id}\t{r.line}" for r in first.itertuples()]
    rejected = spark.read.parquet(f"{out_dir}/quarantine").count()
    total = duckdb_result(odd, f"SELECT count(*) AS n FROM ({customers.CUSTOMER_FILE_LINES_SQL})").n[0]
    valid = duckdb_result(odd, f"SELECT count(*) AS n FROM ({customers.VALID_CUSTOMER_FILE_LINES_SQL})").n[0]
    assert rejected == total - valid > 0


def test_text_key_join_reports_short_lines(spark, odd, out_dir):
    jobs.staff_lookup_join_text_keys(spark, odd, out_dir)
    joined = duckdb_result(odd, staff.STAFF_LOOKUP_JOIN_TEXT_KEYS_SQL)
    rows = sorted((_utf8(r.dept_id), _utf8("\t".join(r))) for r in joined.itertuples(index=False))
    assert [_utf8(line) for line in lines_in_order(f"{out_dir}/joined")] == [line for _, line in rows]
    trimmed = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    for name, table, line in (("staff", "staff_lines", trimmed), ("depts", "dept_lines", "line")):
        rejected = spark.read.parquet(f"{out_dir}/rejected_{name}").count()
        short = f"SELECT count(*) AS n FROM {table} WHERE regexp_replace({line}, ',+$', '') NOT LIKE '%,%'"
        assert rejected == duckdb_result(odd, short).n[0] > 0


def test_register_lookup_reports_invalid_lines(spark, odd, out_dir):
    jobs.customer_register_lookup(spark, odd, out_dir)
    towns = spark.read.parquet(f"{out_dir}/towns").count()
    lines = duckdb_result(odd, "SELECT count(*) AS n FROM cust_lines").n[0]
    assert towns + spark.read.parquet(f"{out_dir}/rejected_records").count() == lines
    assert spark.read.parquet(f"{out_dir}/rejected_register").filter("reason IS NULL").count() == 0


def test_word_index_finds_the_lines_of_a_word(spark, sf0001, out_dir):
    for _ in range(2):  # a second run replaces the first
        jobs.text_word_index(spark, sf0001, out_dir)
    lines = text.text_lines(spark, sf0001).collect()
    found = text.lines_with_word(spark, out_dir, "ok").collect()
    want = {r.line_id: n for r in lines if (n := re.split(r"[\x00-\x20]+", r.line).count("ok"))}
    assert want and {r.line_id: r.n for r in found} == want and len(found) == len(want)


def test_reconciled_staff_lines_add_up(spark, odd, out_dir):
    jobs.staff_sources_reconcile(spark, odd, out_dir)
    used = spark.read.parquet(f"{out_dir}/counts").agg({"lines": "sum"}).first()[0]
    rejected = spark.read.parquet(f"{out_dir}/rejected_lines")
    assert used + rejected.count() == spark.read.parquet(f"{odd}/staff_lines.parquet").count()
    assert rejected.filter("reason IS NULL").count() == 0
