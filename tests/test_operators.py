"""Edge cases of the operators on small rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabulon.jobs import textfiles
from tabulon.operators import (
    agg_average_of_averages,
    agg_dedupe_count,
    agg_first_per_key,
    agg_group_sum,
    agg_int_average,
    agg_last_per_key,
    agg_rollup_sum,
    filter_nonempty,
    join_broadcast_lookup,
    join_labels,
    join_shuffle_left,
    project_format,
    project_key_record,
    topk_global,
    topk_per_group,
    union_tagged,
    with_position,
    with_position_in_key,
)
from tabulon.operators import joins
from tabulon.sinks import sink_hash_sharded, sink_range_bucketed
from tabulon.sinks.tables import sink_checked
from tabulon.sinks.text import key_value_line
from tabulon.sources import Field, lines_of_files, parsed_rows, rejected_lines, scan_delimited, scan_delimited_checked
from tests.files import lines_in_order, lines_of_file, part_files


def lines_df(spark, *lines, partitions=1):
    return spark.createDataFrame([(x,) for x in lines], "line string").repartition(partitions)


@pytest.mark.parametrize("line", ["a", "a,", "a, 1", "a,1.5", "a,2147483648", '"a,b",1', "a,١"])
def test_strict_int_field_rejects(spark, line):
    df = scan_delimited(lines_df(spark, line), [Field("v", 1, "int")])
    with pytest.raises(PySparkException):
        df.collect()


def test_strict_int_field_accepts_sign_and_zeros(spark):
    df = scan_delimited(lines_df(spark, "a,+07,extra", "b,-3"), [Field("name", 0), Field("v", 1, "int")])
    assert sorted(r.v for r in df.collect()) == [-3, 7]


def test_trailing_empty_fields_dropped(spark):
    df = scan_delimited(lines_df(spark, "a,1,,"), [Field("v", 1, "long")])
    assert df.first().v == 1
    with pytest.raises(PySparkException):
        scan_delimited(lines_df(spark, "a,1,,"), [Field("v", 2)]).collect()


def test_group_sum_widens_to_64_bits(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 1), ("n", None)], "k string, v int")
    got = {r.k: r.total for r in agg_group_sum(df, ["k"], "v").collect()}
    assert got == {"k": 2147483648, "n": None}


def test_int_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-3,), (-4,)], "v long")
    assert [tuple(r) for r in agg_int_average(df, "v").collect()] == [(2, -3)]
    empty = spark.createDataFrame([], "v long")
    assert agg_int_average(empty, "v").count() == 0


def test_average_of_averages(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 100)], "g string, v long")
    assert [tuple(r) for r in agg_int_average(df, "v").collect()] == [(4, 26)]
    assert [tuple(r) for r in agg_average_of_averages(df, "g", "v").collect()] == [(2, 51)]


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "y"), (1, 9, "z"), (2, 1, "w")], "k int, o int, v string")
    first = {r.k: r.v for r in agg_first_per_key(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in agg_last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {1: "y", 2: "w"} and last == {1: "z", 2: "w"}


def test_filter_nonempty_keeps_spaces(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "s string")
    assert [r.s for r in filter_nonempty(df, "s").collect()] == [" "]


def test_format_prints_null_and_doubles(spark):
    df = spark.createDataFrame([(1, 1.0e7, None)], "a long, b double, c string")
    assert project_format(df, ["a", "b", "c"]).first().line == "1,1.0E7,null"


def test_key_record_keeps_line(spark):
    df = project_key_record(lines_df(spark, "x,y,z,12"), 3)
    assert tuple(df.first()) == (12, "x,y,z,12")


def _lookup(spark, rows):
    return spark.createDataFrame(rows, "pos int, k string, label string")


def test_lookup_last_wins_then_empty_is_a_miss(spark):
    facts = spark.createDataFrame([("a", "1"), ("a", "1")], "name string, k string")
    newer = join_broadcast_lookup(facts, _lookup(spark, [(1, "1", "Old"), (2, "1", "New")]), "k", "label", ["pos"])
    assert [r.label for r in newer.collect()] == ["New", "New"]
    blanked = join_broadcast_lookup(facts, _lookup(spark, [(1, "1", "Old"), (2, "1", "")]), "k", "label", ["pos"])
    assert blanked.count() == 0


def test_left_join_keeps_empty_label_and_unmatched(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 7), ("c", None)], "name string, k long")
    right = spark.createDataFrame([(1, 1, "Old"), (2, 1, ""), (3, 9, "Only right")], "pos int, k long, label string")
    for strategy in ("auto", "shuffle"):
        got = sorted(
            (tuple(r) for r in join_shuffle_left(left, right, "k", "name", "label", ["pos"], strategy).collect()),
            key=str,
        )
        assert got == sorted([(1, "a", ""), (7, "b", None), (None, "c", None)], key=str)


def test_lookup_line_without_label_fails(spark, out_dir):
    facts = os.path.join(out_dir, "e.csv")
    lookup = os.path.join(out_dir, "d.csv")
    with open(facts, "w") as fh:
        fh.write("a,1\n")
    with open(lookup, "w") as fh:
        fh.write("1,\n")
    with pytest.raises(PySparkException):
        textfiles.lookup_join_job(spark, facts, lookup, os.path.join(out_dir, "out"))


def test_lookup_keys_compare_as_text(spark, out_dir):
    facts = os.path.join(out_dir, "e.csv")
    lookup = os.path.join(out_dir, "d.csv")
    with open(facts, "w") as fh:
        fh.write("a,01\nb,1\n")
    with open(lookup, "w") as fh:
        fh.write(" 1,Padded\n1,D\n")
    out = os.path.join(out_dir, "out")
    textfiles.lookup_join_job(spark, facts, lookup, out)
    assert lines_in_order(out) == ["1\tb\tD"]
    textfiles.left_join_job(spark, facts, lookup, out)
    # Parsed keys: 01 = 1, and the padded lookup line is trimmed; the later line wins.
    assert lines_in_order(out) == ["1,a,D", "1,b,D"]


def test_topk_distinct_over_partitions(spark):
    rows = [(n, 1.0) for n in "fedcba" for _ in range(2)]
    df = spark.createDataFrame(rows, "name string, score double").repartition(5)
    assert [r.name for r in topk_global(df, "name", "score", 5).orderBy("rn").collect()] == list("abcde")


def test_topk_per_group_hot_group(spark):
    rows = [("hot", f"n{i % 50}", float(i % 50)) for i in range(5000)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, name string, score double").repartition(7)
    got = topk_per_group(df, "g", "name", "score", 3).orderBy("g", "rn").collect()
    assert [(r.g, r.rn, r.name) for r in got] == [
        ("cold", 1, "x"), ("hot", 1, "n49"), ("hot", 2, "n48"), ("hot", 3, "n47"),
    ]


def test_union_tagged(spark):
    a = spark.createDataFrame([(1, "x")], "k long, name string")
    b = spark.createDataFrame([(1, "L"), (2, "M")], "k long, label string")
    got = sorted((tuple(r) for r in union_tagged(a, b).select("k", "name", "label", "tag").collect()), key=str)
    assert got == sorted([(1, None, "L", 1), (1, "x", None, 0), (2, None, "M", 1)], key=str)


def test_rollup_levels(spark):
    df = spark.createDataFrame([("A", "x", 1), ("A", None, 2), ("B", "y", None)], "c string, s string, v int")
    got = sorted((tuple(r) for r in agg_rollup_sum(df, ["c", "s"], "v").collect()), key=str)
    assert got == sorted(
        [(2, "A", "x", 1), (2, "A", None, 2), (2, "B", "y", None), (1, "A", None, 3), (1, "B", None, None), (0, None, None, 3)],
        key=str,
    )


def test_hash_sharded_files(spark, out_dir):
    df = spark.createDataFrame([(f"k{i % 37}", i) for i in range(2000)], "k string, v long").repartition(9)
    counts = agg_dedupe_count(df, "k")
    out = os.path.join(out_dir, "sharded")
    sink_hash_sharded(counts, out, ["k"], key_value_line("k", "n"), n=2)
    seen = {}
    for p in part_files(out):
        keys = [line.split("\t")[0] for line in lines_of_file(p)]
        assert keys == sorted(keys)
        for k in keys:
            assert seen.setdefault(k, p) == p
    assert len(seen) == 37 and len(part_files(out)) <= 2
    with pytest.raises(PySparkException):
        sink_hash_sharded(counts, out, ["k"], key_value_line("k", "n"), n=2)


def test_range_buckets(spark, out_dir):
    df = spark.createDataFrame([(144, "a"), (0, "b"), (11, "c")], "k int, line string")
    out = os.path.join(out_dir, "buckets")
    sink_range_bucketed(df, out, "k", key_value_line("k", "line"))
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=12"]
    assert lines_in_order(os.path.join(out, "bucket=0")) == ["0\tb", "11\tc"]
    negative = spark.createDataFrame([(-1, "x")], "k int, line string")
    with pytest.raises(PySparkException):
        sink_range_bucketed(negative, os.path.join(out_dir, "neg"), "k", key_value_line("k", "line"))


def test_positions_are_dense_and_ordered(spark):
    rows = [(i % 97, i) for i in range(3000)] + [(None, 5000), (5, 1)]
    df = spark.createDataFrame(rows, "v int, id long").repartition(6)
    got = with_position(df, [F.col("v").desc_nulls_last(), F.col("id").asc()]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.v, r.id) for r in got] == expected


@pytest.mark.parametrize("partitions", [1, 9])
def test_positions_in_key_with_a_hot_key(spark, partitions):
    rows = [("hot", 1, i * 37 % 1000) for i in range(1000)] + [(k, n, i) for k in ("a", None, "z") for n in (None, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, n int, id long").repartition(4)
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = [tuple(r) for r in with_position_in_key(df, ["k", "n"], ["id"]).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = []
    for key in {r[:2] for r in rows}:
        want += [(*key, i, seq) for seq, i in enumerate(sorted(r[2] for r in rows if r[:2] == key), 1)]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [("a", i) for i in range(-50, 51)] + [("b", 7)] * 5
    df = spark.createDataFrame(rows, "g string, v long").repartition(partitions)
    assert [tuple(r) for r in agg_int_average(df, "v").collect()] == [(106, 0)]
    assert [tuple(r) for r in agg_average_of_averages(df, "g", "v").collect()] == [(2, 3)]


def test_topk_with_few_scores_keeps_null_scores_last(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", None), ("c", 2.0), ("d", None), ("a", 2.0)], "name string, score double")
    got = [(r.rn, r.name, r.score) for r in topk_global(df, "name", "score", 3).orderBy("rn").collect()]
    assert got == [(1, "a", 2.0), (2, "c", 2.0), (3, "b", None)]
    only_nulls = spark.createDataFrame([("x", None)], "name string, score double")
    assert [r.name for r in topk_global(only_nulls, "name", "score", 2).collect()] == ["x"]
    empty = spark.createDataFrame([], "name string, score double")
    assert topk_global(empty, "name", "score", 2).count() == 0


def test_lines_of_whole_files(spark):
    files = {"lf": "a\n\nb\n", "crlf": "a\r\nb", "cr": "a\rb\r\r", "empty": "", "blank": "\n", "none": None}
    df = spark.createDataFrame(list(files.items()), "name string, content string")
    got = {}
    for r in lines_of_files(df).orderBy("name", "line_no").collect():
        got.setdefault(r.name, []).append(r.line)
    assert got == {"lf": ["a", "", "b"], "crlf": ["a", "b"], "cr": ["a", "b", ""], "blank": [""]}


def test_checked_scan_keeps_what_it_cannot_parse(spark, out_dir):
    lines = ["a,1,2.5", "b", "", "c,x,1", "d,2147483648,1", "e,-7,.5,extra", "f,1,1e", "g,1,,", "a,1,2.5"]
    df = spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    checked = scan_delimited_checked(df, [Field("name", 0), Field("n", 1, "int"), Field("x", 2, "double")], keep=["id"])
    assert sorted(tuple(r) for r in parsed_rows(checked).collect()) == [(0, "a", 1, 2.5), (5, "e", -7, 0.5), (8, "a", 1, 2.5)]
    problems = {r.id: r.problem for r in rejected_lines(checked, ["id"]).collect()}
    assert problems == {
        1: "no field 1 (n)",
        2: "no field 1 (n)",
        3: "field 1 (n) is not a valid int",
        4: "field 1 (n) is not a valid int",
        6: "field 2 (x) is not a valid double",
        7: "no field 2 (x)",
    }
    sink_checked(checked, f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows").groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in written} == {"parsed": 3, "rejected": 6}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_spread_when_the_lookup_is_large(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    keys = [7] * 400 + [None] * 300 + [8] * 40 + list(range(100, 600))
    facts = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(8, "i")
    labels = spark.createDataFrame([(k, f"l{k}") for k in [7, *range(50, 500)]], "k int, label string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join_labels(facts, labels, "k", how, max_rows=10)
        rows = joined.select("k", "i", "label", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    known = {7, *range(50, 500)}
    want = [(k, i, f"l{k}" if k in known else None) for i, k in enumerate(keys) if how == "left" or k in known]
    assert sorted(((r.k, r.i, r.label) for r in rows), key=str) == sorted(want, key=str)
    most = Counter(r.task for r in rows).most_common(1)[0][1]
    assert most < len(rows) / 3


@pytest.mark.parametrize("sign", [1, -1])
def test_means_of_sums_beyond_64_bits(spark, sign):
    values = [2**63 - 1, 2**63 - 2, 2**63 - 4]
    df = spark.createDataFrame([("a" if i else "b", sign * v) for i, v in enumerate(values)], "g string, v long")
    assert [tuple(r) for r in agg_int_average(df, "v").collect()] == [(3, sign * (sum(values) // 3))]
    groups = [values[0], (values[1] + values[2]) // 2]
    assert [tuple(r) for r in agg_average_of_averages(df, "g", "v").collect()] == [(2, sign * (sum(groups) // 2))]
