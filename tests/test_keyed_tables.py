"""Keyed tables: merging rewrites only touched buckets, and a merge that stops loses nothing."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabulon.sinks import keyed
from tabulon.sinks.keyed import merge_keyed, read_keyed

SCHEMA = "k string, n int, at int, v string"
KEYS = ["k", "n"]


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merges_agree_with_a_dictionary(spark, out_dir):
    batches = [
        [("a", 1, 5, "first"), ("a", 1, 7, "newer"), (None, None, 1, "null key"), *[(f"k{i}", i, 1, None) for i in range(50)]],
        [("a", 1, 6, "late"), ("k3", 3, 2, "changed"), ("b", None, 1, "new")],
        [],
        [(None, None, 2, None), ("k3", 3, 2, "changed")],
    ]
    want = {}
    for version, batch in enumerate(batches, 1):
        for _ in range(2):  # merging again changes nothing
            merge_keyed(spark.createDataFrame(batch, SCHEMA), out_dir, version, KEYS, ["at", "v"], buckets=16)
        for row in batch:
            best = want.get(row[:2])
            if best is None or (row[2], row[3] or "") > (best[2], best[3] or ""):
                want[row[:2]] = row
        assert contents(read_keyed(spark, out_dir)) == sorted(want.values(), key=str)
    assert read_keyed(spark, out_dir, 1).filter("k = 'b'").count() == 0
    rewritten = {v: len(glob.glob(f"{out_dir}/rows/version={v}/bucket=*")) for v in (1, 2, 3, 4)}
    assert rewritten[1] > 10 and 1 <= rewritten[2] <= 3 and rewritten[3] == 0 and 1 <= rewritten[4] <= 2


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, out_dir, monkeypatch):
    merge_keyed(spark.createDataFrame([("a", 1, 1, "old"), ("b", 1, 1, "b")], SCHEMA), out_dir, 1, KEYS)
    before, write = contents(read_keyed(spark, out_dir)), keyed._write_line
    changes = spark.createDataFrame([("a", 1, 0, "replaced")], SCHEMA)
    for step in ("manifests", "latest"):

        def stop(spark, line, path, step=step):
            if step in path:
                raise RuntimeError("stopped")
            write(spark, line, path)

        monkeypatch.setattr(keyed, "_write_line", stop)
        with pytest.raises(RuntimeError):
            merge_keyed(changes, out_dir, 2, KEYS)
        assert contents(read_keyed(spark, out_dir)) == before
    monkeypatch.undo()
    merge_keyed(changes, out_dir, 2, KEYS)
    assert contents(read_keyed(spark, out_dir)) == [("a", 1, 0, "replaced"), ("b", 1, 1, "b")]


def test_missing_versions_are_errors(spark, out_dir):
    rows = spark.range(3).select(F.col("id"), F.lit(1).alias("v"))
    with pytest.raises(AnalysisException):
        merge_keyed(rows, f"{out_dir}/t", 2, ["id"])
    with pytest.raises(AnalysisException):
        read_keyed(spark, f"{out_dir}/t")
    merge_keyed(rows.limit(0), f"{out_dir}/t", 1, ["id"])
    assert read_keyed(spark, f"{out_dir}/t").count() == 0
