"""The Merkle manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabulon.llm import merkle
from tabulon.llm.merkle import build_manifest, fold, row_digest, siblings

SCHEMA = "doc_id long, source string, text string, path int, tree string, root int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root of the leaves, and per leaf its siblings from the lowest level up."""
    level, proofs, members = list(leaves), ["" for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, groups = [], []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for i, under in enumerate(members[start : start + 16]):
                for at in under:
                    proofs[at] += "".join(run[:i] + run[i + 1 :])
            above.append(sha("".join(run)))
            groups.append([at for under in members[start : start + 16] for at in under])
        level, members = above, groups
    return level[0], proofs


def expected(docs):
    groups = {}
    for doc_id, source, text in docs:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([digest for _, _, digest, _ in sorted(groups[name], key=lambda g: g[:3])]) for name in names]
    root, upper = tree([subroot for subroot, _ in trees])
    rows = []
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for (_, _, digest, doc_id), proof in zip(sorted(groups[name], key=lambda g: g[:3]), proofs):
            rows.append((doc_id, digest, subroot, root, proof + above))
    return sorted(rows, key=str)


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    docs = [(i * 7 % 1000, "big", f"text {i}") for i in range(300)]
    docs += [(2000 + i, f"s{i:02}", None if i % 3 else "é") for i in range(20)]
    docs += [(3000, None, ""), (3001, "", "A"), (None, "big", "x"), (3002, "sixteen", "x" * 200_000)]
    docs += [(4000 + i, "sixteen", "B") for i in range(15)] + [(5000 + i, "17", "c") for i in range(17)]
    docs += [(1, "twice", "same"), (1, "twice", "same"), (1, "twice", "other")]
    table = spark.createDataFrame([(*d, 1, "t", 2) for d in docs], SCHEMA)
    own = row_digest(*[F.col(c) for c in ("doc_id", "source", "text")])
    manifest = build_manifest(table, own, claimed=F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(own))
    rows = manifest.select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("proof"), fold(F.col("claimed"), F.col("path")).alias("folded")
    ).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == expected(docs)
    assert {r.doc_id for r in rows if r.folded != r.root} == {7}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(5, None, "a", 1, "", 1)], SCHEMA)
    row = build_manifest(one, F.lit("digest")).first()
    assert (row.doc_id, row.leaf, row.subroot, row.root, row.path) == (5, "digest", "digest", "digest", [])
    assert build_manifest(one.limit(0), F.lit("digest")).count() == 0
