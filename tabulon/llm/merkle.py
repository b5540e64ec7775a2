"""A Merkle tree over a table, so that each row can be checked against one digest.

The rows of a group are the leaves of its tree, in the order of their ids.  Every
16 neighbours are hashed into a parent, level by level, until one node remains; the
groups' roots are hashed into the root of the table in the same way.  A row's
proof is its neighbours' digests on the way up.

The digits of a leaf's rank, to base 16, say where it stands.  Within a block of
three digits they are grouped away one after the other, each parent holding its
children as nested structs.  A block is thus one row of at most 4096 leaves, and
unfolding it again gives the proofs.  The blocks are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.joins import broadcast_if_small
from tabulon.operators.ordering import with_position, with_position_in_key
from tabulon.session import fresh_dir

RUN = 16
LEVELS = 3
#: Most rows of paths to broadcast; one takes some 10 kB.
MOST_PATHS = 10_000


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its number of bytes and a colon, null as ``-``."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(t, F.lit("-")) for t in sized]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks (``tree``, ``at``, ``node``) of the nodes ``tree``, ``at``, ``node``.

    A tree that is down to one node grows no further, so that node stays as it is.
    """
    digits = [f"digit{level}" for level in range(LEVELS)]
    places = [F.expr(f"int(at div {RUN**level} % {RUN})").alias(d) for level, d in enumerate(digits)]
    rows = nodes.select("tree", F.expr(f"at div {RUN**LEVELS}").alias("block"), *places, "node")
    rows = rows.repartition("tree", "block")  # serves all the groupings below
    for level, digit in enumerate(digits):
        above = ["block", *digits[level + 1 :]]
        rows = rows.groupBy("tree", *above).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("run"))
        children = F.col("run.node")
        alone = (F.size("run") == 1) & (sum((F.col(a) for a in above), F.lit(0)) == 0)
        digest = F.when(alone, children[0]["digest"]).otherwise(F.sha2(_joined(children), 256))
        rows = rows.select("tree", *above, F.struct(digest.alias("digest"), children.alias("children")).alias("node"))
    return rows.withColumnRenamed("block", "at")


def _unfold(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes that ``_nest`` got (``node``), each with its ``path`` to the root, lowest step first."""
    rows = blocks.select("node", "path", *carried)
    for _ in range(LEVELS):
        children = F.col("node.children")

        def with_step(child: Column, i: Column) -> Column:
            before, after = F.slice(children, F.lit(1), i), F.slice(children, i + 2, F.lit(RUN))
            return F.struct(child.alias("node"), F.struct(_joined(before).alias("before"), _joined(after).alias("after")).alias("step"))

        grown = F.col("node.digest") != children[0]["digest"]
        rows = rows.select(F.explode(F.transform(children, with_step)).alias("child"), grown.alias("grown"), "path", *carried)
        path = F.when(F.col("grown"), F.concat(F.array("child.step"), F.col("path"))).otherwise(F.col("path"))
        rows = rows.select("child.node", path.alias("path"), *carried)
    return rows


def build_manifest(docs: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "source", claimed: Column | None = None) -> DataFrame:
    """Per row of ``docs`` its id, ``leaf`` (its ``digest``), the ``subroot`` of its
    group, the ``root`` of the table and its proof.

    ``path`` holds the proof's steps, lowest first, each with the neighbours'
    digests ``before`` and ``after``.  Use :func:`fold` and :func:`siblings` on it.
    ``claimed`` is a digest to be checked, if it isn't the row's own, and is passed
    on.  Groups are ordered by their bytes, null first, and so are ids.  Rows that
    repeat an id are ordered by their digests, and all stay.  An empty table has
    an empty manifest.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "merkle")
    group = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree")
    other = F.lit(None).cast("string") if claimed is None else F.nullif(claimed, digest)
    leaves = docs.select(tree, F.col(id_col).alias("id"), digest.alias("leaf"), other.alias("claimed"))
    leaves.write.parquet(f"{folder}/leaves")
    ranked = with_position_in_key(spark.read.parquet(f"{folder}/leaves"), ["tree"], ["id", "leaf"], "rank")
    node = F.struct(F.col("leaf").alias("digest"), "id", "claimed").alias("node")
    nodes = ranked.select("tree", (F.col("rank") - 1).alias("at"), node)

    rounds, whole = [], False
    while True:
        path = f"{folder}/{len(rounds)}"
        _nest(nodes).write.parquet(path)
        blocks = spark.read.parquet(path)
        rounds.append((blocks, whole))
        up = F.struct("node.digest", "tree", "at").alias("node")
        last = blocks.agg(F.max("at")).first()[0] or 0
        if last:
            nodes = blocks.select("tree", "at", up)
        elif not whole:  # every group is down to its root; these are the leaves of the table's tree
            roots = with_position(blocks.select("tree", "at", up), [F.col("tree")])
            nodes, whole = roots.select(F.lit("").alias("tree"), (F.col("pos") - 1).alias("at"), "node"), True
        else:
            break

    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    top = blocks.select("node", no_steps.alias("path"), F.col("node.digest").alias("root"))
    carried, found = ["root"], _unfold(top, ["root"])
    for (blocks, whole), (_, above_whole) in zip(rounds[-2::-1], rounds[:0:-1]):
        if above_whole and not whole:
            found, carried = found.withColumn("subroot", F.col("node.digest")), ["root", "subroot"]
        paths = found.select("node.tree", "node.at", "path", *carried)
        found = _unfold(blocks.join(broadcast_if_small(paths, MOST_PATHS), ["tree", "at"]), carried)
    return found.select(
        F.col("node.id").alias(id_col), F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        F.coalesce("node.claimed", "node.digest").alias("claimed"),
    )


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.reduce(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf's neighbours up, each level from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
