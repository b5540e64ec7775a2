"""Removal of lines that recur across documents, found by a log-template tree.

Lines are parsed as log messages are.  Words with digits are variable fields.
A tree of fixed depth sorts the lines by their number of words, then by their
leading words.  In a leaf, the most frequent lines become templates first, and
lines that differ from one in few words belong to it, with the differing words
as further variable fields.  Lines whose template occurs in many different
documents are dropped.
"""

from __future__ import annotations

import math
import pickle
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import eq, itemgetter
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import fresh_dir

#: Leading words that the tree looks at.
DEPTH = 3
FIELD = "<*>"
#: Words of templates that a task holds at a time.
HELD = 1_000_000


def _masked(line: Column) -> Column:
    """``line`` with single spaces between words and its words with digits as fields.

    The patterns pass over single spaces, and look for digits only from the start of a word.
    """
    spaced = F.btrim(F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return F.regexp_replace(spaced, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD)


def leaf_templates(
    lines: Iterable[tuple[int, str]], similar: float, held: int = HELD
) -> Iterator[tuple[int, int]]:
    """Each key of a leaf's ``lines`` (key, masked line) with its template's name, the key of its first line.

    A line may differ from its template in a few words.  Cut into one block
    more than that, the two have an equal block, so a line is compared only
    with the templates that share one.  Once the templates in memory have
    ``held`` words, lines that fit none of them wait in a file for the next
    pass, so that every line meets all templates of its leaf.
    """
    while lines:
        templates, likely, room = {}, defaultdict(list), held
        waiting, n_waiting = None, 0
        for key, masked in lines:
            words = masked.split(" ")
            least = math.ceil(similar * len(words))
            parts, free = len(words) - least + 1, max(len(words) - DEPTH, 0)
            cuts = [DEPTH + free * i // parts for i in range(parts + 1)]
            blocks = [hash((i, *words[cuts[i] : cuts[i + 1]])) for i in range(parts)]
            near = (name for block in blocks for name in likely.get(block, ()))
            name = next((name for name in near if sum(map(eq, words, templates[name])) >= least), None)
            if name is None and room > 0:
                name, room = key, room - len(words)
                templates[name] = words
                for block in blocks:
                    likely[block].append(name)
            if name is not None:
                yield key, name
            else:
                waiting = waiting or tempfile.TemporaryFile()
                pickle.dump((key, masked), waiting)
                n_waiting += 1
        lines = _read_back(waiting, n_waiting) if waiting else None


def _read_back(file: IO[bytes], n: int) -> Iterator[tuple[int, str]]:
    with file:
        file.seek(0)
        for _ in range(n):
            yield pickle.load(file)


def _templates(lines: DataFrame, similar: float) -> DataFrame:
    """``line_key`` and ``template`` of each of the ``lines`` (leaf, n, line_key, masked)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

        def named() -> Iterator[tuple[int, int]]:
            for _, leaf in groupby(rows, itemgetter(0)):
                found = ((key, masked) for _, key, masked in leaf)
                start = list(islice(found, 2))
                if len(start) == 1:  # most leaves have one line
                    yield start[0][0], start[0][0]
                else:
                    yield from leaf_templates(chain(start, found), similar)

        pairs = named()
        while some := list(islice(pairs, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*some)], names=["line_key", "template"]
            )

    ordered = lines.repartition("leaf").sortWithinPartitions("leaf", F.desc("n"), "line_key").drop("n")
    named = ordered.mapInArrow(parse, "line_key long, template long")
    return named.groupBy("line_key").agg(F.min("template").alias("template"))  # repeated rows give a line twice


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, also where ``use`` needs it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _likely_lines(rows: DataFrame, placed: DataFrame, least: Column) -> DataFrame:
    """The distinct masked lines of leaves that occur in enough texts, each read from one text that has it.

    A template can't occur in more texts than its leaf does, so the other lines stay where they are.
    """
    leaves = placed.groupBy("leaf", "is_long").agg(F.countDistinct("text_key").alias("n")).filter(F.col("n") >= least)
    wanted = (
        placed.join(leaves, "leaf", "left_semi")
        .groupBy("leaf", "line_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "at", "first_id")).alias("place"))
        .groupBy(F.col("place.text_key").alias("of"))
        .agg(F.collect_list(F.struct("leaf", "n", "line_key", "place.at", "place.first_id")).alias("wanted"))
    )
    here = F.filter("wanted", lambda line: line["first_id"].eqNullSafe(F.col("doc_id")))  # one of the text's copies
    read = _with(
        F.split("text", "\n", -1),
        lambda lines: F.transform(
            here, lambda w: F.struct(w["leaf"], w["n"], w["line_key"], F.get(lines, w["at"]).alias("line"))
        ),
    )
    found = rows.join(wanted, F.col("text_key") == F.col("of")).select(F.inline(read).alias("leaf", "n", "line_key", "line"))
    return found.select("leaf", "n", "line_key", _masked(F.col("line")).alias("masked"))


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 10,
    similar: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_words: int = 20,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and the
    ``text`` that stays.

    A line goes, wherever it stands, if its template occurs in at least
    ``min_docs`` different texts; copies of a text count once.  Lines of
    ``long_words`` words or more don't repeat by chance and go from two texts
    on; while fewer than ``min_docs`` texts share one, it stays in the text
    with the smallest id, so that near copies don't all lose it.  Lines of
    white space are never dropped.  A null text stays null and has no lines.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("text_key")
    )
    words = F.split("masked", " ")
    least = F.when(F.col("is_long"), min(2, min_docs)).otherwise(min_docs)
    # Copies of a text have the same lines at the same places.
    placed = (
        rows.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "text_key", "at", _masked(F.col("line")).alias("masked"))
        .select(
            "doc_id",
            "text_key",
            "at",
            F.xxhash64("masked").alias("line_key"),
            F.xxhash64(F.size(words), F.slice(words, 1, DEPTH)).alias("leaf"),
            (F.size(words) >= long_words).alias("is_long"),
        )
        .groupBy("text_key", "at", "line_key", "leaf", "is_long")
        .agg(F.min("doc_id").alias("first_id"))
    )
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "line-places")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    named = placed.join(_templates(_likely_lines(rows, placed, least), similar), "line_key")
    recurring = (
        named.groupBy("template", "is_long", "text_key")
        .agg(F.min("first_id").alias("first_id"))
        .groupBy("template", "is_long")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("first_id", "text_key")).alias("first"))
        .filter(F.col("n") >= least)
        .select("template", F.when(F.col("n") < min_docs, F.col("first.text_key")).alias("stays_in"))
    )
    dropped = (
        named.join(recurring, "template")
        .filter(~F.col("text_key").eqNullSafe(F.col("stays_in")))
        .groupBy(F.col("text_key").alias("of"))
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )
    n_lines = F.size(F.split("text", "\n", -1))
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(n_lines))
    kept = _with(  # the runs of lines between those that go
        F.split("text", "\n", -1),
        lambda lines: F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))),
    )
    return rows.join(dropped, F.col("text_key") == F.col("of"), "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
