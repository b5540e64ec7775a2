from pyspark.sql import functions as F

from tabulon.llm import queries
from tabulon.llm.exact_dedup import exact_duplicates
from tests.compare import assert_same_rows, duckdb_result

SCHEMA = "doc_id long, text string, kept string, digest int"


def docs(spark, *rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


def by_id(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in df.collect())


ROWS = [(5, "a  b"), (3, "a\tb"), (3, "a\tb"), (9, "a b "), (None, None), (7, ""), (8, "x" * 200_000)]
EXPECTED = sorted(
    [
        (False, 5, 3, 3, False),
        (False, 3, 3, 3, True),
        (False, 3, 3, 3, False),
        (False, 9, 9, 1, True),
        (True, 0, 7, 2, False),
        (False, 7, 7, 2, True),
        (False, 8, 8, 1, True),
    ]
)


def test_white_space_nulls_and_repeated_rows(spark):
    assert by_id(exact_duplicates(docs(spark, *ROWS))) == EXPECTED


def test_colliding_digests_do_not_merge_texts(spark):
    weak = exact_duplicates(docs(spark, *ROWS).repartition(5), digest=lambda content: F.length(content) % 2)
    assert by_id(weak) == EXPECTED


def test_empty_table(spark):
    assert exact_duplicates(docs(spark)).count() == 0


def test_agrees_with_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(
            queries.duplicate_texts(spark, tables), duckdb_result(tables, queries.DUPLICATE_TEXTS_SQL)
        )
