"""Connected groups and customers that share phones agree with a union of sets."""

from __future__ import annotations

import random

import pytest

from tabulon.operators.groups import connected_groups
from tabulon.plans import customers
from tests.compare import duckdb_result


def smallest_reached(links):
    """Smallest connected key of every key, by merging sets."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for key in merged:
            group[key] = merged
    return {key: min(keys) for key, keys in group.items()}


def test_connected_groups(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [
        *zip(chain, chain[1:]),
        *[(5000, n) for n in range(5001, 5300)],  # one key with many links
        *[(rng.randrange(200), rng.randrange(200)) for _ in range(120)],
        (7, 7),
        (1000, 1001),
        (1001, 1000),
    ]
    df = spark.createDataFrame([*links, (None, 3), (3, None)], "a long, b long")
    found = {row["key"]: row["group"] for row in connected_groups(df, "a", "b").collect()}
    assert found == {key: low for key, low in smallest_reached(links).items() if key != low}


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def phone_groups_by_sets(lines):
    """Rows of ``phone_groups`` from (customer_id, phone token) pairs."""
    first, links = {}, []
    for customer, phone in lines:
        links.append((customer, first.setdefault(phone, customer) if phone else customer))
    lowest = smallest_reached(links)
    sizes = {}
    for low in lowest.values():
        sizes[low] = sizes.get(low, 0) + 1
    return {(customer, low, sizes[low]) for customer, low in lowest.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_phone_groups_of_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = f"SELECT customer_id, fields[3] AS phone FROM ({customers.VALID_CUSTOMER_FILE_LINES_SQL})"
    lines = duckdb_result(folder, sql).itertuples(index=False, name=None)
    rows = [tuple(row) for row in customers.customer_phone_groups(spark, folder).collect()]
    assert len(rows) == len(set(rows)) > 0
    assert set(rows) == phone_groups_by_sets(lines)


def test_phone_groups_of_odd_lines(spark):
    files = [
        (1, "a", "Ann,Lund,p1,4\nBo,Lund,p1,+2\r\nCy,Lund,p2,4\rDi,Lund,p2,9"),
        (2, "b", "Ed,Lund,,11\nFy,Lund,,12\nGo,Lund, p1,13\nHa,Lund,p1,-3\nIn,Lund,p1,x\nshort,p1\n"),
        (3, "c", None),
        (1, "a", "Ann,Lund,p1,4\n"),
    ]
    df = spark.createDataFrame(files, "file_id long, file_name string, content string")
    rows = sorted(tuple(row) for row in customers.phone_groups(df).collect())
    assert rows == [(2, 2, 3), (4, 2, 3), (9, 2, 3), (11, 11, 1), (12, 12, 1), (13, 13, 1)]
