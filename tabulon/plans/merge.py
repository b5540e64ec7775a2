"""Keyed upsert of report batches into a table of each city's latest report.

The table is kept by :mod:`tabulon.sinks.keyed`: a batch rewrites only the buckets
of the cities that it reports, and counts once its manifest is written.  Per city
the report with the larger (reported_at, rec_id) stays, so merging a batch twice,
or again after a stop, leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans.census import CITY_KEY, REPORT_ORDER
from tabulon.sinks.keyed import BUCKETS, merge_keyed, read_keyed

CITY_COLUMNS = CITY_KEY + ["rec_id", "population", "reported_at"]


def read_city_table(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """The city table as of ``version``, by default the latest; an error if it was never written."""
    return read_keyed(spark, table_root, version)


def merge_city_batch(spark: SparkSession, table_root: str, batch: DataFrame, version: int, buckets: int = BUCKETS) -> None:
    """Upsert a batch of census reports into the city table as ``version``
    (1 for the first batch).  An empty batch makes a version too."""
    merge_keyed(batch.select(*CITY_COLUMNS), table_root, version, CITY_KEY, REPORT_ORDER, buckets)
