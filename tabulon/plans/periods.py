"""Population histories of cities as validity periods, kept current batch by batch.

A period is a longest run of a city's reports with one population.  The stored table
(see :mod:`tabulon.sinks.keyed`) holds the reports too, since a late one can split a
period between any two of them.  Merging a batch works out the periods of the buckets
that it touches anew, so they don't depend on how reports were cut into batches, and
merging a batch twice, or again after a stop, changes nothing.

Many reports of a city share a stored row, and each merge shuffles these rows once.
A city with very many reports is cut into hours instead, which fill many tasks.  Only
the first and last run of an hour can go on in another, and reading the periods joins
those few up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.plans.census import CITY_KEY
from tabulon.sinks.keyed import BUCKETS, read_keyed, rewrite_buckets

#: Reports from which on a city is cut into hours.
LARGE_CITY = 1_000_000
#: Cities counted at a time when looking for large ones.
COUNTED = 10_000
#: Reports in a stored row, at most.
ROW = 1000

REPORT = T.StructType(
    [
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("rec_id", T.LongType()),
        T.StructField("population", T.IntegerType()),
    ]
)
PERIOD = T.StructType(
    [
        T.StructField("first_rec_id", T.LongType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("reports", T.LongType()),
        T.StructField("at_edge", T.BooleanType()),  # whether it may go on in the city's hour before or after
    ]
)
#: Rows of the stored table: reports of a city, or of one ``hour`` of it, and the periods that begin with them.
STORED = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in CITY_KEY],
        T.StructField("hour", T.TimestampType()),
        T.StructField("reports", T.ArrayType(REPORT)),
        T.StructField("periods", T.ArrayType(PERIOD)),
    ]
)


def _large_cities(reports: DataFrame, least: int) -> list[int]:
    """Hashes of the cities with at least about ``least`` reports."""
    cities = reports.select(F.xxhash64(*CITY_KEY).alias("of"), F.explode("reports.rec_id"))
    top = cities.agg(F.expr(f"approx_top_k(of, {COUNTED // 2}, {COUNTED})").alias("top")).select(F.inline("top"))
    return [row[0] for row in top.filter(F.col("count") >= least).collect()]


def city_periods(reports: DataFrame, bucket: Column, large_city: int = LARGE_CITY) -> DataFrame:
    """Rows of the stored table, with their ``bucket``, from rows of ``CITY_KEY`` and
    an array of ``reports`` in any order.  Equal reports count once."""
    reports = reports.select(*CITY_KEY, "reports", F.lit(None).cast("timestamp").alias("hour"))
    large = _large_cities(reports, large_city)
    if large:
        is_large = F.xxhash64(*CITY_KEY).isin(large)
        single = reports.filter(is_large).select(*CITY_KEY, F.explode("reports").alias("report"))
        hours = single.select(*CITY_KEY, F.array("report").alias("reports"), F.date_trunc("hour", "report.reported_at").alias("hour"))
        reports = reports.filter(~is_large).union(hours)

    group = ["bucket", *CITY_KEY, "hour"]
    # Without large cities the hour is a constant, which windows drop from their keys.
    dealt = reports.select("*", bucket).repartitionByRange(*(group if large else group[:-1])).select(*group, F.inline("reports"))
    # Latest first, so that a report's row knows what comes after it.
    back = Window.partitionBy(*group).orderBy(F.desc("reported_at"), F.desc("rec_id"), F.desc("population"))
    report = F.struct(*REPORT.names)
    once = dealt.withColumn("copy", report.eqNullSafe(F.lag(report).over(back))).filter("NOT copy").drop("copy")

    before = F.lead(F.struct("population")).over(back)
    numbered = once.select(
        "*",
        F.row_number().over(back).alias("at"),
        before.isNull().alias("first"),
        (before.isNull() | ~F.col("population").eqNullSafe(before["population"])).alias("starts"),
    )
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("starts"), F.struct("reported_at", "at"))
    runs = numbered.withColumn("next", F.last(start, ignorenulls=True).over(later))
    period = F.struct(
        F.col("rec_id").alias("first_rec_id"),
        "population",
        F.col("reported_at").alias("valid_from"),
        F.col("next.reported_at").alias("valid_to"),
        (F.col("at") - F.coalesce("next.at", F.lit(0))).cast("long").alias("reports"),
        (F.col("hour").isNotNull() & (F.col("first") | F.col("next").isNull())).alias("at_edge"),
    )
    rows = runs.groupBy(*group, F.floor(F.col("at") / ROW).alias("row")).agg(
        F.collect_list(report).alias("reports"), F.collect_list(F.when(F.col("starts"), period)).alias("periods")
    )
    return rows.drop("row")


def merge_period_batch(
    table_root: str, batch: DataFrame, version: int, buckets: int = BUCKETS, large_city: int = LARGE_CITY
) -> None:
    """Merge a batch of census reports into the table of periods as ``version`` (1 for
    the first).  Copies of a report, in one batch or several, count once."""
    new = batch.select(*CITY_KEY, F.array(F.struct(*REPORT.names)).alias("reports"))

    def merged(stored: DataFrame, bucket: Column) -> DataFrame:
        return city_periods(stored.select(*CITY_KEY, "reports").union(new), bucket, large_city)

    rewrite_buckets(batch, table_root, version, CITY_KEY, merged, STORED, buckets)


def read_periods(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """The periods as of ``version``, by default the latest."""
    stored = read_keyed(spark, table_root, version)
    columns = ["first_rec_id", *CITY_KEY, "population", "valid_from", "valid_to", "reports"]
    whole = stored.select(*CITY_KEY, F.inline("periods")).filter("NOT at_edge").select(*columns)

    runs = stored.filter("hour IS NOT NULL").select(*CITY_KEY, "hour", F.inline("periods")).filter("at_edge")
    in_time = Window.partitionBy(*CITY_KEY).orderBy("valid_from", "first_rec_id")
    before = F.lag(F.struct("hour", "population")).over(in_time)
    # Two runs of one hour are never one.
    goes_on = (before["hour"] != F.col("hour")) & before["population"].eqNullSafe(F.col("population"))
    marked = runs.withColumn("starts", F.when(before.isNotNull() & goes_on, 0).otherwise(1))
    first = F.struct("valid_from", "first_rec_id")
    joined = marked.withColumn("period", F.sum("starts").over(in_time)).groupBy(*CITY_KEY, "period").agg(
        F.min(first).alias("first"),
        F.first("population").alias("population"),
        F.max_by("valid_to", first).alias("valid_to"),
        F.sum("reports").alias("reports"),
    )
    after = F.lead("first.valid_from").over(Window.partitionBy(*CITY_KEY).orderBy("first"))
    joined = joined.select("first.*", *CITY_KEY, "population", F.coalesce("valid_to", after).alias("valid_to"), "reports")
    return whole.union(joined.select(*columns))


# Expected-result SQL (DuckDB), used by the tests.
CITY_POPULATION_PERIODS_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER w = 1 OR population IS DISTINCT FROM lag(population) OVER w AS starts
  FROM (SELECT DISTINCT * FROM census_rows)
  WINDOW w AS (PARTITION BY country, state, city ORDER BY reported_at, rec_id)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY country, state, city ORDER BY reported_at, rec_id) AS period FROM marked),
periods AS (
  SELECT country, state, city, period, arg_min(rec_id, (reported_at, rec_id)) AS first_rec_id,
         any_value(population) AS population, min(reported_at) AS valid_from, count(*) AS reports
  FROM numbered GROUP BY country, state, city, period)
SELECT first_rec_id, country, state, city, population, valid_from,
       lead(valid_from) OVER (PARTITION BY country, state, city ORDER BY period) AS valid_to, reports
FROM periods
"""
