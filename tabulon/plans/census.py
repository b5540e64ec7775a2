"""Population reports (``census_rows``): keyed sums, roll-ups, latest/first
report per city, rankings, validation and a total sort.

Codes are compared exactly as stored unless a query says otherwise: case,
white space and control characters matter and a null state is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.text import lower_unicode, trim_control, upper_ascii
from tabulon.operators.aggregates import (
    agg_first_per_key,
    agg_group_int_average,
    agg_group_sum,
    agg_last_per_key,
    agg_rollup_sum,
    exact_sum,
)
from tabulon.operators.ordering import sort_by_key, topk_per_group, with_position
from tabulon.operators.records import project_format
from tabulon.operators.sketches import distinct_estimate
from tabulon.sinks.text import shard_of
from tabulon.sources.tables import read_table

STATE_KEY = ["country", "state"]
CITY_KEY = ["country", "state", "city"]
# Report order in time: event time, then report id for equal times.
REPORT_ORDER = ["reported_at", "rec_id"]


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_rows")


# --- DataFrame-level plans -------------------------------------------------


def state_totals(reports: DataFrame) -> DataFrame:
    """Exact 64-bit population sum per (country, state) as stored."""
    return agg_group_sum(reports, STATE_KEY, "population")


def composite_key_totals(reports: DataFrame) -> DataFrame:
    """The same sums grouped on one composite (country, state) key column,
    flattened back to its parts."""
    keyed = reports.select(F.struct(*STATE_KEY).alias("key"), "population")
    summed = agg_group_sum(keyed, ["key"], "population")
    return summed.select("key.country", "key.state", "total")


def once_per_report(reports: DataFrame) -> DataFrame:
    """Each report once: rows sharing a rec_id are identical copies, so a
    distinct over the whole row (combined map-side) keeps one of each."""
    return reports.distinct()


def normalized_codes(reports: DataFrame) -> DataFrame:
    """Codes without surrounding U+0000..U+0020 characters, ASCII letters
    upper-cased; a null state stays null."""
    return reports.withColumn("country", upper_ascii(trim_control("country"))).withColumn(
        "state", upper_ascii(trim_control("state"))
    )


def latest_per_city(reports: DataFrame) -> DataFrame:
    """The report with the largest (reported_at, rec_id) of every city; a
    late-arriving older report never wins."""
    cols = CITY_KEY + ["rec_id", "population", "reported_at"]
    return agg_last_per_key(reports.select(*cols), CITY_KEY, REPORT_ORDER)


def first_per_city(reports: DataFrame) -> DataFrame:
    """The report with the smallest (reported_at, rec_id) of every city."""
    cols = CITY_KEY + ["rec_id", "population", "reported_at"]
    return agg_first_per_key(reports.select(*cols), CITY_KEY, REPORT_ORDER)


def state_history(reports: DataFrame) -> DataFrame:
    """Per state and UTC day with reports, the number of cities reported so far and
    the total of their latest populations (null when none is known).

    A city's day is its last report of that day.  What it adds to the total is the
    change since its day before, so the changes of a day add up over all cities,
    and those sums over the days.  Both windows see one row per day.
    """
    day = utc_day("reported_at").alias("report_day")
    last = agg_last_per_key(
        reports.select(*CITY_KEY, day, "rec_id", "population", "reported_at"), [*CITY_KEY, "report_day"], REPORT_ORDER
    )
    before = Window.partitionBy(*CITY_KEY).orderBy("report_day")
    known = F.col("population").isNotNull().cast("long")
    people = F.coalesce(F.col("population").cast("long"), F.lit(0))
    changes = last.select(
        *STATE_KEY,
        "report_day",
        F.when(F.lag("report_day").over(before).isNull(), 1).otherwise(0).alias("new"),
        (known - F.lag(known, 1, 0).over(before)).alias("known"),
        (people - F.lag(people, 1, 0).over(before)).alias("people"),
    )
    daily = changes.groupBy(*STATE_KEY, "report_day").agg(*[F.sum(c).alias(c) for c in ("new", "known", "people")])
    so_far = Window.partitionBy(*STATE_KEY).orderBy("report_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *STATE_KEY,
        "report_day",
        F.sum("new").over(so_far).alias("cities"),
        F.when(F.sum("known").over(so_far) > 0, F.sum("people").over(so_far)).alias("total"),
    )


def city_class(city: str = "city") -> Column:
    """What the spellings of one city have in common: no surrounding white space, no case."""
    return lower_unicode(trim_control(city))


def spelling_map(reports: DataFrame) -> DataFrame:
    """Per cleaned (country, state) and spelling of a city its number of reports and
    ``main_city``, the most reported spelling of the same city (the smallest in
    binary order of equally frequent ones).

    Reports are counted before spellings are compared, so the window sees one row
    per spelling, however many reports a city has.
    """
    once = once_per_report(normalized_codes(reports.select("rec_id", *CITY_KEY)))
    counts = once.groupBy(*CITY_KEY).agg(F.count(F.lit(1)).alias("reports"))
    same_city = Window.partitionBy(*STATE_KEY, city_class()).orderBy(F.col("reports").desc(), "city")
    return counts.select(*CITY_KEY, F.first("city").over(same_city).alias("main_city"), "reports")


def checked_reports(reports: DataFrame) -> DataFrame:
    """Each report once, codes cleaned, with its ``problem`` (``ok`` if there is none)."""
    return classify_reports(normalized_codes(once_per_report(reports)))


def publishable_totals(checked: DataFrame) -> DataFrame:
    """Cities and population per state, each city counting with its latest flawless
    report, under whatever spelling."""
    valid = checked.filter(F.col("problem") == "ok").withColumn("city", city_class())
    latest = latest_per_city(valid)
    return latest.groupBy(*STATE_KEY).agg(
        F.count(F.lit(1)).alias("cities"), F.sum(F.col("population").cast("long")).alias("total")
    )


def report_problem(country: Column, state: Column, population: Column) -> Column:
    """The first failing shape rule of a report, or ``ok``."""
    return (
        F.when(~country.rlike(r"\A[A-Z]{3}\z"), F.lit("bad_country"))
        .when(state.isNull() | ~state.rlike(r"\A[A-Z]{2}\z"), F.lit("bad_state"))
        .when(population.isNull() | (population < 0), F.lit("bad_population"))
        .otherwise(F.lit("ok"))
    )


def classify_reports(reports: DataFrame) -> DataFrame:
    """Every column of each distinct report plus its ``problem``."""
    return reports.withColumn("problem", report_problem(F.col("country"), F.col("state"), F.col("population")))


# --- queries over a tables folder ------------------------------------------


def population_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total population per (country, state) over all reports."""
    return state_totals(census(spark, tables_dir))


def population_by_state_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals in ascending (country, state) order, null state last."""
    return sort_by_key(population_by_state(spark, tables_dir), STATE_KEY)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report rendered as ``rec_id,population,state`` text (``null`` for
    a missing value)."""
    return project_format(census(spark, tables_dir), ["rec_id", "population", "state"])


def population_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per composite (country, state) key."""
    return composite_key_totals(census(spark, tables_dir))


def population_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total population per country code as stored, whatever the state."""
    return agg_group_sum(census(spark, tables_dir), ["country"], "population")


def population_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (country, state) [level 2], per country [1] and overall [0]."""
    return agg_rollup_sum(census(spark, tables_dir), STATE_KEY, "population")


def population_by_state_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals counting each report once despite redelivered copies."""
    reports = census(spark, tables_dir).select("rec_id", "country", "state", "population")
    return state_totals(once_per_report(reports))


def population_by_state_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals after trimming codes and upper-casing ASCII letters."""
    reports = census(spark, tables_dir).select("country", "state", "population")
    return state_totals(normalized_codes(reports))


def population_by_state_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals of each city's latest report, with the number of cities."""
    latest = latest_per_city(census(spark, tables_dir))
    return latest.groupBy(*STATE_KEY).agg(
        F.count(F.lit(1)).alias("cities"), F.sum(F.col("population").cast("long")).alias("total")
    )


def population_by_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each state's population developed, day by day."""
    return state_history(census(spark, tables_dir))


def city_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a city with the most reported one."""
    return spelling_map(census(spark, tables_dir))


def census_publish_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current population per state, fit to publish: copies, flawed and outdated
    reports left out, codes and spellings of cities brought together."""
    return publishable_totals(checked_reports(census(spark, tables_dir)))


def city_top_population_per_state(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most populous distinct (city, population) pairs per state."""
    reports = census(spark, tables_dir).filter(F.col("population").isNotNull())
    return topk_per_group(reports, STATE_KEY, "city", "population", k)


def country_avg_of_state_avg_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: truncated mean over its states of each state's truncated
    mean population, every state weighing the same."""
    reports = census(spark, tables_dir).filter(F.col("state").isNotNull() & F.col("population").isNotNull())
    per_state = agg_group_int_average(reports, STATE_KEY, "population")
    per_country = per_state.groupBy("country").agg(
        F.count(F.lit(1)).alias("states"), exact_sum("mean").alias("_sum")
    )
    return per_country.select("country", "states", F.expr("_sum div states").alias("mean"))


def census_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing shape rule (or ``ok``) of every distinct report."""
    reports = census(spark, tables_dir).select("rec_id", "country", "state", "population")
    # Copies are identical, so classifying before de-duplicating gives the same
    # pairs while only (rec_id, problem) is shuffled.
    return classify_reports(reports).select("rec_id", "problem").distinct()


def city_first_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's earliest report by event time."""
    return first_per_city(census(spark, tables_dir))


def city_latest_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's latest report by event time."""
    return latest_per_city(census(spark, tables_dir))


def population_desc() -> list[Column]:
    """Total order of the population sort: largest first, nulls last, then report id."""
    return [F.col("population").desc_nulls_last(), F.col("rec_id").asc()]


def census_by_population_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report numbered by its place in the population-descending order."""
    reports = census(spark, tables_dir).select("rec_id", "country", "state", "city", "population")
    return with_position(reports, population_desc())


def census_hash_sharded_export(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Per-state totals with the number of the export file each key goes to."""
    return population_by_state(spark, tables_dir).withColumn("shard", shard_of(STATE_KEY, shards))


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def census_daily_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and population per UTC day of event time (repeated rows each count)."""
    reports = census(spark, tables_dir)
    return reports.groupBy(utc_day("reported_at").alias("report_day")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum(F.col("population").cast("long")).alias("total")
    )


def approx_distinct_cities_per_state(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct city names per (country, state) from a mergeable
    HLL sketch (2^lg_k slots, about 1.04/sqrt(2^lg_k) relative error; small
    groups are kept as exact coupon lists, so they are counted almost
    exactly).  Sketches are merged map-side, so a hot state costs one
    bounded sketch per task."""
    reports = census(spark, tables_dir)
    return reports.groupBy(*STATE_KEY).agg(distinct_estimate("city", lg_k).alias("cities"))


def city_population_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: how many distinct reports it has, the population of its
    earliest and of its latest report (by event time, then rec_id), and the
    change between them (null when either is null).  First and last are
    picked in one aggregation over the de-duplicated reports."""
    reports = once_per_report(census(spark, tables_dir).select(*CITY_KEY, "rec_id", "population", "reported_at"))
    order = F.struct(*REPORT_ORDER)
    picked = reports.groupBy(*CITY_KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by("population", order).alias("first_population"),
        F.max_by("population", order).alias("latest_population"),
    )
    change = F.col("latest_population").cast("long") - F.col("first_population").cast("long")
    return picked.withColumn("change", change)


def census_problems_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country code as stored and validation outcome, the number of
    distinct reports: a summary of what validation keeps and sets aside."""
    classified = _classified_with_country(spark, tables_dir)
    return classified.groupBy("country", "problem").agg(F.count(F.lit(1)).alias("reports"))


def census_implausible_reports(spark: SparkSession, tables_dir: str, factor: float = 100) -> DataFrame:
    """Reports of more than ``factor`` times their city's median population.

    Equal counts are added up before the median is taken, and only cities whose
    largest report is implausible go on to be matched with their reports.
    """
    reports = once_per_report(census(spark, tables_dir).select("rec_id", *CITY_KEY, "population")).filter("population > 0")
    counts = reports.groupBy(*CITY_KEY, "population").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(*CITY_KEY).agg(
        F.percentile("population", 0.5, F.col("n")).alias("median"), F.max("population").alias("largest")
    )
    suspect = usual.filter(F.col("largest") > factor * F.col("median")).select(
        *[F.col(c).alias(f"of_{c}") for c in CITY_KEY], "median"
    )
    same_city = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in CITY_KEY]
    found = reports.join(suspect, same_city).filter(F.col("population") > factor * F.col("median"))
    return found.select("rec_id", *CITY_KEY, "population", "median")


def _classified_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (rec_id, country, problem) of every report."""
    reports = census(spark, tables_dir).select("rec_id", "country", "state", "population")
    return classify_reports(reports).select("rec_id", "country", "problem").distinct()


# --- expected-result SQL (DuckDB) of the exact census queries, used by the tests ---
# The tables are DuckDB views named after them.

POPULATION_BY_STATE_SQL = """
SELECT country, state, sum(population)::BIGINT AS total
FROM census_rows GROUP BY country, state
"""

POPULATION_BY_COUNTRY_SQL = """
SELECT country, sum(population)::BIGINT AS total FROM census_rows GROUP BY country
"""

POPULATION_ROLLUP_SQL = """
SELECT 2 AS level, country, state, sum(population)::BIGINT AS total FROM census_rows GROUP BY country, state
UNION ALL
SELECT 1, country, NULL, sum(population)::BIGINT FROM census_rows GROUP BY country
UNION ALL
SELECT 0, NULL, NULL, sum(population)::BIGINT FROM census_rows
"""

POPULATION_BY_STATE_ONCE_SQL = """
SELECT country, state, sum(population)::BIGINT AS total
FROM (SELECT DISTINCT * FROM census_rows) GROUP BY country, state
"""

POPULATION_BY_STATE_NORMALIZED_SQL = """
SELECT upper(regexp_replace(country, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS country,
       upper(regexp_replace(state, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS state,
       sum(population)::BIGINT AS total
FROM census_rows GROUP BY 1, 2
"""

CITY_LATEST_POPULATION_SQL = """
SELECT country, state, city, rec_id, population, reported_at FROM census_rows
QUALIFY row_number() OVER (PARTITION BY country, state, city ORDER BY reported_at DESC, rec_id DESC) = 1
"""

CITY_FIRST_REPORT_SQL = """
SELECT country, state, city, rec_id, population, reported_at FROM census_rows
QUALIFY row_number() OVER (PARTITION BY country, state, city ORDER BY reported_at, rec_id) = 1
"""

POPULATION_BY_STATE_LATEST_SQL = f"""
SELECT country, state, count(*) AS cities, sum(population)::BIGINT AS total
FROM ({CITY_LATEST_POPULATION_SQL}) GROUP BY country, state
"""

CITY_TOP_POPULATION_PER_STATE_SQL = """
SELECT country, state, rn::INT AS rn, city, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country, state ORDER BY population DESC, city) AS rn
  FROM (SELECT DISTINCT country, state, city, population FROM census_rows WHERE population IS NOT NULL))
WHERE rn <= 5
"""

COUNTRY_AVG_OF_STATE_AVG_POPULATION_SQL = """
SELECT country, count(*) AS states, (sum(m) // count(*))::BIGINT AS mean FROM (
  SELECT country, state, sum(population)::BIGINT // count(*) AS m FROM census_rows
  WHERE state IS NOT NULL AND population IS NOT NULL GROUP BY country, state)
GROUP BY country
"""

CENSUS_VALIDATE_SQL = """
SELECT DISTINCT rec_id,
  CASE WHEN NOT regexp_full_match(country, '[A-Z]{3}') THEN 'bad_country'
       WHEN state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') THEN 'bad_state'
       WHEN population IS NULL OR population < 0 THEN 'bad_population'
       ELSE 'ok' END AS problem
FROM census_rows
"""

CENSUS_BY_POPULATION_DESC_SQL = """
SELECT row_number() OVER (ORDER BY population DESC NULLS LAST, rec_id) AS pos,
       rec_id, country, state, city, population
FROM census_rows
"""

CITY_POPULATION_CHANGE_SQL = """
SELECT country, state, city, count(*) AS reports,
       arg_min_null(population, (reported_at, rec_id)) AS first_population,
       arg_max_null(population, (reported_at, rec_id)) AS latest_population,
       (arg_max_null(population, (reported_at, rec_id))::BIGINT
        - arg_min_null(population, (reported_at, rec_id))::BIGINT) AS change
FROM (SELECT DISTINCT * FROM census_rows) GROUP BY country, state, city
"""

CENSUS_PROBLEMS_BY_COUNTRY_SQL = f"""
SELECT v.country, v.problem, count(*) AS reports FROM (
  SELECT DISTINCT c.rec_id, c.country, p.problem FROM census_rows c JOIN ({CENSUS_VALIDATE_SQL}) p USING (rec_id)) v
GROUP BY v.country, v.problem
"""

REPORT_LINES_SQL = """
SELECT concat_ws(',', rec_id, coalesce(population::VARCHAR, 'null'), coalesce(state, 'null')) AS line FROM census_rows
"""

POPULATION_BY_STATE_SORTED_SQL = POPULATION_BY_STATE_SQL

CENSUS_DAILY_POPULATION_SQL = """
SELECT CAST(timezone('UTC', reported_at) AS DATE) AS report_day, count(*) AS reports,
       sum(population)::BIGINT AS total
FROM census_rows GROUP BY 1
"""

POPULATION_BY_STATE_HISTORY_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS report_day FROM census_rows),
days AS (SELECT DISTINCT country, state, report_day FROM r),
standing AS (
  SELECT d.country, d.state, d.report_day, r.population FROM days d
  JOIN r ON d.country = r.country AND d.state IS NOT DISTINCT FROM r.state AND r.report_day <= d.report_day
  QUALIFY row_number() OVER (
    PARTITION BY d.country, d.state, d.report_day, r.city ORDER BY r.reported_at DESC, r.rec_id DESC) = 1)
SELECT country, state, report_day, count(*) AS cities, sum(population)::BIGINT AS total
FROM standing GROUP BY country, state, report_day
"""

CLEANED_REPORTS_SQL = r"""
SELECT DISTINCT rec_id, city, population, reported_at,
  upper(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country,
  upper(regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS state,
  lower(regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS same_city
FROM census_rows
"""

CITY_SPELLING_MAP_SQL = f"""
SELECT country, state, city,
  first_value(city) OVER (PARTITION BY country, state, same_city ORDER BY count(*) DESC, city) AS main_city,
  count(*) AS reports
FROM ({CLEANED_REPORTS_SQL}) GROUP BY country, state, city, same_city
"""

CENSUS_PUBLISH_POPULATION_SQL = f"""
SELECT country, state, count(*) AS cities, sum(population)::BIGINT AS total FROM (
  SELECT * FROM ({CLEANED_REPORTS_SQL})
  WHERE regexp_full_match(country, '[A-Z]{{3}}') AND regexp_full_match(state, '[A-Z]{{2}}') AND population >= 0
  QUALIFY row_number() OVER (PARTITION BY country, state, same_city ORDER BY reported_at DESC, rec_id DESC) = 1)
GROUP BY country, state
"""

CENSUS_IMPLAUSIBLE_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT rec_id, country, state, city, population FROM census_rows WHERE population > 0)
SELECT * FROM (SELECT *, median(population) OVER (PARTITION BY country, state, city) AS median FROM r)
WHERE population > 100 * median
"""
