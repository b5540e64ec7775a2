"""Customer record lines (``cust_lines``): positional parsing and validation,
first line per customer id, id-range buckets and duplicate-id audits.

Layout of a line: ``first_name,town,phone_token,customer_id`` split at every
comma with no quoting; empty trailing fields are dropped and extra fields are
ignored.  The id (field 3) must be an optional sign and ASCII digits with no
white space, within 0..2147483647 (leading zeros allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import parse_int32, split_fields
from tabulon.operators.aggregates import agg_first_per_key, agg_last_per_key
from tabulon.operators.groups import connected_groups
from tabulon.operators.joins import BROADCAST_ROW_LIMIT, join_labels
from tabulon.operators.ordering import with_position_in_key
from tabulon.operators.records import project_key_record
from tabulon.sinks.text import bucket_of
from tabulon.sources.tables import read_table
from tabulon.sources.text import lines_of_files

ID_FIELD = 3
NAME_FIELDS = ["first_name", "town", "phone_token"]
BUCKET_WIDTH = 12
# Order of lines over several files: by name, then by delivery, then by place.
FILE_ORDER = ["file_name", "file_id", "line_no"]


def cust_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cust_lines")


# --- DataFrame-level plans -------------------------------------------------


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` and, for ``ok`` lines, the parsed id and
    fields 0..2 as stored (null otherwise)."""
    fields = split_fields("line")
    raw_id = F.get(fields, ID_FIELD)
    value = parse_int32(raw_id)
    status = (
        F.when(F.size(fields) < ID_FIELD + 1, F.lit("too_few_fields"))
        .when(value.isNull(), F.lit("bad_id"))
        .when(value < 0, F.lit("negative_id"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return lines.select(
        "*",
        status.alias("status"),
        F.when(ok, value).alias("customer_id"),
        *[F.when(ok, F.get(fields, i)).alias(name) for i, name in enumerate(NAME_FIELDS)],
    )


def id_of_line() -> Column:
    """The id of ``line`` if that field is a 32-bit integer, negative or not, else
    null, found without splitting the line into all its fields."""
    return F.regexp_extract("line", rf"\A(?:[^,]*,){{{ID_FIELD}}}([+-]?[0-9]+)(?:,|\z)", 1).try_cast("int")


def lines_with_id(lines: DataFrame) -> DataFrame:
    """Lines with an id, negative ones too."""
    return lines.select("line_id", "line", id_of_line().alias("customer_id")).filter("customer_id IS NOT NULL")


def valid_lines(lines: DataFrame) -> DataFrame:
    """The ``ok`` lines of ``classify_lines``, those with a non-negative id."""
    return lines_with_id(lines).filter("customer_id >= 0")


def first_line_per_id(lines: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """The valid line with the lowest line_id of every customer id, with its
    id-range bucket."""
    first = agg_first_per_key(valid_lines(lines), ["customer_id"], ["line_id"])
    return first.select("customer_id", bucket_of("customer_id", width).alias("bucket"), "line")


def records_in_order(lines: DataFrame) -> DataFrame:
    """Every valid line with its place (``seq``) among the lines of its customer
    id, in binary order of the whole line, then of line_id."""
    placed = with_position_in_key(valid_lines(lines), ["customer_id"], ["line", "line_id"])
    return placed.select("customer_id", "seq", "line_id", "line")


def first_line_per_id_in_files(files: DataFrame) -> DataFrame:
    """The first valid line of every customer id in a set of whole text files,
    with the name of its file."""
    lines = lines_of_files(files).withColumn("customer_id", id_of_line()).filter("customer_id >= 0")
    return agg_first_per_key(lines, ["customer_id"], FILE_ORDER).select("customer_id", "file_name", "line")


def register_towns(files: DataFrame) -> DataFrame:
    """The town of every customer id by the last of its valid lines in a register of text files."""
    lines = lines_of_files(files).withColumn("customer_id", id_of_line()).filter("customer_id >= 0")
    last = agg_last_per_key(lines.select("customer_id", *FILE_ORDER, "line"), ["customer_id"], FILE_ORDER)
    return last.select("customer_id", town_of_line().alias("register_town"))


def town_of_line() -> Column:
    return F.get(F.split("line", ",", 3), 1)


def phone_groups(files: DataFrame) -> DataFrame:
    """Every customer id of a set of text files with the smallest id of its group and
    the group's size.  Ids on valid lines with the same phone token belong together,
    directly or through others; an empty token links nobody.

    Each id is linked with the smallest one of its token, so a token that very many
    customers share makes as many links and no pairs.
    """
    lines = lines_of_files(files).select(id_of_line().alias("customer_id"), F.get(F.split("line", ",", 4), 2).alias("phone"))
    held = lines.filter("customer_id >= 0").distinct()
    phones = held.filter("phone != ''")
    first = phones.groupBy("phone").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    links = phones.join(first.filter("n > 1"), "phone").select("customer_id", "first_id")
    groups = connected_groups(links, "customer_id", "first_id").toDF("customer_id", "group")
    ids = held.select("customer_id").distinct().join(groups, "customer_id", "left")
    ids = ids.select("customer_id", F.coalesce("group", "customer_id").alias("group_id"))
    sizes = ids.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers"))
    return ids.join(sizes, "group_id").select("customer_id", "group_id", "customers")


# --- queries over a tables folder ------------------------------------------


def customer_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the text files that share phones, directly or through others."""
    return phone_groups(read_table(spark, tables_dir, "cust_files"))


def customer_register_lookup(
    spark: SparkSession, tables_dir: str, max_lookup_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Every valid customer line with its town and the one that the register holds
    for that id, null if there is none: who has moved, and who is unknown."""
    records = valid_lines(cust_lines(spark, tables_dir)).select("line_id", "customer_id", town_of_line().alias("town"))
    towns = register_towns(read_table(spark, tables_dir, "cust_files"))
    joined = join_labels(records, towns, "customer_id", "left", max_lookup_rows)
    return joined.select("line_id", "customer_id", "town", "register_town")


def customer_first_by_id_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per customer id from raw text files, the first by file name and place."""
    return first_line_per_id_in_files(read_table(spark, tables_dir, "cust_files"))


def customer_records_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid customer lines, numbered in order within their customer id."""
    return records_in_order(cust_lines(spark, tables_dir))


def customer_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line classified as accepted (``ok``) or rejected with a reason."""
    classified = classify_lines(cust_lines(spark, tables_dir))
    return classified.select("line_id", "status", "customer_id", *NAME_FIELDS)


def customer_first_by_id_buckets(spark: SparkSession, tables_dir: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """One line per customer id, the first in file order, with its bucket."""
    return first_line_per_id(cust_lines(spark, tables_dir), width)


def customer_bucket_counts(spark: SparkSession, tables_dir: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Distinct valid ids per id-range bucket, with the smallest and largest."""
    ids = valid_lines(cust_lines(spark, tables_dir)).select("customer_id").distinct()
    return ids.groupBy(bucket_of("customer_id", width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("customer_id").alias("min_id"),
        F.max("customer_id").alias("max_id"),
    )


def customer_key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lines keyed by their integer id field, lines untouched."""
    return project_key_record(lines_with_id(cust_lines(spark, tables_dir)).select("line"), ID_FIELD)


def customer_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more valid lines: how many lines, how many distinct
    texts, and the first line id.  Counted in two steps (per id and text,
    then per id) so a hot id is combined map-side at each step."""
    valid = valid_lines(cust_lines(spark, tables_dir))
    per_text = valid.groupBy("customer_id", "line").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    per_id = per_text.groupBy("customer_id").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.min("_first").alias("first_line_id"),
    )
    return per_id.filter(F.col("lines") >= 2)


def customer_lines_status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file and validation status, the number of lines: which
    files feed the quarantine, and why."""
    classified = classify_lines(cust_lines(spark, tables_dir))
    return classified.groupBy("src_file", "status").agg(F.count(F.lit(1)).alias("lines"))


# --- expected-result SQL (DuckDB) of the exact customer queries, used by the tests ---

CUSTOMER_LINES_VALIDATE_SQL = """
WITH f AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM cust_lines),
c AS (
  SELECT line_id, fields,
    CASE WHEN len(fields) < 4 THEN NULL
         WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS INTEGER) END AS v,
    CASE WHEN len(fields) < 4 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(fields[4], '[+-]?[0-9]+')
              OR try_cast(fields[4] AS INTEGER) IS NULL THEN 'bad_id'
         WHEN try_cast(fields[4] AS INTEGER) < 0 THEN 'negative_id'
         ELSE 'ok' END AS status
  FROM f)
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN v END AS customer_id,
  CASE WHEN status = 'ok' THEN fields[1] END AS first_name,
  CASE WHEN status = 'ok' THEN fields[2] END AS town,
  CASE WHEN status = 'ok' THEN fields[3] END AS phone_token
FROM c
"""

VALID_CUSTOMER_LINES_SQL = f"""
SELECT v.line_id, v.customer_id, l.line FROM ({CUSTOMER_LINES_VALIDATE_SQL}) v
JOIN cust_lines l USING (line_id) WHERE v.status = 'ok'
"""

CUSTOMER_FIRST_BY_ID_BUCKETS_SQL = f"""
SELECT customer_id, (customer_id // 12)::INT AS bucket, line FROM ({VALID_CUSTOMER_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id) = 1
"""

CUSTOMER_BUCKET_COUNTS_SQL = f"""
SELECT (customer_id // 12)::INT AS bucket, count(DISTINCT customer_id) AS customers,
       min(customer_id) AS min_id, max(customer_id) AS max_id
FROM ({VALID_CUSTOMER_LINES_SQL}) GROUP BY 1
"""

CUSTOMER_DUPLICATE_IDS_SQL = f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT line) AS distinct_lines, min(line_id) AS first_line_id
FROM ({VALID_CUSTOMER_LINES_SQL}) GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_LINES_STATUS_BY_FILE_SQL = f"""
SELECT l.src_file, v.status, count(*) AS lines
FROM cust_lines l JOIN ({CUSTOMER_LINES_VALIDATE_SQL}) v USING (line_id) GROUP BY 1, 2
"""

LINES_WITH_ID_SQL = """
SELECT line, fields, try_cast(fields[4] AS INTEGER) AS customer_id
FROM (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM cust_lines)
WHERE regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL
"""

CUSTOMER_KEY_RECORDS_SQL = f"SELECT customer_id AS k, line FROM ({LINES_WITH_ID_SQL})"

CUSTOMER_RECORDS_SECONDARY_SORT_SQL = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY line, line_id) AS seq, line_id, line
FROM ({VALID_CUSTOMER_LINES_SQL})
"""

# Lines of the text files: what follows the last line end is no line.
CUSTOMER_FILE_LINES_SQL = r"""
SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM (
  SELECT file_id, file_name, CASE WHEN content = '' THEN []
    ELSE regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS lines
  FROM cust_files)
"""

VALID_CUSTOMER_FILE_LINES_SQL = f"""
SELECT *, fields[2] AS town, try_cast(fields[4] AS INTEGER) AS customer_id
FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM ({CUSTOMER_FILE_LINES_SQL}))
WHERE regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) >= 0
"""

CUSTOMER_FIRST_BY_ID_FILE_ORDER_SQL = f"""
SELECT customer_id, file_name, line FROM ({VALID_CUSTOMER_FILE_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name, file_id, line_no) = 1
"""

CUSTOMER_REGISTER_LOOKUP_SQL = f"""
WITH register AS (
  SELECT customer_id, town FROM ({VALID_CUSTOMER_FILE_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, file_id DESC, line_no DESC) = 1)
SELECT v.line_id, v.customer_id, string_split(v.line, ',')[2] AS town, r.town AS register_town
FROM ({VALID_CUSTOMER_LINES_SQL}) v LEFT JOIN register r USING (customer_id)
"""
