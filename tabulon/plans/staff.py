"""Staff records (``staff``) and the department lookup (``depts``): means,
rankings, lookup joins, the tagged union and lookup audits.

The lookup's current entry for a department is its row with the highest
``line_no`` (the last line wins), even when that name is empty or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import parse_int64, split_fields, trim_control
from tabulon.operators.aggregates import (
    agg_average_of_averages,
    agg_distinct_per_key,
    agg_group_int_average,
    agg_int_average,
)
from tabulon.operators.joins import (
    broadcast_if_small,
    current_labels,
    join_broadcast_lookup,
    join_shuffle_left,
)
from tabulon.operators.ordering import sort_by_value_desc, topk_global, topk_per_group, with_position
from tabulon.operators.records import filter_nonempty, union_tagged
from tabulon.operators.sketches import quantile_estimates
from tabulon.sources.delimited import Field, parsed_rows, scan_delimited_checked
from tabulon.sources.tables import read_table

LOOKUP_ORDER = ["line_no"]


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def depts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "depts")


# --- DataFrame-level plans -------------------------------------------------


def ranked_salaries(records: DataFrame) -> DataFrame:
    """Rows eligible for salary rankings: a salary and a non-empty name
    (names of only spaces stay), salary as a double."""
    eligible = filter_nonempty(records.filter(F.col("salary").isNotNull()), "emp_name")
    return eligible.withColumn("salary", F.col("salary").cast("double"))


def known_lookup_join(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staff rows whose department has a current, non-empty name, with that name."""
    return join_broadcast_lookup(records, lookup, "dept_id", "dept_name", LOOKUP_ORDER)


def salary_totals(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Record count and salary bill per department with a current name."""
    joined = known_lookup_join(records.select("dept_id", "salary"), lookup)
    return joined.groupBy("dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("total")
    )


def lookup_failures(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct staff records the lookup cannot place, with the reason.

    The lookup is probed map-side (broadcast), so only the failing records
    (a small share) are shuffled to remove redelivered copies."""
    labels = current_labels(lookup, "dept_id", "dept_name", LOOKUP_ORDER).withColumn("_listed", F.lit(True))
    joined = records.select("rec_id", "emp_name", "dept_id").join(broadcast_if_small(labels), "dept_id", "left")
    reason = (
        F.when(F.col("dept_id").isNull(), F.lit("null_dept"))
        .when(F.col("_listed").isNull(), F.lit("unlisted_dept"))
        .when(F.col("dept_name").isNull() | (F.col("dept_name") == ""), F.lit("no_current_name"))
    )
    failing = joined.select("rec_id", "emp_name", "dept_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return failing.distinct()


def checked_staff_lines(lines: DataFrame) -> DataFrame:
    """Raw employee lines (``name,dept_id``), trimmed as a whole, as a checked scan."""
    trimmed = lines.withColumn("line", trim_control("line"))
    return scan_delimited_checked(trimmed, [Field("emp_name", 0), Field("dept_id", 1)], keep=["line_id"])


def checked_dept_lines(lines: DataFrame) -> DataFrame:
    """Raw lookup lines (``dept_id,dept_name``), untrimmed, as a checked scan."""
    return scan_delimited_checked(lines, [Field("dept_id", 0), Field("dept_name", 1)], keep=["line_no"])


# --- queries over a tables folder ------------------------------------------


def staff_lookup_join_text_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw employee lines with their department's current name, ids compared as
    text, so that ``01`` isn't ``1``.  Lines with fewer than two fields don't count."""
    people = parsed_rows(checked_staff_lines(read_table(spark, tables_dir, "staff_lines")))
    names = parsed_rows(checked_dept_lines(read_table(spark, tables_dir, "dept_lines")))
    return known_lookup_join(people.select("dept_id", "emp_name"), names)


def named_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff records whose name is neither null nor empty (names of only
    spaces stay)."""
    return filter_nonempty(staff(spark, tables_dir).select("rec_id", "emp_name"), "emp_name")


def salary_mean_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records with a salary and their mean salary truncated toward zero."""
    return agg_int_average(staff(spark, tables_dir), "salary")


def dept_salary_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department id: salaried record count and truncated mean salary."""
    records = staff(spark, tables_dir).filter(F.col("dept_id").isNotNull())
    return agg_group_int_average(records, ["dept_id"], "salary")


def dept_avg_of_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean of per-department truncated mean salaries."""
    records = staff(spark, tables_dir).filter(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    return agg_average_of_averages(records, "dept_id", "salary")


def top5_salaries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest distinct (name, salary) pairs overall."""
    return topk_global(ranked_salaries(staff(spark, tables_dir)), "emp_name", "salary", k)


def top5_salaries_per_dept(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest distinct (name, salary) pairs of every department."""
    records = ranked_salaries(staff(spark, tables_dir).filter(F.col("dept_id").isNotNull()))
    return topk_per_group(records, "dept_id", "emp_name", "salary", k)


def staff_dept_tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows (tag 0) and lookup rows (tag 1) in one relation."""
    people = staff(spark, tables_dir).select("dept_id", "emp_name")
    listings = depts(spark, tables_dir).select("dept_id", "dept_name")
    return union_tagged(people, listings).select("dept_id", "emp_name", "dept_name", "tag")


def dept_latest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current name of every listed department (last listing wins)."""
    return current_labels(depts(spark, tables_dir), "dept_id", "dept_name", LOOKUP_ORDER)


def dept_distinct_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (department id, employee name) pairs."""
    return agg_distinct_per_key(staff(spark, tables_dir), ["dept_id"], "emp_name")


def staff_dept_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row whose department has a current name, with that name."""
    records = staff(spark, tables_dir).select("dept_id", "emp_name")
    return known_lookup_join(records, depts(spark, tables_dir))


def staff_dept_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (department, name) pairs with the department's latest name, if any."""
    return join_shuffle_left(
        staff(spark, tables_dir), depts(spark, tables_dir), "dept_id", "emp_name", "dept_name", LOOKUP_ORDER
    )


def salary_desc() -> list[Column]:
    """Total order of the salary sort: highest first, nulls last, then name, then record id."""
    return [F.col("salary").desc_nulls_last(), F.col("emp_name").asc(), F.col("rec_id").asc()]


def staff_sorted_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row, highest salary first (nulls last), ties by name, then record id."""
    records = staff(spark, tables_dir).select("rec_id", "emp_name", "salary")
    return sort_by_value_desc(records, "salary", ["emp_name", "rec_id"])


def staff_by_salary_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row numbered by its place in the salary-descending order."""
    records = staff(spark, tables_dir).select("rec_id", "emp_name", "salary")
    return with_position(records, salary_desc())


def dept_salary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary bill and record count per department with a current name."""
    return salary_totals(staff(spark, tables_dir), depts(spark, tables_dir))


def dept_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed department with its latest name and its number of distinct
    employee names (0 when it has none)."""
    labels = dept_latest_name(spark, tables_dir)
    # Staff rows of unlisted or null departments are dropped map-side, before
    # the shuffle that makes (department, name) pairs distinct.
    listed = staff(spark, tables_dir).join(broadcast_if_small(labels.select("dept_id")), "dept_id", "left_semi")
    names = (
        listed.select("dept_id", "emp_name")
        .distinct()
        .groupBy("dept_id")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    joined = labels.join(names, "dept_id", "left")
    return joined.select("dept_id", "dept_name", F.coalesce("names", F.lit(0)).cast("long").alias("names"))


def staff_unknown_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staff records the lookup cannot place, with the reason."""
    return lookup_failures(staff(spark, tables_dir), depts(spark, tables_dir))


def staff_records_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff records with redelivered copies removed (copies are identical)."""
    return staff(spark, tables_dir).distinct()


def classify_staff_lines(lines: DataFrame) -> DataFrame:
    """Raw ``name,dept_id`` lines with their ``emp_name``, ``dept_id`` and ``reason``, null if the line is usable."""
    fields = split_fields(trim_control("line"))
    dept = F.get(fields, F.lit(1))
    split = lines.select("line_id", "line", trim_control(F.get(fields, F.lit(0))).alias("emp_name"), dept.alias("dept"))
    reason = F.when(F.col("dept").isNull(), "no_dept").when(parse_int64("dept").isNull(), "bad_dept")
    return split.select("line_id", "line", "emp_name", parse_int64("dept").alias("dept_id"), reason.alias("reason"))


def staff_sources_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the staff table and the raw staff files list each person in a department.

    Both sources are stacked and counted in one grouping, which combines before
    the shuffle, so neither side has to be joined to the other.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    records = staff(spark, tables_dir).select("rec_id", "dept_id", trim_control("emp_name").alias("emp_name")).distinct()
    lines = classify_staff_lines(read_table(spark, tables_dir, "staff_lines")).filter("reason IS NULL")
    both = records.select("dept_id", "emp_name", one.alias("records"), none.alias("lines")).union(
        lines.select("dept_id", "emp_name", none, one)
    )
    return both.groupBy("dept_id", "emp_name").agg(F.sum("records").alias("records"), F.sum("lines").alias("lines"))


def dept_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments listed more than once, with their first and current names."""
    listed = depts(spark, tables_dir).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min_by("dept_name", "line_no").alias("first_name"),
        F.max_by("dept_name", "line_no").alias("current_name"),
    )
    return listed.filter(F.col("listings") >= 2)


def approx_salary_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per department: exact record count and approximate median and 90th
    percentile salary (rank error about n/accuracy), from mergeable
    per-task summaries rather than a sort of each department."""
    records = staff(spark, tables_dir).filter(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    q = quantile_estimates("salary", [0.5, 0.9], accuracy)
    agg = records.groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("dept_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- expected-result SQL (DuckDB) of the exact staff queries, used by the tests ---

CURRENT_DEPT_NAMES_SQL = """
SELECT dept_id, dept_name FROM depts
QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY line_no DESC) = 1
"""

SALARY_MEAN_TRUNCATED_SQL = """
SELECT count(salary) AS n, (sum(salary)::HUGEINT // count(salary))::BIGINT AS mean
FROM staff HAVING count(salary) > 0
"""

DEPT_SALARY_MEAN_SQL = """
SELECT dept_id, count(*) AS n, (sum(salary)::HUGEINT // count(*))::BIGINT AS mean
FROM staff WHERE dept_id IS NOT NULL AND salary IS NOT NULL GROUP BY dept_id
"""

DEPT_AVG_OF_AVG_SALARY_SQL = f"""
SELECT count(*) AS n, (sum(mean)::HUGEINT // count(*))::BIGINT AS mean
FROM ({DEPT_SALARY_MEAN_SQL}) HAVING count(*) > 0
"""

TOP5_SALARIES_SQL = """
SELECT (row_number() OVER (ORDER BY salary DESC, emp_name))::INT AS rn, emp_name, salary FROM (
  SELECT DISTINCT emp_name, salary::DOUBLE AS salary FROM staff
  WHERE salary IS NOT NULL AND emp_name <> '')
ORDER BY salary DESC, emp_name LIMIT 5
"""

TOP5_SALARIES_PER_DEPT_SQL = """
SELECT dept_id, rn::INT AS rn, emp_name, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_name) AS rn FROM (
    SELECT DISTINCT dept_id, emp_name, salary::DOUBLE AS salary FROM staff
    WHERE dept_id IS NOT NULL AND salary IS NOT NULL AND emp_name <> ''))
WHERE rn <= 5
"""

STAFF_DEPT_TAGGED_UNION_SQL = """
SELECT dept_id, emp_name, NULL::VARCHAR AS dept_name, 0 AS tag FROM staff
UNION ALL
SELECT dept_id, NULL::VARCHAR, dept_name, 1 FROM depts
"""

DEPT_DISTINCT_STAFF_SQL = "SELECT DISTINCT dept_id, emp_name FROM staff"

STAFF_DEPT_LOOKUP_JOIN_SQL = f"""
SELECT s.dept_id, s.emp_name, d.dept_name FROM staff s
JOIN ({CURRENT_DEPT_NAMES_SQL}) d ON s.dept_id = d.dept_id WHERE d.dept_name <> ''
"""

STAFF_DEPT_LEFT_JOIN_SQL = f"""
SELECT p.dept_id, p.emp_name, d.dept_name FROM (SELECT DISTINCT dept_id, emp_name FROM staff) p
LEFT JOIN ({CURRENT_DEPT_NAMES_SQL}) d ON p.dept_id = d.dept_id
"""

STAFF_BY_SALARY_DESC_SQL = """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_name, rec_id) AS pos, rec_id, emp_name, salary
FROM staff
"""

DEPT_SALARY_TOTALS_SQL = f"""
SELECT s.dept_id, d.dept_name, count(*) AS n, sum(s.salary)::BIGINT AS total FROM staff s
JOIN ({CURRENT_DEPT_NAMES_SQL}) d ON s.dept_id = d.dept_id WHERE d.dept_name <> ''
GROUP BY s.dept_id, d.dept_name
"""

DEPT_HEADCOUNT_SQL = f"""
SELECT d.dept_id, d.dept_name, count(DISTINCT s.emp_name) AS names
FROM ({CURRENT_DEPT_NAMES_SQL}) d LEFT JOIN staff s ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

STAFF_UNKNOWN_DEPT_SQL = f"""
SELECT rec_id, emp_name, dept_id, reason FROM (
  SELECT DISTINCT s.rec_id, s.emp_name, s.dept_id,
    CASE WHEN s.dept_id IS NULL THEN 'null_dept'
         WHEN d.dept_id IS NULL THEN 'unlisted_dept'
         WHEN d.dept_name IS NULL OR d.dept_name = '' THEN 'no_current_name' END AS reason
  FROM staff s LEFT JOIN ({CURRENT_DEPT_NAMES_SQL}) d ON s.dept_id = d.dept_id)
WHERE reason IS NOT NULL
"""

STAFF_RECORDS_ONCE_SQL = "SELECT DISTINCT * FROM staff"

DEPT_NAME_CHANGES_SQL = """
SELECT dept_id, count(*) AS listings, arg_min_null(dept_name, line_no) AS first_name,
       arg_max_null(dept_name, line_no) AS current_name
FROM depts GROUP BY dept_id HAVING count(*) >= 2
"""

STAFF_SORTED_BY_SALARY_SQL = "SELECT rec_id, emp_name, salary FROM staff"

NAMED_STAFF_SQL = "SELECT rec_id, emp_name FROM staff WHERE emp_name <> ''"

STAFF_LOOKUP_JOIN_TEXT_KEYS_SQL = r"""
WITH people AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM staff_lines),
names AS (
  SELECT f[1] AS dept_id, f[2] AS dept_name FROM (
    SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM dept_lines)
  WHERE len(f) >= 2 QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1)
SELECT n.dept_id, f[1] AS emp_name, n.dept_name FROM people p JOIN names n ON p.f[2] = n.dept_id
WHERE n.dept_name <> ''
"""

STAFF_SOURCES_RECONCILE_SQL = r"""
WITH records AS (SELECT DISTINCT rec_id, dept_id, emp_name FROM staff),
fields AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM staff_lines),
people AS (
  SELECT TRY_CAST(regexp_replace(f[2], '^\+', '') AS BIGINT) AS dept_id, f[1] AS emp_name FROM fields
  WHERE regexp_full_match(f[2], '[+-]?[0-9]+')),
both_sources AS (
  SELECT dept_id, emp_name, 1 AS r, 0 AS l FROM records
  UNION ALL SELECT dept_id, emp_name, 0, 1 FROM people WHERE dept_id IS NOT NULL)
SELECT dept_id, regexp_replace(emp_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS emp_name,
  sum(r)::BIGINT AS records, sum(l)::BIGINT AS lines
FROM both_sources GROUP BY 1, 2
"""
