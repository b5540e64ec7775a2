"""Declared schemas of the raw input tables and a reader that enforces them.

A tables folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Reading with the declared schema (rather than whatever
the file footer says) pins column names and types, so a changed upstream file
fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENSUS_ROWS = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

STAFF = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("emp_name", T.StringType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("salary", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DEPTS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("dept_name", T.StringType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

DEPT_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

TEXT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "census_rows": CENSUS_ROWS,
    "staff": STAFF,
    "depts": DEPTS,
    "text_lines": RAW_LINES,
    "cust_lines": RAW_LINES,
    "staff_lines": RAW_LINES,
    "dept_lines": DEPT_LINES,
    "cust_files": TEXT_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan).  A declared column that the files
    lack is an error; Spark alone would read it as nulls."""
    path = table_path(tables_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
