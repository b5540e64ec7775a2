"""Query plans over the raw record tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<table>.parquet`` per table, read
with its declared schema) and returns the result without collecting it.  The
DataFrame-level building blocks beside them take and return DataFrames, so the
same logic runs on any source.
"""
