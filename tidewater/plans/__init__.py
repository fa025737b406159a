"""Ready-made jobs over the landed tables.

Each job is a function ``(spark, base_dir, **parameters) -> DataFrame`` where
``base_dir`` holds the tables as ``<name>.parquet``. Where a job's result can be
stated in plain SQL, the module carries that SQL as a constant named for what it
computes; the tests run it in DuckDB over the same tables and compare.
"""
