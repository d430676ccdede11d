"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries with side effects write to a new
directory under ``spark.checkpoint.dir`` and never modify the input tables. Where a result can be expressed
in SQL, a constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
