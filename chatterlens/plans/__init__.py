"""Predefined queries over a directory of Parquet tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. The matching
``*_sql`` modules hold DuckDB reference SQL, which the tests use to verify the results.
"""
