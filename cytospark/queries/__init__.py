"""Predefined queries over a folder of Parquet tables.

Each query is a function of ``(spark, folder)`` that returns a DataFrame. Queries that write tables,
models or streaming state use a new directory under ``spark.checkpoint.dir``. Queries with exact
results have a DuckDB reference implementation in the matching ``*_sql`` module, used by the tests.
"""
