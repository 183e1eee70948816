"""Predefined queries that run the library against a directory of Parquet input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under the session's checkpoint directory and never modify ``data_dir``. Each ``*_sql`` module provides
DuckDB reference SQL for the corresponding query module, which the tests use to verify its results.
"""
