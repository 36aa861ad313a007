"""Predefined queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries never modify the data directory. Those that run a job use an isolated
store in the shared scratch directory. Where a query can be expressed in plain SQL,
its reference SQL (DuckDB dialect) is defined next to the function and the tests compare the results.
"""
