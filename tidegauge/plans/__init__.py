"""Predefined queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

Queries run the operators and jobs with the dates in ``settings``. Any output is written to a new directory
under ``spark.checkpoint.dir``. Each ``*_sql`` module provides reference implementations in DuckDB SQL, written
for clarity rather than scale, which the tests use to validate query results.
"""
