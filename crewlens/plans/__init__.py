"""Named read-only queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The `*_sql` modules provide equivalent DuckDB SQL queries that the tests use as a reference.
"""
