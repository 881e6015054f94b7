"""Named queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where a query can be
expressed in SQL, the matching ``*_sql`` module holds the equivalent DuckDB statement, and the tests
compare the two results.
"""
