"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries use the default `Timeline` and write any output tables to the cluster's shared directory. Where a
query can be expressed in SQL, its DuckDB equivalent is defined next to it and the tests compare the results.
"""
