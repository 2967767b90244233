"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that need to persist data write to a new folder under ``spark.checkpoint.dir``.
Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent,
which reads views named after the input tables. The tests compare the two results.
"""
