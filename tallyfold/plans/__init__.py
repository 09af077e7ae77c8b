"""Predefined queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules hold equivalent DuckDB SQL queries, which the tests
use as reference implementations.
"""
