"""Named queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Each ``<name>_sql`` module implements the queries of ``<name>`` in plain DuckDB SQL, as a reference for the tests.
"""
