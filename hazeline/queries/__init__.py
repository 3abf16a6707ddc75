"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds DuckDB SQL equivalents of the matching PySpark module, used as a reference in the tests.
"""
