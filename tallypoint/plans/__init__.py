"""Predefined queries over a directory of typed tables, each taking ``(spark, data_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with the DuckDB equivalent,
which runs on views named after the tables. The tests compare the two results.
"""
