"""Predefined queries that run operators and jobs on the tables in a data directory.

Every query is called as ``query(spark, data_dir)``, and most also accept ``settings``. Queries that
persist tables write them to a scratch directory. Where a result can be expressed in SQL, the
``NAME_sql`` module next to ``NAME`` provides a DuckDB reference query using the default settings,
and the tests compare the two results.
"""
