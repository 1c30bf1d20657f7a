"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables or models write to a new
workspace under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
