"""Predefined queries: functions that take ``(spark, sf_dir)`` and read from a landing directory.

``sf_dir`` holds the raw tables of :mod:`hemline.sources.landing`. Queries that write data use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, an adjacent constant
holds the equivalent DuckDB SQL, over views named after the landing tables.
"""
