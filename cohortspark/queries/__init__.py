"""Predefined queries: functions of ``(spark, data_dir)`` that apply the library to a directory of known tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in
plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB reference query, and the tests compare the two results.
"""
