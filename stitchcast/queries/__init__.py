"""Named queries: functions that take ``(spark, data_dir)`` and return one result set.

Queries that write to a store take its location as ``store_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Loads always process their input and are idempotent.
Training with an explicit ``store_dir`` requires a ``run_id``; completed runs are skipped.

Each query module has a matching ``*_sql`` module with DuckDB reference queries for the results
that can be expressed in SQL. The tests compare the two implementations.
"""
