"""Named queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

The input tables are listed in :mod:`riskflow.sources.tables`. Queries that write data use a new
directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a ``*_SQL`` reference query follows the function. It is written
for DuckDB, over views named after the tables, and the tests check that both return the same result.
"""
