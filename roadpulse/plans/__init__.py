"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables or run
streaming queries also take a ``folder``. Rerunning with the same folder resumes from its saved state; if it is
omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The tests validate job
output against these queries; the library itself never runs them.
"""
