"""Batch reports and jobs: pipelines that apply operators to stored tables.

A report takes ``(spark, data_dir)`` and returns a DataFrame. A job also takes ``output_dir``,
writes its tables or documents under it and returns what it wrote; without ``output_dir`` it does
a dry run in a scratch directory.

The ``*_SQL`` constants are reference implementations in plain single-node SQL (DuckDB dialect) and
are not designed to scale. The tests check every plan against its reference SQL.
"""
