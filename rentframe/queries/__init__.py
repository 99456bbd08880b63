"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The data directory contains the Parquet tables listed in the README. Every query starts from these raw tables
and writes any output to a new directory under `spark.checkpoint.dir`. To choose the output path, call the jobs
in `rentframe.plans` directly.

Queries that can be expressed in SQL have a `.sql` file of the same name alongside them; see `statements`.
"""
