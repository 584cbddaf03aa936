"""Runnable jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
also take ``work_dir``, the directory where tables, models and streaming checkpoints persist across runs;
if it is omitted, they start from scratch in a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB reference queries to independently verify the corresponding jobs.
"""
