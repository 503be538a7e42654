"""Spark jobs. Each has a core function over DataFrames or a directory, and a ``(spark, data_dir)`` entry point.

The entry points never modify ``data_dir``: jobs that write use a working copy.
"""
