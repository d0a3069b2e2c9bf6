"""Predefined queries over a directory of named review tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish output write it
to a new directory under `spark.checkpoint.dir` and return the written data. To set the output paths
yourself, call the underlying functions in `starsift.jobs` and `starsift.streaming`.
"""
