"""Runnable jobs. Each takes `(spark, data_dir)` and returns its main result as a DataFrame.

Each module lists its jobs in `__all__`. Jobs that write tables or additional reports also accept a
`workspace`, which defaults to a new folder under `spark.checkpoint.dir`.
"""
