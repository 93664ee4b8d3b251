"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables or a model also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
