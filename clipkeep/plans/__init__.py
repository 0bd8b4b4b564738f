"""Batch jobs.

Every job takes a Spark session and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
