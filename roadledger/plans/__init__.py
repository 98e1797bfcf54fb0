"""Batch jobs.

Each job is a function that takes a SparkSession and the landing directory and returns its main result as a DataFrame.
Jobs that write files also accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
