"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist their results also take ``output_dir``. If it is omitted, they write to a scratch
directory that exists for the lifetime of the application.
"""
