"""Built-in batch jobs.

Each job takes a SparkSession and ``data`` (a directory of Parquet tables or ``Sources``) and returns a DataFrame.
Jobs that write files take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
