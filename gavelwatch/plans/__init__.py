"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module's ``_sql`` counterpart is a reference implementation in plain
DuckDB SQL, which the tests compare the jobs against.
"""
