"""Named queries and end-to-end jobs, grouped by domain.

A query takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per input, and returns a DataFrame.
A job, named ``run_*``, takes input and output paths and publishes its results. Each ``sql`` module provides
equivalent DuckDB SQL, which the tests use as a reference for the queries.
"""
