"""The catalogue of named queries.

A query takes a SparkSession and a data directory containing each input table as ``<name>.parquet``. It
composes operators and jobs, and returns a DataFrame. Queries that run a job write to a new directory under
``spark.checkpoint.dir`` and return the job's output; call the job directly to choose the output directory.

Each query module has accompanying ``.sql`` files with independent reference implementations in DuckDB SQL.
"""
