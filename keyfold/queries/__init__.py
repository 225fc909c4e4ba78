"""Predefined jobs over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

See `inputs` for the table definitions. Jobs that write use a new warehouse under
`spark.checkpoint.dir` and never modify their inputs.
"""
