"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder contains the Parquet tables listed in ``schemas.INPUT_TABLES``. Queries that write their
own files or tables use a new subfolder of the cluster's shared folder.
"""
