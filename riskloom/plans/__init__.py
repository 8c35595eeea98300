"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that publish tables also take ``output_dir`` and write named subdirectories under it. It
defaults to a new directory under the checkpoint directory.

Each ``*_sql`` module defines the expected results of the matching job module in DuckDB SQL, as an
independent reference implementation for the tests. No job runs that SQL.
"""
