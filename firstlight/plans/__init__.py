"""Batch reports.

Each report is a function from DataFrames to a DataFrame, with a wrapper that takes
``(spark, data_dir)`` and reads the input tables from a directory. A ``.sql`` file named after the
wrapper contains the equivalent DuckDB query; the tests compare the two results.
"""
