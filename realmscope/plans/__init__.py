"""Batch reports and jobs, one module per subject area.

Each is a function that takes ``(spark, data_dir)``, reads ``<table>.parquet`` from that directory
and returns a DataFrame. Jobs that write tables also take an ``out_dir``. The ``sql`` directory
contains equivalent DuckDB reference queries, and the tests check that the results match.
"""
