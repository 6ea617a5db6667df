"""Structured Streaming jobs over directories of incoming Parquet files.

Every job takes ``(spark, data_dir, out_dir, inbox, every)``. Without an ``inbox`` it backfills
from its source table in ``data_dir``. With one it processes the files added since its last run and
stops or, given a trigger interval ``every`` (such as ``"1 minute"``), runs continuously. Its tables
and checkpoint are stored under ``out_dir``, so a job restarted on the same directory resumes where
it stopped. It returns the cumulative result, read from its stored tables.

No job uses a watermark. Each micro-batch is merged into the job's tables, which hold the cumulative
result and let hot keys be distributed across tasks like any other data. Files may therefore arrive
out of order or more than once, and a batch may be replayed after a failure. Only the silent feed
monitor uses Spark's state store, because it needs timers.
"""
