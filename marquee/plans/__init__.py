"""End-to-end jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that write tables do so in a new folder below the session's checkpoint
folder (or an ``out_dir`` given by the caller) and return the written table.
Reference SQL constants (``*_SQL``) state the same results for DuckDB over
views named after the input tables; the tests compare both.
"""
