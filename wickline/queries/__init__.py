"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the exchange's tables as ``<name>.parquet``. Queries that write tables use a new
folder under ``spark.checkpoint.dir``; call the functions in ``wickline.jobs`` and
``wickline.streaming`` to choose the output path.

Where a query can be expressed in plain SQL, the ``<NAME>_SQL`` constant next to it is a reference
implementation in DuckDB's dialect, not tuned for scale. The tests compare each query against it.
"""
