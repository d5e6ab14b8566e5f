"""Runnable jobs: functions of ``(spark, data_dir)`` that read the raw tables and return a result.

``data_dir`` contains one Parquet file or directory per input table, named ``<table>.parquet``.
Jobs that write output take a ``target`` directory. Without one they write to a temporary
directory, which is deleted when the application ends.
"""
