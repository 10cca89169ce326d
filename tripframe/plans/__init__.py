"""Runnable queries and jobs. Each public query takes ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<table>.parquet``. Queries that write
folders (reports, staged files, tables) place them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back.
"""
