"""Locating the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. The path may
be any Hadoop URI (HDFS, an object store, a local folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))
