"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.session import new_work_dir


def set_aside(names: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """Columns ``names`` under numbers (_0, _1, ...), and those back under their names.

    An operator may then add columns of its own without clashing with its caller's.
    """
    return [F.col(name).alias(f"_{i}") for i, name in enumerate(names)], [F.col(f"_{i}").alias(name) for i, name in enumerate(names)]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back."""
    return stored_in(frame, name)[0]


def stored_in(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the folder, which ``remove_own_folder`` removes after its last use.

    What follows depends on those files alone: a lost executor costs a re-read, and two uses
    don't compute it twice. Zstandard and row groups of 32 MB keep token blobs small and let
    Spark split large files.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path
