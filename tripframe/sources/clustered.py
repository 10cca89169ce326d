"""A trip table whose files each hold a few zones and a stretch of time.

Zones are cut into groups of about equal trips. The rows run through the groups in a snake: time
goes up in one group and down in the next, and the files are equal pieces of that line. A file that
passes from one group to the next then still covers little time, so the smallest and largest
values that Parquet keeps rule most files out for a question about one zone or one day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.columns import ntz_literal, seconds_between

LEAST_FILES = 64
ROWS_PER_FILE = 10_000_000


def write_clustered(trips: DataFrame, path: str, least_files: int = LEAST_FILES) -> None:
    """Write ``trips`` (zone_id, pickup_ts, ...) to a new table of files clustered by zone and time.

    Rows are dealt out by ranges that Spark samples, so that a zone with very many trips fills
    several files, each with its own stretch of time.
    """
    size = trips.count()
    files = max(least_files, -(-size // ROWS_PER_FILE))
    groups = round(math.sqrt(files))
    cuts = trips.agg(F.percentile_approx("zone_id", [i / groups for i in range(1, groups)], 10_000)).first()[0] or []
    group = sum((F.when(F.col("zone_id") > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    time = seconds_between(ntz_literal("1970-01-01 00:00:00"), "pickup_ts")
    placed = trips.withColumn("_group", group).withColumn("_time", F.when(F.col("_group") % 2 == 0, time).otherwise(-time))
    placed = placed.repartitionByRange(files, "_group", "_time").sortWithinPartitions("_group", "_time")
    placed.drop("_group", "_time").write.parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The table's trips, each with the file_name that holds it."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file_name"))
