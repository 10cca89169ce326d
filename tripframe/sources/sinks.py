"""Report and table sinks.

Reports are written as folders of headerless CSV files, one part file per task; an existing
folder is an error unless overwrite is asked. The hourly report is widened from its share
array to one field per zone only here, at the sink. Clean-trip tables are Parquet folders
partitioned by month and rewritten one month at a time (dynamic partition overwrite), so a
rerun or a restart replaces whole months and never doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import N_ZONES
from tripframe.session import list_data_files

MONTHLY_REPORT_SCHEMA = "month string, avg_tip_ratio double, trip_count bigint"


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_monthly_csv(report: DataFrame, path: str, overwrite: bool = False) -> None:
    """Headerless ``month,avg_tip_ratio,trip_count`` lines."""
    report.select("month", "avg_tip_ratio", "trip_count").write.mode(_mode(overwrite)).csv(path)


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly report folder back with its fixed schema."""
    return spark.read.schema(MONTHLY_REPORT_SCHEMA).option("mode", "FAILFAST").csv(path)


def share_field(i: int) -> str:
    """Name of the zone-share field of zone ``i`` (from 1) in the wide hourly report."""
    return f"share_{i:03d}"


def hourly_csv_schema(n_zones: int = N_ZONES) -> str:
    """Schema of the wide hourly report: hour, one share per zone, tip stats, payment type."""
    shares = ", ".join(f"{share_field(i)} double" for i in range(1, n_zones + 1))
    return f"hour string, {shares}, tip_avg double, tip_stddev double, top_payment_type bigint"


def widen_hourly(profile: DataFrame, n_zones: int = N_ZONES) -> DataFrame:
    """The hourly profile with one column per zone share (hour, shares, tip stats, payment)."""
    shares = [F.col("zone_shares")[i - 1].alias(share_field(i)) for i in range(1, n_zones + 1)]
    return profile.select("hour", *shares, "tip_avg", "tip_stddev", "top_payment_type")


def write_hourly_csv(profile: DataFrame, path: str, overwrite: bool = False, n_zones: int = N_ZONES) -> None:
    """Headerless lines of 4 + ``n_zones`` fields: hour, shares, tip mean, deviation, payment."""
    widen_hourly(profile, n_zones).write.mode(_mode(overwrite)).csv(path)


def read_hourly_csv(spark: SparkSession, path: str, n_zones: int = N_ZONES) -> DataFrame:
    """Read a wide hourly report folder back, gathering the shares into an array."""
    wide = spark.read.schema(hourly_csv_schema(n_zones)).option("mode", "FAILFAST").csv(path)
    return wide.select(
        "hour",
        F.array(*[share_field(i) for i in range(1, n_zones + 1)]).alias("zone_shares"),
        "tip_avg",
        "tip_stddev",
        "top_payment_type",
    )


def export_single_csv(report: DataFrame, path: str, order_by: str, overwrite: bool = False) -> str:
    """Write an aggregated report as exactly one headerless CSV file ordered by ``order_by``.

    Only for small, aggregated output: all rows pass through one task. Returns the file path.
    """
    report.repartition(1).sortWithinPartitions(order_by).write.mode(_mode(overwrite)).csv(path)
    files = list_data_files(report.sparkSession, path)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {path}, found {files}")
    return f"{path.rstrip('/')}/{files[0]}"


def write_by_month(frame: DataFrame, path: str, month: str = "month") -> None:
    """Write rows partitioned by month, replacing only the months present in ``frame``."""
    (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month)
        .parquet(path)
    )


def append_by_month(frame: DataFrame, path: str, month: str = "month") -> None:
    """Add rows to a month-partitioned table; only the months receiving rows get new files."""
    frame.write.mode("append").partitionBy(month).parquet(path)


def read_table_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned Parquet folder with a fixed flat schema, columns in schema order.

    Spark places partition columns last; the select restores the order of ``schema``.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*names)
