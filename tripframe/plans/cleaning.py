"""Queries over raw and clean trip rows: reading, schema checks, cleaning steps, trip lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import TRIP_RECORDS, TRIP_RECORDS_LATE, USED_COLUMNS
from tripframe.functions import columns as C
from tripframe.operators import cleaning as clean_ops
from tripframe.plans.common import (
    CLEAN_TRIPS_SQL,
    late_trip_records,
    load_clean_trips,
    trip_records,
)
from tripframe.sources import trip_files
from tripframe.sources.tables import table_path


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trip rows exactly as stored: every row and column, nulls included."""
    (frame,) = trip_files.scan_trip_files(spark, [table_path(data_dir, TRIP_RECORDS)])
    return frame


def _both_inputs(spark: SparkSession, data_dir: str):
    return [trip_records(spark, data_dir), late_trip_records(spark, data_dir)], [
        TRIP_RECORDS,
        TRIP_RECORDS_LATE,
    ]


def schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file: do its column names equal the first file's in spelling, case and order?"""
    frames, names = _both_inputs(spark, data_dir)
    return trip_files.schema_guard_report(spark, frames, names)


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional union of the monthly and late files, allowed only when their names agree.

    The late file spells one column differently, so on those tables this raises a
    ``ValueError`` naming it, before any row is read.
    """
    frames, names = _both_inputs(spark, data_dir)
    return trip_files.union_checked(frames, names)


def harmonize_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the monthly and late files matching names ignoring case, tagged with ``source``."""
    frames, names = _both_inputs(spark, data_dir)
    return trip_files.harmonize(frames, names, tag="source")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column drift between the monthly and the late file."""
    first, other = _both_inputs(spark, data_dir)[0]
    return trip_files.schema_drift(spark, first, other)


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven used columns of every raw row, in source order."""
    return clean_ops.keep_columns(trip_records(spark, data_dir), USED_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The used columns of raw rows with no null among them."""
    return clean_ops.drop_incomplete(keep_columns(spark, data_dir), USED_COLUMNS)


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup and dropoff both lie in the reporting period."""
    return clean_ops.period_filter(trip_records(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late file with codes as bigint and money as double, other columns as delivered."""
    return trip_files.cast_code_and_money(late_trip_records(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip records of the monthly files: complete rows inside the period."""
    return load_clean_trips(spark, data_dir)


def card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean card-paid trips with a non-zero total."""
    return clean_ops.card_trips(load_clean_trips(spark, data_dir))


def zero_divisor_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card trips whose total equals their tolls: the tip ratio has no value for them."""
    return clean_ops.zero_divisor_card_trips(load_clean_trips(spark, data_dir))


def trip_tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with ``tip / (total - tolls)``, null for a zero divisor."""
    return load_clean_trips(spark, data_dir).withColumn("tip_ratio", C.tip_ratio())


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text and calendar labels the reports derive from each clean trip's times."""
    t = load_clean_trips(spark, data_dir)
    return t.select(
        "pickup_ts",
        "dropoff_ts",
        C.minute_label("pickup_ts").alias("pickup_minute"),
        C.minute_label("dropoff_ts").alias("dropoff_minute"),
        C.month_label("dropoff_ts").alias("month"),
        C.hour_label("pickup_ts").alias("pickup_hour_label"),
        F.to_date("pickup_ts").alias("pickup_date"),
        F.hour("pickup_ts").alias("pickup_hour"),
    )


def backwards_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose dropoff is before their pickup, with the gap in whole seconds."""
    t = load_clean_trips(spark, data_dir)
    return t.where(F.col("dropoff_ts") < F.col("pickup_ts")).withColumn(
        "seconds_backwards", F.timestamp_diff("SECOND", F.col("dropoff_ts"), F.col("pickup_ts"))
    )


def long_running_trips(spark: SparkSession, data_dir: str, max_hours: int = 24) -> DataFrame:
    """Clean trips touching more than ``max_hours`` clock hours, the rows that inflate expansion."""
    t = load_clean_trips(spark, data_dir).withColumn(
        "clock_hours", C.clock_hours_touched("pickup_ts", "dropoff_ts")
    )
    return t.where(F.col("clock_hours") > F.lit(max_hours))


def month_boundary_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup and dropoff lie in different calendar months."""
    t = load_clean_trips(spark, data_dir).withColumns(
        {"pickup_month": C.month_label("pickup_ts"), "dropoff_month": C.month_label("dropoff_ts")}
    )
    return t.where(F.col("pickup_month") != F.col("dropoff_month"))


CLEAN_TRIPS_QUERY_SQL = CLEAN_TRIPS_SQL

CARD_TRIPS_SQL = f"SELECT * FROM ({CLEAN_TRIPS_SQL}) c WHERE payment_type = 1 AND total <> 0"

ZERO_DIVISOR_CARD_TRIPS_SQL = (
    f"SELECT * FROM ({CLEAN_TRIPS_SQL}) c WHERE payment_type = 1 AND total <> 0 AND total = tolls"
)

TRIP_TIP_RATIO_SQL = f"""
SELECT c.*, CASE WHEN total - tolls <> 0 THEN tip / (total - tolls) END AS tip_ratio
FROM ({CLEAN_TRIPS_SQL}) c
"""

TIME_LABELS_SQL = f"""
SELECT pickup_ts, dropoff_ts,
       strftime(pickup_ts, '%Y/%m/%d %H:%M') AS pickup_minute,
       strftime(dropoff_ts, '%Y/%m/%d %H:%M') AS dropoff_minute,
       strftime(dropoff_ts, '%Y-%m') AS month,
       strftime(pickup_ts, '%Y-%m-%d-%H') AS pickup_hour_label,
       CAST(pickup_ts AS DATE) AS pickup_date,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour
FROM ({CLEAN_TRIPS_SQL}) c
"""

BACKWARDS_TRIPS_SQL = f"""
SELECT c.*, CAST(epoch(pickup_ts) - epoch(dropoff_ts) AS BIGINT) AS seconds_backwards
FROM ({CLEAN_TRIPS_SQL}) c WHERE dropoff_ts < pickup_ts
"""

LONG_RUNNING_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT c.*, CAST(date_diff('hour', date_trunc('hour', pickup_ts),
                   date_trunc('hour', greatest(pickup_ts, dropoff_ts))) + 1 AS BIGINT) AS clock_hours
  FROM ({CLEAN_TRIPS_SQL}) c) WHERE clock_hours > 24
"""

MONTH_BOUNDARY_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT c.*, strftime(pickup_ts, '%Y-%m') AS pickup_month, strftime(dropoff_ts, '%Y-%m') AS dropoff_month
  FROM ({CLEAN_TRIPS_SQL}) c) WHERE pickup_month <> dropoff_month
"""

SCAN_TRIP_FILES_SQL = "SELECT * FROM trip_records"

KEEP_COLUMNS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, payment_type,
       tip_amount, tolls_amount, total_amount
FROM trip_records
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({KEEP_COLUMNS_SQL})
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
  AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
"""

PERIOD_FILTER_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
  AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00'
  AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00'
"""

CAST_COLUMNS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax,
       CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       improvement_surcharge, CAST(total_amount AS DOUBLE) AS total_amount, congestion_surcharge,
       Airport_fee
FROM trip_records_late
"""

HARMONIZE_TRIP_FILES_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, 'trip_records' AS source
FROM trip_records
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, 'trip_records_late' AS source
FROM trip_records_late
"""

# Column names and Spark type names of the two trip files, from DuckDB's catalogue.
_FILE_COLUMNS_SQL = """
SELECT table_name, ordinal_position AS pos, column_name AS name, lower(column_name) AS key,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS type
FROM information_schema.columns
WHERE table_name IN ('trip_records', 'trip_records_late')
"""

SCHEMA_GUARD_SQL = f"""
WITH c AS ({_FILE_COLUMNS_SQL}),
f AS (SELECT pos, name FROM c WHERE table_name = 'trip_records')
SELECT c.table_name AS input_name,
       CAST(CASE c.table_name WHEN 'trip_records' THEN 1 ELSE 2 END AS BIGINT) AS position,
       count(*) = (SELECT count(*) FROM f) AND count(*) FILTER (WHERE f.name IS DISTINCT FROM c.name) = 0
         AS columns_match,
       coalesce(list(c.name ORDER BY c.pos) FILTER (WHERE f.name IS DISTINCT FROM c.name), [])
         AS mismatched_columns
FROM c LEFT JOIN f ON f.pos = c.pos
GROUP BY c.table_name
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH c AS ({_FILE_COLUMNS_SQL}),
a AS (SELECT * FROM c WHERE table_name = 'trip_records'),
b AS (SELECT * FROM c WHERE table_name = 'trip_records_late')
SELECT coalesce(a.key, b.key) AS column_name, a.name AS first_name, a.type AS first_type,
       b.name AS other_name, b.type AS other_type,
       CASE WHEN a.key IS NULL OR b.key IS NULL THEN 'missing' WHEN a.type <> b.type THEN 'type'
            WHEN a.name <> b.name THEN 'case' ELSE 'same' END AS status
FROM a FULL JOIN b ON a.key = b.key
"""
