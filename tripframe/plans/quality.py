"""Data-quality queries over the raw monthly trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import MONTHLY_FILES
from tripframe.operators import duplicates, quality, reversals
from tripframe.plans.common import trip_records
from tripframe.session import materialize, new_work_dir
from tripframe.sources.tables import table_path
from tripframe.sources.trip_files import scan_trip_files, union_checked

RAW_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, "
    "airport_fee"
)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows each data-quality check catches."""
    return quality.quality_report(trip_records(spark, data_dir))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the raw rows cleaning drops, with the reason, to a table and read it back."""
    table = table_dir or new_work_dir(spark, "quarantine")
    rows = quality.invalid_rows(trip_records(spark, data_dir))
    rows.write.parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def dedup_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (all columns, nulls equal)."""
    return duplicates.dedup(trip_records(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return duplicates.duplicate_groups(trip_records(spark, data_dir))


TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT * FROM trip_records),
c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
        OR PULocationID IS NULL OR payment_type IS NULL OR tip_amount IS NULL
        OR tolls_amount IS NULL OR total_amount IS NULL) AS null_used,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
             AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01'))
        AS outside_period,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS backwards,
    count(*) FILTER (WHERE total_amount = 0) AS zero_total,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE payment_type = 1 AND total_amount <> 0 AND total_amount = tolls_amount)
        AS zero_divisor_card,
    count(*) FILTER (WHERE PULocationID IS NOT NULL AND PULocationID NOT BETWEEN 1 AND 265) AS zone_out_of_range,
    count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) AS over_24_hours
  FROM t),
r AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS repeat_rows FROM t)
SELECT "check", CAST("rows" AS BIGINT) AS "rows" FROM (
  UNPIVOT (SELECT * FROM c, r) ON rows, null_used, outside_period, backwards, zero_total, negative_total,
      zero_divisor_card, zone_out_of_range, over_24_hours, repeat_rows
  INTO NAME "check" VALUE "rows")
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {RAW_COLUMNS},
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR PULocationID IS NULL
              OR payment_type IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL
              OR total_amount IS NULL THEN 'null'
         WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
              AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01')
         THEN 'out_of_period' END AS reason
  FROM trip_records) WHERE reason IS NOT NULL
"""

DEDUP_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM trip_records"

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT {RAW_COLUMNS}, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1
"""


# Columns that a reversal negates.
REVERSED_MONEY = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee",
)


def net_reversed_charges(spark: SparkSession, data_dir: str, cancelled_dir: str | None = None) -> DataFrame:
    """Rows of the monthly files left after charges and their reversals cancel each other.

    The cancelled rows are written to a table of their own, ``cancelled_dir``.
    """
    paths = [table_path(data_dir, t) for t in MONTHLY_FILES]
    rows = union_checked(scan_trip_files(spark, paths), paths)
    rows = rows.withColumns({c: F.col(c).cast("double") for c in ("passenger_count", "RatecodeID", *REVERSED_MONEY)})
    untouched, counts = reversals.reversal_classes(rows, REVERSED_MONEY, "total_amount")
    counts, _ = materialize(counts, "reversal-counts")
    a, b = F.col("_charges"), F.col("_reversals")
    pairs = F.least(a, b)
    cancelled = reversals.expand_classes(counts, REVERSED_MONEY, pairs, pairs)
    cancelled.write.parquet(cancelled_dir or new_work_dir(spark, "cancelled-charges"))
    return untouched.unionByName(reversals.expand_classes(counts, REVERSED_MONEY, a - pairs, b - pairs))


_SAME_CHARGE = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
) + ", ".join(f"{c} * sign + 0.0" for c in REVERSED_MONEY)

NET_REVERSED_CHARGES_SQL = f"""
WITH r AS (
  SELECT * REPLACE (CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(RatecodeID AS DOUBLE) AS RatecodeID) FROM (
    SELECT * FROM trips_2021_12 UNION ALL SELECT * FROM trips_2022_01 UNION ALL SELECT * FROM trips_2022_02) u),
s AS (SELECT *, CASE WHEN isnan(total_amount) THEN 0 WHEN total_amount > 0 THEN 1 WHEN total_amount < 0 THEN -1 ELSE 0 END AS sign FROM r),
n AS (
  SELECT *, row_number() OVER (PARTITION BY {_SAME_CHARGE}, sign) AS number,
         count(*) FILTER (WHERE sign = 1) OVER (PARTITION BY {_SAME_CHARGE}) AS charges,
         count(*) FILTER (WHERE sign = -1) OVER (PARTITION BY {_SAME_CHARGE}) AS reversals
  FROM s)
SELECT * EXCLUDE (sign, number, charges, reversals) FROM n WHERE sign = 0 OR number > least(charges, reversals)
"""
