"""Late trip files: resends, merged reports, month-partitioned tables and restatement.

A late file repeats some rows of the monthly files. Merging it counts a distinct row
(all columns, nulls equal) ``max(a, b)`` times when the monthly files hold ``a`` copies and
the late file ``b``, so resends count once while genuine repeats inside one file stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import DEFAULT_PERIOD, TRIP_RECORDS_LATE, TRIP_SCHEMA_DDL
from tripframe.functions.columns import close, month_label
from tripframe.operators.corrections import link_corrections, without_link
from tripframe.operators import duplicates, hourly, monthly
from tripframe.operators import quality as quality_ops
from tripframe.operators.cleaning import clean_frame
from tripframe.operators.expand import trip_hours
from tripframe.plans.common import (
    clean_trips_sql,
    late_trip_records,
    load_clean_trips,
    qualifying_sql,
    trip_hours_sql,
    trip_records,
)
from tripframe.plans.reports import profile_sql
from tripframe.session import materialize, new_work_dir, reliable_checkpoint
from tripframe.sources import sinks
from tripframe.sources.trip_files import align_names_ignoring_case

CLEAN_TABLE_SCHEMA = f"{TRIP_SCHEMA_DDL}, month string"
REPORT_TABLE_SCHEMA = "month string, avg_tip_ratio double, trip_count bigint, restated boolean"


def widened_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The monthly and late files under the monthly files' names and the widened types."""
    base = trip_records(spark, data_dir)
    late = align_names_ignoring_case(late_trip_records(spark, data_dir), base.columns, TRIP_RECORDS_LATE)
    widened = base.unionByName(late).schema

    def cast(frame):
        return frame.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in widened.fields])

    return cast(base), cast(late)


def merged_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the monthly files plus the late file's rows that are not resends."""
    base, late = widened_inputs(spark, data_dir)
    return duplicates.merge_resends(base, late)


def resent_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows equal to a row of the monthly files, with how many copies those hold."""
    base, late = widened_inputs(spark, data_dir)
    return duplicates.resent_rows(late, base)


def monthly_tip_ratio_with_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly tip-ratio report over the monthly files merged with the late file."""
    return monthly.monthly_tip_ratio(clean_frame(merged_trip_rows(spark, data_dir)))


def hourly_profile_with_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile over the monthly files merged with the late file."""
    return hourly.hourly_profile(trip_hours(clean_frame(merged_trip_rows(spark, data_dir))))


def with_month(trips: DataFrame) -> DataFrame:
    """Add ``month``, the dropoff's ``yyyy-MM``."""
    return trips.withColumn("month", month_label("dropoff_ts"))


def write_clean_trips_by_month(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write clean trips to a table partitioned by dropoff month and read it back.

    Only the months present in the input are replaced, whole, so a rerun or a restart after a
    stop leaves the same table.
    """
    table = table_dir or new_work_dir(spark, "clean-trips")
    sinks.write_by_month(with_month(load_clean_trips(spark, data_dir)), table)
    return sinks.read_table_folder(spark, table, CLEAN_TABLE_SCHEMA)


def merge_into_month_table(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Merge clean trips into the month-partitioned table without adding resends twice.

    A distinct row held ``a`` times and arriving ``b`` times ends with ``max(a, b)`` copies:
    only the ``b - a`` missing copies are appended, and only to the months that receive them.
    The merge is idempotent: after it, or after a partial append, a rerun adds what is still
    missing and nothing more.
    """
    existing = sinks.read_table_folder(spark, table, CLEAN_TABLE_SCHEMA)
    incoming = incoming.select(*existing.columns)
    # Only months receiving rows are read: the broadcast month list, at most the months of the
    # cleaning period, prunes the other month partitions at run time.
    months = incoming.select("month").distinct()
    existing = existing.join(F.broadcast(months), "month", "left_semi").select(*incoming.columns)
    arriving = duplicates.copy_counts(incoming, "_arriving_copies")
    held = duplicates.counts_in(existing, arriving.drop("_arriving_copies"), "_held_copies")
    cols = existing.columns
    joined = arriving.join(held, duplicates.null_safe_match(arriving, held, cols), "left")
    missing = joined.select(
        *[arriving[c] for c in cols],
        (arriving["_arriving_copies"] - F.coalesce(held["_held_copies"], F.lit(0))).alias("_missing"),
    )
    extra = reliable_checkpoint(duplicates.replicate(missing, "_missing"))
    sinks.append_by_month(extra, table)


def append_late_trips(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the clean-trip table from the monthly files, then merge the late file's clean trips."""
    table = table_dir or new_work_dir(spark, "clean-trips")
    write_clean_trips_by_month(spark, data_dir, table)
    late = clean_frame(late_trip_records(spark, data_dir), DEFAULT_PERIOD)
    merge_into_month_table(spark, with_month(late), table)
    return sinks.read_table_folder(spark, table, CLEAN_TABLE_SCHEMA)


def store_monthly_report(report: DataFrame, table: str) -> None:
    """Store a monthly report as a table partitioned by month, nothing restated."""
    sinks.write_by_month(report.withColumn("restated", F.lit(False)), table)


def restate_months(spark: SparkSession, new_report: DataFrame, table: str, rel_tol: float = 1e-12) -> None:
    """Upsert ``new_report`` into the stored report, rewriting only months that changed.

    A month is rewritten, flagged ``restated``, when it is new or its count changed or its
    mean moved by more than ``rel_tol`` relative. Unchanged months are not touched, so
    rerunning the merge leaves the table as it is.
    """
    stored = sinks.read_table_folder(spark, table, REPORT_TABLE_SCHEMA)
    n, s = new_report.alias("n"), stored.alias("s")
    same = (F.col("s.trip_count") == F.col("n.trip_count")) & close(F.col("s.avg_tip_ratio"), F.col("n.avg_tip_ratio"), rel_tol)
    changed = n.join(s, F.col("n.month") == F.col("s.month"), "left").where(
        F.col("s.month").isNull() | ~F.coalesce(same, F.lit(False))
    )
    updates = changed.select("n.month", "n.avg_tip_ratio", "n.trip_count", F.lit(True).alias("restated"))
    updates = reliable_checkpoint(updates)
    if not updates.isEmpty():
        sinks.write_by_month(updates, table)


def restate_monthly_report(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the monthly report of the monthly files, then restate it with the late file merged."""
    table = table_dir or new_work_dir(spark, "monthly-report-table")
    store_monthly_report(monthly.monthly_tip_ratio(load_clean_trips(spark, data_dir)), table)
    restate_months(spark, monthly_tip_ratio_with_late_trips(spark, data_dir), table)
    return sinks.read_table_folder(spark, table, REPORT_TABLE_SCHEMA)


# DuckDB SQL for the merged raw rows: the late file's columns under the monthly files' names,
# codes widened to double, each distinct row repeated max(a, b) times.
MERGED_TRIP_ROWS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee
FROM (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         airport_fee, sum(in_base) AS a, sum(in_late) AS b
  FROM (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee, 1 AS in_base, 0 AS in_late
    FROM trip_records
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee, 0, 1
    FROM trip_records_late) u
  GROUP BY ALL) g,
  range(CAST(greatest(a, b) AS BIGINT)) r
"""

_MERGED_CLEAN_SQL = clean_trips_sql(f"({MERGED_TRIP_ROWS_SQL})")

MONTHLY_TIP_RATIO_WITH_LATE_TRIPS_SQL = f"""
SELECT month, avg(ratio) AS avg_tip_ratio, count(*) AS trip_count
FROM ({qualifying_sql(_MERGED_CLEAN_SQL)}) q GROUP BY month
"""

HOURLY_PROFILE_WITH_LATE_TRIPS_SQL = profile_sql(
    trip_hours_sql(_MERGED_CLEAN_SQL), "hour_start", "strftime(v.hour_start, '%Y-%m-%d-%H')"
)

RESENT_TRIP_ROWS_SQL = """
WITH late AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         Airport_fee AS airport_fee
  FROM trip_records_late),
base AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, count(*) AS base_copies
  FROM trip_records GROUP BY ALL)
SELECT late.*, base.base_copies
FROM late JOIN base ON
  late.VendorID IS NOT DISTINCT FROM base.VendorID
  AND late.tpep_pickup_datetime IS NOT DISTINCT FROM base.tpep_pickup_datetime
  AND late.tpep_dropoff_datetime IS NOT DISTINCT FROM base.tpep_dropoff_datetime
  AND late.passenger_count IS NOT DISTINCT FROM base.passenger_count
  AND late.trip_distance IS NOT DISTINCT FROM base.trip_distance
  AND late.RatecodeID IS NOT DISTINCT FROM base.RatecodeID
  AND late.store_and_fwd_flag IS NOT DISTINCT FROM base.store_and_fwd_flag
  AND late.PULocationID IS NOT DISTINCT FROM base.PULocationID
  AND late.DOLocationID IS NOT DISTINCT FROM base.DOLocationID
  AND late.payment_type IS NOT DISTINCT FROM base.payment_type
  AND late.fare_amount IS NOT DISTINCT FROM base.fare_amount
  AND late.extra IS NOT DISTINCT FROM base.extra
  AND late.mta_tax IS NOT DISTINCT FROM base.mta_tax
  AND late.tip_amount IS NOT DISTINCT FROM base.tip_amount
  AND late.tolls_amount IS NOT DISTINCT FROM base.tolls_amount
  AND late.improvement_surcharge IS NOT DISTINCT FROM base.improvement_surcharge
  AND late.total_amount IS NOT DISTINCT FROM base.total_amount
  AND late.congestion_surcharge IS NOT DISTINCT FROM base.congestion_surcharge
  AND late.airport_fee IS NOT DISTINCT FROM base.airport_fee
"""

_MONTH_COLUMNS = "pickup_ts, dropoff_ts, zone_id, payment_type, tip, tolls, total"

WRITE_CLEAN_TRIPS_BY_MONTH_SQL = f"""
SELECT c.*, strftime(dropoff_ts, '%Y-%m') AS month FROM ({clean_trips_sql()}) c
"""

APPEND_LATE_TRIPS_SQL = f"""
SELECT {_MONTH_COLUMNS}, month
FROM (
  SELECT {_MONTH_COLUMNS}, month, sum(in_base) AS a, sum(in_late) AS b
  FROM (
    SELECT c.*, strftime(dropoff_ts, '%Y-%m') AS month, 1 AS in_base, 0 AS in_late
    FROM ({clean_trips_sql()}) c
    UNION ALL
    SELECT c.*, strftime(dropoff_ts, '%Y-%m') AS month, 0, 1
    FROM ({clean_trips_sql("trip_records_late")}) c) u
  GROUP BY ALL) g,
  range(CAST(greatest(a, b) AS BIGINT)) r
"""


def late_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of a late file before it is merged: per dropoff month of its rows, how many are
    resends of rows already delivered, new trips that pass cleaning, and new rows that
    cleaning would drop. Rows without a dropoff time form the null month.
    """
    base, late_rows = widened_inputs(spark, data_dir)
    cols = late_rows.columns
    held = duplicates.counts_in(base, late_rows, "_base_copies")
    counted = duplicates.copy_counts(late_rows, "_copies")
    flagged = counted.join(held, duplicates.null_safe_match(counted, held, cols), "left").select(
        *[counted[c] for c in cols], "_copies", held["_base_copies"].isNotNull().alias("_resent")
    )
    kept = quality_ops.drop_reason(DEFAULT_PERIOD).isNull()

    def rows(condition):
        return F.sum(F.when(condition, F.col("_copies")).otherwise(0))

    return flagged.groupBy(month_label("tpep_dropoff_datetime").alias("month")).agg(
        F.sum("_copies").alias("late_rows"),
        rows(F.col("_resent")).alias("resent_rows"),
        rows(~F.col("_resent") & kept).alias("new_clean_trips"),
        rows(~F.col("_resent") & ~kept).alias("new_dropped_rows"),
    )


_LATE_AS_BASE_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee
FROM trip_records_late
"""

LATE_DELIVERY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT l.*, EXISTS (SELECT 1 FROM trip_records b WHERE
      b.VendorID IS NOT DISTINCT FROM l.VendorID
      AND b.tpep_pickup_datetime IS NOT DISTINCT FROM l.tpep_pickup_datetime
      AND b.tpep_dropoff_datetime IS NOT DISTINCT FROM l.tpep_dropoff_datetime
      AND CAST(b.passenger_count AS DOUBLE) IS NOT DISTINCT FROM l.passenger_count
      AND b.trip_distance IS NOT DISTINCT FROM l.trip_distance
      AND CAST(b.RatecodeID AS DOUBLE) IS NOT DISTINCT FROM l.RatecodeID
      AND b.store_and_fwd_flag IS NOT DISTINCT FROM l.store_and_fwd_flag
      AND b.PULocationID IS NOT DISTINCT FROM l.PULocationID
      AND b.DOLocationID IS NOT DISTINCT FROM l.DOLocationID
      AND b.payment_type IS NOT DISTINCT FROM l.payment_type
      AND b.fare_amount IS NOT DISTINCT FROM l.fare_amount
      AND b.extra IS NOT DISTINCT FROM l.extra
      AND b.mta_tax IS NOT DISTINCT FROM l.mta_tax
      AND b.tip_amount IS NOT DISTINCT FROM l.tip_amount
      AND b.tolls_amount IS NOT DISTINCT FROM l.tolls_amount
      AND b.improvement_surcharge IS NOT DISTINCT FROM l.improvement_surcharge
      AND b.total_amount IS NOT DISTINCT FROM l.total_amount
      AND b.congestion_surcharge IS NOT DISTINCT FROM l.congestion_surcharge
      AND b.airport_fee IS NOT DISTINCT FROM l.airport_fee) AS resent,
    coalesce(l.tpep_pickup_datetime IS NOT NULL AND l.tpep_dropoff_datetime IS NOT NULL
      AND l.PULocationID IS NOT NULL AND l.payment_type IS NOT NULL AND l.tip_amount IS NOT NULL
      AND l.tolls_amount IS NOT NULL AND l.total_amount IS NOT NULL
      AND l.tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND l.tpep_pickup_datetime < TIMESTAMP '2022-03-01'
      AND l.tpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND l.tpep_dropoff_datetime < TIMESTAMP '2022-03-01',
      false) AS kept
  FROM ({_LATE_AS_BASE_SQL}) l)
SELECT strftime(tpep_dropoff_datetime, '%Y-%m') AS month, count(*) AS late_rows,
       count(*) FILTER (WHERE resent) AS resent_rows,
       count(*) FILTER (WHERE NOT resent AND kept) AS new_clean_trips,
       count(*) FILTER (WHERE NOT resent AND NOT kept) AS new_dropped_rows
FROM r GROUP BY ALL
"""

_BASE_MONTHLY_SQL = f"""
SELECT month, avg(ratio) AS avg_tip_ratio, count(*) AS trip_count
FROM ({qualifying_sql(clean_trips_sql())}) q GROUP BY month
"""

RESTATE_MONTHLY_REPORT_SQL = f"""
SELECT n.month, n.avg_tip_ratio, n.trip_count,
       b.month IS NULL OR b.trip_count <> n.trip_count
         OR abs(b.avg_tip_ratio - n.avg_tip_ratio) > 1e-12 * greatest(abs(b.avg_tip_ratio), abs(n.avg_tip_ratio))
         AS restated
FROM ({MONTHLY_TIP_RATIO_WITH_LATE_TRIPS_SQL}) n LEFT JOIN ({_BASE_MONTHLY_SQL}) b ON b.month = n.month
"""


PROFILE_TABLE_SCHEMA = (
    "hour string, zone_shares array<double>, tip_avg double, tip_stddev double, "
    "top_payment_type bigint, restated boolean, day string"
)


def _with_day(profile: DataFrame) -> DataFrame:
    return profile.withColumn("day", F.substring("hour", 1, 10))


def store_hourly_profile(profile: DataFrame, table: str) -> None:
    """Store an hourly profile as a table partitioned by day, nothing restated."""
    sinks.write_by_month(_with_day(profile.withColumn("restated", F.lit(False))), table, month="day")


def restate_hours(spark: SparkSession, new_profile: DataFrame, table: str, rel_tol: float = 1e-12) -> None:
    """Upsert ``new_profile`` into the stored profile, rewriting only days with changed hours.

    An hour changes when it is new, its top payment type differs, or a share or tip
    statistic moved by more than ``rel_tol`` relative. A rewritten day takes the new
    profile's hours, flagged ``restated`` where they changed now or before; other days are not touched, so
    rerunning the merge leaves the table as it is.
    """
    stored = sinks.read_table_folder(spark, table, PROFILE_TABLE_SCHEMA)
    n, s = _with_day(new_profile).alias("n"), stored.alias("s")

    shares_close = F.coalesce(
        (F.size("n.zone_shares") == F.size("s.zone_shares"))
        & F.forall(F.zip_with("n.zone_shares", "s.zone_shares", lambda x, y: close(x, y, rel_tol)), lambda ok: ok),
        F.lit(False),
    )
    same = (
        F.col("s.hour").isNotNull()
        & shares_close
        & close(F.col("n.tip_avg"), F.col("s.tip_avg"), rel_tol)
        & close(F.col("n.tip_stddev"), F.col("s.tip_stddev"), rel_tol)
        & F.coalesce(F.col("n.top_payment_type") == F.col("s.top_payment_type"), F.lit(False))
    )
    compared = n.join(s, F.col("n.hour") == F.col("s.hour"), "left").select(
        "n.*", (~same).alias("changed"), (~same | F.coalesce("s.restated", F.lit(False))).alias("restated")
    )
    changed_days = compared.where("changed").select("day").distinct()
    updates = compared.join(changed_days, "day", "left_semi").select(*[c.split(" ")[0] for c in PROFILE_TABLE_SCHEMA.split(", ")])
    updates = reliable_checkpoint(updates)
    if not updates.isEmpty():
        sinks.write_by_month(updates, table, month="day")


def restate_hourly_profile(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the hourly profile of the monthly files, then restate it with the late file merged."""
    table = table_dir or new_work_dir(spark, "hourly-profile-table")
    store_hourly_profile(hourly.hourly_profile(trip_hours(load_clean_trips(spark, data_dir))), table)
    restate_hours(spark, hourly_profile_with_late_trips(spark, data_dir), table)
    return sinks.read_table_folder(spark, table, PROFILE_TABLE_SCHEMA).drop("day")


def link_corrected_trips(delivered: DataFrame, corrections: DataFrame, unlinked_dir: str | None = None) -> DataFrame:
    """Link the corrected trips of a late delivery to the delivered trips that they replace.

    Corrections that belong to no delivered trip are written to ``unlinked_dir``, to be
    added as new trips or looked at.
    """
    links, _ = materialize(link_corrections(delivered, corrections), "correction-links")
    without_link(corrections, links).write.parquet(unlinked_dir or new_work_dir(delivered.sparkSession, "unlinked-corrections"))
    return links
