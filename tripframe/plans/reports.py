"""The two reports and their building blocks, over the clean trips of a data folder.

* Monthly tip ratio: per dropoff month, the mean of ``tip / (total - tolls)`` over card
  trips with a non-zero total and divisor, and the number of those trips.
* Hourly profile: per clock hour a trip touches, the pickup-zone shares over all zones, the
  tip mean and population deviation, and the commonest payment type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import expand, hourly, monthly
from tripframe.plans.common import (
    QUALIFYING_TRIPS_SQL,
    TRIP_HOURS_SQL,
    CLEAN_TRIPS_SQL,
    load_clean_trips,
    load_trip_hours,
)


def monthly_tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: mean card tip ratio and the number of qualifying card trips."""
    return monthly.monthly_tip_ratio(load_clean_trips(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: zone shares, tip mean and deviation, commonest payment type (one pass)."""
    return hourly.hourly_profile(load_trip_hours(spark, data_dir))


def hourly_profile_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile composed from three per-hour results joined on the hour."""
    return hourly.hourly_profile_joined(load_trip_hours(spark, data_dir))


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean trip and clock hour it touches."""
    return load_trip_hours(spark, data_dir)


def trip_hours_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean trip and label of the old 12-hour-clock hour list."""
    return expand.trip_hours_legacy(load_clean_trips(spark, data_dir))


def hourly_profile_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile over the old hour labels, to compare with archived reports."""
    th = trip_hours_legacy(spark, data_dir)
    return hourly.hourly_profile(th, key="hour_label", label=None)


def hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-hours per clock hour and pickup zone."""
    return hourly.hourly_zone_counts(load_trip_hours(spark, data_dir))


def hourly_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour and pickup zone: trip-hours and the share of the hour's trip-hours."""
    return hourly.hourly_zone_shares(load_trip_hours(spark, data_dir))


def hourly_zone_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, the dense vector of pickup-zone shares in zone order."""
    return hourly.hourly_zone_vector(load_trip_hours(spark, data_dir))


def hourly_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: trip-hours, tip mean and population standard deviation."""
    return hourly.hourly_tip_stats(load_trip_hours(spark, data_dir))


def hourly_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-hours per clock hour and payment type."""
    return hourly.hourly_payment_counts(load_trip_hours(spark, data_dir))


def hourly_top_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, the commonest payment type, the lowest code on ties."""
    return hourly.hourly_top_payment(load_trip_hours(spark, data_dir))


MONTHLY_TIP_RATIO_SQL = f"""
SELECT month, avg(ratio) AS avg_tip_ratio, count(*) AS trip_count
FROM ({QUALIFYING_TRIPS_SQL}) q GROUP BY month
"""

TRIP_HOURS_QUERY_SQL = TRIP_HOURS_SQL

HOURLY_ZONE_COUNTS_SQL = f"""
SELECT hour_start, zone_id, count(*) AS trip_hours FROM ({TRIP_HOURS_SQL}) th GROUP BY ALL
"""

HOURLY_ZONE_SHARES_SQL = f"""
SELECT hour_start, zone_id, trip_hours, trip_hours / sum(trip_hours) OVER (PARTITION BY hour_start) AS share
FROM ({HOURLY_ZONE_COUNTS_SQL}) z
"""


def zone_vector_sql(trip_hours_sql: str, key: str) -> str:
    """DuckDB SQL for the dense zone-share vector per ``key`` of a trip-hour query."""
    return f"""
    SELECT g.{key}, list(coalesce(z.n, 0) / g.total ORDER BY g.zone_id) AS zone_shares
    FROM (SELECT t.{key}, t.total, r.zone_id
          FROM (SELECT {key}, count(*) AS total FROM ({trip_hours_sql}) th GROUP BY ALL) t
          CROSS JOIN (SELECT CAST(range AS BIGINT) AS zone_id FROM range(1, 266)) r) g
    LEFT JOIN (SELECT {key}, zone_id, count(*) AS n FROM ({trip_hours_sql}) th GROUP BY ALL) z
      ON g.{key} = z.{key} AND g.zone_id = z.zone_id
    GROUP BY g.{key}
    """


def profile_sql(trip_hours_sql: str, key: str, label: str) -> str:
    """DuckDB SQL for the profile per ``key`` of a trip-hour query, labelled by ``label``."""
    return f"""
    SELECT {label} AS hour, v.zone_shares, s.tip_avg, s.tip_stddev, p.top_payment_type
    FROM ({zone_vector_sql(trip_hours_sql, key)}) v
    JOIN (SELECT {key}, avg(tip) AS tip_avg, stddev_pop(tip) AS tip_stddev
          FROM ({trip_hours_sql}) th GROUP BY ALL) s ON v.{key} = s.{key}
    JOIN (SELECT {key}, first(payment_type ORDER BY n DESC, payment_type) AS top_payment_type
          FROM (SELECT {key}, payment_type, count(*) AS n FROM ({trip_hours_sql}) th GROUP BY ALL)
          GROUP BY ALL) p ON v.{key} = p.{key}
    """


HOURLY_ZONE_VECTOR_SQL = zone_vector_sql(TRIP_HOURS_SQL, "hour_start")

HOURLY_TIP_STATS_SQL = f"""
SELECT hour_start, count(*) AS trip_hours, avg(tip) AS tip_avg, stddev_pop(tip) AS tip_stddev
FROM ({TRIP_HOURS_SQL}) th GROUP BY ALL
"""

HOURLY_PAYMENT_COUNTS_SQL = f"""
SELECT hour_start, payment_type, count(*) AS trip_hours FROM ({TRIP_HOURS_SQL}) th GROUP BY ALL
"""

HOURLY_TOP_PAYMENT_SQL = f"""
SELECT hour_start, first(payment_type ORDER BY trip_hours DESC, payment_type) AS top_payment_type
FROM ({HOURLY_PAYMENT_COUNTS_SQL}) p GROUP BY ALL
"""

HOURLY_PROFILE_SQL = profile_sql(TRIP_HOURS_SQL, "hour_start", "strftime(v.hour_start, '%Y-%m-%d-%H')")

# The old hour list: 12-hour clock k = (hour + 11) % 12 + 1 from the pickup's to the
# dropoff's, or to 23 when the pickup's is larger, all labelled with the pickup date.
TRIP_HOURS_LEGACY_SQL = f"""
SELECT c.*, strftime(c.pickup_ts, '%Y-%m-%d') || '-' || lpad(CAST(k.k AS VARCHAR), 2, '0') AS hour_label
FROM ({CLEAN_TRIPS_SQL}) c,
     unnest(generate_series((hour(c.pickup_ts) + 11) % 12 + 1,
            CASE WHEN (hour(c.pickup_ts) + 11) % 12 + 1 > (hour(c.dropoff_ts) + 11) % 12 + 1 THEN 23
                 ELSE (hour(c.dropoff_ts) + 11) % 12 + 1 END)) AS k(k)
"""

HOURLY_PROFILE_LEGACY_SQL = profile_sql(TRIP_HOURS_LEGACY_SQL, "hour_label", "v.hour_label")
