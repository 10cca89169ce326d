"""Loading shared by the queries: raw trip tables and clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.config import DEFAULT_PERIOD, TRIP_RECORDS, TRIP_RECORDS_LATE, Period
from tripframe.operators.cleaning import clean_rows, clean_trips
from tripframe.operators.expand import trip_hours
from tripframe.sources.tables import table_path
from tripframe.sources.trip_files import read_trip_file


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trip files of ``data_dir`` as stored."""
    return read_trip_file(spark, table_path(data_dir, TRIP_RECORDS))


def late_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late trip file of ``data_dir`` as stored."""
    return read_trip_file(spark, table_path(data_dir, TRIP_RECORDS_LATE))


def load_clean_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Clean trips of the monthly trip files of ``data_dir``."""
    return clean_trips([trip_records(spark, data_dir)], [TRIP_RECORDS], period)


def load_clean_rows(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The rows behind the clean trips of ``data_dir``, with all their columns."""
    return clean_rows(trip_records(spark, data_dir), period)


def load_trip_hours(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trip-hours of the clean trips of ``data_dir``."""
    return trip_hours(load_clean_trips(spark, data_dir, period))


def clean_trips_sql(source: str = "trip_records") -> str:
    """DuckDB SQL for the clean trips of ``source`` over the default period.

    The same null test, period bounds and column binding as ``clean_trips``; it serves as the
    reference SQL the reports are checked against.
    """
    return f"""
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CAST(PULocationID AS BIGINT) AS zone_id, CAST(payment_type AS BIGINT) AS payment_type,
       CAST(tip_amount AS DOUBLE) AS tip, CAST(tolls_amount AS DOUBLE) AS tolls,
       CAST(total_amount AS DOUBLE) AS total
FROM ({clean_rows_sql(source)}) r
"""


def clean_rows_sql(source: str = "trip_records") -> str:
    """DuckDB SQL for the rows of ``source`` behind its clean trips, with all their columns."""
    return f"""
SELECT * FROM {source}
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
  AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
  AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01 00:00:00'
  AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01 00:00:00'
"""


def trip_hours_sql(clean_sql: str) -> str:
    """DuckDB SQL expanding the trips of ``clean_sql`` into their clock hours."""
    return f"""
SELECT c.*, h.hour_start
FROM ({clean_sql}) c,
     unnest(generate_series(date_trunc('hour', c.pickup_ts),
                            date_trunc('hour', greatest(c.pickup_ts, c.dropoff_ts)),
                            INTERVAL 1 HOUR)) AS h(hour_start)
"""


def qualifying_sql(clean_sql: str) -> str:
    """DuckDB SQL for the qualifying card trips of ``clean_sql`` with ratio and month."""
    return f"""
SELECT c.*, c.tip / (c.total - c.tolls) AS ratio, strftime(c.dropoff_ts, '%Y-%m') AS month
FROM ({clean_sql}) c
WHERE c.payment_type = 1 AND c.total <> 0 AND c.total - c.tolls <> 0
"""


CLEAN_TRIPS_SQL = clean_trips_sql()
TRIP_HOURS_SQL = trip_hours_sql(CLEAN_TRIPS_SQL)
QUALIFYING_TRIPS_SQL = qualifying_sql(CLEAN_TRIPS_SQL)
