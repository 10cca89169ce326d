"""Where vehicles are: under way when another service picks up, or idle until their next trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import GREEN_SOURCES, GREEN_TRIPS
from tripframe.operators.cleaning import clean_frame
from tripframe.operators.moments import first_come_first_served, running_sums
from tripframe.plans.common import CLEAN_TRIPS_SQL, clean_rows_sql, load_clean_rows, load_clean_trips
from tripframe.sources.tables import table_path
from tripframe.sources.trip_files import read_trip_file


def with_trips_under_way(moments: DataFrame, trips: DataFrame, name: str) -> DataFrame:
    """Add to ``moments`` (zone_id, pickup_ts, ...) how many ``trips`` of the zone were under way.

    A trip is under way from its pickup to just before its dropoff. Trips are not paired
    with moments: those that began are counted, less those that ended.
    """
    ends = F.explode(F.array(F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("dropoff_ts").alias("ts"), F.lit(-1).alias("change"))))
    changes = trips.where("dropoff_ts > pickup_ts").select("zone_id", ends.alias("end")).select("zone_id", "end.*")
    counts = running_sums(changes, moments.select("zone_id", F.col("pickup_ts").alias("ts")))
    return moments.join(counts.select("zone_id", F.col("ts").alias("pickup_ts"), F.col("n").alias(name)), ["zone_id", "pickup_ts"])


def yellow_trips_at_green_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean green trip, how many yellow trips from its zone were under way at its pickup.

    High numbers show where the two services compete for passengers.
    """
    green = clean_frame(read_trip_file(spark, table_path(data_dir, GREEN_TRIPS)), sources=GREEN_SOURCES, name=GREEN_TRIPS)
    found = with_trips_under_way(green.select("pickup_ts", "dropoff_ts", "zone_id"), load_clean_trips(spark, data_dir), "yellow_trips")
    return found.select("pickup_ts", "dropoff_ts", "zone_id", "yellow_trips")


YELLOW_TRIPS_AT_GREEN_PICKUPS_SQL = f"""
WITH y AS ({CLEAN_TRIPS_SQL}),
g AS (SELECT lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts, PULocationID AS zone_id, row_number() OVER () AS id
      FROM green_trips
      WHERE lpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND lpep_pickup_datetime < TIMESTAMP '2022-03-01'
        AND lpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND lpep_dropoff_datetime < TIMESTAMP '2022-03-01'
        AND PULocationID IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
        AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL)
SELECT g.pickup_ts, g.dropoff_ts, g.zone_id, count(y.zone_id) AS yellow_trips
FROM g LEFT JOIN y ON y.zone_id = g.zone_id AND y.pickup_ts <= g.pickup_ts AND g.pickup_ts < y.dropoff_ts
GROUP BY g.id, g.pickup_ts, g.dropoff_ts, g.zone_id
"""


def vehicle_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dropoff, the pickup in its zone that its vehicle serves next, and the idle time.

    Pickups take the vehicle that has waited longest, and none twice. Dropoffs need a zone and
    a time after their pickup; those whose vehicle is never taken have null times.
    """
    rows = load_clean_rows(spark, data_dir)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    ended = rows.where(F.col("DOLocationID").isNotNull() & (dropoff > pickup))
    found = first_come_first_served(
        ended.select(F.col("DOLocationID").cast("bigint").alias("zone_id"), dropoff.alias("ts")),
        rows.select(F.col("PULocationID").cast("bigint").alias("zone_id"), pickup.alias("ts")),
    )
    return found.toDF("zone_id", "dropoff_ts", "next_pickup_ts", "idle_seconds")


VEHICLE_REUSE_SQL = f"""
WITH c AS ({clean_rows_sql()}),
e AS (SELECT DOLocationID AS zone_id, tpep_dropoff_datetime AS ts, 0 AS pickup FROM c
      WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
      UNION ALL SELECT PULocationID, tpep_pickup_datetime, 1 FROM c),
o AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts, pickup) AS place FROM e),
x AS (SELECT *, sum(2 * pickup - 1) OVER (PARTITION BY zone_id ORDER BY place) AS excess FROM o),
m AS (SELECT *, greatest(0, max(excess) OVER (PARTITION BY zone_id ORDER BY place)) AS missed FROM x),
s AS (SELECT *, missed - lag(missed, 1, 0) OVER (PARTITION BY zone_id ORDER BY place) AS misses FROM m),
d AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY place) AS k FROM s WHERE pickup = 0),
p AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY place) AS k FROM s WHERE pickup = 1 AND misses = 0)
SELECT d.zone_id, d.ts AS dropoff_ts, p.ts AS next_pickup_ts, date_diff('microsecond', d.ts, p.ts) / 1e6 AS idle_seconds
FROM d LEFT JOIN p USING (zone_id, k)
"""
