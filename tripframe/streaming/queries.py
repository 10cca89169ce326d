"""Streaming queries over trip rows and staged lines.

Rows may arrive in any order and batch; the reports keep every row (no lateness cut-off)
and at the end equal their batch counterparts. ``streaming_hourly_counts_with_watermark``
instead bounds its state with an event-time watermark and drops rows arriving later than
the delay allows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripframe.config import MONTHLY_FILES, STAGED_TRIP_LINES, TRIP_RECORDS, TRIP_SCHEMA_DDL
from tripframe.functions.columns import hour_label, ntz_literal, seconds_between, zone_vector
from tripframe.operators import hourly
from tripframe.operators.cleaning import clean_frame, in_period, qualifying_card_trips
from tripframe.operators.duplicates import with_likely_match
from tripframe.operators.expand import trip_hours
from tripframe.plans.common import CLEAN_TRIPS_SQL, trip_records
from tripframe.plans.quality import REVERSED_MONEY
from tripframe.session import new_work_dir
from tripframe.sources.tables import read_table, table_path
from tripframe.sources.trip_files import check_same_columns, read_trip_file
from tripframe.streaming import io


def _trip_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = trip_records(spark, data_dir).schema  # fails if the files name columns differently
    return io.file_stream(spark, data_dir, TRIP_RECORDS, schema, max_files_per_trigger)


def _clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_frame(_trip_stream(spark, data_dir))


def streaming_clean_trips(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean trip rows as they arrive and append them to a clean-trip table."""
    base = work_dir or new_work_dir(spark, "stream-clean")
    io.append_files(_clean_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return spark.read.schema(TRIP_SCHEMA_DDL).parquet(f"{base}/table")


def streaming_monthly_tip_ratio(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain the monthly tip-ratio report as trip rows arrive."""
    base = work_dir or new_work_dir(spark, "stream-monthly")
    agg = qualifying_card_trips(_clean_stream(spark, data_dir)).groupBy("month").agg(
        F.avg("ratio").alias("avg_tip_ratio"), F.count(F.lit(1)).alias("trip_count")
    )
    io.replace_table_each_batch(agg, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def streaming_hourly_zone_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain trip-hour counts per clock hour and pickup zone as trip rows arrive."""
    base = work_dir or new_work_dir(spark, "stream-zone-counts")
    agg = hourly.hourly_zone_counts(trip_hours(_clean_stream(spark, data_dir)))
    io.upsert_each_batch(agg, f"{base}/table", f"{base}/checkpoint", ["hour_start", "zone_id"])
    return spark.read.parquet(f"{base}/table").drop("day")


def streaming_hourly_tip_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain per-hour tip mean and population deviation as trip rows arrive."""
    base = work_dir or new_work_dir(spark, "stream-tip-stats")
    agg = hourly.hourly_tip_stats(trip_hours(_clean_stream(spark, data_dir)))
    io.upsert_each_batch(agg, f"{base}/table", f"{base}/checkpoint", ["hour_start"])
    return spark.read.parquet(f"{base}/table").drop("day")


def _profile_from_state(cells: DataFrame) -> DataFrame:
    prof = hourly.profile_from_cells(cells, "hour_start")
    return prof.select(
        hour_label("hour_start").alias("hour"),
        zone_vector("zone_counts", "trip_hours").alias("zone_shares"),
        "tip_avg",
        "tip_stddev",
        "top_payment_type",
        F.to_date("hour_start").alias("day"),
    )


def streaming_hourly_profile(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain the hourly profile as trip rows arrive.

    The stream keeps (hour, zone, payment type) cells with their tip moments as state; each
    micro-batch upserts the cells it changed and renews the profile of their days.
    """
    base = work_dir or new_work_dir(spark, "stream-profile")
    cells = hourly.hour_cells(trip_hours(_clean_stream(spark, data_dir)))
    keys = ["hour_start", "zone_id", "payment_type"]
    io.upsert_each_batch(cells, f"{base}/cells", f"{base}/checkpoint", keys, f"{base}/table", _profile_from_state)
    return spark.read.parquet(f"{base}/table").drop("day")


def event_time(ts) -> "F.Column":
    """A wall-clock ``timestamp_ntz`` as an instant for watermarks, without any zone shift."""
    return F.timestamp_seconds(F.unix_timestamp(ts))


def streaming_hourly_counts_with_watermark(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, delay: str = "6 hours"
) -> DataFrame:
    """Trip-hours per clock hour over a stream, dropping rows later than ``delay``.

    The watermark trails the latest clock hour seen by ``delay``; rows for older hours are
    dropped and their state is released, so state stays bounded however long the stream
    runs. Each batch upserts the hours it changed into a day-partitioned table.
    """
    base = work_dir or new_work_dir(spark, "stream-watermark")
    th = trip_hours(_clean_stream(spark, data_dir)).withColumn("event_hour", event_time("hour_start"))
    counts = (
        th.withWatermark("event_hour", delay)
        .groupBy("event_hour", "hour_start")
        .agg(F.count(F.lit(1)).alias("trip_hours"))
        .drop("event_hour")
    )
    io.upsert_each_batch(counts, f"{base}/table", f"{base}/checkpoint", ["hour_start"])
    return spark.read.parquet(f"{base}/table").select("hour_start", "trip_hours")


def wall_clock_instant(ts) -> "F.Column":
    """A ``timestamp_ntz`` as an instant, to the microsecond and without any zone shift."""
    return F.timestamp_micros((seconds_between(ntz_literal("1970-01-01 00:00:00"), ts) * 1_000_000).cast("bigint"))


def reversed_charges(rows: DataFrame, batch: int, seen: str, money: tuple[str, ...] = REVERSED_MONEY, delay: int = 90) -> DataFrame:
    """Charges that are matched with their reversal by a batch of trip rows: its row is the second of the two.

    A charge has a positive total; its reversal repeats it with all ``money`` negated. Both wait
    for each other in the folder ``seen``, by day of pickup, so memory doesn't bound how many do. A
    batch reads only the days that it has rows for. Days more than ``delay`` days before the latest
    one of earlier batches are over: they are never read again, and their folders may be
    removed. A batch that is replayed replaces its rows and finds the same matches.
    """
    spark, total, columns = rows.sparkSession, F.col("total_amount"), rows.columns
    sign = F.signum(total)
    # Zero is added so that -0.0 and 0.0 have one hash.
    doubles = {f.name: F.col(f.name) * (sign if f.name in money else F.lit(1.0)) + 0.0 for f in rows.schema if f.dataType == DoubleType()}
    own = rows.where(~F.isnan(total) & (total != 0)).withColumn("_charge", total > 0).withColumns(doubles)
    own = own.withColumns({"_day": F.to_date("tpep_pickup_datetime"), "_batch": F.lit(batch).cast("long")})
    own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day", "_batch").parquet(seen)

    waiting = spark.read.schema(own.schema).parquet(seen).where(F.col("_batch") <= batch)
    days = waiting.groupBy("_day").agg(F.min("_batch").alias("first"), F.max("_batch").alias("last")).collect()
    over = max((d["_day"] for d in days if d["first"] < batch), default=dt.date.min + dt.timedelta(delay)) - dt.timedelta(delay)
    waiting = waiting.where(F.col("_day").isin([d["_day"] for d in days if d["last"] == batch and d["_day"] >= over]))
    # Reversals are few: only charges that likely have one are shuffled.
    likely = with_likely_match(waiting, waiting.where("NOT _charge"), "_likely", columns).where("_likely")
    arrived = [F.min(F.when(side, F.col("_batch"))).alias(name) for side, name in ((F.col("_charge"), "_charged"), (~F.col("_charge"), "_reversed"))]
    pairs = likely.groupBy(*columns).agg(*arrived).where("_charged IS NOT NULL AND _reversed IS NOT NULL")
    return pairs.where(F.greatest("_charged", "_reversed") == batch).select(*columns)


def streaming_reversed_charges(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow the monthly files as they arrive and report each charge that was reversed in full."""
    base = work_dir or new_work_dir(spark, "stream-reversals")
    files = [read_trip_file(spark, table_path(data_dir, t)) for t in MONTHLY_FILES]
    check_same_columns(files, MONTHLY_FILES)
    widened = {c: F.col(c).cast("double") for c in ("passenger_count", "RatecodeID", *REVERSED_MONEY)}
    streams = [io.file_stream(spark, data_dir, t, f.schema).withColumns(widened) for t, f in zip(MONTHLY_FILES, files)]
    rows = reduce(DataFrame.union, streams).where(in_period("tpep_pickup_datetime"))

    def write(arrived: DataFrame, batch: int) -> None:
        reversed_charges(arrived, batch, f"{base}/seen").write.mode("overwrite").parquet(f"{base}/table/batch={batch}")

    io.run_to_end(rows.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write))
    return spark.read.schema(rows.schema).parquet(f"{base}/table").select(*rows.columns)


BURST_GAP = 300  # seconds


def pickup_bursts(trips: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Runs of a zone's pickups (zone_id, pickup_ts) with less than ``gap`` seconds between neighbours."""
    # Sessions that touch are merged, so they last a microsecond less than the gap that ends a run.
    session = F.session_window(wall_clock_instant("pickup_ts"), f"{gap - 1} seconds 999999 microseconds")
    return trips.groupBy("zone_id", session.alias("run")).agg(
        F.min("pickup_ts").alias("first_pickup_ts"), F.max("pickup_ts").alias("last_pickup_ts"), F.count("*").alias("pickups")
    ).drop("run")


def streaming_pickup_bursts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow each zone's pickups as they arrive and report every run of two or more.

    Late rows may lengthen a run or join two, so all runs stay in the state and the table is
    replaced by each batch.
    """
    base = work_dir or new_work_dir(spark, "stream-bursts")
    runs = pickup_bursts(_clean_stream(spark, data_dir))
    io.replace_table_each_batch(runs, f"{base}/table", f"{base}/checkpoint", finish=lambda found: found.where("pickups > 1"))
    return spark.read.schema(runs.schema).parquet(f"{base}/table")


STREAMING_REVERSED_CHARGES_SQL = f"""
WITH r AS (
  SELECT * REPLACE (CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(RatecodeID AS DOUBLE) AS RatecodeID) FROM (
    SELECT * FROM trips_2021_12 UNION ALL SELECT * FROM trips_2022_01 UNION ALL SELECT * FROM trips_2022_02) u
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01' AND NOT isnan(total_amount))
SELECT * REPLACE ({", ".join(f"{c} + 0.0 AS {c}" for c in REVERSED_MONEY)}) FROM r WHERE total_amount > 0
INTERSECT SELECT * REPLACE ({", ".join(f"0.0 - {c} AS {c}" for c in REVERSED_MONEY)}) FROM r WHERE total_amount < 0
"""

STREAMING_PICKUP_BURSTS_SQL = f"""
WITH g AS (SELECT zone_id, pickup_ts,
                  CASE WHEN pickup_ts < lag(pickup_ts) OVER (PARTITION BY zone_id ORDER BY pickup_ts) + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new_run
           FROM ({CLEAN_TRIPS_SQL}) c),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY zone_id ORDER BY pickup_ts, new_run DESC ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT zone_id, min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts, count(*) AS pickups
FROM r GROUP BY zone_id, run HAVING count(*) > 1
"""
