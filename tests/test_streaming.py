"""Streaming queries: files arriving over several runs, restarts, and the watermark."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.duck import assert_matches
from tripframe.plans import reports
from tripframe.plans.common import load_clean_trips, trip_records
from tripframe.streaming import io, queries as streaming

PARTS = 4


def _arrival_folder(spark, source_dir, target_dir, parts):
    """Copy the first ``parts`` of the trip rows (split by a hash) into a streamed table folder."""
    raw = trip_records(spark, source_dir).withColumn("_part", F.abs(F.hash(*trip_records(spark, source_dir).columns)) % PARTS)
    for p in parts:
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(target_dir, "trip_records.parquet")
        )


def test_clean_stream_restarts_without_loss_or_repeat(spark, small_dir, scratch_dir):
    data, work = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "work")
    _arrival_folder(spark, small_dir, data, [0, 1])
    streaming.streaming_clean_trips(spark, data, work)
    _arrival_folder(spark, small_dir, data, [2, 3])
    result = streaming.streaming_clean_trips(spark, data, work)
    again = streaming.streaming_clean_trips(spark, data, work)
    expected = Counter(tuple(r) for r in load_clean_trips(spark, small_dir).collect())
    assert Counter(tuple(r) for r in result.collect()) == expected
    assert Counter(tuple(r) for r in again.collect()) == expected


def test_profile_and_monthly_streams_equal_batch_after_restart(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    _arrival_folder(spark, small_dir, data, [0])
    streaming.streaming_hourly_profile(spark, data, os.path.join(scratch_dir, "profile"))
    streaming.streaming_monthly_tip_ratio(spark, data, os.path.join(scratch_dir, "monthly"))
    _arrival_folder(spark, small_dir, data, [1, 2, 3])
    profile = streaming.streaming_hourly_profile(spark, data, os.path.join(scratch_dir, "profile"))
    monthly = streaming.streaming_monthly_tip_ratio(spark, data, os.path.join(scratch_dir, "monthly"))
    assert_matches(profile, small_dir, reports.HOURLY_PROFILE_SQL)
    assert_matches(monthly, small_dir, reports.MONTHLY_TIP_RATIO_SQL)


def test_watermark_drops_rows_older_than_the_delay(spark, scratch_dir):
    from tests.rows import raw_frame

    def trips(day, n):
        # Invented trips: n trips in the 10:00 hour of the given January day.
        return [(f"2022-01-{day:02d} 10:{i:02d}", f"2022-01-{day:02d} 10:{i + 1:02d}", 5, 1, 1.0, 0.0, 9.0) for i in range(n)]

    data, work = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "work")
    table = os.path.join(data, "trip_records.parquet")
    raw_frame(spark, trips(10, 3)).write.mode("append").parquet(table)
    raw_frame(spark, trips(20, 2)).write.mode("append").parquet(table)
    streaming.streaming_hourly_counts_with_watermark(spark, data, work)
    # A late file: more trips of 10 January, far behind the watermark, plus one on time.
    raw_frame(spark, trips(10, 4) + trips(20, 1)).write.mode("append").parquet(table)
    got = {r.hour_start: r.trip_hours for r in streaming.streaming_hourly_counts_with_watermark(spark, data, work).collect()}
    assert got == {dt.datetime(2022, 1, 10, 10): 3, dt.datetime(2022, 1, 20, 10): 3}


def test_upserts_survive_a_stop_while_days_are_rewritten(spark, scratch_dir):
    def counts(rows):
        return spark.createDataFrame([(dt.datetime(2022, 1, day, hour), zone, n) for day, hour, zone, n in rows], "hour_start timestamp_ntz, zone_id long, n long")

    def held():
        return sorted((r.hour_start.day, r.hour_start.hour, r.zone_id, r.n) for r in spark.read.parquet(table).collect())

    table, keys = os.path.join(scratch_dir, "table"), ["hour_start", "zone_id"]
    io.upsert_by_day(counts([(1, 5, 7, 1), (1, 5, 8, 1), (2, 0, 7, 1)]), table, keys, 0)
    second = counts([(1, 5, 7, 2), (3, 1, 7, 1)])
    rows = io.upsert_by_day(second, table, keys, 1)
    assert rows.count() == 3 and rows.where("day = '2022-01-02'").count() == 0
    wanted = [(1, 5, 7, 2), (1, 5, 8, 1), (2, 0, 7, 1), (3, 1, 7, 1)]
    assert held() == wanted
    # The stop: a day is gone from the table, and the batch comes again.
    spark.read.parquet(table).where("false").drop("day").write.mode("overwrite").parquet(os.path.join(table, "day=2022-01-01"))
    assert held() == wanted[2:]
    io.upsert_by_day(second, table, keys, 1)
    assert held() == wanted
    io.upsert_by_day(counts([(2, 0, 7, 5)]), table, keys, 2)
    assert held() == [*wanted[:2], (2, 0, 7, 5), wanted[3]]


def test_hourly_tables_equal_batch_when_files_change_old_hours(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    for parts in ([0, 1], [2, 3]):
        _arrival_folder(spark, small_dir, data, parts)
        zones = streaming.streaming_hourly_zone_counts(spark, data, os.path.join(scratch_dir, "zones"))
        tips = streaming.streaming_hourly_tip_stats(spark, data, os.path.join(scratch_dir, "tips"))
    assert_matches(zones, small_dir, reports.HOURLY_ZONE_COUNTS_SQL)
    assert_matches(tips, small_dir, reports.HOURLY_TIP_STATS_SQL)
