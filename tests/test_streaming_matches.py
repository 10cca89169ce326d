"""Reversed charges and bursts of pickups over streams, with restarts and late rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches
from tripframe.config import MONTHLY_FILES
from tripframe.plans.quality import REVERSED_MONEY
from tripframe.streaming import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (queries.streaming_reversed_charges, queries.STREAMING_REVERSED_CHARGES_SQL),
        (queries.streaming_pickup_bursts, queries.STREAMING_PICKUP_BURSTS_SQL),
    ],
)
def test_streams_end_as_their_sql(spark, data_root, folder, query, sql):
    assert_matches(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_matches_come_when_both_rows_are_there_and_only_once(spark, small_dir, scratch_dir):
    data, work = f"{scratch_dir}/data", f"{scratch_dir}/work"
    rows = spark.read.parquet(f"{small_dir}/trips_2021_12.parquet").where("total_amount > 5 and tpep_pickup_datetime >= '2021-12-01'").dropDuplicates().limit(3)
    rows = spark.createDataFrame(rows.collect(), rows.schema)  # three fixed charges
    taken_back = rows.withColumns({c: -F.col(c) for c in REVERSED_MONEY})
    arrive = lambda frame, month: frame.coalesce(1).write.mode("append").parquet(f"{data}/{MONTHLY_FILES[month]}.parquet")
    one, two, three = (rows.orderBy("tpep_pickup_datetime", "total_amount").offset(i).limit(1) for i in range(3))
    back = [taken_back.join(r.select("tpep_pickup_datetime", "trip_distance"), ["tpep_pickup_datetime", "trip_distance"], "left_semi").select(*rows.columns) for r in (one, two, three)]
    for month, frame in enumerate((one, back[1], one)):  # a charge twice, and a reversal before its charge
        arrive(frame, month)
    assert queries.streaming_reversed_charges(spark, data, work).count() == 0
    arrive(back[0], 1)
    arrive(three, 0)
    assert queries.streaming_reversed_charges(spark, data, work).count() == 1
    arrive(two, 2)
    arrive(back[0], 2)  # again
    found = queries.streaming_reversed_charges(spark, data, work)
    assert found.count() == 2 and found.where("total_amount > 0").count() == 2


def test_rows_wait_for_their_match_in_files_until_their_day_is_over(spark, small_dir, scratch_dir):
    row = spark.read.parquet(f"{small_dir}/trips_2021_12.parquet").where("total_amount > 5").limit(1)
    row = spark.createDataFrame(row.collect(), row.schema).withColumns({c: F.col(c).cast("double") for c in REVERSED_MONEY})

    def arrive(batch, *charges):  # day of January and sign of each row
        at = spark.createDataFrame([(dt.datetime(2022, 1, 1) + dt.timedelta(day), float(sign)) for day, sign in charges], "at timestamp_ntz, sign double")
        rows = row.crossJoin(at).withColumns({"tpep_pickup_datetime": F.col("at"), **{c: F.col(c) * F.col("sign") for c in REVERSED_MONEY}})
        found = queries.reversed_charges(rows.select(*row.columns), batch, f"{scratch_dir}/seen", delay=10).collect()
        return sorted((r.tpep_pickup_datetime - dt.datetime(2022, 1, 1)).days for r in found)

    assert arrive(0, (0, 1), (1, 1), (2, -1), (3, 1), (3, -1), (3, -1)) == [3]
    assert arrive(1, (1, -1), (2, 1), (3, 1)) == [1, 2]
    assert arrive(1, (1, -1), (2, 1), (3, 1)) == [1, 2]  # replayed after a stop
    assert arrive(2, (1, -1), (11, 1)) == []
    assert arrive(3, (0, -1), (11, -1)) == [11]  # the first day is over


def test_reversals_need_no_state_store(spark, small_dir, scratch_dir):
    assert queries.streaming_reversed_charges(spark, small_dir, scratch_dir).count() > 0
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")


def test_a_late_pickup_joins_two_runs(spark, small_dir, scratch_dir):
    data, work = f"{scratch_dir}/data", f"{scratch_dir}/work"
    row = spark.read.parquet(f"{small_dir}/trip_records.parquet").where("PULocationID is not null and payment_type = 1 and tip_amount is not null and total_amount is not null").limit(1)
    row = spark.createDataFrame(row.collect(), row.schema)

    def arrive(*seconds):
        at = spark.createDataFrame([(dt.datetime(2022, 1, 1, 23, 50) + dt.timedelta(seconds=s),) for s in seconds], "at timestamp_ntz")
        own = row.crossJoin(at).withColumns({"tpep_pickup_datetime": F.col("at"), "tpep_dropoff_datetime": F.col("at")}).drop("at")
        own.coalesce(1).write.mode("append").parquet(f"{data}/trip_records.parquet")

    arrive(0, 299, 599, 600, 900)  # gaps of 299, 300, 1 and 300 seconds
    runs = lambda: sorted((r.first_pickup_ts.minute, r.pickups) for r in queries.streaming_pickup_bursts(spark, data, work).collect())
    assert runs() == [(50, 2), (59, 2)]
    arrive(400, 5000)
    assert runs() == [(50, 5)]
    arrive(5000)
    assert runs() == [(13, 2), (50, 5)]
