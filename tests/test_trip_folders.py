"""Trip inputs made of several files, column bindings, non-finite statistics and output checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripframe.operators.cleaning import clean_frame, clean_trips
from tripframe.operators.expand import trip_hours
from tripframe.operators.hourly import hourly_profile
from tripframe.plans import analytics, cleaning, consistency, jobs, late
from tripframe.plans.common import trip_records
from tripframe.plans.reports import monthly_tip_ratio
from tripframe.streaming import queries as streaming


def folder_of_two(spark, small_dir, scratch_dir, change, folders=("", "")):
    """The trip records as two files in one or two folders, the second with ``change`` applied."""
    rows = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    target = f"{scratch_dir}/trip_records.parquet"
    rows.where("VendorID = 1").coalesce(1).write.parquet(target + folders[0])
    change(rows.where("VendorID is null or VendorID <> 1")).coalesce(1).write.mode("append").parquet(target + folders[1])
    return scratch_dir, rows.count()


@pytest.mark.parametrize(
    "change",
    [
        lambda f: f.withColumnRenamed("tolls_amount", "tolls"),
        lambda f: f.withColumnRenamed("airport_fee", "Airport_fee"),
        lambda f: f.select(*reversed(f.columns)),
        lambda f: f.drop("extra"),
    ],
)
@pytest.mark.parametrize("folders", [("", ""), ("/batch=1", "/batch=2")])
def test_files_that_name_columns_differently_fail(spark, small_dir, scratch_dir, change, folders):
    data, _ = folder_of_two(spark, small_dir, scratch_dir, change, folders)
    for query in (cleaning.clean_trips, cleaning.scan_trip_files, jobs.direct_job, jobs.staged_job, streaming.streaming_clean_trips):
        with pytest.raises(ValueError, match="part-"):
            query(spark, data)


def test_files_that_differ_in_types_load_in_full(spark, small_dir, scratch_dir):
    data, n = folder_of_two(spark, small_dir, scratch_dir, lambda f: f.withColumn("passenger_count", F.col("passenger_count").cast("double")))
    assert trip_records(spark, data).count() == n
    assert cleaning.clean_trips(spark, data).count() == cleaning.clean_trips(spark, small_dir).count()


def test_partition_folders_load_in_full(spark, small_dir, scratch_dir):
    widen = lambda f: f.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    data, n = folder_of_two(spark, small_dir, scratch_dir, widen, ("/batch=1", "/batch=2"))
    assert {r["batch"]: r["count"] for r in trip_records(spark, data).groupBy("batch").count().collect()}.keys() == {1, 2}
    assert trip_records(spark, data).count() == n
    assert cleaning.clean_trips(spark, data).count() == cleaning.clean_trips(spark, small_dir).count()


def test_monthly_files_run_as_one_job(spark, small_dir, scratch_dir):
    hours = jobs.monthly_files_job(spark, small_dir, scratch_dir + "/out")
    frames = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("trips_2022_02", "trips_2021_12", "trips_2022_01")]
    wanted = hourly_profile(trip_hours(clean_trips(frames)))
    assert consistency.field_differences("r", hours, wanted, "hour", [("tip_avg", True), ("tip_stddev", True), ("top_payment_type", False)], "zone_shares").count() == 0
    assert hours.count() > 1000


def test_services_bind_their_own_columns(spark, small_dir):
    found = jobs.two_service_job(spark, small_dir)
    yellow = yellow_report(spark, small_dir)
    assert sorted(r[1:] for r in found.where("service = 'yellow'").collect()) == yellow
    assert found.where("service = 'green'").count() > 0
    with pytest.raises(ValueError, match="green.*nowhere"):
        clean_frame(spark.read.parquet(f"{small_dir}/green_trips.parquet"), sources={"pickup_ts": "nowhere"}, name="green")


def yellow_report(spark, data_dir):
    return sorted(tuple(r) for r in monthly_tip_ratio(spark, data_dir).collect())


@pytest.mark.parametrize("taken", ["monthly", "hourly"])
def test_jobs_fail_before_writing(spark, small_dir, scratch_dir, taken):
    os.makedirs(f"{scratch_dir}/{taken}")
    for job in (jobs.direct_job, jobs.staged_job):
        with pytest.raises(FileExistsError, match=taken):
            job(spark, small_dir, scratch_dir)
    assert os.listdir(scratch_dir) == [taken]


def test_non_finite_values_differ_from_numbers(spark):
    nan, inf = float("nan"), float("inf")
    schema = "k string, v double"
    a = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", nan), ("d", inf), ("e", 1.0), ("f", -inf), ("g", None)], schema)
    b = spark.createDataFrame([("a", nan), ("b", inf), ("c", nan), ("d", inf), ("e", 1.0 + 1e-12), ("f", inf), ("g", 1.0)], schema)
    found = consistency.field_differences("r", a, b, "k", [("v", True)]).collect()
    assert sorted(r.label for r in found) == ["a", "b", "f", "g"]


def profile(spark, tips):
    rows = [(f"2022-01-01-{h:02d}", [1.0], tip, 0.0, 1) for h, tip in enumerate(tips)]
    return spark.createDataFrame(rows, "hour string, zone_shares array<double>, tip_avg double, tip_stddev double, top_payment_type bigint")


def test_restated_hours_take_nan_and_stay_flagged(spark, scratch_dir):
    table = f"{scratch_dir}/profile"
    files = lambda: sorted((f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, fs in os.walk(table) for f in fs if f.startswith("part-"))
    read = lambda: {r.hour[-2:]: (str(r.tip_avg), r.restated) for r in spark.read.parquet(table).collect()}
    late.store_hourly_profile(profile(spark, [2.0, 3.0, 4.0]), table)
    late.restate_hours(spark, profile(spark, [float("nan"), 3.0, 4.0]), table)
    assert read() == {"00": ("nan", True), "01": ("3.0", False), "02": ("4.0", False)}
    late.restate_hours(spark, profile(spark, [float("nan"), 5.0, 4.0]), table)
    assert read() == {"00": ("nan", True), "01": ("5.0", True), "02": ("4.0", False)}
    before = files()
    late.restate_hours(spark, profile(spark, [float("nan"), 5.0, 4.0]), table)
    assert files() == before


def test_peak_in_a_night_without_its_second_hour(spark):
    """Wall-clock times that a zone with summer time skips keep their hour."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    trips = spark.createDataFrame([("2022-03-13 02:10:00", "2022-03-13 02:50:00")], "a string, b string")
    trips = trips.selectExpr("cast(a as timestamp_ntz) pickup_ts", "cast(b as timestamp_ntz) dropoff_ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = analytics.peak_under_way(trips).selectExpr("cast(hour_start as string)", "peak_trips", "cast(peak_ts as string)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(map(tuple, found)) == [("2022-03-13 02:00:00", 1, "2022-03-13 02:10:00")]


def test_peak_of_overlapping_trips(spark):
    at = lambda h, m: dt.datetime(2022, 1, 1, h, m)
    trips = [(at(0, 10), at(2, 5)), (at(0, 20), at(0, 30)), (at(0, 30), at(0, 40)), (at(0, 35), at(0, 36)), (at(3, 0), at(3, 0)), (at(5, 0), at(4, 0)), (at(1, 0), at(2, 0))]
    found = analytics.peak_under_way(spark.createDataFrame(trips, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")).collect()
    assert sorted(map(tuple, found)) == [(at(0, 0), 3, at(0, 35)), (at(1, 0), 2, at(1, 0)), (at(2, 0), 1, at(2, 0))]
