"""Reading trip files, schema checks, unions and the cleaning steps."""

import pytest
from pyspark.sql import functions as F

from tests.rows import raw_frame
from tripframe.operators.cleaning import clean_trips, drop_incomplete, keep_columns
from tripframe.plans import cleaning
from tripframe.sources import trip_files


def test_mismatched_names_stop_the_union(spark):
    a = raw_frame(spark)
    b = a.withColumnRenamed("tip_amount", "Tip_Amount")
    with pytest.raises(ValueError, match="second"):
        clean_trips([a, b], ["first", "second"])
    reordered = a.select(*reversed(a.columns))
    with pytest.raises(ValueError, match="third"):
        trip_files.union_checked([a, reordered], ["first", "third"])


def test_types_are_not_compared_and_union_widens(spark):
    a = raw_frame(spark)
    b = a.withColumn("PULocationID", F.col("PULocationID").cast("double"))
    u = trip_files.union_checked([a, b], ["a", "b"])
    assert dict(u.dtypes)["PULocationID"] == "double"
    assert u.count() == 2 * a.count()


def test_same_file_twice_doubles_counts_not_means(spark):
    from tripframe.operators import monthly

    a = raw_frame(spark)
    once = {r.month: r for r in monthly.monthly_tip_ratio(clean_trips([a], ["a"])).collect()}
    twice = {r.month: r for r in monthly.monthly_tip_ratio(clean_trips([a, a], ["a", "b"])).collect()}
    for m in once:
        assert twice[m].trip_count == 2 * once[m].trip_count
        assert abs(twice[m].avg_tip_ratio - once[m].avg_tip_ratio) < 1e-12


def test_no_input_or_missing_column_fails(spark):
    with pytest.raises(ValueError):
        clean_trips([], [])
    with pytest.raises(ValueError):
        trip_files.scan_trip_files(spark, [])
    with pytest.raises(ValueError, match="used columns"):
        clean_trips([raw_frame(spark).drop("tolls_amount")], ["x"])


def test_keep_and_drop_respect_source_order_and_nan(spark):
    a = raw_frame(spark).withColumn("tip_amount", F.when(F.col("tip_amount") == 5.0, float("nan")).otherwise(F.col("tip_amount")))
    kept = keep_columns(a)
    assert "passenger_count" not in kept.columns
    assert kept.columns == [c for c in a.columns if c != "passenger_count"]
    # One null tip is dropped; the NaN tip stays.
    assert drop_incomplete(kept).count() == a.count() - 1


def test_schema_guard_and_drift_on_the_trip_files(spark, small_dir):
    guard = {r.input_name: r for r in cleaning.schema_guard(spark, small_dir).collect()}
    assert guard["trip_records"].columns_match and guard["trip_records"].mismatched_columns == []
    assert not guard["trip_records_late"].columns_match
    assert guard["trip_records_late"].mismatched_columns == ["Airport_fee"]
    drift = {r.column_name: r.status for r in cleaning.schema_drift_report(spark, small_dir).collect()}
    assert drift["airport_fee"] == "case"
    assert drift["passenger_count"] == "type" and drift["ratecodeid"] == "type"
    assert drift["vendorid"] == "same"


def test_union_of_the_trip_files_names_the_late_file(spark, small_dir):
    with pytest.raises(ValueError, match="trip_records_late"):
        cleaning.union_inputs(spark, small_dir)


def test_harmonize_fails_when_names_differ_beyond_case(spark):
    a = raw_frame(spark)
    with pytest.raises(ValueError, match="beyond case"):
        trip_files.harmonize([a, a.withColumnRenamed("tip_amount", "tip")], ["a", "b"])
