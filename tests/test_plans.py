"""Physical plans: pushed filters, pruned reads, no Python in the hot path, few shuffles."""

import contextlib
import io
import re

import pytest

from tripframe.plans import analytics, consistency, late, quality, reports


def plan_text(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return out.getvalue()


def test_monthly_report_pushes_filters_and_prunes_columns(spark, small_dir):
    text = plan_text(reports.monthly_tip_ratio(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in text and "EqualTo(payment_type,1)" in text
    read = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert "VendorID" not in read and "fare_amount" not in read and len(read.split(",")) == 7
    assert "partial_avg" in text


def test_hourly_profile_scans_once_with_two_exchanges(spark, small_dir):
    text = plan_text(reports.hourly_profile(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 2
    assert "partial_count" in text


@pytest.mark.parametrize(
    "query",
    [quality.net_reversed_charges, consistency.report_consistency_check, analytics.hourly_profile_by_borough, analytics.hourly_zone_share_deviation],
)
def test_results_come_from_stored_steps_and_not_from_the_trips_again(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "Scan parquet" in text and "trip_records.parquet" not in text and "trips_2021_12" not in text


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_tip_ratio,
        reports.hourly_profile,
        reports.hourly_profile_legacy,
        late.monthly_tip_ratio_with_late_trips,
        analytics.hourly_zone_share_deviation,
        analytics.trips_with_zone_names,
    ],
)
def test_no_python_evaluation(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_zone_lookup_is_broadcast_after_a_size_check(spark, small_dir):
    text = plan_text(analytics.trips_with_zone_names(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_lookup_size_is_measured_before_broadcast(spark):
    from tripframe.operators.lookup import lookup_join, lookup_size

    facts = spark.range(100).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k").selectExpr("k", "repeat('x', 1000) AS name")
    assert lookup_size(lookup) == (50, 50 * (8 + 1000))
    assert "BroadcastExchange" in plan_text(lookup_join(facts, lookup, "k"))
    # Over the byte bound no broadcast hint is added; the rows still all join.
    assert lookup_join(facts, lookup, "k", max_broadcast_bytes=10_000).count() == 100


def test_volume_settings_scale_with_input():
    from tripframe.session import volume_settings

    small, big = volume_settings(10 * 2**20), volume_settings(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.adaptive.enabled"] == "true"
