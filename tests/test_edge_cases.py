"""Cleaning, hour expansion and both reports on hand-computed edge cases."""

import datetime as dt
import math

import pytest

from tests.rows import EDGE_TRIPS, raw_frame, ts
from tripframe.operators import expand, hourly, monthly
from tripframe.operators.cleaning import clean_trips


@pytest.fixture(scope="module")
def trips(spark):
    return clean_trips([raw_frame(spark)], ["edge"])


def test_cleaning_keeps_eleven_rows_and_ignores_unused_nulls(trips):
    # passenger_count is null everywhere and must not drop any row.
    assert trips.count() == 11
    assert trips.columns == ["pickup_ts", "dropoff_ts", "zone_id", "payment_type", "tip", "tolls", "total"]


def test_monthly_report(trips):
    got = {r.month: (r.avg_tip_ratio, r.trip_count) for r in monthly.monthly_tip_ratio(trips).collect()}
    assert set(got) == {"2021-12", "2022-01", "2022-02"}
    for month, (avg, n) in {"2021-12": (0.3, 2), "2022-01": (0.175, 2), "2022-02": (0.125, 1)}.items():
        assert math.isclose(got[month][0], avg, rel_tol=1e-12) and got[month][1] == n


def _hours(frame, column):
    out = {}
    for r in frame.collect():
        out.setdefault((r.pickup_ts, r.zone_id, r.tip), []).append(r[column])
    return out


def test_trip_hours_match_hand_expansion(trips):
    got = _hours(expand.trip_hours(trips), "hour_start")
    expected = [
        ["2021-12-01 00:00"],
        ["2021-12-01 00:00", "2021-12-01 01:00"],
        ["2021-12-01 01:00"],
        ["2021-12-31 23:00", "2022-01-01 00:00"],
        ["2022-01-15 13:00"],
        ["2022-01-15 13:00"],
        ["2022-02-10 09:00"],
        ["2022-02-10 09:00", "2022-02-10 10:00"],
        ["2022-02-10 10:00"],
        ["2022-02-10 10:00"],
        ["2022-02-10 10:00"],
    ]
    for (p, _d, z, _pay, tip, _tolls, _total), hours in zip(EDGE_TRIPS, expected):
        assert sorted(got[(ts(p), z, tip)]) == [ts(h) for h in hours]


def test_legacy_hours_match_old_clock(trips):
    got = _hours(expand.trip_hours_legacy(trips), "hour_label")
    expected = [
        [12], list(range(12, 24)), [1], [11, 12], [1], [1], [9], [9, 10], list(range(10, 24)), [10], [10]
    ]
    for (p, _d, z, _pay, tip, _tolls, _total), hours in zip(EDGE_TRIPS, expected):
        labels = sorted(got[(ts(p), z, tip)])
        assert labels == [f"{p[:10]}-{h:02d}" for h in hours]


def test_hourly_profile(trips):
    rows = {r.hour: r for r in hourly.hourly_profile(expand.trip_hours(trips)).collect()}
    expected = {
        "2021-12-01-00": ({1: 0.5, 3: 0.5}, 3.0, 1.0, 1),
        "2021-12-01-01": ({3: 0.5, 265: 0.5}, 2.0, 2.0, 1),
        "2021-12-31-23": ({132: 1.0}, 5.0, 0.0, 1),
        "2022-01-01-00": ({132: 1.0}, 5.0, 0.0, 1),
        "2022-01-15-13": ({7: 1.0}, -0.5, 0.5, 1),
        "2022-02-10-09": ({7: 1.0}, 2.0, 1.0, 1),
        "2022-02-10-10": ({7: 0.25, 9: 0.75}, 1.5, 1.5, 2),
    }
    assert set(rows) == set(expected)
    for hour, (shares, avg, std, pay) in expected.items():
        r = rows[hour]
        assert len(r.zone_shares) == 265
        assert all(r.zone_shares[z - 1] == shares.get(z, 0.0) for z in range(1, 266))
        assert math.isclose(r.tip_avg, avg, abs_tol=1e-12)
        assert math.isclose(r.tip_stddev, std, abs_tol=1e-12)
        assert r.top_payment_type == pay


def test_profile_equals_joined_form(trips):
    th = expand.trip_hours(trips)
    one = sorted(hourly.hourly_profile(th).collect())
    joined = sorted(hourly.hourly_profile_joined(th).collect())
    assert len(one) == len(joined)
    for a, b in zip(one, joined):
        assert a.hour == b.hour and a.zone_shares == b.zone_shares and a.top_payment_type == b.top_payment_type
        assert math.isclose(a.tip_avg, b.tip_avg, abs_tol=1e-12)
        assert math.isclose(a.tip_stddev, b.tip_stddev, abs_tol=1e-12)


def test_equal_tips_give_zero_deviation_and_nan_tip_gives_nan(spark):
    # Made-up trips for this test.
    same = [("2022-01-05 10:00", "2022-01-05 10:10", 5, 1, 0.1, 0.0, 5.0)] * 7
    nan = [("2022-01-06 10:00", "2022-01-06 10:10", 5, 1, float("nan"), 0.0, 5.0),
           ("2022-01-06 10:05", "2022-01-06 10:15", 6, 1, 2.0, 0.0, 5.0)]
    trips = clean_trips([raw_frame(spark, same + nan)], ["made-up"])
    assert trips.count() == 9  # NaN is a value, not a null
    rows = {r.hour: r for r in hourly.hourly_profile(expand.trip_hours(trips)).collect()}
    assert rows["2022-01-05-10"].tip_stddev == 0.0 and rows["2022-01-05-10"].tip_avg == 0.1
    assert math.isnan(rows["2022-01-06-10"].tip_avg) and math.isnan(rows["2022-01-06-10"].tip_stddev)


def test_zone_out_of_range_fails_the_profile(spark):
    # Made-up trips with impossible zone ids.
    bad = [("2022-01-05 10:00", "2022-01-05 10:10", 266, 1, 1.0, 0.0, 5.0)]
    trips = clean_trips([raw_frame(spark, bad)], ["made-up"])
    with pytest.raises(Exception, match="zone id outside"):
        hourly.hourly_profile(expand.trip_hours(trips)).collect()
    zero = clean_trips([raw_frame(spark, [("2022-01-05 10:00", "2022-01-05 10:10", 0, 1, 1.0, 0.0, 5.0)])], ["x"])
    with pytest.raises(Exception, match="zone id outside"):
        hourly.hourly_zone_vector(expand.trip_hours(zero)).collect()


def test_multi_day_trip_expansion(spark):
    # A made-up trip with a meter left running overnight.
    long_trip = [("2022-01-05 10:00", "2022-01-06 11:00", 5, 1, 1.0, 0.0, 5.0)]
    trips = clean_trips([raw_frame(spark, long_trip)], ["made-up"])
    assert expand.trip_hours(trips).count() == 26
    assert expand.trip_hours_legacy(trips).count() == 2


def test_no_trips_gives_empty_reports_with_schemas(spark):
    # A made-up trip outside the reporting period.
    early = [("2020-01-05 10:00", "2020-01-05 10:10", 5, 1, 1.0, 0.0, 5.0)]
    trips = clean_trips([raw_frame(spark, early)], ["made-up"])
    m = monthly.monthly_tip_ratio(trips)
    h = hourly.hourly_profile(expand.trip_hours(trips))
    assert m.count() == 0 and h.count() == 0
    assert m.columns == ["month", "avg_tip_ratio", "trip_count"]
    assert h.columns == ["hour", "zone_shares", "tip_avg", "tip_stddev", "top_payment_type"]


def test_labels_do_not_shift_in_a_daylight_saving_gap(spark):
    from tripframe.functions.columns import hour_label, minute_label, month_label

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30),)], "t timestamp_ntz")
        row = frame.select(hour_label("t"), minute_label("t"), month_label("t")).first()
        assert tuple(row) == ("2022-03-13-02", "2022/03/13 02:30", "2022-03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_do_not_depend_on_partitioning(spark, small_dir):
    from tripframe.plans.common import load_clean_trips

    trips = load_clean_trips(spark, small_dir)
    spread = trips.repartition(7)
    one = trips.coalesce(1)

    def monthly_rows(t):
        return {r.month: (round(r.avg_tip_ratio, 12), r.trip_count) for r in monthly.monthly_tip_ratio(t).collect()}

    def hourly_rows(t):
        return {
            r.hour: (tuple(round(x, 12) for x in r.zone_shares), round(r.tip_avg, 9), round(r.tip_stddev, 9), r.top_payment_type)
            for r in hourly.hourly_profile(expand.trip_hours(t)).collect()
        }

    assert monthly_rows(spread) == monthly_rows(one)
    assert hourly_rows(spread) == hourly_rows(one)
