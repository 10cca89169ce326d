"""Every query with reference SQL equals that SQL's result in DuckDB over the same tables."""

import pytest

from tests.duck import assert_matches
from tripframe.plans import analytics, jobs, late, quality, reports


@pytest.mark.parametrize(
    "query,sql",
    [
        (reports.hourly_profile, reports.HOURLY_PROFILE_SQL),
        (late.monthly_tip_ratio_with_late_trips, late.MONTHLY_TIP_RATIO_WITH_LATE_TRIPS_SQL),
        (quality.trip_quality_report, quality.TRIP_QUALITY_REPORT_SQL),
        (late.resent_trip_rows, late.RESENT_TRIP_ROWS_SQL),
        (late.late_delivery_summary, late.LATE_DELIVERY_SUMMARY_SQL),
        (jobs.staged_lines_quarantine, jobs.STAGED_LINES_QUARANTINE_SQL),
        (quality.net_reversed_charges, quality.NET_REVERSED_CHARGES_SQL),
        (analytics.next_pickup_wait, analytics.NEXT_PICKUP_WAIT_SQL),
    ],
)
def test_odd_tables(spark, data_root, query, sql):
    """The tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)
