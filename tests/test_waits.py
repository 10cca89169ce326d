"""Waits until a zone's next pickup, with hand-computed answers."""

from pyspark.sql import functions as F

from tests.rows import ts
from tripframe.plans.analytics import waits_until_pickup


def test_next_pickup_on_the_day_on_a_later_day_and_never(spark):
    # Invented moments: (zone, time).
    dropoffs = [(1, "2022-01-01 10:00"), (1, "2022-01-01 10:00"), (1, "2022-01-01 10:30"), (1, "2022-01-01 23:50"), (1, "2022-01-05 08:00"), (2, "2022-01-01 10:00")]
    pickups = [(1, "2022-01-01 09:59"), (1, "2022-01-01 10:00"), (1, "2022-01-01 10:40"), (1, "2022-01-03 00:10"), (3, "2022-01-01 11:00")]

    def frame(rows):
        rows = spark.createDataFrame([(z, ts(t)) for z, t in rows], "zone_id bigint, ts timestamp_ntz")
        return rows.select("zone_id", F.col("ts"))

    got = {(r.zone_id, r.hour_of_day): (r.dropoffs, r.followed, r.avg_wait_seconds) for r in waits_until_pickup(frame(dropoffs), frame(pickups)).collect()}
    assert got == {
        (1, 10): (3, 3, 200.0),  # 0, 0 and 600 seconds
        (1, 23): (1, 1, 87600.0),
        (1, 8): (1, 0, None),
        (2, 10): (1, 0, None),
    }


def test_no_moment_goes_through_the_rest_of_its_day(spark):
    moments = spark.createDataFrame([(1, ts("2022-01-01 10:00"))], "zone_id bigint, ts timestamp_ntz")
    plan = waits_until_pickup(moments, moments)._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition" in plan and "unboundedfollowing" not in plan.lower()
