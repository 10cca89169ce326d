"""Approximate and sampled results against exact answers computed in Spark."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripframe.operators.cleaning import qualifying_card_trips
from tripframe.plans import approx
from tripframe.plans.common import load_clean_trips, load_trip_hours


def _rank_bound_violations(values, estimates, group, value, estimate, p):
    """Rows whose estimate has no rank r with |r - p n| <= 0.01 n + 1 in its group."""
    w = Window.partitionBy(group)
    joined = values.join(estimates, group)
    counts = joined.groupBy(group, estimate).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(value) < F.col(estimate), 1)).alias("below"),
        F.count(F.when(F.col(value) == F.col(estimate), 1)).alias("equal"),
    )
    lo, hi = F.col("below") + 1, F.col("below") + F.col("equal")
    target, slack = F.lit(p) * F.col("n"), F.lit(0.01) * F.col("n") + 1
    ok = (F.col("equal") > 0) & (lo <= target + slack) & (hi >= target - slack)
    return counts.where(~ok).count()


def test_hourly_median_within_rank_bound(spark, medium_dir):
    th = load_trip_hours(spark, medium_dir)
    est = approx.approx_hourly_tip_median(spark, medium_dir)
    exact_n = th.groupBy("hour_start").count()
    assert est.join(exact_n, "hour_start").where(F.col("count") != F.col("trip_hours")).count() == 0
    assert _rank_bound_violations(th, est.drop("trip_hours"), "hour_start", "tip", "tip_median", 0.5) == 0


def test_monthly_quantiles_within_rank_bound(spark, medium_dir):
    q = qualifying_card_trips(load_clean_trips(spark, medium_dir))
    est = approx.approx_monthly_tip_ratio_quantiles(spark, medium_dir)
    rows = est.collect()
    assert all(r.q25 <= r.q50 <= r.q75 <= r.q90 for r in rows)
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)]:
        assert _rank_bound_violations(q, est.select("month", name), "month", "ratio", name, p) == 0


def test_distinct_zones_within_five_percent(spark, medium_dir):
    th = load_trip_hours(spark, medium_dir)
    exact = th.groupBy("hour_start").agg(F.countDistinct("zone_id").alias("d"))
    est = approx.approx_distinct_zones_per_hour(spark, medium_dir)
    bad = est.join(exact, "hour_start").where(
        (F.abs(F.col("distinct_zones") - F.col("d")) > 0.05 * F.col("d")) | (F.col("distinct_zones") < 1)
    )
    assert bad.count() == 0 and est.count() == exact.count()


def test_sampled_estimates_cover_the_exact_values(spark, medium_dir):
    exact = {
        r.month: r
        for r in qualifying_card_trips(load_clean_trips(spark, medium_dir))
        .groupBy("month")
        .agg(F.avg("ratio").alias("avg"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for r in approx.sampled_monthly_tip_ratio(spark, medium_dir, fraction=0.2).collect():
        assert abs(r.avg_tip_ratio - exact[r.month].avg) <= 4 * r.std_error
        assert abs(r.est_trip_count - exact[r.month].n) <= 0.2 * exact[r.month].n
