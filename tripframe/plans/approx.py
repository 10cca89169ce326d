"""Approximate aggregates with stated error, and sample-based estimates.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose rank error is
at most ``1 / accuracy`` of the group's size. Distinct zones per hour use Spark's bitmap
sketch (``bitmap_construct_agg``): zone ids are small integers, so one fixed-size bitmap per
hour counts them exactly, where HyperLogLog would miss a relative bound on hours with only a
few zones. Both sketches merge map-side like any aggregate, so a hot hour or month costs one
sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions.columns import month_label
from tripframe.operators.cleaning import qualifying_card_trips
from tripframe.plans.common import CLEAN_TRIPS_SQL, TRIP_HOURS_SQL, load_clean_trips, load_trip_hours

# Sketch accuracy for quantiles: rank error at most n / QUANTILE_ACCURACY, ten times inside
# the 1% rank error the reports promise, with sketches small enough for many groups per task.
QUANTILE_ACCURACY = 1_000


def approx_hourly_tip_median(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per clock hour: exact trip-hours and an approximate median tip."""
    th = load_trip_hours(spark, data_dir)
    return th.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("trip_hours"),
        F.percentile_approx("tip", 0.5, accuracy).alias("tip_median"),
    )


def approx_monthly_tip_ratio_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per month: exact qualifying-trip count and approximate ratio quartiles and 90th percentile."""
    q = qualifying_card_trips(load_clean_trips(spark, data_dir))
    agg = q.groupBy("month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("ratio", [0.25, 0.5, 0.75, 0.9], accuracy).alias("qs"),
    )
    return agg.select(
        "month", "trip_count", *[F.col("qs")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])]
    )


def approx_distinct_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: the number of distinct pickup zones among its trip-hours.

    Zone ids are set as bits in per-hour bitmaps (one bitmap per 32768-id bucket), merged
    map-side and counted; any integer ids work, and the count is exact.
    """
    th = load_trip_hours(spark, data_dir)
    bitmaps = th.groupBy("hour_start", F.bitmap_bucket_number("zone_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("zone_id")).alias("zones")
    )
    return bitmaps.groupBy("hour_start").agg(F.sum(F.bitmap_count("zones")).alias("distinct_zones"))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` pickup zones with the most clean trips.

    Counting per (month, zone) is already a small map-side-combined aggregate at any volume,
    so the counts are exact, which meets any stated count error.
    """
    t = load_clean_trips(spark, data_dir).withColumn("month", month_label("dropoff_ts"))
    counts = t.groupBy("month", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    order = Window.partitionBy("month").orderBy(F.col("trips").desc(), F.col("zone_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "zone_id", "trips")


def sampled_monthly_tip_ratio(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Per month, estimates from a Bernoulli sample of clean trips.

    Returns the sample size, the estimated mean card tip ratio with its standard error and
    a 95% interval half-width, and the estimated number of qualifying card trips
    (sampled count / fraction).
    """
    sample = load_clean_trips(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    q = qualifying_card_trips(sample)
    agg = q.groupBy("month").agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.avg("ratio").alias("avg_tip_ratio"),
        F.stddev_samp("ratio").alias("ratio_stddev"),
    )
    std_error = F.col("ratio_stddev") / F.sqrt(F.col("sampled_trips"))
    return agg.select(
        "month",
        F.lit(fraction).alias("sample_fraction"),
        "sampled_trips",
        "avg_tip_ratio",
        std_error.alias("std_error"),
        (F.lit(1.96) * std_error).alias("ci95_half_width"),
        F.round(F.col("sampled_trips") / F.lit(fraction)).cast("bigint").alias("est_trip_count"),
    )


# The bitmap count is exact, so it equals a plain distinct count.
APPROX_DISTINCT_ZONES_PER_HOUR_SQL = f"""
SELECT hour_start, count(DISTINCT zone_id) AS distinct_zones FROM ({TRIP_HOURS_SQL}) th GROUP BY ALL
"""

APPROX_TOP_PICKUP_ZONES_SQL = f"""
SELECT month, rank, zone_id, trips FROM (
  SELECT month, zone_id, trips,
         CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, zone_id) AS INTEGER) AS rank
  FROM (SELECT strftime(dropoff_ts, '%Y-%m') AS month, zone_id, count(*) AS trips
        FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL)) WHERE rank <= 10
"""
