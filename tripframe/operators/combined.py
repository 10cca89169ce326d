"""Both reports from one pass over the clean trips.

A job that writes the monthly and the hourly report would otherwise scan the trips twice or
keep every clean trip in memory between the two writes. Instead each trip emits one row per
clock hour it touches (keyed by hour, zone and payment type, carrying the tip) and, if it
qualifies for the tip ratio, one row keyed by month (carrying the ratio). One aggregation
reduces all of them map-side to small cells; only those cells are kept for the two writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.config import CARD_PAYMENT
from tripframe.functions.columns import hour_label, month_label, tip_ratio, trip_hour_starts, zone_vector
from tripframe.operators.hourly import profile_from_cells

HOUR_CELL, MONTH_CELL = 0, 1


def report_cells(trips: DataFrame, card_code: int = CARD_PAYMENT) -> DataFrame:
    """Aggregated cells feeding both reports.

    ``kind`` 0: per (hour_start, zone_id, payment_type) the trip-hour count ``n`` and the
    tip moments. ``kind`` 1: per month the qualifying card trips ``n`` and their ratio sum.

    Each trip's array of hour starts gets one extra null element when the trip qualifies
    for the tip ratio; after one ``explode`` that null marks the trip's month row. Plain
    projections then set the keys, so the whole step stays in generated code.
    """
    qualifies = (
        (F.col("payment_type") == F.lit(card_code))
        & (F.col("total") != F.lit(0.0))
        & ((F.col("total") - F.col("tolls")) != F.lit(0.0))
    )
    hours = trip_hour_starts("pickup_ts", "dropoff_ts")
    marker = F.array(F.lit(None).cast("timestamp_ntz"))
    slots = F.concat(hours, F.when(qualifies, marker).otherwise(F.array().cast("array<timestamp_ntz>")))
    exploded = trips.select("*", F.explode(slots).alias("hour_start"))
    is_month = F.col("hour_start").isNull()
    cells = exploded.select(
        F.when(is_month, F.lit(MONTH_CELL)).otherwise(F.lit(HOUR_CELL)).alias("kind"),
        "hour_start",
        F.when(~is_month, F.col("zone_id")).alias("zone_id"),
        F.when(~is_month, F.col("payment_type")).alias("payment_type"),
        F.when(is_month, month_label("dropoff_ts")).alias("month"),
        F.when(is_month, tip_ratio()).otherwise(F.col("tip")).alias("value"),
    )
    return cells.groupBy("kind", "hour_start", "zone_id", "payment_type", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("tip_sum"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("tip_m2"),
        F.min("value").alias("tip_min"),
        F.max("value").alias("tip_max"),
    )


def monthly_from_cells(cells: DataFrame) -> DataFrame:
    """The monthly tip-ratio report from the month cells."""
    m = cells.where(F.col("kind") == MONTH_CELL)
    return m.select(
        "month", (F.col("tip_sum") / F.col("n")).alias("avg_tip_ratio"), F.col("n").alias("trip_count")
    )


def profile_from_report_cells(cells: DataFrame) -> DataFrame:
    """The hourly profile report from the hour cells."""
    h = cells.where(F.col("kind") == HOUR_CELL).drop("kind", "month")
    prof = profile_from_cells(h, "hour_start")
    return prof.select(
        hour_label("hour_start").alias("hour"),
        zone_vector("zone_counts", "trip_hours").alias("zone_shares"),
        "tip_avg",
        "tip_stddev",
        "top_payment_type",
    )
