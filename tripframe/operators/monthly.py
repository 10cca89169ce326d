"""Monthly tip-ratio aggregates.

The ratio is ``tip / (total - tolls)`` per qualifying card trip; a month's value is the mean
of its trips' ratios, not a ratio of sums. The month is the dropoff's. Aggregates keep sums
and counts until the end so that they can be rolled up (zone to borough, day to window)
without losing exactness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.operators.cleaning import qualifying_card_trips


def monthly_tip_ratio(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per month (and ``by`` columns): avg_tip_ratio and trip_count of qualifying card trips."""
    q = qualifying_card_trips(trips)
    return q.groupBy("month", *by).agg(
        F.avg("ratio").alias("avg_tip_ratio"), F.count(F.lit(1)).alias("trip_count")
    )


def ratio_sums(trips: DataFrame, keys: tuple) -> DataFrame:
    """Per key: the sum of ratios and the count of qualifying card trips."""
    q = qualifying_card_trips(trips)
    return q.groupBy(*keys).agg(F.sum("ratio").alias("ratio_sum"), F.count(F.lit(1)).alias("trip_count"))
