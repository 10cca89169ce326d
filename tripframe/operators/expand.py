"""Expanding trips into the clock hours they touch.

A trip counts with full weight in every clock hour from its pickup's hour to the hour of
the later of pickup and dropoff, both included, so a backwards trip counts in its pickup hour
only. The period filter runs first, which bounds the fan-out of a trip by the period length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions.columns import legacy_hour_labels, trip_hour_starts


def trip_hours(trips: DataFrame, pickup: str = "pickup_ts", dropoff: str = "dropoff_ts") -> DataFrame:
    """One row per trip and clock hour touched, with ``hour_start`` (``timestamp_ntz``)."""
    return trips.withColumn("hour_start", F.explode(trip_hour_starts(pickup, dropoff)))


def trip_hours_legacy(
    trips: DataFrame, pickup: str = "pickup_ts", dropoff: str = "dropoff_ts"
) -> DataFrame:
    """One row per trip and label of the archived reports' hour list (``hour_label``).

    Archived hourly reports read hours on a 12-hour clock and kept a trip that rolled past
    midnight on its pickup date; this list reproduces them so new reports can be compared
    with archived ones.
    """
    return trips.withColumn("hour_label", F.explode(legacy_hour_labels(pickup, dropoff)))
