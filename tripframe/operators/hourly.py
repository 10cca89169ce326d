"""Per-hour aggregates over trip-hours.

Two ways to the hourly profile are offered:

* ``hourly_profile``: one pass. Trip-hours are first reduced to cells keyed by
  (hour, zone, payment type) holding a count and the tip moments. Spark combines these
  map-side, so however many trips an hour has (one hot hour may hold a large share of all
  rows), the shuffle carries at most zones x payment types rows per hour and task. The cells
  are then hash-partitioned by hour once; the zone counts, payment counts and tip moments of
  an hour are windows and one aggregate over that partitioning, with no further shuffle.
* ``hourly_profile_joined``: the composed form, three per-hour results joined on the hour,
  kept as a cross-check of the one-pass plan.

Tip moments are merged with the parallel-variance formula (count, sum, sum of squared
deviations), which is stable where sum(x^2)/n - mean^2 would round below zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.columns import checked_zone, hour_label, zone_vector
from tripframe.session import materialize


def _nan():
    return F.lit(float("nan"))


def hour_cells(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Reduce trip-hours to (key, zone_id, payment_type) cells with tip moments.

    ``n`` counts trip-hours; ``tip_sum`` and ``tip_m2`` (sum of squared deviations from the
    cell mean) carry the tip moments; ``tip_min`` and ``tip_max`` detect equal tips exactly.
    """
    return trip_hours.groupBy(key, "zone_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tip").alias("tip_sum"),
        (F.var_pop("tip") * F.count(F.lit(1))).alias("tip_m2"),
        F.min("tip").alias("tip_min"),
        F.max("tip").alias("tip_max"),
    )


def with_deviations(cells: DataFrame, key: str) -> DataFrame:
    """Add the key's count and tip sum, and each cell's squared deviations from the key's mean."""
    by_key = Window.partitionBy(key)
    x = cells.withColumns({"key_n": F.sum("n").over(by_key), "key_tip_sum": F.sum("tip_sum").over(by_key)})
    from_mean = F.col("tip_sum") / F.col("n") - F.col("key_tip_sum") / F.col("key_n")
    return x.withColumn("dev", F.col("tip_m2") + F.col("n") * F.pow(from_mean, 2))


def merged_moments() -> list[Column]:
    """Aggregates that merge cells with deviations into the tip moments of their key."""
    return [
        F.max("key_n").alias("trip_hours"),
        F.max("key_tip_sum").alias("tip_sum"),
        F.sum("dev").alias("tip_m2"),
        F.min("tip_min").alias("tip_min"),
        F.max("tip_max").alias("tip_max"),
    ]


def profile_from_cells(cells: DataFrame, key: str = "hour_start", check_zones: bool = True) -> DataFrame:
    """Per key: trip_hours, tip_avg, tip_stddev, top_payment_type, top_zone_id, zone_counts.

    ``zone_counts`` maps zone id to trip-hours. The commonest payment type and zone go to the
    lowest code on ties. With ``check_zones`` a zone id outside 1..N_ZONES fails the query.
    """
    if check_zones:
        cells = cells.withColumn("zone_id", checked_zone("zone_id"))
    by_zone = Window.partitionBy(key, "zone_id")
    by_pay = Window.partitionBy(key, "payment_type")
    x = with_deviations(cells.repartition(key), key).withColumns(
        {"zone_n": F.sum("n").over(by_zone), "pay_n": F.sum("n").over(by_pay)}
    )
    agg = x.groupBy(key).agg(
        *merged_moments(),
        F.min_by("payment_type", F.struct(-F.col("pay_n"), F.col("payment_type"))).alias("top_payment_type"),
        F.min_by("zone_id", F.struct(-F.col("zone_n"), F.col("zone_id"))).alias("top_zone_id"),
        F.map_from_entries(F.collect_set(F.struct("zone_id", "zone_n"))).alias("zone_counts"),
    )
    return agg.select(
        key,
        "trip_hours",
        tip_mean_column().alias("tip_avg"),
        tip_stddev_column().alias("tip_stddev"),
        "top_payment_type",
        "top_zone_id",
        "zone_counts",
    )


def tip_mean_column():
    """Mean tip from merged moments; exactly the tip when all tips are equal."""
    n, s = F.col("trip_hours"), F.col("tip_sum")
    return F.when(F.isnan(s), _nan()).when(F.col("tip_min") == F.col("tip_max"), F.col("tip_min")).otherwise(s / n)


def tip_stddev_column():
    """Population deviation from merged moments; 0.0 for equal tips and NaN for a NaN tip."""
    n, s, m2 = F.col("trip_hours"), F.col("tip_sum"), F.col("tip_m2")
    return (
        F.when(F.isnan(s) | F.isnan(m2), _nan())
        .when(F.col("tip_min") == F.col("tip_max"), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / n))
    )


def hourly_profile(trip_hours: DataFrame, key: str = "hour_start", label=hour_label) -> DataFrame:
    """The hourly profile report in one pass over the trip-hours.

    Columns: hour (the label of the key), zone_shares (N_ZONES fractions in zone order),
    tip_avg, tip_stddev, top_payment_type.
    """
    prof = profile_from_cells(hour_cells(trip_hours, key), key)
    hour = label(key) if label else F.col(key)
    return prof.select(
        hour.alias("hour"),
        zone_vector("zone_counts", "trip_hours").alias("zone_shares"),
        "tip_avg",
        "tip_stddev",
        "top_payment_type",
    )


def hourly_zone_counts(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Trip-hours per clock hour and pickup zone; zone numbers are not range-checked."""
    return trip_hours.groupBy(key, "zone_id").agg(F.count(F.lit(1)).alias("trip_hours"))


def with_share(counts: DataFrame, key: str = "hour_start", n: str = "trip_hours") -> DataFrame:
    """Add ``share``: each row's count over the total of its key."""
    return counts.withColumn("share", F.col(n) / F.sum(n).over(Window.partitionBy(key)))


def hourly_zone_shares(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Per clock hour and pickup zone: trip-hours and their share of the hour."""
    return with_share(hourly_zone_counts(trip_hours, key), key)


def zone_vectors(zone_counts: DataFrame, key: str = "hour_start") -> DataFrame:
    """Per key, the dense vector of zone shares built from (key, zone_id, trip_hours) counts."""
    checked = zone_counts.withColumn("zone_id", checked_zone("zone_id"))
    agg = checked.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("zone_id", "trip_hours"))).alias("zone_counts"),
        F.sum("trip_hours").alias("total"),
    )
    return agg.select(key, zone_vector("zone_counts", "total").alias("zone_shares"))


def hourly_zone_vector(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Per clock hour, the dense vector of pickup-zone shares."""
    return zone_vectors(hourly_zone_counts(trip_hours, key), key)


def hourly_tip_stats(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Per hour: trip-hours, mean and population standard deviation of the tip."""
    return trip_hours.groupBy(key).agg(
        F.count(F.lit(1)).alias("trip_hours"),
        F.avg("tip").alias("tip_avg"),
        F.stddev_pop("tip").alias("tip_stddev"),
    )


def hourly_payment_counts(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Trip-hours per clock hour and payment type."""
    return trip_hours.groupBy(key, "payment_type").agg(F.count(F.lit(1)).alias("trip_hours"))


def top_payment(payment_counts: DataFrame, key: str = "hour_start") -> DataFrame:
    """The payment type with the most trip-hours per key, the lowest code on ties."""
    return payment_counts.groupBy(key).agg(
        F.min_by("payment_type", F.struct(-F.col("trip_hours"), F.col("payment_type"))).alias(
            "top_payment_type"
        )
    )


def hourly_top_payment(trip_hours: DataFrame, key: str = "hour_start") -> DataFrame:
    """Per clock hour, the commonest payment type, the lowest code on ties."""
    return top_payment(hourly_payment_counts(trip_hours, key), key)


def hourly_profile_joined(trip_hours: DataFrame, key: str = "hour_start", label=hour_label) -> DataFrame:
    """The hourly profile as three per-hour results joined on the hour.

    All three share one key set, so the inner joins lose nothing; this is the composed form
    the one-pass ``hourly_profile`` must equal. The trip-hours are read once, into cells kept
    in the shared folder.
    """
    cells, _ = materialize(hour_cells(trip_hours, key), "hour-cells")
    trips = F.sum("n").alias("trip_hours")
    vec = zone_vectors(cells.groupBy(key, "zone_id").agg(trips), key)
    tips = with_deviations(cells, key).groupBy(key).agg(*merged_moments())
    tips = tips.select(key, tip_mean_column().alias("tip_avg"), tip_stddev_column().alias("tip_stddev"))
    pay = top_payment(cells.groupBy(key, "payment_type").agg(trips), key)
    joined = vec.join(tips, key, "inner").join(pay, key, "inner")
    hour = label(key) if label else F.col(key)
    return joined.select(hour.alias("hour"), "zone_shares", "tip_avg", "tip_stddev", "top_payment_type")
