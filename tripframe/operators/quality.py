"""Data-quality checks on raw trip rows.

Each check is a boolean column over the raw columns; the report counts them all in one pass
(one global aggregate, combined map-side) and looks for repeats by the hashes of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.config import CARD_PAYMENT, DEFAULT_PERIOD, N_ZONES, USED_COLUMNS, Period
from tripframe.operators.cleaning import in_period, no_null
from tripframe.operators.duplicates import duplicate_groups

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def quality_checks(period: Period = DEFAULT_PERIOD, n_zones: int = N_ZONES) -> dict[str, Column]:
    """Named row checks; a comparison with a null is false."""
    total, tolls, zone = F.col("total_amount"), F.col("tolls_amount"), F.col("PULocationID")
    both_times = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    return {
        "null_used": ~no_null(USED_COLUMNS),
        "outside_period": both_times & ~(in_period(PICKUP, period) & in_period(DROPOFF, period)),
        "backwards": F.col(DROPOFF) < F.col(PICKUP),
        "zero_total": total == F.lit(0.0),
        "negative_total": total < F.lit(0.0),
        "zero_divisor_card": (F.col("payment_type") == CARD_PAYMENT) & (total != F.lit(0.0)) & (total == tolls),
        "zone_out_of_range": zone.isNotNull() & ~zone.between(1, n_zones),
        "over_24_hours": F.col(DROPOFF) > F.col(PICKUP) + F.expr("INTERVAL 24 HOURS"),
    }


def quality_report(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per check with the number of raw rows it catches (rows and repeats included).

    The checks are counted where the rows are read; for the repeats only hashes and rows that
    likely repeat are shuffled.
    """
    checks = quality_checks(period)
    counts = raw.agg(F.count("*").alias("rows"), *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    repeats = duplicate_groups(raw).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat_rows"))
    counts = counts.join(F.broadcast(repeats))  # one row each
    names = ["rows", *checks, "repeat_rows"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows"))
                for c in names
            ]
        )
    )
    return counts.select(stacked.alias("r")).select("r.check", "r.rows")


def drop_reason(period: Period = DEFAULT_PERIOD) -> Column:
    """Why cleaning drops a raw row: 'null', else 'out_of_period', else null (kept)."""
    return F.when(~no_null(USED_COLUMNS), F.lit("null")).when(
        ~(in_period(PICKUP, period) & in_period(DROPOFF, period)), F.lit("out_of_period")
    )


def invalid_rows(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Raw rows that cleaning drops, all columns unchanged plus ``reason``."""
    return raw.withColumn("reason", drop_reason(period)).where(F.col("reason").isNotNull())
