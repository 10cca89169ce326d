"""Linking corrected trips to the trips they correct, when neither times nor amounts are equal.

A correction can only belong to a trip of the same vendor and zones whose times are nearly its own.
Times are cut into blocks of four times the tolerance. What fits a correction lies in the one or two
blocks that its tolerance reaches, and only trips in such a block are shuffled. Each side then has
to be the other's single closest fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.columns import ntz_literal, seconds_between
from tripframe.operators.cleaning import no_null
from tripframe.operators.duplicates import with_likely_match

PLACE = ("VendorID", "PULocationID", "DOLocationID")
TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
BLOCK = ("_pickup_block", "_dropoff_block")
BLOCK_TOLERANCES = 4  # length of a block; longer ones hold more trips, shorter ones repeat corrections more often


def _block(ts: str, tolerance: int, shift: int = 0) -> Column:
    """Block of the moment ``shift`` seconds after ``ts``."""
    seconds = seconds_between(ntz_literal("1970-01-01 00:00:00"), ts) + shift
    return F.floor(seconds / (BLOCK_TOLERANCES * tolerance)).cast("bigint")


def _comparable(rows: DataFrame, tolerance: int) -> DataFrame:
    """Rows that can fit something, with codes as bigint and the blocks of both times."""
    known = rows.where(no_null([*PLACE, *TIMES])).withColumns({c: F.col(c).cast("bigint") for c in PLACE})
    return known.withColumns({b: _block(t, tolerance) for b, t in zip(BLOCK, TIMES)})


def in_reached_blocks(rows: DataFrame, times: tuple[str, str], tolerance: int) -> DataFrame:
    """Each row once for every pair of blocks, one to four, that can hold what fits its ``times``."""
    for block, time in zip(BLOCK, times):
        rows = rows.withColumn(block, F.explode(F.sequence(_block(time, tolerance, -tolerance), _block(time, tolerance, tolerance))))
    return rows


def _closest(fits: DataFrame, own: tuple[str, str], other: tuple[str, str], count: str, name: str) -> DataFrame:
    """Whether each fit is the single closest one of the trip with the times ``own``."""
    first = F.min(F.struct("gap", *other, count)).alias("first")
    last = F.min(F.struct("gap", *[(ntz_literal("1970-01-01 00:00:00") - F.col(c)).alias(c) for c in other], F.struct(*other).alias("at"))).alias("last")
    best = fits.groupBy(*PLACE, *own).agg(first, last)
    single = (F.col(f"first.{count}") == 1) & (F.struct(*[F.col(f"first.{c}") for c in other]) == F.col("last.at"))
    return best.where(single).select(*PLACE, *own, *[F.col(f"first.{c}") for c in other], F.lit(True).alias(name))


def link_corrections(delivered: DataFrame, corrections: DataFrame, tolerance: int = 60) -> DataFrame:
    """Pairs of a delivered trip and its correction, none of them in two pairs.

    Both inputs are raw trip rows; repeats count once, and a null in the vendor, a zone or a time fits
    nothing. A correction fits a trip of the same vendor and zones if pickups, and likewise
    dropoffs, are at most ``tolerance`` seconds apart. Two are linked if each is the other's
    closest fit by the sum of both differences, and no other is equally close. Returns
    VendorID, PULocationID, DOLocationID, pickup_ts, dropoff_ts and total of the delivered trip
    and new_pickup_ts, new_dropoff_ts and new_total of the correction.
    """
    late = _comparable(corrections.dropDuplicates(), tolerance)
    late = late.groupBy(*PLACE, F.col(TIMES[0]).alias("c0"), F.col(TIMES[1]).alias("c1")).agg(F.count("*").alias("cn"), F.first("total_amount").alias("new_total"))
    late = in_reached_blocks(late, ("c0", "c1"), tolerance)
    near = with_likely_match(_comparable(delivered, tolerance), late, "_near", [*PLACE, *BLOCK]).where("_near").drop("_near")
    # Trips with the same times are equally close to everything, so they are held as one with their number.
    trips = near.dropDuplicates().groupBy(*PLACE, F.col(TIMES[0]).alias("t0"), F.col(TIMES[1]).alias("t1"), *BLOCK).agg(F.count("*").alias("tn"), F.first("total_amount").alias("total"))
    apart = [F.abs(seconds_between(f"t{i}", f"c{i}")) for i in (0, 1)]
    fits = trips.join(late, [*PLACE, *BLOCK]).where((apart[0] <= tolerance) & (apart[1] <= tolerance)).withColumn("gap", apart[0] + apart[1])
    best_of_late = _closest(fits, ("c0", "c1"), ("t0", "t1"), "tn", "_late")
    best_of_trips = _closest(fits, ("t0", "t1"), ("c0", "c1"), "cn", "_trip")
    links = fits.join(best_of_late, [*PLACE, "c0", "c1", "t0", "t1"]).join(best_of_trips, [*PLACE, "c0", "c1", "t0", "t1"])
    return links.select(*PLACE, F.col("t0").alias("pickup_ts"), F.col("t1").alias("dropoff_ts"), "total", F.col("c0").alias("new_pickup_ts"), F.col("c1").alias("new_dropoff_ts"), "new_total")


def without_link(corrections: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct corrections that no link holds."""
    linked = links.select(*PLACE, F.col("new_pickup_ts").alias(TIMES[0]), F.col("new_dropoff_ts").alias(TIMES[1]))
    return corrections.dropDuplicates().join(linked, [*PLACE, *TIMES], "left_anti").select(*corrections.columns)
