"""Counts that run along each zone's time line: trips under way, vehicles waiting.

Equal moments of a zone are summed before the shuffle. Running sums are then taken within each
day of a zone and carried from day to day over one row per day, so that no task holds
more of a busy zone than the distinct moments of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripframe.functions.columns import seconds_between
from tripframe.session import materialize

# Rows that one range of numbers expands to within a task.
NUMBERS_PER_CHUNK = 10_000


def within_day() -> WindowSpec:
    """A zone's moments of a day up to the current one."""
    return Window.partitionBy("zone_id", "day").orderBy("ts")


def earlier_days() -> WindowSpec:
    """A zone's days before the current one."""
    return Window.partitionBy("zone_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)


def running_sums(changes: DataFrame, moments: DataFrame) -> DataFrame:
    """For each distinct (zone_id, ts) of ``moments``, the sum of the zone's changes up to then.

    ``changes`` has zone_id, ts and change; a change at the moment itself counts. Returns
    zone_id, ts and n.
    """
    asked = moments.select("zone_id", "ts", F.lit(0).alias("change"), F.lit(True).alias("asked"))
    events = changes.select("zone_id", "ts", "change", F.lit(False).alias("asked")).unionByName(asked)
    events = events.groupBy("zone_id", "ts").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    events, _ = materialize(events.withColumn("day", F.to_date("ts")), "zone-changes")
    days = events.groupBy("zone_id", "day").agg(F.sum("change").alias("change"))
    days = days.select("zone_id", "day", F.coalesce(F.sum("change").over(earlier_days()), F.lit(0)).alias("carried"))
    found = events.withColumn("n", F.sum("change").over(within_day())).where("asked").join(days, ["zone_id", "day"])
    return found.select("zone_id", "ts", (F.col("n") + F.col("carried")).alias("n"))


def numbered(frame: DataFrame, first: str, last: str) -> DataFrame:
    """One row for each whole number from ``first`` to ``last`` (none if it is smaller), as ``number``.

    Long ranges are dealt out in chunks before they expand.
    """
    chunks = frame.where(F.col(last) >= F.col(first)).withColumn("_from", F.explode(F.sequence(first, last, F.lit(NUMBERS_PER_CHUNK).cast("bigint"))))
    until = F.least(F.col("_from") + NUMBERS_PER_CHUNK - 1, F.col(last))
    return chunks.repartition("zone_id", "_from").withColumn("number", F.explode(F.sequence(F.col("_from"), until))).drop("_from", first, last)


def first_come_first_served(arrivals: DataFrame, takers: DataFrame) -> DataFrame:
    """Match each arrival (zone_id, ts) with the taker of its zone that takes it, if any.

    Takers come in order of time, and each takes the arrival that has waited longest; a
    taker that finds none waiting goes without. An arrival at a taker's moment is there already.

    Takers without an arrival are counted by the highest excess of takers over arrivals so far.
    That tells how many arrivals were taken by each moment, so the k-th arrival and the k-th
    successful taker meet in a join on k. Returns zone_id, ts, taken_ts and waited_seconds.
    """
    both = arrivals.select("zone_id", "ts", F.lit(1).alias("in"), F.lit(0).alias("out"))
    both = both.unionByName(takers.select("zone_id", "ts", F.lit(0).alias("in"), F.lit(1).alias("out")))
    moments = both.groupBy("zone_id", "ts").agg(F.sum("in").alias("in"), F.sum("out").alias("out")).withColumn("day", F.to_date("ts"))
    moments = moments.withColumns({"ins": F.sum("in").over(within_day()), "outs": F.sum("out").over(within_day())})
    moments, _ = materialize(moments.withColumn("excess", F.col("outs") - F.col("ins")), "zone-queues")

    days = moments.groupBy("zone_id", "day").agg(F.sum("in").alias("in"), F.sum("out").alias("out"), F.max("excess").alias("excess"))
    before = {f"{c}_before": F.coalesce(F.sum(c).over(earlier_days()), F.lit(0)) for c in ("in", "out")}
    days = days.withColumns(before).withColumn("peak", F.col("out_before") - F.col("in_before") + F.col("excess"))
    without = F.greatest(F.lit(0), F.max("peak").over(earlier_days()))
    days = days.select("zone_id", "day", "in_before", "out_before", without.alias("without_before"))

    earlier = within_day().rowsBetween(Window.unboundedPreceding, -1)
    peaks = moments.withColumns({"peak": F.max("excess").over(within_day()), "earlier_peak": F.max("excess").over(earlier)})
    carried = F.col("out_before") - F.col("in_before")
    taken = F.col("out_before") + F.col("outs") - F.greatest("without_before", carried + F.col("peak"))
    taken_before = F.col("out_before") + F.col("outs") - F.col("out") - F.greatest("without_before", carried + F.col("earlier_peak"))
    placed = peaks.join(days, ["zone_id", "day"]).select(
        "zone_id",
        "ts",
        (F.col("in_before") + F.col("ins") - F.col("in") + 1).alias("first_in"),
        (F.col("in_before") + F.col("ins")).alias("last_in"),
        (taken_before + 1).alias("first_taken"),
        taken.alias("last_taken"),
    )
    waiting = numbered(placed.select("zone_id", "ts", "first_in", "last_in"), "first_in", "last_in")
    taking = numbered(placed.select("zone_id", F.col("ts").alias("taken_ts"), "first_taken", "last_taken"), "first_taken", "last_taken")
    matched = waiting.join(taking, ["zone_id", "number"], "left")
    return matched.select("zone_id", "ts", "taken_ts", seconds_between("ts", "taken_ts").cast("double").alias("waited_seconds"))
