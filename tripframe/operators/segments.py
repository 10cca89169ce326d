"""Cutting a zone's daily numbers into stretches of steady demand."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.config import Period

SHORTEST = 7  # days of a stretch
STRICTNESS = 3.0  # of the penalty for each further stretch


def best_segments(values: list[int], shortest: int = SHORTEST, strictness: float = STRICTNESS) -> list[int]:
    """Where the stretches begin whose means fit ``values`` best.

    The cost of a cut is the sum of squared distances from the means and, for each stretch,
    ``strictness`` times ln(days) times the noise: half the mean squared step from a day to the
    next. For each number of stretches the best cut is built up from those of the first days, in
    exact fractions of a common denominator. Of equal costs the fewer stretches win, then
    the earlier start of the last one, then of the one before.
    """
    days = len(values)
    if days < 2 * shortest:
        return [0]
    sums = [0]
    for value in values:
        sums.append(sums[-1] + value)
    whole = math.lcm(*range(shortest, days + 1))
    # The more of the squares the means explain, the less cost remains.
    explained = lambda a, b: (sums[b] - sums[a]) ** 2 * (whole // (b - a))
    best: list[dict[int, tuple[int, int]]] = [{b: (explained(0, b), 0) for b in range(shortest, days + 1)}]
    for count in range(2, days // shortest + 1):
        before = best[-1]
        best.append({
            b: max(((before[a][0] + explained(a, b), a) for a in range((count - 1) * shortest, b - shortest + 1)), key=lambda x: (x[0], -x[1]))
            for b in range(count * shortest, days + 1)
        })
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / 2 / (days - 1)
    squares = sum(v * v for v in values)
    costs = [float(squares - Fraction(found[days][0], whole)) + count * strictness * noise * math.log(days) for count, found in enumerate(best, 1)]
    end, starts = days, []
    for found in reversed(best[: costs.index(min(costs)) + 1]):
        end = found[end][1]
        starts.append(end)
    return starts[::-1]


def demand_segments(trips: DataFrame, period: Period) -> DataFrame:
    """Stretches of days in which a zone's number of pickups keeps its level.

    ``trips`` (zone_id, pickup_ts) are counted per zone and day in Spark; a zone's days, at most
    those of the period, are then cut by ``best_segments``. Days without a trip count 0.
    """
    first = period.start.date()
    days = (period.end - dt.timedelta(microseconds=1)).date().toordinal() - first.toordinal() + 1
    counts = trips.groupBy("zone_id", F.datediff(F.to_date("pickup_ts"), F.lit(first)).alias("day")).agg(F.count("*").alias("n"))

    def segments(own: pd.DataFrame) -> pd.DataFrame:
        values = [0] * days
        for day, n in zip(own["day"].tolist(), own["n"].tolist()):
            values[day] = n
        starts = best_segments(values)
        ends = [*starts[1:], days]
        date = lambda day: first + dt.timedelta(days=day)
        rows = [(own["zone_id"].iloc[0], date(a), date(b - 1), sum(values[a:b]) / (b - a)) for a, b in zip(starts, ends)]
        return pd.DataFrame(rows, columns=["zone_id", "from_date", "to_date", "avg_trips"])

    return counts.groupBy("zone_id").applyInPandas(segments, "zone_id bigint, from_date date, to_date date, avg_trips double")
