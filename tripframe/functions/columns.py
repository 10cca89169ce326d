"""Column expressions for trip records.

Every function returns a ``Column`` made of Spark built-in expressions, so it stays inside
whole-stage code generation. Times are ``timestamp_ntz`` wall-clock values; the expressions
here never pass through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripframe.config import N_ZONES


def col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'yyyy-MM-dd HH:mm:ss'`` text."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def seconds_between(first, last) -> Column:
    """Seconds from one ``timestamp_ntz`` to another, exact to the microsecond, as a decimal."""
    return (col(last) - col(first)).cast("interval second").cast("decimal(20, 6)")


def hour_floor(ts) -> Column:
    """The start of the clock hour holding ``ts``, as ``timestamp_ntz``."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def _wall_clock_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``timestamp_ntz``, read directly from the wall-clock value.

    ``date_format`` would pass the value through the session time zone and shift times that
    fall in a daylight-saving gap; slicing this text never does.
    """
    return col(ts).cast("timestamp_ntz").cast("string")


def month_label(ts) -> Column:
    """``yyyy-MM`` of a time."""
    return F.substring(_wall_clock_text(ts), 1, 7)


def minute_label(ts) -> Column:
    """``yyyy/MM/dd HH:mm`` on a 24-hour clock, seconds cut off."""
    text = _wall_clock_text(ts)
    return F.concat(F.translate(F.substring(text, 1, 10), "-", "/"), F.lit(" "), F.substring(text, 12, 5))


def hour_label(ts) -> Column:
    """``yyyy-MM-dd-HH`` of a time, on a 24-hour clock."""
    text = _wall_clock_text(ts)
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 2))


def date_label(ts) -> Column:
    """``yyyy-MM-dd`` of a time."""
    return F.substring(_wall_clock_text(ts), 1, 10)


def hour_span_end(pickup, dropoff) -> Column:
    """The later of pickup and dropoff: a backwards trip ends where it starts."""
    return F.greatest(col(pickup), col(dropoff))


def trip_hour_starts(pickup, dropoff) -> Column:
    """Array of every clock-hour start from the pickup's hour to the end's hour, inclusive."""
    return F.sequence(
        hour_floor(pickup), hour_floor(hour_span_end(pickup, dropoff)), F.expr("INTERVAL 1 HOUR")
    )


def clock_hours_touched(pickup, dropoff) -> Column:
    """How many clock hours a trip touches, both ends included (at least 1)."""
    return (
        F.timestamp_diff("HOUR", hour_floor(pickup), hour_floor(hour_span_end(pickup, dropoff)))
        + F.lit(1)
    )


def twelve_hour(ts) -> Column:
    """Hour on a 12-hour clock without AM/PM: 0 and 12 give 12, 13 gives 1."""
    return (F.hour(col(ts)) + F.lit(11)) % F.lit(12) + F.lit(1)


def legacy_hour_labels(pickup, dropoff) -> Column:
    """Hour labels as archived hourly reports carry them, for comparing with those reports.

    Hours run on a 12-hour clock without AM/PM from the pickup's to the dropoff's; when the
    pickup's is larger the list runs to 23 instead. Every label carries the pickup's date.
    """
    start = twelve_hour(pickup)
    end = F.when(start > twelve_hour(dropoff), F.lit(23)).otherwise(twelve_hour(dropoff))
    day = date_label(pickup)
    return F.transform(
        F.sequence(start, end), lambda k: F.concat(day, F.lit("-"), F.lpad(k.cast("string"), 2, "0"))
    )


def close(a: Column, b: Column, rel_tol: float) -> Column:
    """Equal, both NaN, or finite and within ``rel_tol`` relative difference; false if either is null.

    Spark orders NaN above infinity and equal to itself, so a tolerance alone would call a
    number close to both.
    """
    finite = (F.abs(a) < F.lit(float("inf"))) & (F.abs(b) < F.lit(float("inf")))
    near = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce((a == b) | (finite & near), F.lit(False))


def tip_ratio(tip="tip", total="total", tolls="tolls") -> Column:
    """``tip / (total - tolls)``, null when the divisor is zero."""
    divisor = col(total) - col(tolls)
    return F.when(divisor != F.lit(0.0), col(tip) / divisor)


def checked_zone(zone="zone_id", n_zones: int = N_ZONES) -> Column:
    """The zone id, failing the query when it lies outside ``1..n_zones``."""
    z = col(zone)
    return F.when(z.between(1, n_zones), z).otherwise(
        F.raise_error(F.concat(F.lit(f"zone id outside 1-{n_zones}: "), z.cast("string")))
    )


def zone_vector(zone_map, total, n_zones: int = N_ZONES) -> Column:
    """Dense shares: slot i (from 1) is ``zone_map[i] / total``, 0.0 for absent zones."""
    m = col(zone_map)
    t = col(total)
    return F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.lit(n_zones).cast("bigint")),
        lambda z: F.coalesce(F.try_element_at(m, z), F.lit(0)).cast("double") / t,
    )
