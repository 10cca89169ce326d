"""Cleaning raw trip rows into typed trip records.

The steps run in this order: keep the seven used columns, drop rows with a null in them,
keep trips whose pickup and dropoff both lie in the period, cast codes and money, and bind
the columns to the trip record by name. Everything is a projection or a filter on source
columns, so Catalyst pushes the null and period tests into the Parquet scan and the whole
cleaning runs in one code-generated stage with no shuffle.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.config import (
    CARD_PAYMENT,
    DEFAULT_PERIOD,
    TRIP_BINDING,
    USED_COLUMNS,
    Period,
)
from tripframe.functions.columns import ntz_literal, tip_ratio, month_label
from tripframe.sources.trip_files import cast_code_and_money, union_checked


def keep_columns(frame: DataFrame, wanted: Sequence[str] = USED_COLUMNS) -> DataFrame:
    """Keep the wanted columns in source order; names match exactly and unknown ones are ignored."""
    keep = set(wanted)
    return frame.select([c for c in frame.columns if c in keep])


def no_null(columns: Sequence[str]) -> Column:
    """True when none of the columns is null (NaN counts as a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all); NaN stays."""
    return frame.where(no_null(columns or frame.columns))


def in_period(column: str, period: Period = DEFAULT_PERIOD) -> Column:
    """True when ``column`` lies in ``[period.start, period.end)``; false or null otherwise."""
    c = F.col(column)
    return (c >= ntz_literal(period.start_sql)) & (c < ntz_literal(period.end_sql))


def period_filter(
    frame: DataFrame,
    period: Period = DEFAULT_PERIOD,
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
) -> DataFrame:
    """Keep rows whose pickup and dropoff both lie in ``[start, end)``; a null drops the row."""
    return frame.where(in_period(pickup, period) & in_period(dropoff, period))


def require_columns(frame: DataFrame, columns: Sequence[str]) -> None:
    """Fail naming the used columns ``frame`` lacks."""
    missing = [c for c in columns if c not in frame.columns]
    if missing:
        raise ValueError(f"trip input lacks used columns {missing}")


def bind_trip_record(frame: DataFrame) -> DataFrame:
    """Rename and type the used source columns as a trip record, binding by name."""
    require_columns(frame, [src for src, _, _ in TRIP_BINDING])
    return frame.select([F.col(src).cast(t).alias(dst) for src, dst, t in TRIP_BINDING])


def clean_frame(
    frame: DataFrame, period: Period = DEFAULT_PERIOD, sources: Mapping[str, str] | None = None, name: str = "trip input"
) -> DataFrame:
    """Clean one DataFrame of raw trip rows into trip records; repeated rows stay.

    ``sources`` names the source column of trip-record columns for files that spell them
    differently (``{"pickup_ts": "lpep_pickup_datetime"}``). Columns are found by exact name;
    a missing one is an error that names it and the input.
    """
    if sources:
        if unknown := sorted(set(sources) - {dst for _, dst, _ in TRIP_BINDING}):
            raise ValueError(f"no such trip-record columns: {unknown}")
        bound = {dst: sources.get(dst, src) for src, dst, _ in TRIP_BINDING}
        if missing := [c for c in bound.values() if c not in frame.columns]:
            raise ValueError(f"{name} lacks bound columns {missing}")
        frame = frame.select([F.col(bound[dst]).alias(src) for src, dst, _ in TRIP_BINDING])
    require_columns(frame, USED_COLUMNS)
    kept = keep_columns(frame)
    kept = drop_incomplete(kept, USED_COLUMNS)
    kept = period_filter(kept, period)
    return bind_trip_record(cast_code_and_money(kept))


def clean_rows(frame: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The raw rows that cleaning keeps, with all their columns."""
    require_columns(frame, USED_COLUMNS)
    return period_filter(drop_incomplete(frame, USED_COLUMNS), period)


def clean_trips(
    frames: Sequence[DataFrame],
    names: Sequence[str] | None = None,
    period: Period = DEFAULT_PERIOD,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check the inputs' column names, union them and clean the result.

    Fails when no input is given, when inputs differ in column names, case or order, or when
    a used column is missing.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no trip inputs given")
    names = list(names) if names else [f"input {i + 1}" for i in range(len(frames))]
    return clean_frame(union_checked(frames, names), period, sources, names[0])


def card_trips(trips: DataFrame, card_code: int = CARD_PAYMENT) -> DataFrame:
    """Card-paid trips with a non-zero total; negative amounts stay."""
    return trips.where((F.col("payment_type") == F.lit(card_code)) & (F.col("total") != F.lit(0.0)))


def qualifying_card_trips(trips: DataFrame, card_code: int = CARD_PAYMENT) -> DataFrame:
    """Card trips whose tip ratio has a divisor: adds ``ratio`` and the dropoff ``month``."""
    card = card_trips(trips, card_code)
    return card.where((F.col("total") - F.col("tolls")) != F.lit(0.0)).withColumns(
        {"ratio": tip_ratio(), "month": month_label("dropoff_ts")}
    )


def zero_divisor_card_trips(trips: DataFrame, card_code: int = CARD_PAYMENT) -> DataFrame:
    """Card trips whose total equals their tolls, so the tip ratio has no value."""
    return card_trips(trips, card_code).where(F.col("total") == F.col("tolls"))
