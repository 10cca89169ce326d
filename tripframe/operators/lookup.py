"""Joining facts to small lookup tables (zones, payment types).

A lookup table is broadcast only after its size has been measured (rows and bytes of its
values) and found within bounds; a larger one falls back to a shuffled join, where adaptive
execution still splits a skewed key. Where the facts can be aggregated first (per zone,
per payment type), the reports aggregate before joining, so the join sees at most one row per
key and group instead of one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table shipped whole to every task, in rows and in bytes of its values.
BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024


def lookup_size(lookup: DataFrame) -> tuple[int, int]:
    """Rows of ``lookup`` and the bytes of its values (strings by length, others 8 bytes)."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in lookup.schema.fields
    ]
    per_row = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = lookup.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(per_row), F.lit(0)).alias("bytes")).first()
    return row["rows"], row["bytes"]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting the lookup only if its measured size is in bounds."""
    rows, size = lookup_size(lookup)
    small = rows <= max_broadcast_rows and size <= max_broadcast_bytes
    return facts.join(F.broadcast(lookup) if small else lookup, on, how)


def zone_attributes(zones: DataFrame) -> DataFrame:
    """Zone lookup as (zone_id, borough, zone_name, service_zone)."""
    return zones.select(
        F.col("LocationID").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )
