"""Trip functions for analysts' own SQL, written in SQL so that Spark plans them like any expression."""

from __future__ import annotations

from pyspark.sql import SparkSession

_HOUR = "make_timestamp_ntz(year({0}), month({0}), day({0}), hour({0}), 0, 0)"
_HOURS = f"sequence({_HOUR.format('pickup')}, {_HOUR.format('greatest(pickup, dropoff)')}, INTERVAL 1 HOUR)"

FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION tip_ratio(tip DOUBLE, total DOUBLE, tolls DOUBLE) RETURNS DOUBLE
    COMMENT 'tip / (total - tolls); null if the divisor is 0'
    RETURN CASE WHEN total - tolls <> 0 THEN tip / (total - tolls) END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION trip_hours(pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ) RETURNS TABLE (hour_start TIMESTAMP_NTZ)
    COMMENT 'Each clock hour that a trip touches, from its pickup to the later of pickup and dropoff'
    RETURN SELECT explode({_HOURS})""",
)


def register_trip_functions(spark: SparkSession) -> None:
    """Make ``tip_ratio`` and the table function ``trip_hours`` callable from this session's SQL."""
    for statement in FUNCTIONS:
        spark.sql(statement)
