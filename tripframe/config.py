"""Constants and parameters shared by the operators.

The reporting period, the zone count, the card code and the column mapping are parameters
with defaults rather than literals spread through the code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Number of pickup zones in the zone lookup; zone ids run from 1 to N_ZONES.
N_ZONES = 265

# payment_type code of a credit-card payment.
CARD_PAYMENT = 1

# The seven source columns the reports use, in source-file order.
USED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "payment_type",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Source column -> typed trip-record column, with the record's Spark type.
TRIP_BINDING = (
    ("tpep_pickup_datetime", "pickup_ts", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_ts", "timestamp_ntz"),
    ("PULocationID", "zone_id", "bigint"),
    ("payment_type", "payment_type", "bigint"),
    ("tip_amount", "tip", "double"),
    ("tolls_amount", "tolls", "double"),
    ("total_amount", "total", "double"),
)

# The columns that green-taxi files name differently, by trip-record column.
GREEN_SOURCES = {"pickup_ts": "lpep_pickup_datetime", "dropoff_ts": "lpep_dropoff_datetime"}

TRIP_COLUMNS = tuple(dst for _, dst, _ in TRIP_BINDING)
TRIP_SCHEMA_DDL = ", ".join(f"{dst} {t}" for _, dst, t in TRIP_BINDING)

# Code columns cast to bigint and money columns cast to double while cleaning.
CODE_COLUMNS = ("PULocationID", "payment_type")
MONEY_COLUMNS = ("tip_amount", "tolls_amount", "total_amount")

# Order of the fields in a staged trip line.
STAGED_FIELDS = ("tip", "total", "tolls", "payment_type", "dropoff_ts", "pickup_ts", "zone_id")

# Names of the tables in a data folder.
TRIP_RECORDS = "trip_records"
TRIP_RECORDS_LATE = "trip_records_late"
STAGED_TRIP_LINES = "staged_trip_lines"
MONTHLY_FILES = ("trips_2021_12", "trips_2022_01", "trips_2022_02")
GREEN_TRIPS = "green_trips"
TAXI_ZONES = "taxi_zones"
PAYMENT_TYPES = "payment_types"


@dataclass(frozen=True)
class Period:
    """A half-open interval [start, end) of wall-clock times."""

    start: dt.datetime
    end: dt.datetime

    def __post_init__(self):
        if not self.start < self.end:
            raise ValueError(f"empty period: {self.start} .. {self.end}")

    @property
    def start_sql(self) -> str:
        return self.start.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def end_sql(self) -> str:
        return self.end.strftime("%Y-%m-%d %H:%M:%S")


# December 2021 to February 2022, the three monthly files of the trip data.
DEFAULT_PERIOD = Period(dt.datetime(2021, 12, 1), dt.datetime(2022, 3, 1))
