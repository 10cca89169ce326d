"""Small hand-made trip tables for the tests (invented rows, not real trips)."""

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# Edge cases with hand-computed answers: (pickup, dropoff, zone, payment, tip, tolls, total).
EDGE_TRIPS = [
    ("2021-12-01 00:00", "2021-12-01 00:20", 1, 1, 2.0, 0.0, 10.0),  # lower bound inclusive
    ("2021-12-01 00:50", "2021-12-01 01:10", 3, 1, 4.0, 5.0, 15.0),  # two hours; tolls
    ("2021-12-01 01:05", "2021-12-01 01:30", 265, 2, 0.0, 0.0, 8.0),  # last zone; payment tie
    ("2021-12-31 23:50", "2022-01-01 00:10", 132, 1, 5.0, 0.0, 20.0),  # midnight; month by dropoff
    ("2022-01-15 13:10", "2022-01-15 13:40", 7, 1, 0.0, 0.0, 0.0),  # zero total
    ("2022-01-15 13:20", "2022-01-15 13:25", 7, 1, -1.0, 0.0, -10.0),  # refund kept
    ("2022-02-10 09:00", "2022-02-10 09:30", 7, 1, 1.0, 6.0, 6.0),  # zero divisor
    ("2022-02-10 09:15", "2022-02-10 10:00", 7, 1, 3.0, 0.0, 24.0),  # ends on the hour
    ("2022-02-10 10:30", "2022-02-10 09:50", 9, 2, 0.0, 0.0, 5.0),  # backwards
    ("2022-02-10 10:05", "2022-02-10 10:15", 9, 2, 0.0, 0.0, 7.0),  # makes 2 the mode
    ("2022-02-10 10:20", "2022-02-10 10:40", 9, 4, 3.0, 0.0, 9.0),  # mode neither end
    ("2021-11-30 23:59", "2021-12-01 00:10", 1, 1, 1.0, 0.0, 10.0),  # pickup too early
    ("2022-02-28 23:50", "2022-03-01 00:00", 1, 1, 1.0, 0.0, 10.0),  # upper bound exclusive
    ("2022-01-20 08:00", "2022-01-20 08:10", 1, 1, None, 0.0, 10.0),  # null in a used column
]


def raw_frame(spark, trips=EDGE_TRIPS):
    rows = [(ts(p), ts(d), None, z, pay, tip, tolls, total) for p, d, z, pay, tip, tolls, total in trips]
    return spark.createDataFrame(rows, RAW_SCHEMA)
