"""Staged trip lines: parsing, the strict reader, and the text and report sinks."""

import datetime as dt
import os

import pytest

from tripframe.sources import sinks

# Invented staged lines, one per kind of defect.
LINES = [
    ("p0", "4.6,26.89,0.0,1,2022/01/15 22:36,2022/01/15 22:29,59", "ok"),
    ("p0", "1.0E-4,-3.5,12,2,2022/02/28 23:59,2022/02/28 00:00,265", "ok"),
    ("p0", "", "blank"),
    ("p0", "tip,total,tolls,payment_type,dropoff,pickup,zone", "malformed"),
    ("p1", "4.6,26.89,0.0,1,2022/01/15 22:36,2022/01/15 22:29", "malformed"),
    ("p1", "4,6,26.89,0.0,1,2022/01/15 22:36,2022/01/15 22:29,59", "malformed"),
    ("p1", "4.6,,0.0,1,2022/01/15 22:36,2022/01/15 22:29,59", "malformed"),
    ("p1", "4.6,26.89,0.0,1,2022-01-15 22:36,2022/01/15 22:29,59", "malformed"),
    ("p1", "4.6,26.89,0.0,1,2022/01/15 22:36,2022/01/15 22:29,59\r", "malformed"),
    ("p1", "4.6,26.89,0.0,1,2022/02/30 22:36,2022/01/15 22:29,59", "malformed"),
    ("p1", "4.6,26.89,0.0,1,2022/01/15 24:10,2022/01/15 22:29,59", "malformed"),
    ("p1", " 4.6,26.89,0.0,1,2022/01/15 22:36,2022/01/15 22:29,59", "malformed"),
    ("p1", "4.6,26.89,0.0,x,2022/01/15 22:36,2022/01/15 22:29,59", "malformed"),
]


def test_hourly_csv_has_269_fields(spark, scratch_dir):
    profile = spark.createDataFrame(
        [("2022-01-01-00", [0.0] * 264 + [1.0], 1.5, 0.0, 1)],
        "hour string, zone_shares array<double>, tip_avg double, tip_stddev double, top_payment_type bigint",
    )
    path = os.path.join(scratch_dir, "hourly")
    sinks.write_hourly_csv(profile, path)
    text = spark.read.text(path).first().value
    assert len(text.split(",")) == 269
    back = sinks.read_hourly_csv(spark, path).first()
    assert back.zone_shares[-1] == 1.0 and back.top_payment_type == 1
    with pytest.raises(Exception):
        sinks.write_hourly_csv(profile, path)


def test_single_file_export_orders_lines(spark, scratch_dir):
    report = spark.createDataFrame(
        [("2022-02", 0.1, 3), ("2021-12", 0.2, 4), ("2022-01", 0.3, 5)], sinks.MONTHLY_REPORT_SCHEMA
    ).repartition(3)
    path = os.path.join(scratch_dir, "export")
    data_file = sinks.export_single_csv(report, path, "month")
    with open(data_file.replace("file:", "")) as f:
        assert [line.split(",")[0] for line in f.read().splitlines()] == ["2021-12", "2022-01", "2022-02"]


def test_staged_lines_table_fails_strict_load(spark, small_dir):
    from tripframe.plans import jobs

    with pytest.raises(Exception, match="malformed staged trip line"):
        jobs.load_staged_trips(spark, small_dir).collect()
