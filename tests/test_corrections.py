"""Links between corrected and delivered trips, with hand-computed answers."""

import datetime as dt

from tripframe.operators.corrections import TIMES, in_reached_blocks
from tripframe.plans.late import link_corrected_trips

SCHEMA = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID double, total_amount double"


def frame(spark, rows):
    """Invented trips: (vendor, pickup second, dropoff second, pickup zone, dropoff zone, total)."""
    at = lambda s: None if s is None else dt.datetime(2022, 3, 1) + dt.timedelta(seconds=s)
    return spark.createDataFrame([(v, at(a), at(b), p, d if d is None else float(d), t) for v, a, b, p, d, t in rows], SCHEMA)


def links(spark, delivered, corrections, unlinked):
    found = link_corrected_trips(frame(spark, delivered), frame(spark, corrections), unlinked)
    left = spark.read.parquet(unlinked).collect()
    return sorted((r.total, r.new_total) for r in found.collect()), sorted(r.total_amount for r in left)


def test_each_must_be_the_others_single_closest_fit(spark, scratch_dir):
    delivered = [
        (1, 0, 600, 5, 6, 1.0),
        (1, 30, 600, 5, 6, 2.0),  # nearer to the correction 12
        (1, 5000, 5600, 5, 6, 3.0),  # 60 seconds before its correction, in both times
        (1, 9000, 9600, 5, 6, 4.0),
        (1, 9000, 9600, 5, 6, 5.0),  # as close as the one before: no link
        (2, 5000, 5600, 5, 6, 6.0),  # another vendor
        (1, 20000, 20600, 7, 7, 7.0),
        (1, 30000, 30600, 8, 8, 8.0),
        (1, 30000, 30600, 8, 8, 8.0),  # a repeat counts once
        (1, 40000, 40600, None, 8, 9.0),
        (1, 50000, 50600, 9, 9, 10.0),  # between two corrections: no link
    ]
    corrections = [
        (1, 32, 600, 5, 6, 12.0),
        (1, 5060, 5660, 5, 6, 13.0),
        (1, 9001, 9600, 5, 6, 14.0),
        (1, 20061, 20600, 7, 7, 17.0),  # a second too late
        (1, 29990, 30610, 8, 8, 18.0),
        (1, 29990, 30610, 8, 8, 18.0),
        (1, 40000, 40600, None, 8, 19.0),
        (1, 49990, 50600, 9, 9, 20.0),
        (1, 50010, 50600, 9, 9, 21.0),
    ]
    assert links(spark, delivered, corrections, f"{scratch_dir}/left") == ([(2.0, 12.0), (3.0, 13.0), (8.0, 18.0)], [14.0, 17.0, 19.0, 20.0, 21.0])
    assert links(spark, [], corrections[:1], f"{scratch_dir}/all") == ([], [12.0])


def test_corrections_are_repeated_for_few_blocks(spark):
    seconds = range(0, 2400, 7)
    rows = in_reached_blocks(frame(spark, [(1, s, s + 600, 5, 6, float(s)) for s in seconds]), TIMES, 60)
    copies = [r["count"] for r in rows.groupBy("total_amount").count().collect()]
    assert len(copies) == len(seconds) and max(copies) <= 4 and sum(copies) < 3 * len(seconds)


def test_fits_on_both_sides_of_every_block_border_are_linked(spark, scratch_dir):
    # Invented trips, an hour and a second apart, each with a correction 60 seconds before or after.
    delivered = [(1, 3601 * i, 3601 * i + 600 + i, 5, 6, float(i)) for i in range(300)]
    corrections = [(v, a + (60 if i % 2 else -60), b + (60 if i % 3 else -60), p, d, t) for i, (v, a, b, p, d, t) in enumerate(delivered)]
    assert links(spark, delivered, corrections, f"{scratch_dir}/left") == ([(float(i), float(i)) for i in range(300)], [])
