"""The month-end account and the public release."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.duck import assert_matches
from tests.test_plans import plan_text
from tripframe.config import MONTHLY_FILES
from tripframe.plans import month_end
from tripframe.plans.reports import monthly_tip_ratio
from tripframe.sources.sinks import read_monthly_csv


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (month_end.month_end_job, month_end.MONTH_END_JOB_SQL),
        (month_end.public_trip_release, month_end.PUBLIC_TRIP_RELEASE_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_root, folder, query, sql):
    assert_matches(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_every_row_is_reported_or_set_aside(spark, small_dir, scratch_dir):
    counts = month_end.month_end_job(spark, small_dir, f"{scratch_dir}/out").collect()
    aside = spark.read.parquet(f"{scratch_dir}/out/set_aside").groupBy("file", "outcome").count().collect()
    assert sorted(map(tuple, aside)) == sorted(tuple(r) for r in counts if r.outcome != "reported")
    for name in MONTHLY_FILES:
        assert sum(r.row_count for r in counts if r.file == name) == spark.read.parquet(f"{small_dir}/{name}.parquet").count()
    assert {"repeat", "reversed", "reported"} <= {r.outcome for r in counts}
    assert read_monthly_csv(spark, f"{scratch_dir}/out/monthly").count() == monthly_tip_ratio(spark, small_dir).count()


def test_files_that_name_columns_differently_are_named(spark, small_dir, scratch_dir):
    for name in MONTHLY_FILES:
        frame = spark.read.parquet(f"{small_dir}/{name}.parquet")
        frame = frame.withColumnRenamed("extra", "Extra") if name == MONTHLY_FILES[1] else frame
        frame.write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(ValueError, match=MONTHLY_FILES[1]):
        month_end.month_end_job(spark, scratch_dir)


def test_a_release_with_a_lone_trip_fails(spark, small_dir):
    released = month_end.public_trip_release(spark, small_dir)
    with pytest.raises(ValueError, match="dropoff zone"):
        month_end.check_release(released.unionByName(released.limit(1).withColumns({"dropoff_zone": F.lit(999).cast("bigint"), "pickup_zone": F.lit(None).cast("bigint")})))


def test_a_release_is_written_from_one_read_of_the_distinct_trips(spark, small_dir, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def planned(self, path, *args, **kwargs):
        plans.append(plan_text(self._df))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    month_end.public_trip_release(spark, small_dir)
    assert plans[-1].count("tripframe-distinct-trips") == 1


def test_ends_are_hidden_apart_and_unknown_zones_never_count(spark):
    # One quarter hour: zone 1 has three pickups and two dropoffs, zone 2 the reverse, and most trips have an unknown end.
    zones = [(1, 2), (1, 2), (1, 2), (2, 1), (2, 1), (None, None), (None, 3), (None, None)]
    trips = spark.createDataFrame(zones, "pickup_zone long, dropoff_zone long")
    trips = trips.withColumns({f"{end}_quarter": F.lit("2022-01-01 08:15").cast("timestamp_ntz") for end in ("pickup", "dropoff")})
    hidden = month_end.hide_lone_zones(trips)
    assert hidden.columns == trips.columns
    shown = hidden.groupBy("pickup_zone", "dropoff_zone").count().collect()
    assert {tuple(r) for r in shown} == {(1, 2, 3), (None, None, 5)}
    assert month_end.hide_lone_zones(trips.limit(0)).count() == 0
    month_end.check_release(hidden)
    with pytest.raises(ValueError, match="pickup zone"):
        month_end.check_release(trips)
