"""Totals, stored summaries, level shifts, outliers and clustered files."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_matches, duck_rows
from tests.test_plans import plan_text
from tripframe.functions.sql import register_trip_functions
from tripframe.operators.segments import best_segments
from tripframe.plans import summaries
from tripframe.plans.common import clean_rows_sql, load_clean_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (summaries.tip_ratio_with_totals, summaries.TIP_RATIO_WITH_TOTALS_SQL),
        (summaries.overcharged_trips, summaries.OVERCHARGED_TRIPS_SQL),
        (summaries.sql_trip_functions, summaries.SQL_TRIP_FUNCTIONS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_root, folder, query, sql):
    assert_matches(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_functions_in_sql(spark):
    register_trip_functions(spark)
    assert spark.sql("SELECT tip_ratio(2, 12, 2), tip_ratio(1, 5, 5), tip_ratio(NULL, 5, 1)").first()[:] == (0.2, None, None)
    hours = "SELECT date_format(hour_start, 'dd HH') FROM trip_hours(TIMESTAMP_NTZ '2022-01-01 23:50:00', TIMESTAMP_NTZ '{}')"
    assert [r[0] for r in spark.sql(hours.format("2022-01-02 01:00:00")).collect()] == ["01 23", "02 00", "02 01"]
    assert [r[0] for r in spark.sql(hours.format("2022-01-01 20:00:00")).collect()] == ["01 23"]


def test_functions_in_sql_run_without_a_join(spark, small_dir):
    text = plan_text(summaries.sql_trip_functions(spark, small_dir))
    assert "Join" not in text and "Python" not in text and text.count("Scan parquet") == 2  # named in the tree and in the details


def exact_answers(data, first, last):
    _, rows = duck_rows(data, f"SELECT PULocationID, DOLocationID, total_amount FROM ({clean_rows_sql()}) r WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN '{first}' AND '{last}'")
    return len(rows), len({r[:2] for r in rows if r[1] is not None}), sorted(r[2] for r in rows if not math.isnan(r[2]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_are_answered_within_their_bounds(spark, data_root, folder):
    found = summaries.date_range_summaries(spark, f"{data_root}/{folder}").collect()
    assert len(found) == 4
    for row in found:
        trips, routes, totals = exact_answers(f"{data_root}/{folder}", row.from_date, row.to_date)
        n = len(totals)
        assert row.trips == trips and abs(row.routes - routes) <= 0.05 * routes + 1
        ranks = [i + 1 for i, t in enumerate(totals) if t == row.median_total]
        assert min(abs(r - n / 2) for r in ranks) <= 0.02 * n + 1


def test_storing_a_day_again_replaces_only_that_day(spark, small_dir, scratch_dir):
    rows, table = load_clean_rows(spark, small_dir), f"{scratch_dir}/days"
    day = F.to_date("tpep_pickup_datetime")
    summaries.store_daily_summaries(rows, table)
    one, two = dt.date(2022, 1, 10), dt.date(2022, 1, 11)
    asked = [(one, one), (two, two), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    before = {r.from_date: r.trips for r in summaries.summarize_ranges(spark, table, asked).collect()}
    summaries.store_daily_summaries(rows.where(day == one).limit(3), table)
    assert {r.from_date: r.trips for r in summaries.summarize_ranges(spark, table, asked).collect()} == {one: 3, two: before[two]}


def every_cut(days, shortest):
    for count in range(days):
        for starts in itertools.combinations(range(1, days), count):
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *starts, days])):
                yield [0, *starts]


@pytest.mark.parametrize("seed", range(30))
def test_stretches_equal_the_best_of_all_cuts(seed):
    rng = random.Random(seed)
    days = rng.randint(4, 12)
    values = [rng.choice([0, 5, 20]) + rng.randint(0, rng.choice([0, 3])) for _ in range(days)]
    values[days // 2 :] = [v + rng.choice([0, 30]) for v in values[days // 2 :]]
    noise = Fraction(sum((b - a) ** 2 for a, b in itertools.pairwise(values)), 2 * (days - 1))

    def cost(starts):
        total = Fraction(0)
        for a, b in itertools.pairwise([*starts, days]):
            mean = Fraction(sum(values[a:b]), b - a)
            total += sum((v - mean) ** 2 for v in values[a:b])
        return float(total) + len(starts) * 0.5 * float(noise) * math.log(days), len(starts), starts[::-1]

    costs = sorted(map(cost, every_cut(days, 2)))
    least = [c for c in costs if math.isclose(c[0], costs[0][0], rel_tol=1e-12)]
    assert best_segments(values, 2, 0.5) == min(c[1:] for c in least)[1][::-1]


def test_demand_shifts_cover_the_period(spark, small_dir):
    rows = summaries.zone_demand_shifts(spark, small_dir).collect()
    by_zone: dict = {}
    for r in sorted(rows):
        by_zone.setdefault(r.zone_id, []).append(r)
    for own in by_zone.values():
        assert own[0].from_date == dt.date(2021, 12, 1) and own[-1].to_date == dt.date(2022, 2, 28)
        assert all(b.from_date - a.to_date == dt.timedelta(days=1) for a, b in itertools.pairwise(own))
        assert all((r.to_date - r.from_date).days >= 6 for r in own)
    total = sum(r.avg_trips * ((r.to_date - r.from_date).days + 1) for r in rows)
    assert round(total) == load_clean_rows(spark, small_dir).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_zone_or_day_touches_few_files(spark, data_root, folder):
    table = summaries.clustered_trip_table(spark, f"{data_root}/{folder}")
    assert_matches(table.drop("file_name"), f"{data_root}/{folder}", summaries.CLEAN_TRIPS_SQL)
    files = table.groupBy("file_name").agg(F.min("zone_id"), F.max("zone_id"), F.to_date(F.min("pickup_ts")), F.to_date(F.max("pickup_ts"))).collect()
    assert len(files) >= 16
    days = [dt.date(2021, 12, 1) + dt.timedelta(days=i) for i in range(90)]
    assert max(sum(f[1] <= zone <= f[2] for f in files) for zone in range(1, 266)) <= len(files) / 3
    assert max(sum(f[3] <= day <= f[4] for f in files) for day in days) <= len(files) / 2
