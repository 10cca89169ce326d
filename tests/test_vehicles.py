"""Vehicles under way and idle, against plain simulations and hand-computed answers."""

import datetime as dt
import random
from collections import deque

import pytest

from tests.duck import assert_matches
from tripframe.operators import moments
from tripframe.operators.moments import first_come_first_served
from tripframe.plans import vehicles

START = dt.datetime(2022, 1, 1)


def events(rng, n):
    """Invented moments of three zones over five days, many of them equal."""
    return [(rng.choice([1, 1, 1, 2, 3]), START + dt.timedelta(hours=rng.randrange(120))) for _ in range(n)]


@pytest.mark.parametrize("arrivals,takers", [(300, 300), (400, 150), (150, 400), (0, 20), (20, 0)])
def test_queue_equals_a_simulation(spark, monkeypatch, arrivals, takers):
    monkeypatch.setattr(moments, "NUMBERS_PER_CHUNK", 2)
    rng = random.Random(arrivals)
    came, took = events(rng, arrivals), events(rng, takers)
    waiting, wanted = {1: deque(), 2: deque(), 3: deque()}, []
    for ts, taker, zone in sorted([(t, 0, z) for z, t in came] + [(t, 1, z) for z, t in took]):
        if not taker:
            waiting[zone].append(ts)
        elif waiting[zone]:
            first = waiting[zone].popleft()
            wanted.append((zone, first, ts, (ts - first).total_seconds()))
    wanted += [(zone, ts, None, None) for zone, left in waiting.items() for ts in left]
    schema = "zone_id bigint, ts timestamp_ntz"
    found = first_come_first_served(spark.createDataFrame(came, schema), spark.createDataFrame(took, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_trips_under_way_at_moments(spark):
    at = lambda day, hour: dt.datetime(2022, 1, day, hour)
    trips = [(1, at(1, 8), at(1, 9)), (1, at(1, 8), at(3, 9)), (1, at(1, 9), at(1, 9)), (1, at(2, 9), at(2, 7)), (2, at(1, 8), at(1, 20))]
    asked = [(1, at(1, 7), 0), (1, at(1, 8), 2), (1, at(1, 9), 1), (1, at(2, 8), 1), (1, at(2, 8), 1), (1, at(3, 9), 0), (3, at(1, 9), 0)]
    found = vehicles.with_trips_under_way(
        spark.createDataFrame(asked, "zone_id bigint, pickup_ts timestamp_ntz, wanted int"),
        spark.createDataFrame(trips, "zone_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"),
        "n",
    ).collect()
    assert len(found) == len(asked) and all(r.n == r.wanted for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (vehicles.vehicle_reuse, vehicles.VEHICLE_REUSE_SQL),
        (vehicles.yellow_trips_at_green_pickups, vehicles.YELLOW_TRIPS_AT_GREEN_PICKUPS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_root, folder, query, sql):
    assert_matches(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
