"""Collection rounds: whole, few and short."""

import math
import random

import numpy as np

from litterlens.operators import routes
from litterlens.plans import jobs

PLACES = "address string, last_id long, lat double, lng double, usable boolean"


def length(stops):
    d = routes.distances_m(np.array([s.lat for s in stops]), np.array([s.lng for s in stops]))
    return d, sum(d[i, i + 1] for i in range(len(stops) - 1))


def check_rounds(rows, max_stops):
    """Rounds are as few as possible, numbered without gaps, and no reversal shortens one."""
    total, by_round = 0.0, {}
    for r in sorted(rows, key=lambda r: (r.round, r.stop)):
        by_round.setdefault(r.round, []).append(r)
    assert list(by_round) == list(range(1, math.ceil(len(rows) / max_stops) + 1))
    for stops in by_round.values():
        assert [s.stop for s in stops] == list(range(1, len(stops) + 1)) and len(stops) <= max_stops
        d, way = length(stops)
        total += way
        n = len(stops)
        for i in range(n):
            for j in range(i + 1, n):
                before = (d[i - 1, i] if i else 0) + (d[j, j + 1] if j < n - 1 else 0)
                after = (d[i - 1, j] if i else 0) + (d[i, j + 1] if j < n - 1 else 0)
                assert before - after <= 1
    return total


def test_rounds_are_short(spark):
    rng = random.Random(4)
    rows = [(f"place {i}", i, rng.uniform(48, 49), rng.uniform(2, 3), True) for i in range(3001)]
    rows += [("lost", 9000, 0.0, 0.0, False), ("pole", 9001, 90.0, 180.0, True), ("same", 9002, 90.0, 180.0, True)]
    got = routes.collection_rounds(spark.createDataFrame(rows, PLACES), 40).collect()
    assert {r.address for r in got} == {r[0] for r in rows if r[4]} and len(got) == len(rows) - 1
    total = check_rounds(got, 40)
    by_lat = sorted(got, key=lambda r: (r.lat, r.lng))
    assert total <= sum(length(by_lat[i:i + 40])[1] for i in range(0, len(by_lat), 40)) / 2


def test_job_covers_all_full_bins(spark, small_dir, scratch):
    got = jobs.collection_rounds(spark, small_dir, scratch, max_stops=7).collect()
    check_rounds(got, 7)
    bins = jobs.bins_to_empty(spark, small_dir).count()
    unlocated = jobs._store(spark, scratch).latest_snapshot("unlocated_places")
    assert len(got) + spark.read.parquet(unlocated).count() == bins


def test_no_places(spark):
    assert routes.collection_rounds(spark.createDataFrame([], PLACES)).count() == 0
