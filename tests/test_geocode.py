"""Reverse geocoding: the grid join against a brute-force nearest search."""

import math
import random

from litterlens.operators import geocode

R = 6371000.0


def haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(42)
    places = []
    centres = [(48.85, 2.35), (89.9995, 10.0), (-45.0, 179.999), (0.0, -179.9995), (60.0, 0.0)]
    pid = 0
    for lat, lng in centres:
        for _ in range(60):
            pid += 1
            places.append((pid, lat + rnd.uniform(-0.01, 0.01), lng + rnd.uniform(-0.01, 0.01)))
    places.append((pid + 1, 48.85, 2.35))
    places.append((pid + 2, 48.85, 2.35))  # an exact twin: the lower place_id wins
    points = []
    for i in range(400):
        lat, lng = centres[i % len(centres)]
        points.append((i, lat + rnd.uniform(-0.012, 0.012), lng + rnd.uniform(-0.012, 0.012)))
    points.append((1000, 48.85, 2.35))
    points.append((1001, 95.0, 10.0))      # beyond the pole, used as given
    points.append((1002, -45.0, -180.0008))  # across the antimeridian
    gaz = spark.createDataFrame(
        [(p, la, lo, None, f"road {p}", None, None, None, None, None, None)
         for p, la, lo in places],
        "place_id long, latitude double, longitude double, house_number string, road string, "
        "suburb string, city string, town string, village string, postcode string, "
        "display_name string")
    pts = spark.createDataFrame(points, "id long, latitude double, longitude double")
    got = {r.id: (r.place_id, r.distance_m) for r in geocode.reverse_geocode(pts, gaz, 250.0)
           .collect()}
    for i, la, lo in points:
        best = None
        for p, pla, plo in places:
            d = haversine(la, lo, pla, plo)
            if d <= 250.0 and (best is None or (d, p) < best):
                best = (d, p)
        want = (None, None) if best is None else (best[1], best[0])
        assert got[i][0] == want[0], (i, got[i], want)
        if want[1] is not None:
            assert abs(got[i][1] - want[1]) < 1e-6
    assert got[1000][0] == pid + 1


def test_fill_addresses_keeps_typed_address(spark):
    gaz = spark.createDataFrame(
        [(1, 48.0, 2.0, "3", "Rue A", None, "Ville", None, None, "75000", None)],
        "place_id long, latitude double, longitude double, house_number string, road string, "
        "suburb string, city string, town string, village string, postcode string, "
        "display_name string")
    from helpers import image_row, images_df
    imgs = images_df(spark, [image_row(1, latitude=48.0, longitude=2.0, location_address="x"),
                             image_row(2, latitude=10.0, longitude=2.0, location_address="y"),
                             image_row(3, latitude=None, longitude=2.0, location_address="z")])
    got = {r.id: (r.location_address, r.geocoded)
           for r in geocode.fill_addresses(imgs, gaz).collect()}
    assert got == {1: ("3 Rue A, Ville 75000", True), 2: ("y", False), 3: ("z", False)}


def test_a_crowded_square_is_spread_over_tasks(spark):
    """A third of all reports in one cell: they are split, and find the same place."""
    places = spark.createDataFrame([(1, 48.0, 2.0), (2, 48.001, 2.0), (3, 48.0, 2.001), (4, 10.0, 10.0)],
                                   "place_id long, latitude double, longitude double")
    points = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 48.0, 10.0 + id % 997) as latitude", "if(id % 3 = 0, 2.0004, 10.0) as longitude")
    crowded = geocode._nearest(points, places, 250.0)
    got = {r.id: r.place_id for r in crowded.collect()}
    assert {i: p for i, p in got.items() if i % 3 == 0} == dict.fromkeys(range(0, 3000, 3), 1)
    assert {p for i, p in got.items() if i % 3} == {4}


def test_pairs_of_reports_and_places_are_not_sorted(spark):
    """Every report of a town may be near every place: what is sorted or shuffled grows
    with the reports and places, not with their pairs."""
    places = spark.range(300).selectExpr("id as place_id", "48.0 + id * 1e-6 as latitude", "2.0 as longitude")
    points = spark.range(2000).selectExpr("id", "48.0 + id * 1e-7 as latitude", "2.0 as longitude")
    found = geocode._nearest(points, places, 250.0)
    assert {r.id: r.place_id for r in found.collect() if r.id % 10 == 2} == {i: i // 10 for i in range(2, 2000, 10)}
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_reports_are_shuffled_once_by_their_cell(spark):
    """However many places are near a report, it goes to its cell and comes back with the answer."""
    gaz = spark.range(400).selectExpr(
        "id as place_id", "48.0 + (id div 2) * 1e-5 as latitude", "2.0 + if(id % 2 = 0, 1e-5, -1e-5) as longitude",
        *(f"cast(null as string) as {n}" for n in ("house_number", "suburb", "city", "town", "village", "postcode",
                                                   "display_name")), "concat('road ', id) as road")
    points = spark.range(1000).selectExpr("id", "48.0 + (id % 200) * 1e-5 as latitude",
                                          "if(id < 900, 2.0, 3.0) as longitude")
    found = geocode.reverse_geocode(points, gaz, 250.0)
    got = {r.id: (r.place_id, r.address) for r in found.collect()}
    assert got == {i: (i % 200 * 2, f"road {i % 200 * 2}") if i < 900 else (None, None) for i in range(1000)}
    assert "hashpartitioning(id" not in found._jdf.queryExecution().executedPlan().toString()
