"""Label and location edit logs merged into the store."""

from datetime import datetime, timezone

from helpers import image_row, images_df
from litterlens.operators import edits

T0 = datetime(2025, 9, 1, tzinfo=timezone.utc)


def _labels(spark, rows):
    return spark.createDataFrame([(s, i, v, T0) for s, i, v in rows],
                                 "seq long, id long, manual_label string, edited_at timestamp")


def _places(spark, rows):
    return spark.createDataFrame([(s, i, la, lo, a, T0) for s, i, la, lo, a in rows],
                                 "seq long, id long, latitude string, longitude string, "
                                 "location_address string, edited_at timestamp")


def test_last_valid_label_wins(spark):
    store = images_df(spark, [image_row(1, manual_label="clean"), image_row(2),
                              image_row(3, manual_label="dirty"), image_row(4)])
    log = _labels(spark, [(1, 1, "dirty"), (2, 1, "unknown"), (3, 1, "bad"),
                          (4, 2, "dirty"), (5, 2, "Clean"), (6, 2, " dirty"), (6, 2, " dirty"),
                          (7, 3, None), (8, 3, ""), (9, 99, "clean"), (10, 4, "clean"),
                          (9, 4, "dirty")])
    got = {r.id: (r.manual_label, r.edited) for r in edits.apply_annotations(store, log).collect()}
    assert got == {1: (None, True), 2: ("dirty", True), 3: ("dirty", False),
                   4: ("clean", True)}


def test_location_edit_replaces_all_three(spark):
    store = images_df(spark, [image_row(1, latitude=1.0, longitude=2.0, location_address="x",
                                        location_accuracy=5.0), image_row(2, latitude=3.0)])
    log = _places(spark, [(1, 1, "48.5", "2.25", "a"), (2, 1, " ", "", "  "),
                          (3, 2, "48,85", "1e1", " Rue B ")])
    got = {r.id: (r.latitude, r.longitude, r.location_address, r.location_accuracy, r.edited)
           for r in edits.apply_locations(store, log).collect()}
    assert got == {1: (None, None, None, 5.0, True), 2: (None, 10.0, "Rue B", None, True)}


def test_invalid_edits_reasons(spark):
    store = images_df(spark, [image_row(1)])
    labels = _labels(spark, [(1, 1, "bad"), (2, 5, "clean"), (3, 1, "clean"), (3, 1, "clean"),
                             (4, 5, "bad")])
    places = _places(spark, [(1, 1, "1", "2", None), (2, 7, None, None, None)])
    got = sorted(tuple(r) for r in edits.invalid_edits(store, labels, places).collect())
    assert got == [("annotation", 1, 1, "bad_label"), ("annotation", 2, 5, "unknown_id"),
                   ("annotation", 4, 5, "unknown_id"), ("location", 2, 7, "unknown_id")]


def test_current_state_keeps_other_columns(spark):
    store = images_df(spark, [image_row(1, manual_label="clean", latitude=1.0, longitude=1.0,
                                        brightness=50.0)])
    state = edits.current_state(store, _labels(spark, [(1, 1, "unknown")]),
                                _places(spark, [(1, 1, "2", "3", "a")])).collect()[0]
    assert (state.manual_label, state.latitude, state.longitude, state.location_address,
            state.brightness) == (None, 2.0, 3.0, "a", 50.0)
