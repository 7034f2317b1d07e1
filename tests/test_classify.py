"""Rule classifier boundaries and the alternative classifiers."""

from pyspark.sql import functions as F

from litterlens.operators import classify

BOUNDARIES = [
    # brightness, contrast, edge_score, file_size, score, label
    (105.0, 55.0, 18.0, 750000, 0, "clean"),
    (95.0, 55.0, 18.0, 750000, 1, "clean"),
    (94.99, 55.0, 18.0, 750000, 1, "unknown"),
    (105.0, 55.0, 18.0, 750001, 1, "clean"),
    (104.99, 55.01, 18.0, 750000, 2, "unknown"),
    (104.99, 55.01, 18.01, 750000, 3, "dirty"),
    (200.0, 55.01, 18.01, 750001, 3, "dirty"),
    (50.0, 80.0, 30.0, 900000, 4, "dirty"),
]


def _images(spark):
    rows = [(i, b, c, e, s) for i, (b, c, e, s, _, _) in enumerate(BOUNDARIES)]
    return spark.createDataFrame(rows, "id long, brightness double, contrast double, "
                                       "edge_score double, file_size long")


def test_rule_boundaries(spark):
    out = {r.id: (r.score, r.automatic_label)
           for r in classify.classify_rules(_images(spark)).collect()}
    assert out == {i: (s, lab) for i, (_, _, _, _, s, lab) in enumerate(BOUNDARIES)}


def test_configurable_default_equals_rules(spark):
    rules = spark.createDataFrame(
        [("default", "brightness", "<", 105.0, 1), ("default", "contrast", ">", 55.0, 1),
         ("default", "edge_score", ">", 18.0, 1), ("default", "file_size", ">", 750000.0, 1),
         ("other", "edge_score", ">=", 1.0, 5)],
        "rule_set string, feature string, op string, threshold double, weight int")
    images = _images(spark)
    got = {r.id: (r.score, r.label)
           for r in classify.classify_configurable(images, rules, "default").collect()}
    want = {r.id: (r.score, r.automatic_label)
            for r in classify.classify_rules(images).collect()}
    assert got == want
    heavy = {r.id: r.label for r in classify.classify_configurable(images, rules, "other").collect()}
    assert set(heavy.values()) == {"dirty"}


def test_configurable_rejects_unknown_feature(spark):
    rules = spark.createDataFrame([("x", "colour", "<", 1.0, 1)],
                                  "rule_set string, feature string, op string, threshold double, "
                                  "weight int")
    try:
        classify.classify_configurable(_images(spark), rules, "x")
    except ValueError as exc:
        assert "colour" in str(exc)
    else:
        raise AssertionError("unknown feature accepted")


def test_cascade_is_dirty_below_120(spark):
    df = spark.createDataFrame([(1, 119.99, 0.0, 0.0), (2, 120.0, 99.0, 99.0),
                                (3, 99.0, 51.0, 11.0), (4, 150.0, 0.0, 7.0)],
                               "id long, brightness double, contrast double, edge_score double")
    got = {r.id: r.label for r in classify.classify_cascade(df).collect()}
    assert got == {1: "dirty", 2: "clean", 3: "dirty", 4: "clean"}
    assert df.select(classify.cascade_label().alias("l")).filter(F.col("l") == "unknown").count() == 0
