"""Exact decimal rounding against Python's round() on doubles."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litterlens.functions.rounding import fixed_text, percent, round_half_even


def _spark_round(spark, values, digits):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]


def test_known_ties(spark):
    values = [6.25, 0.45, 2.675, 0.125, 0.375, -6.25, 1.005, 2.5, 3.5, -0.05]
    for digits in (1, 2):
        assert _spark_round(spark, values, digits) == [round(v, digits) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 1000),
    st.integers(min_value=0, max_value=10**5).map(lambda i: i / 16)), min_size=1, max_size=60),
    st.sampled_from([1, 2, 4]))
def test_matches_python(spark, values, digits):
    got = _spark_round(spark, values, digits)
    want = [round(v, digits) for v in values]
    assert all(g == w or (math.isnan(g) and math.isnan(w)) for g, w in zip(got, want))


def test_percent_and_text(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (2, 3), (1, 8)], "p long, w long")
    rows = df.select(percent(F.col("p"), F.col("w")).alias("r"),
                     fixed_text(F.try_divide(F.col("p"), F.col("w")) * 100, 1).alias("t")).collect()
    assert [r.r for r in rows] == [6.2, 0.0, 66.7, 12.5]
    assert rows[0].t == "6.2" and rows[3].t == "12.5"
