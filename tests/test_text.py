"""Form-field parsing, name sanitising and display texts."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from litterlens.functions.text import (format_address, format_size, normalize_address,
                                       parse_number, sanitize_filename)


def python_float(text):
    """What a Python form handler stores for a submitted number."""
    if text is None or text == "":
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return None if value != value else value


def python_safe_name(name):
    """Name sanitising restated step by step in plain Python."""
    import re
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    name = name.replace("/", " ")
    name = "_".join(name.split())
    return re.sub(r"[^A-Za-z0-9_.-]", "", name).strip("._")


NUMBER_CASES = ["1e3", "48,85", "1d", "1f", "0x1p3", "1_0", "nan", "NaN", "inf", "-Infinity",
                "  48.8566 ", "\t2.35\n", " 12.5 ", "", None, "abc", ".5", "5.", "+3",
                "1__0", "_1", "1_", "1e", "1e+5", "-0", "0", "1.5E-3", "١٢", "--1", "1 2",
                "1_000.000_1", "+inf", "infinity", "infinit", "nan1"]


def test_parse_number_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(NUMBER_CASES)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_number("v").alias("x")).collect()}
    for i, text in enumerate(NUMBER_CASES):
        if text == "١٢":  # non-ASCII digits are not accepted as digits here
            assert got[i] is None
            continue
        assert got[i] == python_float(text), text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789._eE+-infa \t", max_size=8), min_size=1,
                max_size=40))
def test_parse_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_number("v").alias("x")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_float(text), repr(text)


NAMES = ["Poubelle débordante n°3.jpg", "../../etc/12.jpg", "写真.png", "capture.jpg",
         "  spaced   name .PNG", "a/b\\c.jpeg", "...hidden_.png", "ﬁle.jpg", "tab\tname.jpg",
         "", "___", "x\x1cy.png"]


def test_sanitize_matches_python(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "i int, n string")
    got = {r.i: r.s for r in df.select("i", sanitize_filename("n").alias("s")).collect()}
    for i, name in enumerate(NAMES):
        assert got[i] == python_safe_name(name), name
    assert got[0] == "Poubelle_debordante_n3.jpg"
    assert got[1] == "etc_12.jpg"
    assert got[2] == "png"


def test_normalize_address(spark):
    df = spark.createDataFrame([(" \t12 Rue A \n",), ("  ",), (None,), ("x",)], "a string")
    assert [r.n for r in df.select(normalize_address("a").alias("n")).collect()] == [
        "12 Rue A", None, None, "x"]


def test_format_size(spark):
    df = spark.createDataFrame([(256,), (1048575,), (1048576,), (1179648,), (2621440,)],
                               "s long")
    assert [r.t for r in df.select(format_size("s").alias("t")).collect()] == [
        "0.2 Ko", "1024.0 Ko", "1.00 Mo", "1.12 Mo", "2.50 Mo"]


def test_format_address(spark):
    cols = "house_number string, road string, suburb string, city string, town string, " \
           "village string, postcode string, display_name string"
    rows = [("12", "Rue A", None, None, "B", None, "75001", "d"),
            (None, None, None, "", "", "", None, "Fallback"),
            ("7", None, "S", None, None, "V", None, None),
            (None, "Road", None, "", "Town", None, "", None),
            (None, None, "Sub", None, None, None, "1", "x"),
            (None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, cols)
    got = [r.a for r in df.select(format_address(
        "house_number", "road", "suburb", "city", "town", "village", "postcode",
        "display_name").alias("a")).collect()]
    assert got == ["12 Rue A, B 75001", "Fallback", "7 , S, V", "Road, Town", "Sub 1", None]


def test_jvm_fold_equals_python_fold(spark):
    from litterlens.functions.text import ascii_fold, compatibility_fold
    names = NAMES + ["ﬁle².jpg", "Ａｂｃ.png", "Ærø Ŀ.png", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    rows = df.select("i", compatibility_fold("n").alias("a"), ascii_fold("n").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_an_empty_display_name_gives_no_address(spark):
    df = spark.createDataFrame([("",), (None,), ("Somewhere",)], "name string")
    none = [F.lit(None).cast("string")] * 7
    got = [r.a for r in df.select(format_address(*none, F.col("name")).alias("a")).collect()]
    assert got == [None, None, "Somewhere"]
