"""Text column expressions for untrusted form fields and display strings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from litterlens.functions.rounding import fixed_text

# Leading or trailing white space as Python's str.strip() sees it: Unicode white
# space (spaces, tabs, newlines, no-break spaces, other space separators) and the
# four ASCII information separators.
_SPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# A decimal number as Python's float() reads it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent; single underscores
# may separate digits.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})"
                  rf"(?:[eE][+-]?{_DIGITS})?$")
SPECIAL_PATTERN = r"(?i)^[+-]?(?:inf|infinity|nan)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text unchanged."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != F.lit(""), c)


def normalize_address(col: Column | str) -> Column:
    """Strip the address; empty or NULL gives NULL (no case or Unicode folding)."""
    return blank_to_null(strip_space(col))


def parse_number(col: Column | str) -> Column:
    """Text to double as Python's float() reads it; missing, empty or malformed
    text gives NULL and so does NaN. Infinities are kept."""
    text = strip_space(col)
    is_number = text.rlike(NUMBER_PATTERN)
    is_special = text.rlike(SPECIAL_PATTERN)
    value = F.regexp_replace(text, "_", "").try_cast("double")
    lowered = F.lower(text)
    special = (F.when(lowered.contains("nan"), F.lit(None).cast("double"))
               .when(lowered.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    parsed = F.when(is_number, value).when(is_special, special)
    return F.when(_c(col).isNotNull() & (_c(col) != F.lit("")),
                  F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed))


@pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition, then drop every non-ASCII character,
    as an Arrow-batched helper (used when ICU is not on the JVM class path)."""
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _jvm_has_icu() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(_ICU_NORMALIZER)
    except Exception:
        return False
    return True


def compatibility_fold(col: Column | str) -> Column:
    """NFKD decomposition with every non-ASCII character dropped. Runs in the
    JVM through ICU (shipped with Spark for collations) when it is there, so
    the step stays in the same stage as the rest of the name cleaning."""
    c = _c(col)
    if not _jvm_has_icu():
        return ascii_fold(c)
    decomposed = F.when(c.isNotNull(), F.reflect(F.lit(_ICU_NORMALIZER), F.lit("decompose"),
                                                 c, F.lit(True)))
    return F.regexp_replace(decomposed, "[^\\x00-\\x7F]", "")


# White space as Python's str.split() sees it within ASCII text.
_ASCII_SPACE = "[ \\t\\n\\r\\x0b\\x0c\\x1c-\\x1f]"


def sanitize_filename(col: Column | str) -> Column:
    """Reduce a client file name to a safe ASCII storage name: NFKD, drop
    non-ASCII, '/' to space, join words with '_', keep only A-Za-z0-9_.- and
    strip leading and trailing '.' and '_'. The result may be empty."""
    folded = F.regexp_replace(compatibility_fold(col), "/", " ")
    trimmed = F.regexp_replace(folded, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")
    joined = F.regexp_replace(trimmed, f"{_ASCII_SPACE}+", "_")
    kept = F.regexp_replace(joined, "[^A-Za-z0-9_.-]", "")
    return F.regexp_replace(kept, "^[._]+|[._]+$", "")


IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


def last_extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.', NULL when the name has no '.'."""
    n = _c(name)
    return F.when(n.contains("."), F.lower(F.substring_index(n, ".", -1)))


def has_image_extension(name: Column | str) -> Column:
    return F.coalesce(last_extension(name).isin(*IMAGE_EXTENSIONS), F.lit(False))


def base_name(path: Column | str) -> Column:
    """Last '/'-separated segment of a POSIX path."""
    return F.substring_index(_c(path), "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Part of a path before its last '/' ('' when there is none)."""
    p = _c(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def name_suffix(name: Column | str) -> Column:
    """Lower-cased suffix from the last '.', as a path suffix: empty when the
    name has no '.' or its only '.' leads it or ends it."""
    return F.lower(F.regexp_extract(_c(name), r"^.+(\.[^.]+)$", 1))


MIB = 1024 * 1024


def format_size(size: Column | str) -> Column:
    """'1.12 Mo' from one MiB up, else '0.2 Ko'; exact half-even rounding."""
    s = _c(size).cast("double")
    return (F.when(_c(size) >= MIB, F.concat(fixed_text(s / F.lit(float(MIB)), 2), F.lit(" Mo")))
            .otherwise(F.concat(fixed_text(s / F.lit(1024.0), 1), F.lit(" Ko"))))


def format_address(house_number, road, suburb, city, town, village, postcode,
                   display_name) -> Column:
    """One-line postal address from optional parts (empty text counts as absent):
    '<number> <road>, <suburb>, <locality> <postcode>', where the suburb and the
    locality get a leading ', ' only after other text, the postcode always a
    leading space, and the display name stands in when nothing is left."""
    def present(c):
        return F.coalesce(_c(c) != F.lit(""), F.lit(False))

    def part(cond, text):
        return F.when(cond, text).otherwise(F.lit(""))

    head = F.concat(part(present(house_number), F.concat(_c(house_number), F.lit(" "))),
                    part(present(road), _c(road)))
    head_nonempty = present(house_number) | present(road)
    locality = (F.when(present(city), _c(city)).when(present(town), _c(town))
                .when(present(village), _c(village)))
    before_locality = head_nonempty | present(suburb)
    text = F.concat(
        head,
        part(present(suburb), F.concat(part(head_nonempty, F.lit(", ")), _c(suburb))),
        part(locality.isNotNull(), F.concat(part(before_locality, F.lit(", ")), locality)),
        part(present(postcode), F.concat(F.lit(" "), _c(postcode))))
    anything = before_locality | locality.isNotNull() | present(postcode)
    return F.when(anything, text).when(present(display_name), _c(display_name))
