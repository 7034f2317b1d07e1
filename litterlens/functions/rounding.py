"""Decimal rounding that matches Python's ``round(x, d)`` on doubles.

Python rounds the exact binary value of a double, ties to even. Spark's
``round`` rounds the shortest decimal spelling half-up and ``bround`` rounds
that spelling half-even, so both disagree on values such as 6.25 (one digit)
or 2.675 (two digits, whose binary value is just below the tie).

``round_half_even`` decides ties with Dekker's exact product: ``x * 10^d`` is
split into its rounded value ``p`` and the rounding error ``e``; when ``p``
sits exactly on a half and ``e`` is non-zero, the sign of ``e`` says on which
side the exact product lies. Everything stays a JVM-side Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double column to ``digits`` decimals exactly like Python's ``round``."""
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    k = float(10 ** digits)
    p = x * F.lit(k)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    return (F.when(on_half & (err != F.lit(0.0)), (p + F.signum(err) * F.lit(0.5)) / F.lit(k))
            .otherwise(nearest / F.lit(k)))


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded like Python; 0.0 when ``whole`` is 0 or NULL. The
    product is exact, so only the division rounds before the last digit is decided."""
    ratio = F.lit(100.0) * part.cast("double") / F.when(whole > 0, whole.cast("double"))
    return F.coalesce(round_half_even(ratio, digits), F.lit(0.0))


def rate(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part / whole * 100`` rounded like Python, divided first as the application does for
    its shares of all reports; 0.0 when ``whole`` is 0 or NULL."""
    ratio = part.cast("double") / F.when(whole > 0, whole.cast("double")) * F.lit(100.0)
    return F.coalesce(round_half_even(ratio, digits), F.lit(0.0))


def fixed_text(col: Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, rounded like Python's ``f"{x:.{d}f}"``."""
    return F.format_string(f"%.{digits}f", round_half_even(col, digits))
