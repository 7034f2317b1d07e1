"""Explainable threshold classifiers for report photos.

The default rules give one point each for a dark photo (brightness < 105), a
high-contrast one (contrast > 55), a busy one (edge_score > 18) and a large file
(file_size > 750,000 bytes), all strict, on the stored two-decimal features.
Three or more points mean ``dirty``; at most one point on a photo that is not
too dark (brightness >= 95) means ``clean``; anything else is ``unknown``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default rule thresholds.
BRIGHTNESS_BELOW = 105.0
CONTRAST_ABOVE = 55.0
EDGES_ABOVE = 18.0
SIZE_ABOVE = 750_000
DIRTY_SCORE = 3
CLEAN_MAX_SCORE = 1
CLEAN_MIN_BRIGHTNESS = 95.0

LABELS = ("clean", "dirty", "unknown")


def rule_score(brightness_below: float = BRIGHTNESS_BELOW, contrast_above: float = CONTRAST_ABOVE,
               edges_above: float = EDGES_ABOVE, size_above: float = SIZE_ABOVE) -> Column:
    """Number of the four dirty signs shown by a row."""
    votes = [F.col("brightness") < F.lit(brightness_below),
             F.col("contrast") > F.lit(contrast_above),
             F.col("edge_score") > F.lit(edges_above),
             F.col("file_size") > F.lit(size_above)]
    return reduce(operator.add, [v.cast("int") for v in votes])


def label_from_score(score: Column) -> Column:
    return (F.when(score >= DIRTY_SCORE, F.lit("dirty"))
            .when((score <= CLEAN_MAX_SCORE) & (F.col("brightness") >= CLEAN_MIN_BRIGHTNESS),
                  F.lit("clean"))
            .otherwise(F.lit("unknown")))


def automatic_label(**thresholds: float) -> Column:
    """The rule label of a row as a Column (needs brightness, contrast,
    edge_score and file_size)."""
    return label_from_score(rule_score(**thresholds))


def classify_rules(images: DataFrame) -> DataFrame:
    """One row per report: its rule score and automatic label."""
    score = rule_score()
    return images.select("id", score.alias("score"),
                         label_from_score(score).alias("automatic_label"))


def cascade_label() -> Column:
    """The documented first-match cascade (two classes; dirty exactly when
    brightness < 120). Not the default classifier."""
    b, c, e = F.col("brightness"), F.col("contrast"), F.col("edge_score")
    return (F.when((b < 100) & (c > 50) & (e > 10), F.lit("dirty"))
            .when((b >= 150) & (e < 8), F.lit("clean"))
            .when(b < 120, F.lit("dirty"))
            .otherwise(F.lit("clean")))


def classify_cascade(images: DataFrame) -> DataFrame:
    return images.select("id", cascade_label().alias("label"))


# Features a configurable rule may test, and the comparisons it may use.
RULE_FEATURES = ("brightness", "contrast", "edge_score", "file_size", "avg_red", "avg_green",
                 "avg_blue", "dark_ratio", "bright_ratio", "width", "height")
RULE_OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
            "=": operator.eq}


def rules_score(rules: list[tuple[str, str, float, int]]) -> Column:
    """Weighted score of a rule list ``(feature, op, threshold, weight)`` folded
    into one Column. The points are summed over an array, so the expression grows
    wider, not deeper, with the rules. Unknown features or comparisons raise."""
    terms = []
    for feature, op, threshold, weight in rules:
        if feature not in RULE_FEATURES:
            raise ValueError(f"unknown rule feature: {feature!r}")
        if op not in RULE_OPS:
            raise ValueError(f"unknown rule comparison: {op!r}")
        holds = RULE_OPS[op](F.col(feature), F.lit(float(threshold)))
        terms.append(F.when(holds, F.lit(int(weight))).otherwise(F.lit(0)))
    return F.aggregate(F.array(*terms), F.lit(0), operator.add).cast("int")


def load_rule_set(rules: DataFrame, rule_set: str) -> list[tuple[str, str, float, int]]:
    """The rules of one set. A rule set is written by hand (a configuration
    table), so it is read to the driver and folded into the plan."""
    chosen = (rules.filter(F.col("rule_set") == rule_set)
              .select("feature", "op", "threshold", "weight").distinct()
              .orderBy("feature", "op", "threshold", "weight"))
    rows = chosen.collect()
    if not rows:
        raise ValueError(f"unknown rule set: {rule_set!r}")
    return [(r.feature, r.op, r.threshold, r.weight) for r in rows]


def classify_configurable(images: DataFrame, rules: DataFrame,
                          rule_set: str = "default") -> DataFrame:
    """Label reports with a user-chosen weighted rule set instead of the fixed
    thresholds; the score cut-offs are those of the default rules."""
    score = rules_score(load_rule_set(rules, rule_set))
    return images.select("id", score.alias("score"), label_from_score(score).alias("label"))


# DuckDB statement of the rule label over a relation with the feature columns,
# used to check the Spark expression independently.
RULE_LABEL_SQL = """CASE
  WHEN (CAST(brightness < 105 AS INT) + CAST(contrast > 55 AS INT)
        + CAST(edge_score > 18 AS INT) + CAST(file_size > 750000 AS INT)) >= 3 THEN 'dirty'
  WHEN (CAST(brightness < 105 AS INT) + CAST(contrast > 55 AS INT)
        + CAST(edge_score > 18 AS INT) + CAST(file_size > 750000 AS INT)) <= 1
       AND brightness >= 95 THEN 'clean'
  ELSE 'unknown' END"""

CLASSIFY_RULES_SQL = f"""
SELECT id,
  CAST(CAST(brightness < 105 AS INT) + CAST(contrast > 55 AS INT)
       + CAST(edge_score > 18 AS INT) + CAST(file_size > 750000 AS INT) AS INT) AS score,
  {RULE_LABEL_SQL} AS automatic_label
FROM images"""

CLASSIFY_CASCADE_SQL = """
SELECT id, CASE WHEN brightness < 100 AND contrast > 50 AND edge_score > 10 THEN 'dirty'
                WHEN brightness >= 150 AND edge_score < 8 THEN 'clean'
                WHEN brightness < 120 THEN 'dirty' ELSE 'clean' END AS label
FROM images"""
