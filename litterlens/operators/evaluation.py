"""Quality of the rule classifier against human labels.

Only rows with a manual label take part. For a class c: TP = manual c and rule
c; FP = rule c and manual the other class; FN = manual c and rule not c (so an
``unknown`` prediction is a false negative, never a false positive); TN = both
not c. Precision, recall and F1 come from unrounded ratios and are reported as
percentages rounded like Python, 0 when a denominator is 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.rounding import percent, round_half_even
from litterlens.operators.classify import (CLEAN_MAX_SCORE, CLEAN_MIN_BRIGHTNESS, DIRTY_SCORE,
                                           EDGES_ABOVE, RULE_LABEL_SQL, SIZE_ABOVE,
                                           automatic_label)

CLASSES = ("clean", "dirty")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def class_counts(manual: Column, auto: Column,
                 count: Callable[[Column], Column] = _count_if) -> list[Column]:
    """Aggregate columns ``<class>_tp/_fp/_fn/_tn`` for both classes. ``count`` makes the
    aggregate that counts the reports meeting a condition."""
    labelled = manual.isNotNull()
    out = []
    for c in CLASSES:
        out += [
            count(labelled & (manual == c) & (auto == c)).alias(f"{c}_tp"),
            count(labelled & (manual != c) & (auto == c)).alias(f"{c}_fp"),
            count(labelled & (manual == c) & (auto != c)).alias(f"{c}_fn"),
            count(labelled & (manual != c) & (auto != c)).alias(f"{c}_tn"),
        ]
    return out


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def unrounded_metrics(c: str) -> dict[str, Column]:
    tp, fp, fn = F.col(f"{c}_tp"), F.col(f"{c}_fp"), F.col(f"{c}_fn")
    p = _safe_ratio(tp, tp + fp)
    r = _safe_ratio(tp, tp + fn)
    f1 = F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
    return {"precision": p, "recall": r, "f1": f1}


def metrics_from_counts(c: str) -> dict[str, Column]:
    """Precision, recall, F1 in percent (one decimal) from ``<c>_tp`` etc."""
    return {k: round_half_even(v * F.lit(100.0), 1) for k, v in unrounded_metrics(c).items()}


def _labelled_with_rule(images: DataFrame, **thresholds) -> DataFrame:
    return images.select("manual_label", automatic_label(**thresholds).alias("_auto"))


def confusion_counts(images: DataFrame) -> DataFrame:
    """TP, FP, FN, TN per class, both classes always present."""
    wide = _labelled_with_rule(images).agg(*class_counts(F.col("manual_label"), F.col("_auto")))
    rows = F.array(*[F.struct(F.lit(c).alias("class"), *[F.col(f"{c}_{m}").alias(m)
                                                         for m in ("tp", "fp", "fn", "tn")])
                     for c in CLASSES])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def class_metrics(images: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class in percent."""
    wide = _labelled_with_rule(images).agg(*class_counts(F.col("manual_label"), F.col("_auto")))
    raw = wide.select(*[(v * F.lit(100.0)).alias(f"{c}_{k}") for c in CLASSES
                        for k, v in unrounded_metrics(c).items()])
    rows = F.array(*[F.struct(F.lit(c).alias("class"), *[F.col(f"{c}_{m}").alias(m)
                                                         for m in ("precision", "recall", "f1")])
                     for c in CLASSES])
    long = raw.select(F.explode(rows).alias("r")).select("r.*")
    return long.select("class", *[round_half_even(F.col(m), 1).alias(m)
                                  for m in ("precision", "recall", "f1")])


def confusion_matrix(images: DataFrame) -> DataFrame:
    """Manual label (NULL as 'non_annotee') against rule label, all three manual
    rows present, zero-filled."""
    manual = F.coalesce(F.col("manual_label"), F.lit("non_annotee"))
    auto = automatic_label()
    domain = ("clean", "dirty", "non_annotee")
    aggs = [_count_if((manual == m) & (auto == a)).alias(f"{m}__{a}")
            for m in domain for a in ("clean", "dirty", "unknown")]
    wide = images.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("manual"),
                              *[F.col(f"{m}__{a}").alias(f"predicted_{a}")
                                for a in ("clean", "dirty", "unknown")]) for m in domain])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def accuracy_by_source(images: DataFrame) -> DataFrame:
    """Accuracy and per-class F1 for each source with labelled rows."""
    manual = F.col("manual_label")
    auto = F.col("_auto")
    per_source = (images.filter(manual.isNotNull())
                  .select("source", "manual_label", automatic_label().alias("_auto"))
                  .groupBy("source")
                  .agg(F.count(F.lit(1)).cast("long").alias("labelled"),
                       _count_if(manual == auto).alias("agree"),
                       *class_counts(manual, auto)))
    return per_source.select(
        "source", "labelled", "agree",
        percent(F.col("agree"), F.col("labelled")).alias("accuracy"),
        metrics_from_counts("clean")["f1"].alias("clean_f1"),
        metrics_from_counts("dirty")["f1"].alias("dirty_f1"))


def label_agreement_by_week(images: DataFrame) -> DataFrame:
    """Per UTC week (starting Monday) of upload: labelled reports, agreement of
    the rules with the human labels, and per-class F1, to spot the photos
    drifting away from what the thresholds were tuned on."""
    manual = F.col("manual_label")
    auto = F.col("_auto")
    wall = F.to_utc_timestamp(F.col("upload_date"), F.current_timezone())
    weekly = (images.filter(manual.isNotNull())
              .select(F.to_date(F.date_trunc("week", wall)).alias("week"), "manual_label",
                      automatic_label().alias("_auto"))
              .groupBy("week")
              .agg(F.count(F.lit(1)).cast("long").alias("labelled"),
                   _count_if(manual == auto).alias("agree"), *class_counts(manual, auto)))
    raw = weekly.select(
        "week", "labelled", "agree",
        (F.lit(100.0) * F.col("agree") / F.col("labelled")).alias("_acc"),
        (unrounded_metrics("clean")["f1"] * F.lit(100.0)).alias("_cf1"),
        (unrounded_metrics("dirty")["f1"] * F.lit(100.0)).alias("_df1"))
    return raw.select("week", "labelled", "agree",
                      round_half_even(F.col("_acc"), 1).alias("accuracy"),
                      round_half_even(F.col("_cf1"), 1).alias("clean_f1"),
                      round_half_even(F.col("_df1"), 1).alias("dirty_f1"))


# Tested thresholds for the sweep: brightness cut-offs and contrast cut-offs.
SWEEP_BRIGHTNESS = (80.0, 100.0, 120.0, 150.0)
SWEEP_CONTRAST = (30.0, 50.0, 70.0)


def _bucket(col: Column, cuts: tuple[float, ...], strict_below: bool) -> Column:
    """How many cut-offs a value passes: for brightness the number of cuts it is
    at or above (so ``b < cut`` is ``bucket <= index``), for contrast the
    number of cuts it is strictly above."""
    terms = [((col >= F.lit(c)) if strict_below else (col > F.lit(c))).cast("int") for c in cuts]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def threshold_sweep(images: DataFrame, brightness=SWEEP_BRIGHTNESS,
                    contrast=SWEEP_CONTRAST, rounded: bool = True) -> DataFrame:
    """Score the rules for every (brightness, contrast) threshold pair.

    One pass reduces the labelled rows to a summary keyed by which cut-offs
    each row passes (at most 3 x 5 x 4 x 2 x 2 x 2 keys, whatever the data
    size). The grid of settings is then expanded over that summary only, so the
    sweep never multiplies the rows of the store. Every setting has a row, also
    when no report is labelled (all figures are then 0)."""
    b_cuts, c_cuts = tuple(sorted(brightness)), tuple(sorted(contrast))
    summary = (images.filter(F.col("manual_label").isNotNull())
               .groupBy(F.col("manual_label").alias("manual"),
                        _bucket(F.col("brightness"), b_cuts, True).alias("bb"),
                        _bucket(F.col("contrast"), c_cuts, False).alias("cb"),
                        (F.col("edge_score") > EDGES_ABOVE).cast("int").alias("ev"),
                        (F.col("file_size") > SIZE_ABOVE).cast("int").alias("sv"),
                        (F.col("brightness") >= CLEAN_MIN_BRIGHTNESS).alias("bright_enough"))
               .agg(F.count(F.lit(1)).cast("long").alias("n")))
    grid = F.array(*[F.struct(F.lit(float(b)).alias("b"), F.lit(i).alias("bi"),
                              F.lit(float(c)).alias("c"), F.lit(j).alias("ci"))
                     for i, b in enumerate(b_cuts) for j, c in enumerate(c_cuts)])
    expanded = summary.select("*", F.explode(grid).alias("g")).select("*", "g.*").drop("g")
    score = ((F.col("bb") <= F.col("bi")).cast("int") + (F.col("cb") > F.col("ci")).cast("int")
             + F.col("ev") + F.col("sv"))
    auto = (F.when(score >= DIRTY_SCORE, F.lit("dirty"))
            .when((score <= CLEAN_MAX_SCORE) & F.col("bright_enough"), F.lit("clean"))
            .otherwise(F.lit("unknown")))
    labelled = expanded.withColumn("auto", auto)
    manual, a, n = F.col("manual"), F.col("auto"), F.col("n")

    def total_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    counts = labelled.groupBy("b", "c").agg(
        F.sum(n).cast("long").alias("labelled"),
        total_if(manual == a).alias("agree"),
        *[total_if(cond).alias(f"{cls}_{m}") for cls in CLASSES for m, cond in (
            ("tp", (manual == cls) & (a == cls)),
            ("fp", (manual != cls) & (a == cls)),
            ("fn", (manual == cls) & (a != cls)))])
    settings = images.sparkSession.range(1).select(F.explode(grid).alias("g")).select("g.b", "g.c")
    counts = settings.join(counts, ["b", "c"], "left").fillna(0)
    raw = counts.select("b", "c", _safe_ratio(F.lit(100.0) * F.col("agree"), F.col("labelled"))
                        .alias("accuracy"),
                        *[(v * F.lit(100.0)).alias(f"{cls}_{k}") for cls in CLASSES
                          for k, v in unrounded_metrics(cls).items()])
    if not rounded:
        return raw
    metric_cols = [c for c in raw.columns if c not in ("b", "c")]
    return raw.select("b", "c", *[round_half_even(F.col(c), 1).alias(c) for c in metric_cols])


def tune_thresholds(images: DataFrame) -> DataFrame:
    """The sweep setting with the best unrounded accuracy; ties by the higher
    mean unrounded F1, then lower brightness, then lower contrast."""
    sweep = threshold_sweep(images, rounded=False)
    best = sweep.orderBy(F.col("accuracy").desc(),
                         ((F.col("clean_f1") + F.col("dirty_f1")) / 2).desc(),
                         F.col("b").asc(), F.col("c").asc()).limit(1)
    return best.select("b", "c", round_half_even(F.col("accuracy"), 1).alias("accuracy"))


# DuckDB statements of the expected results.
_AUTO = RULE_LABEL_SQL

_LABELLED = f"(SELECT manual_label, {_AUTO} AS auto FROM images WHERE manual_label IS NOT NULL)"

CONFUSION_COUNTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS class,
  CAST(count(*) FILTER (WHERE manual_label = '{c}' AND auto = '{c}') AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE manual_label <> '{c}' AND auto = '{c}') AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE manual_label = '{c}' AND auto <> '{c}') AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE manual_label <> '{c}' AND auto <> '{c}') AS BIGINT) AS tn
FROM {_LABELLED}""" for c in CLASSES)

CLASS_METRICS_SQL = f"""
SELECT class,
  CAST(printf('%.1f', p * 100) AS DOUBLE) AS precision,
  CAST(printf('%.1f', r * 100) AS DOUBLE) AS recall,
  CAST(printf('%.1f', CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * 100) AS DOUBLE)
    AS f1
FROM (SELECT class, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
      FROM ({CONFUSION_COUNTS_SQL}))"""

CONFUSION_MATRIX_SQL = f"""
SELECT d.manual,
  CAST(count(*) FILTER (WHERE a.auto = 'clean') AS BIGINT) AS predicted_clean,
  CAST(count(*) FILTER (WHERE a.auto = 'dirty') AS BIGINT) AS predicted_dirty,
  CAST(count(*) FILTER (WHERE a.auto = 'unknown') AS BIGINT) AS predicted_unknown
FROM (VALUES ('clean'), ('dirty'), ('non_annotee')) AS d(manual)
LEFT JOIN (SELECT coalesce(manual_label, 'non_annotee') AS manual, {_AUTO} AS auto FROM images) a
  ON a.manual = d.manual
GROUP BY d.manual"""

ACCURACY_BY_SOURCE_SQL = f"""
WITH c AS (
  SELECT source, count(*) AS labelled, count(*) FILTER (WHERE manual_label = auto) AS agree,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto = 'clean') AS ctp,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto = 'clean') AS cfp,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto <> 'clean') AS cfn,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto = 'dirty') AS dtp,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto = 'dirty') AS dfp,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto <> 'dirty') AS dfn
  FROM (SELECT *, {_AUTO} AS auto FROM images WHERE manual_label IS NOT NULL) GROUP BY source),
m AS (
  SELECT *, CASE WHEN ctp + cfp > 0 THEN ctp / (ctp + cfp) ELSE 0 END AS cp,
            CASE WHEN ctp + cfn > 0 THEN ctp / (ctp + cfn) ELSE 0 END AS cr,
            CASE WHEN dtp + dfp > 0 THEN dtp / (dtp + dfp) ELSE 0 END AS dp,
            CASE WHEN dtp + dfn > 0 THEN dtp / (dtp + dfn) ELSE 0 END AS dr FROM c)
SELECT source, CAST(labelled AS BIGINT) AS labelled, CAST(agree AS BIGINT) AS agree,
  CAST(printf('%.1f', 100 * agree / labelled) AS DOUBLE) AS accuracy,
  CAST(printf('%.1f', CASE WHEN cp + cr > 0 THEN 2 * cp * cr / (cp + cr) ELSE 0 END * 100)
       AS DOUBLE) AS clean_f1,
  CAST(printf('%.1f', CASE WHEN dp + dr > 0 THEN 2 * dp * dr / (dp + dr) ELSE 0 END * 100)
       AS DOUBLE) AS dirty_f1
FROM m"""

LABEL_AGREEMENT_BY_WEEK_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('week', timezone('UTC', upload_date)) AS DATE) AS week,
    count(*) AS labelled, count(*) FILTER (WHERE manual_label = auto) AS agree,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto = 'clean') AS ctp,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto = 'clean') AS cfp,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto <> 'clean') AS cfn,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto = 'dirty') AS dtp,
    count(*) FILTER (WHERE manual_label = 'clean' AND auto = 'dirty') AS dfp,
    count(*) FILTER (WHERE manual_label = 'dirty' AND auto <> 'dirty') AS dfn
  FROM (SELECT *, {_AUTO} AS auto FROM images WHERE manual_label IS NOT NULL) GROUP BY 1),
m AS (
  SELECT *, CASE WHEN ctp + cfp > 0 THEN ctp / (ctp + cfp) ELSE 0 END AS cp,
            CASE WHEN ctp + cfn > 0 THEN ctp / (ctp + cfn) ELSE 0 END AS cr,
            CASE WHEN dtp + dfp > 0 THEN dtp / (dtp + dfp) ELSE 0 END AS dp,
            CASE WHEN dtp + dfn > 0 THEN dtp / (dtp + dfn) ELSE 0 END AS dr FROM c)
SELECT week, CAST(labelled AS BIGINT) AS labelled, CAST(agree AS BIGINT) AS agree,
  CAST(printf('%.1f', 100 * agree / labelled) AS DOUBLE) AS accuracy,
  CAST(printf('%.1f', CASE WHEN cp + cr > 0 THEN 2 * cp * cr / (cp + cr) ELSE 0 END * 100)
       AS DOUBLE) AS clean_f1,
  CAST(printf('%.1f', CASE WHEN dp + dr > 0 THEN 2 * dp * dr / (dp + dr) ELSE 0 END * 100)
       AS DOUBLE) AS dirty_f1
FROM m"""
