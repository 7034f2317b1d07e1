"""A classifier learned from human labels and photo statistics.

Logistic regression on the stored statistics. Labelled reports are split into folds
by a hash of their id, and each is judged by a model that did not see its fold;
unlabelled reports are judged by the model of all labelled ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.rounding import percent
from litterlens.operators.classify import automatic_label

FOLDS = 3
# Everything the model may look at; sizes spread over orders of magnitude.
SIZES = ("file_size", "width", "height")
TONES = ("avg_red", "avg_green", "avg_blue", "brightness", "contrast", "edge_score",
         "dark_ratio", "bright_ratio")
INPUTS = [f"log_{n}" for n in SIZES] + list(TONES) + [f"no_{n}" for n in TONES]


def _number(name: str) -> Column:
    """A finite statistic, else NULL."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def model_inputs(images: DataFrame, seed: int = 0) -> DataFrame:
    """Per report: id, human label as 0 or 1 (else NULL), fold and the model's inputs.
    A missing statistic is 0 and has a flag of its own."""
    dirty = (F.when(F.col("manual_label") == "dirty", F.lit(1.0))
             .when(F.col("manual_label") == "clean", F.lit(0.0)))
    return images.select(
        "id", dirty.alias("dirty"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(FOLDS)).cast("int").alias("fold"),
        *[F.log1p(F.greatest(F.coalesce(_number(n), F.lit(0.0)), F.lit(0.0))).alias(f"log_{n}")
          for n in SIZES],
        *[F.coalesce(_number(n), F.lit(0.0)).alias(n) for n in TONES],
        *[_number(n).isNull().cast("double").alias(f"no_{n}") for n in TONES])


def train(labelled: DataFrame) -> PipelineModel | None:
    """A model of the probability of 'dirty', or None unless both labels occur."""
    if labelled.select("dirty").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=INPUTS, outputCol="features"),
        LogisticRegression(labelCol="dirty", regParam=1e-4, maxIter=50)]).fit(labelled)


def judge(rows: DataFrame, model: PipelineModel | None, prior: Column) -> DataFrame:
    """(id, p_dirty) by the weights of ``model``; ``prior`` stands in for a missing one."""
    if model is None:
        return rows.select("id", prior.alias("p_dirty"))
    weights = model.stages[-1]
    score = F.lit(float(weights.intercept))
    for name, weight in zip(INPUTS, weights.coefficients.toArray()):
        score = score + F.col(name) * F.lit(float(weight))
    return rows.select("id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("p_dirty"))


def learned_labels(images: DataFrame, seed: int = 0) -> tuple[DataFrame, PipelineModel | None]:
    """Every report's id, probability of 'dirty' and label, and the model of all
    labelled reports. Where one label or both are missing there is nothing to tell
    apart: the probability is then the share of 'dirty' among the labelled reports
    (0.5 without any)."""
    rows = model_inputs(images, seed)
    labelled = rows.filter(F.col("dirty").isNotNull())
    final = train(labelled)
    judged = judge(rows.filter(F.col("dirty").isNull()), final, _share(labelled))
    for fold in range(FOLDS):
        others = labelled.filter(F.col("fold") != fold)
        own = labelled.filter(F.col("fold") == fold)
        judged = judged.unionByName(judge(own, train(others), _share(others)))
    label = F.when(F.col("p_dirty") >= 0.5, F.lit("dirty")).otherwise(F.lit("clean"))
    return judged.select("id", "p_dirty", label.alias("label")), final


def _share(labelled: DataFrame) -> Column:
    return F.coalesce(labelled.agg(F.avg("dirty")).scalar(), F.lit(0.5))


def agreement(images: DataFrame, learned: DataFrame) -> DataFrame:
    """One row: labelled reports and the percentage of them on which the learned
    labels and the rule labels agree with the human ones."""
    both = (images.filter(F.col("manual_label").isin("clean", "dirty"))
            .select("id", "manual_label", automatic_label().alias("rule"))
            .join(learned.select("id", "label"), "id"))
    counts = both.agg(F.count(F.lit(1)).alias("labelled"),
                      F.count_if(F.col("label") == F.col("manual_label")).alias("learned"),
                      F.count_if(F.col("rule") == F.col("manual_label")).alias("rules"))
    return counts.select("labelled", percent(F.col("learned"), F.col("labelled")).alias("learned"),
                         percent(F.col("rules"), F.col("labelled")).alias("rules"))
