"""Logistic regression over any number of terms, with the weights as a table.

Documents are rows (key, term, count) and the model has one row per term, so
neither the vocabulary nor a weight passes through the driver. A step of the
fit joins the counts with the terms for the change of every document's score,
and with the documents' errors for the gradient of every term; only sums over
whole tables return to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.logistic import log_likelihood_term, probability
from tessera.session import cut_lineage

STEP_LENGTHS = [0.0] + [2.0 ** i for i in range(-12, 7)]


@dataclass(frozen=True)
class TermModel:
    """``weights`` (term, weight) and the intercept; ``losses`` holds the mean loss before each step."""

    weights: DataFrame
    intercept: float
    losses: list[float]


def predict_terms(model: TermModel, counts: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the ``probability`` of label 1 and the ``prediction``; unknown terms count nothing."""
    sums = (counts.join(model.weights, "term").groupBy(key)
            .agg(F.sum(F.col("count") * F.col("weight")).alias("_score")))
    chance = probability(F.coalesce(F.col("_score"), F.lit(0.0)) + F.lit(model.intercept))
    return (docs.join(sums, key, "left").withColumn("probability", chance).drop("_score")
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def _step_length(docs: DataFrame) -> tuple[float, float]:
    """Where along ``change`` the loss is least, and the loss at the start.

    The slope grows with the length, so one pass over a row of lengths finds
    the two that enclose its zero, which is then interpolated.
    """
    score = F.col("score") + F.col("_length") * F.col("change")
    lengths = F.array(*map(F.lit, STEP_LENGTHS))
    found = (docs.withColumn("_length", F.explode(lengths)).groupBy("_length")
             .agg(F.avg((probability(score) - F.col("y")) * F.col("change")), F.avg(-log_likelihood_term(F.col("y"), score)))
             .collect())
    (start, slope, loss), *rest = sorted(found)
    for length, next_slope, _ in rest:
        if next_slope >= 0:
            return (start + (length - start) * slope / (slope - next_slope) if slope < 0 else start), loss
        start, slope = length, next_slope
    return start, loss


def fit_terms(counts: DataFrame, labels: DataFrame, key: str, max_iter: int = 20,
              tolerance: float = 0.01) -> TermModel:
    """Fit without penalty by conjugate gradients, each term scaled by its variance.

    ``counts`` has one row per ``key`` and ``term`` with ``count``; ``labels``
    has ``key`` and ``y`` (0 or 1) of every document, those without terms
    included. The fit ends after ``max_iter`` steps, or when the mean loss or
    its relative fall is below ``tolerance``: where the terms tell all
    documents apart, weights would otherwise grow for ever. With one label
    only, or no documents, no weight is learned.
    """
    n, positive = labels.agg(F.count(F.lit(1)), F.coalesce(F.sum("y"), F.lit(0))).first()
    if positive in (0, n):
        no_weights = counts.select("term", F.lit(0.0).alias("weight")).limit(0)
        return TermModel(no_weights, math.inf if positive else -math.inf, [])
    counts = cut_lineage(counts.select(key, "term", F.col("count").cast("double").alias("count")))
    labels = cut_lineage(labels.select(key, F.col("y").cast("double").alias("y")))
    x, error = F.col("count"), probability(F.col("score")) - F.col("y")
    share = positive / n
    mean = F.sum(x) / n
    variance = F.sum(x * x) / n - mean * mean
    # Counts are taken less their mean, so that the intercept does not depend on the weights. It is
    # one more term, with a scale of 4. At its best start the errors add up to zero.
    centre, step, slope = math.log(share / (1 - share)), 0.0, 0.0
    terms = cut_lineage(
        counts.join(labels, key).groupBy("term")
        .agg(mean.alias("mean"), variance.alias("_v"), (F.sum(x * (F.lit(share) - F.col("y"))) / n).alias("gradient"))
        .select("term", "mean", F.when(F.col("_v") > 1e-12, 1 / F.col("_v")).otherwise(0.0).alias("scale"),
                F.lit(0.0).alias("weight"), "gradient", F.lit(0.0).alias("step")))
    descent = F.col("scale") * F.col("gradient")
    weight_shift, keep, step_shift = 0.0, 0.0, -terms.agg(F.coalesce(F.sum(descent * F.col("mean")), F.lit(0.0))).first()[0]
    losses: list[float] = []
    for _ in range(max_iter):
        terms = terms.withColumn("step", F.lit(keep) * F.col("step") - descent)
        sums = (counts.join(terms.select("term", "weight", "step"), "term").groupBy(key)
                .agg(F.sum(x * F.col("weight")).alias("_w"), F.sum(x * F.col("step")).alias("_s")))
        docs = labels.join(sums, key, "left").select(
            key, "y", (F.coalesce("_w", F.lit(0.0)) + F.lit(centre - weight_shift)).alias("score"),
            (F.coalesce("_s", F.lit(0.0)) + F.lit(step - step_shift)).alias("change")).persist(StorageLevel.MEMORY_AND_DISK)
        length, loss = _step_length(docs)
        losses.append(loss)
        moved = docs.select(key, (probability(F.col("score") + F.lit(length) * F.col("change")) - F.col("y")).alias("_error"))
        before_slope, slope = slope, moved.agg(F.avg("_error")).first()[0]
        gradients = counts.join(moved, key).groupBy("term").agg((F.sum(x * F.col("_error")) / n).alias("_sum"))
        terms = cut_lineage(terms.join(gradients, "term").select(
            "term", "mean", "scale", (F.col("weight") + F.lit(length) * F.col("step")).alias("weight"),
            (F.col("_sum") - F.col("mean") * F.lit(slope)).alias("gradient"), "step", F.col("gradient").alias("_before")))
        docs.unpersist()
        centre += length * step
        before, now, both, weight_shift, kept_shift, new_shift = terms.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in (
            F.col("scale") * F.col("_before") * F.col("_before"), descent * F.col("gradient"), descent * F.col("_before"),
            F.col("weight") * F.col("mean"), F.col("step") * F.col("mean"), descent * F.col("mean"))]).first()
        if length == 0 or loss < tolerance or len(losses) > 1 and losses[-2] - loss < tolerance * losses[-2]:
            break
        before, now, both = before + 4 * before_slope ** 2, now + 4 * slope ** 2, both + 4 * slope * before_slope
        keep = max(0.0, (now - both) / before) if before else 0.0
        step, step_shift = keep * step - 4 * slope, keep * kept_shift - new_shift
    return TermModel(terms.select("term", "weight"), centre - weight_shift, losses)
