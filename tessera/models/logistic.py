"""Hand-written logistic regression by batch gradient ascent over sparse term counts.

Features are kept per review as a short array of (position, count) entries for
the vocabulary terms it contains, cached once. Each iteration is one
distributed pass: scores come from the current weights (a literal array, the
size of the vocabulary), and the gradient for every weight, the
log-likelihood and the score sum are summed in one grouped aggregation whose
map-side partial aggregation leaves at most (vocabulary + 3) rows per task.
Only those sums return to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_whitespace, strip_punctuation

_INTERCEPT = 0
_LOGLIK = -1
_SCORE_SUM = -2


def sparse_term_counts(docs: DataFrame, text_col: str, vocabulary: DataFrame,
                       key: str = "review_id") -> DataFrame:
    """Per document: ``feats`` = sorted array of (position, count) for vocabulary terms.

    Text is stripped to ASCII letters, digits and whitespace, lowercased and
    split. Documents without any vocabulary term get an empty array.
    """
    tokens = docs.select(key, F.explode(split_whitespace(F.lower(strip_punctuation(text_col)))).alias("term"))
    counts = (tokens.join(vocabulary, "term")
              .groupBy(key, "position").agg(F.count(F.lit(1)).cast("double").alias("count")))
    packed = counts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("position", "count"))).alias("feats"))
    empty = F.array().cast("array<struct<position:int,count:double>>")
    return docs.join(packed, key, "left").withColumn("feats", F.coalesce("feats", empty))


def score_expr(weights: list[float], feats: str = "feats") -> Column:
    """s = w0 + Σ w_j x_j over the sparse entries (positions are 1-based)."""
    w = F.array(*[F.lit(float(v)) for v in weights[1:]]) if len(weights) > 1 else F.array().cast("array<double>")
    dot = F.aggregate(F.col(feats), F.lit(0.0),
                      lambda acc, f: acc + F.element_at(w, f["position"]) * f["count"])
    return F.lit(float(weights[0])) + dot


def log_likelihood_term(y: Column, s: Column) -> Column:
    """y·s − max(s, 0) − ln(1 + e^−|s|): the log-likelihood of one row without overflow."""
    return y * s - F.greatest(s, F.lit(0.0)) - F.log1p(F.exp(-F.abs(s)))


def probability(s: Column) -> Column:
    """p = 1 / (1 + e^-s)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


@dataclass
class Pass:
    """Sums gathered in one pass at fixed weights."""

    gradient: list[float]
    log_likelihood: float
    score_sum: float
    n: int


def gradient_pass(features: DataFrame, weights: list[float], y: str = "y") -> Pass:
    """Gradient (intercept first), log-likelihood and score sum at ``weights``."""
    s = score_expr(weights)
    yd = F.col(y).cast("double")
    scored = features.select(yd.alias("_y"), "feats", s.alias("_s"))
    e = F.col("_y") - probability(F.col("_s"))
    entries = F.concat(
        F.array(
            F.struct(F.lit(_INTERCEPT).alias("position"), e.alias("v")),
            F.struct(F.lit(_LOGLIK).alias("position"), log_likelihood_term(F.col("_y"), F.col("_s")).alias("v")),
            F.struct(F.lit(_SCORE_SUM).alias("position"), F.col("_s").alias("v")),
        ),
        F.transform("feats", lambda f: F.struct(f["position"].alias("position"), (f["count"] * e).alias("v"))),
    )
    sums = (scored.select(F.inline(entries))
            .groupBy("position").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("c")))
    got = {r["position"]: (r["v"], r["c"]) for r in sums.collect()}
    grad = [0.0] * len(weights)
    for pos, (v, _) in got.items():
        if 0 <= pos < len(weights):
            grad[pos] = float(v)
    n = int(got.get(_INTERCEPT, (0.0, 0))[1])
    return Pass(grad, float(got.get(_LOGLIK, (0.0, 0))[0]), float(got.get(_SCORE_SUM, (0.0, 0))[0]), n)


@dataclass
class AscentResult:
    weights: list[float]
    trace: list[tuple[int, float, float]]  # (iteration, log-likelihood, score sum) before each update
    n: int


def gradient_ascent(features: DataFrame, n_features: int, step: float = 1e-7,
                    iterations: int = 10, y: str = "y") -> AscentResult:
    """From zero weights, w ← w + step·gradient (no 1/n, no penalty), all weights together.

    Pass a cached feature table (see ``cache_features``): it is scanned once
    per iteration.
    """
    w = [0.0] * (n_features + 1)
    trace = []
    n = 0
    for k in range(1, iterations + 1):
        p = gradient_pass(features, w, y)
        n = p.n
        trace.append((k, p.log_likelihood, p.score_sum))
        w = [wi + step * gi for wi, gi in zip(w, p.gradient)]
        if not all(math.isfinite(v) for v in w):
            raise ArithmeticError(f"gradient ascent diverged at iteration {k}")
    return AscentResult(w, trace, n)


def cache_features(features: DataFrame) -> DataFrame:
    """Keep the feature table across iterations (recomputed from lineage if lost)."""
    return features.persist(StorageLevel.MEMORY_AND_DISK)
