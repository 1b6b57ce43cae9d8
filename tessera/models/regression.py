"""Linear regression: closed form, MLlib least squares and gradient descent.

Gradient descent on squared error only needs a handful of sums (n, Σx, Σy,
Σx², Σxy, Σy²), so one distributed pass gathers them and the iterations run on
those numbers: the same iterates as re-scanning the data every step, at the
cost of one scan instead of thousands.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Sums over rows of a one-feature problem."""

    n: int
    sx: float
    sy: float
    sxx: float
    sxy: float
    syy: float


def moments(df: DataFrame, x: str, y: str) -> Moments:
    """One aggregation pass; returns model-sized numbers to the driver."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    r = df.agg(
        F.count(F.lit(1)).alias("n"), F.sum(xd).alias("sx"), F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"), F.sum(xd * yd).alias("sxy"), F.sum(yd * yd).alias("syy"),
    ).first()
    return Moments(int(r["n"]), *(float(r[k] or 0.0) for k in ("sx", "sy", "sxx", "sxy", "syy")))


def simple_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope and intercept of y on x from population moments."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(xd).alias("ex"), F.avg(yd).alias("ey"),
        F.avg(xd * yd).alias("exy"), F.avg(xd * xd).alias("exx"),
    )
    slope = F.try_divide(F.col("exy") - F.col("ex") * F.col("ey"),
                         F.col("exx") - F.col("ex") * F.col("ex"))
    return m.select("n", slope.alias("slope"), "ex", "ey") \
            .select("n", "slope", (F.col("ey") - F.col("slope") * F.col("ex")).alias("intercept"))


def line_prediction(intercept: Column, slope: Column, x: Column) -> Column:
    """a + b·x."""
    return intercept + slope * x


def line_inverse(intercept: Column, slope: Column, y: Column) -> Column:
    """The x at which the line reaches y; null when the slope is 0."""
    return F.when(slope != 0, (y - intercept) / slope)


def least_squares(df: DataFrame, features: list[str], label: str) -> LinearRegressionModel:
    """Unpenalised least squares via MLlib's normal-equation solver (one pass for XᵀX)."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    lr = LinearRegression(featuresCol="_features", labelCol=label, regParam=0.0,
                          elasticNetParam=0.0, solver="normal", standardization=False)
    return lr.fit(assembled)


def least_squares_predict(model: LinearRegressionModel, df: DataFrame, features: list[str],
                          output: str = "prediction") -> DataFrame:
    """Predictions of a least-squares model for rows with the given features."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    model = model.copy({model.predictionCol: output})
    return model.setFeaturesCol("_features").transform(assembled).drop("_features")


def design_row(features: list[str]) -> Column:
    """The design row of a sale: 1.0 followed by the features as doubles, in order."""
    return F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features])


def design_prediction(weights: list[float], features: list[str]) -> Column:
    """w0 * 1.0 + Σ w_i * feature_i for a design row of a constant then the features."""
    if len(weights) != len(features) + 1:
        raise ValueError("need one weight per feature plus the intercept")
    expr = F.lit(float(weights[0]))
    for w, f in zip(weights[1:], features):
        expr = expr + F.lit(float(w)) * F.col(f).cast("double")
    return expr


@dataclass(frozen=True)
class DescentStep:
    step: int
    theta0: float
    theta1: float
    cost: float


def batch_gradient_descent(m: Moments, alpha: float = 0.01, iterations: int = 1500,
                           log_every: int = 50) -> list[DescentStep]:
    """Batch gradient descent for y ≈ θ0 + θ1·x from (0, 0), both weights updated together.

    Logs steps 1, 1 + log_every, ... and the final step; the cost uses the
    new weights and is Σe² / (2n). Fails on a non-finite weight.
    """
    if m.n == 0:
        raise ValueError("no rows to fit")
    t0 = t1 = 0.0
    out: list[DescentStep] = []
    for k in range(1, iterations + 1):
        g0 = m.n * t0 + t1 * m.sx - m.sy
        g1 = t0 * m.sx + t1 * m.sxx - m.sxy
        t0, t1 = t0 - alpha * g0 / m.n, t1 - alpha * g1 / m.n
        if not (math.isfinite(t0) and math.isfinite(t1)):
            raise ArithmeticError(f"gradient descent diverged at step {k}")
        if (k - 1) % log_every == 0 or k == iterations:
            sse = (m.n * t0 * t0 + t1 * t1 * m.sxx + m.syy + 2 * t0 * t1 * m.sx
                   - 2 * t0 * m.sy - 2 * t1 * m.sxy)
            out.append(DescentStep(k, t0, t1, sse / (2 * m.n)))
    return out


@dataclass(frozen=True)
class DescentResult:
    iterations: int
    weights: tuple[float, ...]
    last_magnitude: float


def rss_gradient_descent(xtx: list[list[float]], xty: list[float], initial: list[float],
                         step: float, tolerance: float, max_iterations: int) -> DescentResult:
    """w ← w − step·2(XᵀX w − Xᵀy) until the gradient norm falls below ``tolerance``.

    Works on the Gram matrix and Xᵀy gathered in one pass; stops after the
    update whose gradient norm is below the tolerance, or at the cap.
    """
    w = [float(v) for v in initial]
    k, magnitude = 0, float("nan")
    d = len(w)
    while k < max_iterations:
        g = [2.0 * (sum(xtx[i][j] * w[j] for j in range(d)) - xty[i]) for i in range(d)]
        magnitude = math.sqrt(sum(v * v for v in g))
        w = [w[i] - step * g[i] for i in range(d)]
        k += 1
        if not all(math.isfinite(v) for v in w):
            raise ArithmeticError(f"gradient descent diverged at iteration {k}")
        if magnitude < tolerance:
            break
    return DescentResult(k, tuple(w), magnitude)


def gram(df: DataFrame, features: list[str], label: str) -> tuple[list[list[float]], list[float], int]:
    """XᵀX and Xᵀy for the design (1, features...) in one aggregation."""
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    d = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"a{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.sum(cols[i] * y).alias(f"b{i}") for i in range(d)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    r = df.agg(*aggs).first()
    xtx = [[0.0] * d for _ in range(d)]
    for i in range(d):
        for j in range(i, d):
            xtx[i][j] = xtx[j][i] = float(r[f"a{i}_{j}"] or 0.0)
    return xtx, [float(r[f"b{i}"] or 0.0) for i in range(d)], int(r["n"])
