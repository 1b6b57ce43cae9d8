"""Food-truck profit against city population: cost, gradient and batch descent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import regression as reg
from tessera.sources.tables import read_table

# Cost and gradient sums at theta = (0, 0).
PROFIT_COST_GRADIENT_SQL = """
WITH e AS (SELECT x1, 0.0 + 0.0 * x1 - y AS e FROM profit_points WHERE x1 IS NOT NULL AND y IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n, sum(e) AS sum_error, sum(e * x1) AS sum_error_x,
       sum(e * e) AS sse, sum(e * e) / (2 * count(*)) AS cost
FROM e
"""

# 1,500 steps of batch descent from zero, logged every 50 steps and at the end.
PROFIT_GRADIENT_DESCENT_SQL = """
WITH RECURSIVE m AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, sum(x1) AS sx, sum(y) AS sy, sum(x1 * x1) AS sxx,
         sum(x1 * y) AS sxy
  FROM profit_points WHERE x1 IS NOT NULL AND y IS NOT NULL
), it(k, t0, t1) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT k + 1, t0 - 0.01 * (n * t0 + t1 * sx - sy) / n, t1 - 0.01 * (t0 * sx + t1 * sxx - sxy) / n
  FROM it, m WHERE k < 1500
)
SELECT CAST(k AS INTEGER) AS step, t0 AS theta0, t1 AS theta1,
       (SELECT sum(pow(t0 + t1 * x1 - y, 2)) FROM profit_points
        WHERE x1 IS NOT NULL AND y IS NOT NULL) / (2 * n) AS cost
FROM it, m
WHERE k >= 1 AND ((k - 1) % 50 = 0 OR k = 1500)
"""


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profit_points").where(
        F.col("x1").isNotNull() & F.col("y").isNotNull())


def cost_gradient(points: DataFrame, theta0: float = 0.0, theta1: float = 0.0) -> DataFrame:
    """One row: n, Σe, Σe·x1, Σe² and Σe²/(2n) for e = θ0 + θ1·x1 − y."""
    e = F.lit(float(theta0)) + F.lit(float(theta1)) * F.col("x1") - F.col("y")
    out = points.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(e).alias("sum_error"),
        F.sum(e * F.col("x1")).alias("sum_error_x"),
        F.sum(e * e).alias("sse"),
    )
    return out.withColumn("cost", F.try_divide(F.col("sse"), 2 * F.col("n")))


def profit_cost_gradient(spark: SparkSession, base_dir: str, theta0: float = 0.0,
                         theta1: float = 0.0) -> DataFrame:
    """Cost and gradient sums over the profit points for given weights."""
    return cost_gradient(_points(spark, base_dir), theta0, theta1)


def gradient_descent(spark: SparkSession, points: DataFrame, alpha: float = 0.01,
                     iterations: int = 1500, log_every: int = 50) -> DataFrame:
    """Logged steps of batch gradient descent: step, theta0, theta1, cost."""
    steps = reg.batch_gradient_descent(reg.moments(points, "x1", "y"), alpha, iterations, log_every)
    return spark.createDataFrame([(s.step, s.theta0, s.theta1, s.cost) for s in steps],
                                 "step int, theta0 double, theta1 double, cost double")


def profit_gradient_descent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logged steps of 1,500 gradient-descent updates from zero."""
    return gradient_descent(spark, _points(spark, base_dir))
