"""Scores of a table of vectors against one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Dot product of every vector with the smallest id's usable one (DuckDB dialect).
EMBEDDING_DOT_SCORES_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
         coalesce(len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding), false) AS ok
  FROM embeddings),
q AS (SELECT e FROM v WHERE ok ORDER BY vec_id LIMIT 1)
SELECT vec_id, CASE WHEN ok AND len(v.e) = len(q.e) THEN list_dot_product(v.e, q.e) END AS score
FROM v LEFT JOIN q ON true
"""


def is_usable(vector: Column) -> Column:
    """Whether a vector is present, not empty and has finite elements only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dot_scores(vectors: DataFrame, query_id: int | None = None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, score``: each row's dot product with the vector of ``query_id``.

    By default the query is the usable vector with the smallest key. The
    score is null for unusable vectors and those of another length.
    """
    doubles = vectors.select(key, F.col(vector).cast("array<double>").alias("v"))
    usable = doubles.where(is_usable(F.col("v")))
    if query_id is not None:
        usable = usable.where(F.col(key) == query_id)
    query = usable.agg(F.min_by("v", key)).first()[0]
    if query is None:
        return doubles.select(key, F.lit(None).cast("double").alias("score"))
    products = F.zip_with("v", F.lit(query), lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0), lambda s, x: s + x)
    return doubles.select(key, F.when(is_usable(F.col("v")) & (F.size("v") == len(query)), total).alias("score"))


def embedding_dot_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector scored against the one with the smallest id."""
    return dot_scores(read_table(spark, base_dir, "embeddings"))
