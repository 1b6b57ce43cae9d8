"""Euclidean k-means over vectors in long form (key, term, weight).

Neither the vocabulary nor a centre passes through the driver: centres are a
table with one row per term, and a document's products with them are sums over
a join on term. With the lengths of both known, these give the distances.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _columns(k: int) -> list[str]:
    return [f"c{i}" for i in range(k)]


def centres_of(weights: DataFrame, assigned: DataFrame, key: str, k: int) -> DataFrame:
    """Mean vectors of the clusters: ``term, c0, c1 ...`` with one column per cluster."""
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    return weights.join(assigned.select(key, "cluster"), key).groupBy("term").agg(*[
        (F.sum(F.when(F.col("cluster") == i, F.col("weight")).otherwise(0.0)) / sizes.get(i, 1)).alias(c)
        for i, c in enumerate(_columns(k))])


def nearest_centres(weights: DataFrame, docs: DataFrame, centres: DataFrame, key: str, k: int) -> DataFrame:
    """``docs`` (key and squared length ``square``) with their nearest ``cluster`` and squared ``distance``."""
    names = _columns(k)
    lengths = centres.agg(*[F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0)).alias(c) for c in names]).first()
    products = (weights.join(centres, "term").groupBy(key)
                .agg(*[F.sum(F.col("weight") * F.col(c)).alias(c) for c in names]))

    def distance(c: str) -> Column:
        return F.greatest(F.lit(0.0), F.col("square") + lengths[c] - 2 * F.coalesce(c, F.lit(0.0)))

    found = docs.join(products, key, "left").withColumn("_d", F.array(*map(distance, names)))
    best = F.array_min("_d")
    return found.select(key, "square", (F.array_position("_d", best) - 1).cast("int").alias("cluster"), best.alias("distance"))


def first_centres(weights: DataFrame, docs: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` documents as centres, each drawn with a chance that grows with its squared distance from those before."""
    chosen: list = []
    found = docs.withColumn("distance", F.lit(1.0))
    for i in range(k):
        # Of exponential waiting times at these rates the shortest is drawn; a hash makes them repeatable.
        uniform = (F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit(i)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        drawn = found.where("distance > 0").orderBy(-F.ln(uniform) / F.col("distance"), key).select(key).first()
        if drawn is None:  # fewer distinct vectors than clusters
            break
        chosen.append(drawn[0])
        centres = _as_centres(weights, key, chosen, k)
        if i < k - 1:
            found = nearest_centres(weights, docs, centres, key, i + 1)
    return cut_lineage(_as_centres(weights, key, chosen, k))


def _as_centres(weights: DataFrame, key: str, chosen: list, k: int) -> DataFrame:
    own = weights.where(F.col(key).isin(chosen))
    return own.groupBy("term").agg(*[
        F.sum(F.when(F.col(key) == F.lit(chosen[i]), F.col("weight")).otherwise(0.0) if i < len(chosen) else F.lit(0.0)).alias(c)
        for i, c in enumerate(_columns(k))])


def k_means(weights: DataFrame, keys: DataFrame, key: str, k: int, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """``key, cluster`` of every row of ``keys``, those without weights included.

    Lloyd's steps run until no document changes its cluster, at most
    ``max_iter`` times. A cluster that gets empty takes the document farthest
    from its own centre.
    """
    weights = cut_lineage(weights.where(F.col("weight") != 0).select(key, "term", "weight"))
    squares = weights.groupBy(key).agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
    docs = cut_lineage(keys.select(key).join(squares, key, "left").select(key, F.coalesce("square", F.lit(0.0)).alias("square")))
    centres, before = first_centres(weights, docs, key, k, seed), None
    for _ in range(max_iter):
        assigned = cut_lineage(nearest_centres(weights, docs, centres, key, k))
        used = {r[0] for r in assigned.select("cluster").distinct().collect()}
        if empty := [i for i in range(k) if i not in used]:
            far = [r[0] for r in assigned.where("distance > 1e-9").orderBy(F.desc("distance"), key).limit(len(empty)).collect()]
            moved = reduce(lambda c, p: c.when(F.col(key) == F.lit(p[0]), F.lit(p[1])), zip(far, empty), F) if far else None
            if moved is not None:
                assigned = cut_lineage(assigned.withColumn("cluster", moved.otherwise(F.col("cluster"))))
        state = assigned.agg(F.sum(F.xxhash64(key, "cluster").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, centres = state, cut_lineage(centres_of(weights, assigned, key, k))
    return assigned.select(key, "cluster")
