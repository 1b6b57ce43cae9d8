"""Connected components of a link table by alternating star contractions.

Each round relinks every node to the smallest neighbour it can see, first
upwards (large star), then downwards (small star), until every component is
one star around its smallest node. Each step is a map-side aggregated
minimum and an equi-join, so a node with very many links is split like any
skewed join key, and nothing is gathered on the driver but two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches.

    ``links`` has two columns of one orderable type; links of a node to
    itself and repeated links are ignored. Returns ``node, root`` without the
    roots themselves; nodes that never occur in a link have no row.
    """
    a, b = links.columns
    stars = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = (both.where(F.col("other") > F.col("node")).join(low, "node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = cut_lineage(small.union(low).distinct())
