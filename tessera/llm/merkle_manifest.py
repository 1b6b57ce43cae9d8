"""A Merkle tree over a dataset, and audits of its rows against the root.

Rows are leaves. Each group of rows (a language, say) is a run of leaves whose
hashes are joined two by two until one is left, the group's root. Those are
joined likewise, in the groups' order, to the root of the dataset.

Levels are built from below and kept as a table of nodes. A node's parent is
its ancestor ten levels up, or the root of its tree, and the node
holds the siblings on the way, so the table has little more rows than the
dataset. An audit is a recursive query: every leaf ascends from parent to
parent, collects the siblings and folds its hash as found with them. It must
arrive at the root.

All hashes are SHA-256 of text, inner ones of their children's hexadecimal
digits. A last node without a sibling is hashed alone. Null groups and keys
come first. Equal keys are ordered by their leaves; repeated rows are leaves of
their own. An empty table has no nodes and no root.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce
from hashlib import sha256
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.broadcasts import counted_side
from tessera.llm.rows import map_rows
from tessera.operators.numbering import consecutive_row_numbers
from tessera.session import cut_lineage, scratch_path

BLOCK_LEVELS = 10
TOP = 1000  # height of the groups' roots in the table; no tree of rows is that high

# A node's ancestor: its hash joined with one sibling after the other (null: none).
FOLD = """aggregate({siblings}, struct({at} AS at, {hash} AS hash), (node, sibling) -> struct(
    shiftright(node.at, 1) AS at,
    unhex(sha2(concat(if(node.at % 2 = 1, coalesce(lower(hex(sibling)), ''), ''), lower(hex(node.hash)),
                      if(node.at % 2 = 0, coalesce(lower(hex(sibling)), ''), '')), 256)) AS hash), node -> node.hash)"""

AUDIT_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT key, hash AS leaf, CAST(NULL AS BINARY) AS subroot, {FOLD.format(siblings="siblings", at="at", hash="found")} AS folded,
         siblings, parent_level, parent_tree, parent_at
  FROM {{leaves}}
  UNION ALL
  SELECT c.key, c.leaf, coalesce(c.subroot, if(n.tree = 0, n.hash, NULL)),
         {FOLD.format(siblings="n.siblings", at="n.at", hash="c.folded")}, concat(c.siblings, n.siblings),
         n.parent_level, n.parent_tree, n.parent_at
  FROM climb c JOIN {{inner_nodes}} n ON n.level = c.parent_level AND n.tree = c.parent_tree AND n.at = c.parent_at
)
SELECT key, leaf, subroot, folded, siblings FROM climb WHERE parent_tree IS NULL
"""


def row_hash(*fields: Column) -> Column:
    """Hash of a row: of each field's byte count, a colon and its text; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def block_siblings(hashes: list[bytes], levels: int) -> list[list[bytes | None]]:
    """Siblings of each node's next ``levels`` ancestors, itself first."""
    found: list[list[bytes | None]] = [[] for _ in hashes]
    for level in range(levels):
        for i, siblings in enumerate(found):
            other = (i >> level) ^ 1
            siblings.append(hashes[other] if other < len(hashes) else None)
        hashes = [sha256("".join(h.hex() for h in hashes[i:i + 2]).encode()).digest() for i in range(0, len(hashes), 2)]
    return found


def link_level(nodes: DataFrame, height: int, block_levels: int) -> DataFrame:
    """Add ``siblings`` and the parent's place to the nodes of one level.

    ``nodes`` has ``tree`` (0 joins the groups' roots), ``at`` (from 0),
    ``size`` (nodes of the tree on this level), ``hash``, ``key`` and ``found``.
    """
    kind = nodes.schema["key"].dataType.simpleString()
    member = F.struct("at", "hash", "key", "found")
    blocks = (nodes.groupBy("tree", "size", F.shiftright("at", block_levels).alias("block"))
              .agg(F.collect_list(member).alias("members")))

    def make():
        def rows(tree, size, block, members):
            members.sort(key=itemgetter("at"))
            if size > 1 << block_levels:
                levels, parent = block_levels, (height + 1, tree, block)
            else:  # all that is left of the tree
                levels, parent = (size - 1).bit_length(), (TOP, 0, tree - 1) if tree else (None, None, None)
            siblings = block_siblings([m["hash"] for m in members], levels)
            return [(height, tree, *m.values(), s, *parent) for m, s in zip(members, siblings)]

        return lambda *columns: [r for block in zip(*columns) for r in rows(*block)]

    return map_rows(blocks, make, f"level int, tree bigint, at bigint, hash binary, key {kind}, found binary, siblings array<binary>, "
                    "parent_level int, parent_tree bigint, parent_at bigint", slice_rows=8)


def write_levels(nodes: DataFrame, path: str, height: int, block_levels: int) -> DataFrame:
    """Write the level ``nodes`` and all above it, one folder each; returns ``tree, hash`` of the roots."""
    roots = []
    while True:
        folder = f"{path}/height={height}"
        link_level(nodes, height, block_levels).write.parquet(folder)
        first = nodes.sparkSession.read.parquet(folder).where(F.col("at") % (1 << block_levels) == 0)
        ancestors = first.withColumn("hash", F.expr(FOLD.format(siblings="siblings", at="at", hash="hash")))
        height += 1
        below = F.coalesce(F.col("parent_level") == height, F.lit(False))
        roots.append(ancestors.where(~below).select("tree", "hash"))
        rest = ancestors.where(below)
        if rest.isEmpty():
            return reduce(DataFrame.union, roots)
        nodes = rest.join(rest.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree").select(
            "tree", F.col("parent_at").alias("at"), "size", "hash", F.lit(None).cast(rest.schema["key"].dataType).alias("key"),
            F.lit(None).cast("binary").alias("found"))


def build_manifest(leaves: DataFrame, group: str = "group", block_levels: int = BLOCK_LEVELS) -> tuple[str, str | None]:
    """Write the nodes over ``leaves``; returns their folder and the root's hexadecimal hash.

    ``leaves`` has a group, ``key``, ``hash`` and ``found``, the hash of the row as it is found in an audit.
    """
    spark = leaves.sparkSession
    path = scratch_path(spark, "merkle")
    order = [F.col(group).asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("hash")]
    placed = consecutive_row_numbers(cut_lineage(leaves), order, "__place")
    groups = placed.groupBy(F.col(group).alias("__group")).agg(F.min("__place").alias("__start"), F.count(F.lit(1)).alias("size"))
    groups = counted_side(consecutive_row_numbers(groups, ["__start"], "tree"))
    nodes = placed.join(groups, F.col(group).eqNullSafe(F.col("__group"))).select(
        "tree", (F.col("__place") - F.col("__start")).alias("at"), "size", "hash", "key", "found")
    roots = write_levels(nodes, path, 0, block_levels)
    top = roots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(groups.count()).alias("size"),
                       "hash", F.lit(None).cast(leaves.schema["key"].dataType).alias("key"), F.lit(None).cast("binary").alias("found"))
    root = write_levels(top, path, TOP, block_levels).first()
    return path, root and root["hash"].hex()


@contextmanager
def unlimited_recursion(spark: SparkSession):
    """Lift the session's row limit of recursive queries, which counts all leaves."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def audit_leaves(spark: SparkSession, path: str) -> DataFrame:
    """Let every leaf of a manifest ascend to the root.

    Returns ``key, leaf, subroot`` (its group's root), ``folded`` (the root
    that follows from the leaf as found) and ``siblings`` on the way, null where a node has none.
    """
    nodes = spark.read.parquet(path)
    with unlimited_recursion(spark):
        return cut_lineage(spark.sql(AUDIT_SQL, leaves=nodes.where("height = 0"), inner_nodes=nodes.where("height > 0")))
