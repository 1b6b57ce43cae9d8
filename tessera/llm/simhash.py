"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are sorted by their population counts (of all 64 bits,
then of each quarter) and cut into tiles of a fixed size. Two fingerprints
within the radius differ by no more than the radius in these counts, so tile
pairs whose count ranges lie further apart are skipped; all others are
compared in full with numpy exclusive-or and bit counts. A tile pair returns
a spanning forest of its links, never all pairs, so a large group of near
copies yields no more links than it has members in the two tiles.

A null or empty text has no words and the fingerprint zero, which links like
any other. Repeated rows and texts share one fingerprint.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.broadcasts import counted_side
from tessera.llm.components import connected_components
from tessera.llm.rows import map_rows
from tessera.session import cut_lineage

SEED = 42
TILE = 4096
QUARTERS = 4
BLOCK = 256


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit majority fingerprint of the text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    stops = (ends[size - 1:] - 1).tolist()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, stops)], repeat(SEED)),
        dtype=np.uint64, count=len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65280):
        bits = np.unpackbits(hashes[at:at + 65280].view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str, carry: list[str], shingle: int) -> DataFrame:
    """The ``carry`` columns of every row with its ``simhash`` (bigint)."""

    def make():
        return lambda texts, *keys: [(*k, simhash(t, shingle)) for t, *k in zip(texts, *keys)]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in carry]
    return map_rows(df.select(text, *carry), make, ", ".join([*kinds, "simhash bigint"]))


def cut_tiles(hashes: DataFrame, tile: int = TILE) -> DataFrame:
    """Sorted distinct ``simhash`` values as arrays of at most ``tile``, with their count ranges.

    A tile is named by its first value, which no other tile holds.
    """
    quarter = [F.bit_count(F.shiftrightunsigned("simhash", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    counts = hashes.select(F.bit_count("simhash").alias("ones"), *[c.alias(f"q{q}") for q, c in enumerate(quarter)],
                           "simhash")
    arrow = pa.schema([("tile", pa.int64()), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32())),
                       ("hashes", pa.list_(pa.int64()))])

    def run(batches):
        rest = np.empty((0, len(counts_columns)), dtype=np.int64)

        def cut(rows):
            keys = rows[:, :-1]
            return pa.RecordBatch.from_pylist(
                [{"tile": int(rows[0, -1]), "low": keys.min(axis=0).tolist(), "high": keys.max(axis=0).tolist(),
                  "hashes": rows[:, -1].tolist()}], schema=arrow)

        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rest = np.concatenate([rest, new])
            while len(rest) >= tile:
                yield cut(rest[:tile])
                rest = rest[tile:]
        if len(rest):
            yield cut(rest)

    counts_columns = counts.columns
    return (counts.repartitionByRange(*counts_columns).sortWithinPartitions(*counts_columns)
            .mapInArrow(run, "tile bigint, low array<int>, high array<int>, hashes array<bigint>"))


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between two tiles, as pairs of fingerprints."""
    both = np.concatenate([left, right])
    root = np.arange(len(both))
    right = right.view(np.uint64)
    for at in range(0, len(left), BLOCK):
        near = np.bitwise_count(left[at:at + BLOCK, None].view(np.uint64) ^ right) <= radius
        i, j = np.nonzero(near)
        i, j = i + at, j + len(left)
        while len(i):
            a, b = root[i], root[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    linked = np.nonzero(root != np.arange(len(both)))[0]
    return [(x, y) for x, y in zip(both[linked].tolist(), both[root[linked]].tolist()) if x != y]


def near_links(hashes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``radius`` bits of each other."""
    tiles = cut_lineage(cut_tiles(hashes, tile))
    # Ranges meet in the larger of their two lower ends, so each pair is found once.
    keys = (tiles.select("tile", "low", "high")
            .withColumn("ones", F.explode(F.sequence(F.col("low")[0], F.col("high")[0] + radius)))
            .withColumn("first", F.explode(F.sequence(F.col("low")[1], F.col("high")[1] + radius))))
    a, b = keys.alias("a"), keys.alias("b")

    def gap(q):
        return F.greatest(F.lit(0), F.col("a.low")[q] - F.col("b.high")[q], F.col("b.low")[q] - F.col("a.high")[q])

    pairs = a.join(
        b, (F.col("a.ones") == F.col("b.ones")) & (F.col("a.first") == F.col("b.first"))
        & (F.col("a.tile") <= F.col("b.tile"))
        & (F.col("a.ones") == F.greatest(F.col("a.low")[0], F.col("b.low")[0]))
        & (F.col("a.first") == F.greatest(F.col("a.low")[1], F.col("b.low")[1]))
        & (sum((gap(q + 1) for q in range(QUARTERS)), F.lit(0)) <= radius),
    ).select(F.col("a.tile").alias("left"), F.col("b.tile").alias("right"))
    loaded = (pairs.join(tiles.select(F.col("tile").alias("left"), F.col("hashes").alias("left_hashes")), "left")
              .join(tiles.select(F.col("tile").alias("right"), F.col("hashes").alias("right_hashes")), "right"))
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for batch in batches:
            for x, y in zip(*batch.columns):
                links = spanning_links(x.values.to_numpy(), y.values.to_numpy(), radius)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))],
                                                 schema=arrow)

    return loaded.select("left_hashes", "right_hashes").mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                          shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row's ``carry`` columns, ``simhash`` and ``near_group`` (a fingerprint naming its group).

    Groups are the connected components of fingerprints within ``radius`` bits.
    """
    rows = cut_lineage(fingerprints(df, text, list(carry), shingle))
    roots = connected_components(near_links(rows.select("simhash").distinct(), radius))
    return (rows.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left")
            .select(*carry, "simhash", F.coalesce("root", "simhash").alias("near_group")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest key, nulls last, whole row otherwise."""
    digest = "__row_digest"
    marked = docs.withColumn(digest, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    groups = near_duplicate_groups(marked, text, (key, digest), shingle, radius).withColumnsRenamed({key: "__id", digest: "__digest"})
    rows = groups.groupBy("near_group", "__id", "__digest").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("__id").isNull().alias("none"), F.col("__id").alias("id"), F.col("__digest").alias("d"))
    first = rows.groupBy("near_group").agg(F.min(order).alias("first"))
    # Most groups have one row, so the few that go are looked up rather than all that stay.
    gone = counted_side(rows.join(first, "near_group").withColumn("stays", order == F.col("first"))
                        .where(~F.col("stays") | (F.col("copies") > 1)).select("__id", "__digest", "stays"))
    same = (F.col(digest) == F.col("__digest")) & F.col(key).eqNullSafe(F.col("__id"))
    # Rows equal in every column share id and digest; one of them stays.
    equal = marked.join(counted_side(gone.where("stays")), same, "left_semi").dropDuplicates([digest, key])
    return marked.join(gone, same, "left_anti").unionByName(equal).select(*[F.col(f"`{c}`") for c in docs.columns])
