"""The Merkle manifest against a tree built level by level in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.merkle_manifest import audit_leaves, build_manifest, row_hash


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _ascend(hashes):
    """The root over ``hashes`` and each one's siblings."""
    siblings, place = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, at in enumerate(place):
            if at ^ 1 < len(hashes):
                siblings[i].append(hashes[at ^ 1])
            place[i] = at // 2
        hashes = [_hash(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0], siblings


def _leaf(key, text, add=0):
    number = None if key is None else key + add
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (number, text)))


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_equals_a_tree_built_in_python(spark, block_levels):
    groups = {None: 5, "": 1, "de": 17, "en": 64, "é": 2}
    rows = [(g, i * 7 % 64 + (100 if g == "de" else 0), f"text é {g} {i}" if i or g != "en" else None) for g, n in groups.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "lang string, key int, text string").repartition(5)
    tampered = F.col("key") % 5 == 0
    leaves = docs.select("lang", "key", row_hash(F.col("key"), F.col("text")).alias("hash"),
                         row_hash(F.when(tampered, F.col("key") + 1).otherwise(F.col("key")), F.col("text")).alias("found"))
    path, root = build_manifest(leaves, "lang", block_levels)
    own = {(r["leaf"].hex()): r for r in audit_leaves(spark, path).collect()}

    subroots, expected = [], {}
    for at, g in enumerate(groups):
        members = sorted((k, t) for lang, k, t in rows if lang == g)
        subroot, siblings = _ascend([_leaf(k, t) for k, t in members])
        subroots.append(subroot)
        expected |= {_leaf(k, t): (k, at, s) for (k, t), s in zip(members, siblings)}
    top, above = _ascend(subroots)
    assert root == top and own.keys() == expected.keys()
    for leaf, (key, at, siblings) in expected.items():
        assert own[leaf]["subroot"].hex() == subroots[at]
        assert [s.hex() for s in own[leaf]["siblings"] if s] == siblings + above[at]
        assert (own[leaf]["folded"].hex() == root) == (key % 5 != 0)


def test_small_and_repeated_leaves(spark):
    def audit(rows):
        leaves = spark.createDataFrame(rows, "group string, key int, text string").select(
            "group", "key", row_hash(F.col("text")).alias("hash"), row_hash(F.col("text")).alias("found"))
        path, root = build_manifest(leaves)
        return root, [(r["key"], r["folded"].hex(), len(r["siblings"])) for r in audit_leaves(spark, path).collect()]

    assert audit([]) == (None, [])
    alone = _hash("1:a")
    assert audit([("x", None, "a")]) == (alone, [(None, alone, 0)])
    pair = _hash(alone, alone)
    assert audit([("x", 1, "a"), ("x", 1, "a")]) == (pair, [(1, pair, 1)] * 2)
