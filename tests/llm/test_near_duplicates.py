"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tessera.llm.components import connected_components
from tessera.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links, simhash


def _simhash(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))] if words else []
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def _components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in near:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_simhash_equals_brute_force():
    for text in [None, "", "One", "Two WORDS", "a b c", "Ünï ÀB c\td\n e f", "x " * 700, " ".join(map(str, range(66000)))[:40000]]:
        assert simhash(text, 3) == _simhash(text)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = _components({n for link in links for n in link}, links)
    assert {r["node"]: r["root"] for r in found} == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_tiled_links_join_all_near_fingerprints(spark):
    pick = random.Random(3)
    values = {0, -1, 1 << 62}
    for _ in range(60):
        seed = pick.getrandbits(64)
        values |= {(seed ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64))) - (1 << 63) for _ in range(pick.randrange(1, 9))}
    values = sorted(values)
    rows = spark.createDataFrame([(v,) for v in values], "simhash bigint")
    links = [tuple(r) for r in near_links(rows, 2, tile=16).collect()]
    unsigned = np.array(values).view(np.uint64)
    near = [(values[i], values[j]) for i, j in zip(*np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= 2))]
    assert _components(values, links) == _components(values, near)


def test_one_document_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(400)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), " ".join(reversed(words))
    rows = [(5, text, 1), (3, near, 1), (3, near, 1), (9, other, 2), (None, text, 1), (2, None, 3), (4, "", 3), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, near_group int")
    assert bin((simhash(text, 3) ^ simhash(near, 3)) & (1 << 64) - 1).count("1") <= 2
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, None, 3), (3, near, 1), (9, other, 2)]
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and len({r["near_group"] for r in groups}) == 3
    assert drop_near_duplicates(docs.limit(0)).count() == 0
