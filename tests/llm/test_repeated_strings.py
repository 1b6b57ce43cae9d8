"""Removal of repeated strings against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm.repeated_strings import CellFinder, remove_repeats


def _expected(texts, length):
    """Kept bytes and removed spans of each text, by comparing all strings."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        flags = [0, *gone, 0]
        edges = [i for i in range(len(d) + 1) if flags[i] != flags[i + 1]]
        out.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _made_up_texts(seed, count, alphabet="ab é"):
    random.seed(seed)
    passages = ["".join(random.choices(alphabet, k=random.randint(5, 90))) for _ in range(6)]
    texts = []
    for _ in range(count):
        parts = [random.choice(passages) if random.random() < 0.5 else "".join(random.choices("cdefghij", k=random.randint(0, 40)))
                 for _ in range(random.randint(0, 6))]
        text = "".join(parts)
        if random.random() < 0.3 and text:  # a near copy
            at = random.randrange(len(text))
            texts.append(text[:at] + "#" + text[at + 1:])
        texts.append(text)
    return texts


@pytest.mark.parametrize(("length", "largest_bucket"), [(3, 10), (20, 10_000), (20, 2), (33, 0), (33, 5)])
def test_equals_brute_force(spark, length, largest_bucket):
    texts = [None, "", "x" * (length - 1), "x" * length, "y" * (length + 1), "z" * 500, "日本語" * 40, *_made_up_texts(length, 40)]
    texts += [texts[-1], texts[6][1:]]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_bytes int, spans string").repartition(3)
    own = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"]))
           for r in remove_repeats(docs, length=length, largest_bucket=largest_bucket).collect()}
    assert [own[i] for i in range(len(texts))] == _expected(texts, length)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "Twenty different bytes are in this text."
    docs = spark.createDataFrame([(1, text), (1, text), (None, "q" + text[:25]), (None, "short"), (2, None)], "doc_id int, text string")
    own = sorted((r["doc_id"] or 0, r["n_bytes"], bytes(r["kept"])) for r in remove_repeats(docs, length=20).collect())
    assert own == [(0, 5, b"short"), (0, 26, b"q"), (1, 40, b""), (1, 40, b""), (2, 0, b"")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_equal_strings_lie_at_equal_places_of_their_cells():
    find, random_text = CellFinder(400), random.Random(1).randbytes
    shared = random_text(400)
    places = []
    for _ in range(20):
        before = random_text(random.Random(_).randint(0, 900))
        at, starts = len(before), find.starts(before + shared + random_text(700))
        places.append({at - s for s in starts.tolist() if s <= at < s + find.width})
    assert set.intersection(*places)
