"""Multiset fingerprints: order, updates and likeness."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.multiset_hash import as_text, combine, fingerprint, likeness


def _prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprint(F.col("text")).alias("f"))
    return [r["f"] for r in rows.orderBy("i").collect()]


def test_order_repeats_and_empty_texts(spark):
    a, b, c, none, empty, breaks = _prints(spark, ["one.\ntwo.\nthree.", "three.\none.\ntwo.", "one.\ntwo.\nthree.\none.", None, "", "\n\n"])
    assert a == b != c and none == empty == breaks and set(none) == {0}


def test_paragraphs_are_added_and_removed(spark):
    whole, part, rest = _prints(spark, ["one.\ntwo.\n" + "many.\n" * 20000, "one.\ntwo.", "many.\n" * 20000])
    row = spark.range(1).select(F.lit(whole).alias("w"), F.lit(part).alias("p"), F.lit(rest).alias("r"))
    added, removed = row.select(combine(F.col("p"), F.col("r")), combine(F.col("w"), F.col("r"), -1)).first()
    assert added == whole and removed == part


def test_likeness_follows_shared_paragraphs(spark):
    lines = [f"This is sentence number {i}." for i in range(120)]
    texts = ["\n".join(lines[:60]), "\n".join(lines[:40] + lines[60:80]), "\n".join(lines[60:]), None]
    f = _prints(spark, texts)
    row = spark.range(1).select(*[F.lit(x).alias(n) for x, n in zip(f, "abcd")])
    same, near, far, none, both = row.select(*[likeness(F.col(x), F.col(y)) for x, y in ("aa", "ab", "ac", "ad", "dd")]).first()
    assert same == both == 1.0 and 0.45 < near < 0.9 and far < 0.35 and none == 0.0
    assert len(row.select(as_text(F.col("a"))).first()[0]) == 16 * len(f[0])


def test_likeness_of_texts_with_more_members_than_the_modulus(spark):
    lines = [f"This is sentence number {i}." for i in range(60000)]
    near, far = "\n".join(lines[:20000] + lines[30000:40000]), "\n".join(lines[30000:])
    a, b, c = _prints(spark, ["\n".join(lines[:30000]), near, far])
    row = spark.range(1).select(likeness(F.lit(a), F.lit(b)), likeness(F.lit(a), F.lit(c))).first()
    assert 0.45 < row[0] < 0.9 and row[1] < 0.35
