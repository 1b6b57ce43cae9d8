"""Order-independent document fingerprints that can be added and compared.

A text is the multiset of its paragraphs and their sentences. Each member is
hashed to a wide vector of zeros and ones; the fingerprint is the sum of
these vectors, every component modulo a power of two, and the number of
members. So equal multisets have equal fingerprints in any order, a member
is inserted or deleted by adding or subtracting its vector, and two
fingerprints' centred vectors have about the cosine of the two multisets.

Everything runs as column expressions. Four components share one 64-bit
integer. A null text is empty; an empty text has the zero fingerprint, which
is like itself only.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE = 16          # bits between components
MODULUS_BITS = 14  # two spare bits, so a sum never spills over before it is reduced
SENTENCE_END = r"\n+|(?<=[.!?]) +"


def _lanes(bits: int) -> int:
    return sum(bits << LANE * k for k in range(4))


ONES = _lanes(1)
MASK = _lanes((1 << MODULUS_BITS) - 1)


def members(text: Column) -> Column:
    """Hashes of the text's non-empty paragraphs and sentences, repeats included."""
    text = F.coalesce(text, F.lit(""))
    parts = F.concat(F.split(text, "\n+"), F.split(text, SENTENCE_END))
    return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p))


def fingerprint(text: Column, hashes: int = 2) -> Column:
    """Array of integers: the number of members, then the packed sums (64 components per hash)."""
    width = 16 * hashes

    def insert(total, member):
        words = [member, *[F.xxhash64(member, F.lit(k)) for k in range(1, hashes)]]
        return F.struct(
            ((total["n"] + 1).bitwiseAND(F.lit((1 << 62) - 1))).alias("n"),
            *[(total[f"s{i}"] + F.shiftrightunsigned(words[i // 16], i % 16).bitwiseAND(F.lit(ONES)))
              .bitwiseAND(F.lit(MASK)).alias(f"s{i}") for i in range(width)])

    names = ["n", *[f"s{i}" for i in range(width)]]
    empty = F.struct(*[F.lit(0).cast("bigint").alias(n) for n in names])
    return F.aggregate(members(text), empty, insert, lambda t: F.array(*[t[n] for n in names]))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the union (``sign`` 1) or difference (-1) of two multisets."""
    # Subtraction first adds the modulus to every component, so that none borrows.
    lift = F.lit(MASK + ONES)
    sums = F.zip_with(a, b, lambda x, y: (x + (y if sign > 0 else lift - y)).bitwiseAND(F.lit(MASK)))
    count = F.element_at(a, 1) + sign * F.element_at(b, 1)
    return F.concat(F.array(count), F.slice(sums, F.lit(2), F.size(sums) - 1))


def as_text(fingerprint_: Column) -> Column:
    """The fingerprint as lower-case hexadecimal text."""
    return F.array_join(F.transform(fingerprint_, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def _products(a: Column, b: Column) -> Column:
    """Sum of products of the centred components of two fingerprints."""
    n, m = F.element_at(a, 1), F.element_at(b, 1)
    modulus = 1 << MODULUS_BITS

    def centred(x, k, count):
        # A sum that passed the modulus is taken as the value nearest to half the count.
        twice = 2 * F.shiftrightunsigned(x, LANE * k).bitwiseAND(F.lit(modulus - 1)) - count
        return ((twice + modulus).bitwiseAND(F.lit(2 * modulus - 1)) - modulus).cast("double")

    by_word = F.zip_with(F.slice(a, F.lit(2), F.size(a) - 1), F.slice(b, F.lit(2), F.size(b) - 1),
                         lambda x, y: reduce(add, [centred(x, k, n) * centred(y, k, m) for k in range(4)]))
    return F.aggregate(by_word, F.lit(0.0), lambda s, x: s + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two multisets, from 0 to 1; 1 for equal fingerprints."""
    norm = F.sqrt(_products(a, a) * _products(b, b))
    cosine = F.when(norm > 0, _products(a, b) / norm).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
