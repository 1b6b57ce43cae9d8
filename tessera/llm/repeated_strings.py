"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would sort all suffixes to find neighbours that share their
first ``length`` bytes. Bucket-pointer refinement does that by steps: suffixes
start in buckets of a q-gram, and a bucket is divided by the identifiers found
at later offsets, which then serve the next step. Here the same steps run on
cells of neighbouring suffixes instead of single ones, and only as deep as
``length``:

* A cell is a run of start positions whose strings all contain one stretch of
  text, its core. Cells are laid out from the smallest hashed gram of each
  string, so equal strings lie at equal places of their cells.
* The core is the first bucket. A cell alone in it holds no repeated string.
* A cell whose whole text occurs elsewhere is repeated throughout.
* The other cells of a bucket are compared string by string, in one task if
  the bucket is small enough. If not, its cells are halved. The bucket of a
  half is the pair of the old bucket and the identifier of the bytes next to
  it, so refined buckets are used again, until they are small or a cell is a
  single string.

Buckets are compared by grouping on their identifiers, as their order does not
matter here. Repeated strings are judged on the input; overlaps count.

A null text is empty. Repeated rows are copies of each other, so all of their
text is repeated. Other columns of the documents are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_rows, stored

LENGTH = 400
LARGEST_BUCKET = 10_000  # cells, of up to 250 bytes each, that one task compares
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
OWNER = ["__key", "__text"]  # hashes of a document's key and text


def cell_width(length: int) -> int:
    """Start positions per cell: a power of two, of which three cells and a gram make up ``length``."""
    if length < 3:
        raise ValueError("strings must have at least three bytes")
    return 1 << (length // 3).bit_length() - 1


class CellFinder:
    """Finds the cells that hold all strings of ``length`` bytes of a text."""

    def __init__(self, length: int):
        self.length, self.width = length, cell_width(length)
        self.grams = 3 * self.width          # in each string
        self.gram = length - self.grams + 1  # bytes of one
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            for name, factor in (("up", FACTOR), ("down", pow(FACTOR, -1, 1 << 64))):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def starts(self, data: bytes) -> np.ndarray:
        """First start position of each cell (negative where a cell begins before the text)."""
        n, m = len(data), self.grams
        if n < self.length:
            return np.empty(0, dtype=np.int64)
        self._powers(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((np.frombuffer(data, dtype=np.uint8) + np.uint64(1)) * self.down[:n], out=sums[1:])
        hashed = (sums[self.gram:] - sums[:-self.gram]) * self.up[:n - self.gram + 1]
        hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(FACTOR)
        # Hash above, position below: the smallest value names the leftmost of the smallest grams.
        ranked = (hashed & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashed), dtype=np.uint64)
        blocks = np.full((-(-len(ranked) // m), m), np.iinfo(np.uint64).max, dtype=np.uint64)
        blocks.ravel()[:len(ranked)] = ranked
        before = np.minimum.accumulate(blocks, axis=1).ravel()[m - 1:len(ranked)]
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(before)]
        anchor = (np.minimum(before, after) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = anchor - ((anchor - np.arange(len(anchor))) | (self.width - 1))
        return first[np.flatnonzero(np.diff(first, prepend=first[0] - 1))]

    def cells(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(bucket of the core, identifier of all text in the bucket, start position)`` of each cell."""
        found, digest = [], xxhash.xxh3_64_intdigest
        for first in self.starts(data).tolist():
            core = digest(data[first + self.width - 1:first + self.length])
            # Of a cell that begins before the text, the part inside must lie at the same place.
            whole = digest(data[max(first, 0):first + self.length + self.width - 1], seed=max(-first, 0))
            found.append((core - (1 << 63), whole - (1 << 63), first))
        return found


def cell_span(width: int, length: int) -> tuple[Column, Column]:
    """Start and stop of the text of all strings in a cell of ``width`` start positions from ``first``."""
    return F.greatest("first", F.lit(0)).alias("start"), (F.col("first") + (width - 1 + length)).alias("stop")


def cells_in(cells: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The cells whose ``on`` columns are in ``keys``, a stored table with their number of cells ``n``.

    Cells with one of the thousand most frequent keys are found by a broadcast
    and spread over all tasks, so that no key fills a task of its own.
    """
    frequent = keys.orderBy(F.desc("n")).limit(1000).select(*on, F.lit(True).alias("frequent"))
    spread = F.when(F.col("frequent"), F.xxhash64(*OWNER, "first")).otherwise(F.lit(0))
    known = keys.select(*on, F.lit(0).cast("bigint").alias("spread"), F.lit(True).alias("known"))
    return (cells.join(F.broadcast(frequent), on, "left").withColumn("spread", spread)
            .join(known.hint("merge"), [*on, "spread"], "left").where("frequent or known").select(*cells.columns))


def settle_cells(cells: DataFrame, width: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Repeated spans of cells that occur more than once, and the cells that have to be divided.

    ``cells`` has the owner's columns, ``first``, ``bucket``, ``whole`` (which
    identifies all text within the bucket) and ``open`` (not yet known to be repeated). One
    of several equal cells stays as long as an open one shares its bucket;
    ``members`` is the number of cells that stay in the bucket.
    """
    rest = [c for c in cells.columns if c not in ("bucket", "whole", "open")]
    texts = stored(cells.groupBy("bucket", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.max("open").alias("open"), F.first(F.struct(*rest)).alias("one")), "cell-texts")
    spans = cells_in(cells.where("open"), texts.where("n > 1"), ["bucket", "whole"]).select(*OWNER, *cell_span(width, length))
    texts = texts.withColumn("open", F.col("open") & (F.col("n") == 1))
    mixed = (texts.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.max("open").alias("any"))
             .where("members > 1 and any").drop("any"))
    return spans, texts.join(mixed.hint("merge"), "bucket").select("bucket", "members", "open", "one.*")


def compared(cells: DataFrame, width: int, length: int) -> DataFrame:
    """``owner, start, stop`` of repeated text in the open cells of buckets that are small enough for one task."""
    member = F.struct("open", *OWNER, "first", "left", "right")

    def spans(members: list[dict]):
        repeated = [[] for _ in members]
        for at in range(width):  # the strings that start at this place of their cells
            before, after = width - 1 - at, at
            same = defaultdict(list)
            for i, m in enumerate(members):
                if len(m["left"]) >= before and len(m["right"]) >= after:
                    same[m["left"][len(m["left"]) - before:], m["right"][:after]].append(i)
            for group in same.values():
                if len(group) > 1:
                    for i in group:
                        repeated[i].append(at)
        for m, places in zip(members, repeated):
            if m["open"]:
                for _, run in groupby(enumerate(places), lambda p: p[1] - p[0]):
                    run = [m["first"] + at for _, at in run]
                    yield m[OWNER[0]], m[OWNER[1]], run[0], run[-1] + length

    def make():
        return lambda buckets: [s for members in buckets for s in spans(members)]

    return map_rows(cells.groupBy("bucket").agg(F.collect_list(member).alias("m")).select("m"), make,
                    "__key bigint, __text bigint, start int, stop int", slice_rows=64)


def halved(cells: DataFrame, width: int) -> DataFrame:
    """Both halves of cells with columns ``left`` and ``right``, in their new buckets.

    These are the bytes around the core that belong to the cell's strings.
    They are shorter at the ends of a text, where a half may hold no string.
    """
    half = width // 2
    left, right = F.length("left"), F.length("right")

    def bucket(side: str, text: Column) -> Column:
        return F.unhex(F.md5(F.concat(F.col("bucket"), F.lit(side).cast("binary"), F.unhex(F.md5(text)))))

    # The earlier half's strings share the bytes before the core, the later half's those after it.
    earlier = F.struct(
        bucket("<", F.substr("left", left - half + 1, F.lit(half))).alias("bucket"),
        F.substr("left", F.lit(1), left - half).alias("left"),
        F.substr("right", F.lit(1), F.lit(half - 1)).alias("right"), F.col("first"))
    later = F.struct(
        bucket(">", F.substr("right", F.lit(1), F.lit(half))).alias("bucket"),
        F.substr("left", F.greatest(left - half + 2, F.lit(1)), F.lit(half - 1)).alias("left"),
        F.substr("right", F.lit(half + 1), F.lit(half)).alias("right"), (F.col("first") + half).alias("first"))
    halves = cells.select(*OWNER, "open", F.explode(F.array_compact(F.array(
        F.when(left >= half, earlier), F.when(right >= half, later)))).alias("h")).select(*OWNER, "open", "h.*")
    place = F.lpad(F.length("left").cast("string"), 9, "0").cast("binary")
    return halves.withColumn("whole", F.unhex(F.md5(F.concat("bucket", place, "left", "right"))))


def with_context(cells: DataFrame, docs: DataFrame, width: int, length: int) -> DataFrame:
    """Cells with the bytes before and after their core, ``left`` and ``right``, and its identifier as ``bucket``."""
    parts = cells.groupBy(*OWNER).agg(F.collect_list(F.struct("first", "open", "members")).alias("cells"))

    def make():
        def context(data, first):
            at, to = first + width - 1, first + length
            return xxhash.xxh3_128_digest(data[at:to]), data[max(first, 0):at], data[to:to + width - 1]

        return lambda keys, digests, _, texts, cells: [
            (k, d, *c.values(), *context(data, c["first"])) for k, d, t, cs in zip(keys, digests, texts, cells)
            for data in [t.encode()] for c in cs]

    return map_rows(docs.join(parts.hint("merge"), OWNER), make, "__key bigint, __text bigint, first int, open boolean, "
                    "members bigint, bucket binary, left binary, right binary", slice_rows=64)


def repeated_spans(docs: DataFrame, length: int = LENGTH, most: int = LARGEST_BUCKET) -> DataFrame:
    """``owner, spans``: byte ranges (start, stop) of repeated text, maybe overlapping, of documents that have any.

    ``docs`` has the owner's columns, ``key`` and ``text``. A stop may lie beyond the text.
    """
    width = cell_width(length)

    def make():
        find = CellFinder(length).cells
        return lambda keys, digests, texts: [
            (k, d, *cell) for k, d, t in zip(keys, digests, texts) for cell in find((t or "").encode())]

    cells = map_rows(docs.select(*OWNER, "text"), make, "__key bigint, __text bigint, bucket bigint, whole bigint, first int", slice_rows=64)
    common = stored(cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common-buckets")
    shared = stored(cells_in(cells, common, ["bucket"]).withColumn("open", F.lit(True)), "shared-cells")
    spans, mixed = settle_cells(shared, width, length)

    # The rest goes on with its text at hand.
    small, large = F.col("members") <= most, F.col("members") > most
    found = [spans, compared(with_context(mixed.where(small), docs, width, length), width, length)]
    if width > 1 and not mixed.where(large).isEmpty():
        cells = with_context(mixed.where(large), docs, width, length)
        while width > 1 and not cells.isEmpty():
            halves, width = stored(halved(cells, width), "halves"), width // 2
            spans, mixed = settle_cells(halves, width, length)
            found += [spans, compared(mixed.where(small), width, length)]
            cells = mixed.where(large)
    return reduce(DataFrame.union, found).groupBy(*OWNER).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """``key, n_bytes, spans, kept``: each text's bytes without those in strings of ``length`` bytes found elsewhere too.

    ``spans`` are the removed ranges (start, stop) in order, none touching another.
    """
    owned = docs.select(F.xxhash64(key).alias(OWNER[0]), F.xxhash64(text).alias(OWNER[1]), F.col(key).alias("key"), F.col(text).alias("text"))
    # Equally dealt by owner, the texts are shuffled once for this join and the one that adds context.
    spans = repeated_spans(owned, length, largest_bucket).hint("merge")

    def make():
        def clean(key, text, found):
            data, merged = (text or "").encode(), []
            for span in found or ():
                start, stop = span["start"], min(span["stop"], len(data))
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *(edge for span in merged for edge in span), len(data)]
            return key, len(data), [{"start": a, "stop": b} for a, b in merged], b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])

        return lambda keys, texts, found: [clean(*row) for row in zip(keys, texts, found)]

    kind = docs.schema[key].dataType.simpleString()
    joined = owned.join(spans, OWNER, "left").select("key", "text", F.array_sort("spans").alias("spans"))
    return map_rows(joined, make, f"`{key}` {kind}, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary",
                    slice_rows=64)
