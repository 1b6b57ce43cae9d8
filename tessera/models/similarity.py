"""TF-IDF weights in long form and dot-product similarity search.

Weights are a table (doc, term, tf, df, weight). Pair scores join two
documents' weights on term, so only shared terms are touched.

A dot product is at most the product of both documents' lengths. So the nearest
neighbours are searched among the longest documents first, and a document is
done once those left are too short to beat what it found. Documents are compared
in chunks by matrix products, so that no pair of them becomes a row before it is
known to be among the best of its chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokenize
from tessera.llm.rows import stored
from tessera.operators.numbering import running_total
from tessera.session import cut_lineage

TIE_TOLERANCE = 1e-9
DOCUMENT_SIZE = 128  # what a document adds to a chunk, in terms, beside its own
BOUND_SLACK = 1e-6  # keeps ties and rounding on the safe side of the bound


def word_counts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, term, tf) of ``docs``, which hold one row per document."""
    return (docs.select(key, F.explode(tokenize(text)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


def numbered_documents(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Numbers for the keys, in their order, and the documents as counted words: (key, number) and (number, words).

    Both are stored. Long keys and texts are much larger than numbers and
    counts, and a search passes them on at every step. ``words`` suits
    ``tf_idf``; documents without any are left out there. A null key has no
    number in the second table.
    """
    numbers = stored(docs.select(key).orderBy(key).withColumn("number", F.monotonically_increasing_id()), "numbers")
    words = word_counts(docs, key, text).groupBy(key).agg(F.collect_list(F.struct("term", "tf")).alias("words"))
    return numbers, stored(words.join(numbers, key, "left").select("number", "words"), "counted-words")


def tf_idf(docs: DataFrame, key: str, text: str, n_docs: int | None = None) -> DataFrame:
    """(key, term, tf, df, weight) with weight = tf · ln((N + 1) / (df + 1)).

    ``docs`` must hold one row per document; null text is an empty document
    that still counts in N. Instead of text the column may hold counted words.
    """
    # N as a scalar subquery keeps the whole job one lazy plan.
    n = docs.select(F.count(F.lit(1))).scalar() if n_docs is None else F.lit(n_docs)
    counted = dict(docs.dtypes)[text].startswith("array")
    tf = docs.select(key, F.inline(text)) if counted else word_counts(docs, key, text)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.ln((n.cast("double") + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return tf.join(df, "term").select(key, "term", "tf", "df", (F.col("tf") * idf).alias("weight"))


def shared_scores(pairs: DataFrame, weights: DataFrame, left: str, right: str, key: str,
                  out: str = "similarity") -> DataFrame:
    """Σ over shared terms of w_left · w_right for each of the distinct ``pairs`` that share any.

    ``weights`` is (key, term, weight).
    """
    lw = weights.select(F.col(key).alias(left), "term", F.col("weight").alias("_wl"))
    rw = weights.select(F.col(key).alias(right), "term", F.col("weight").alias("_wr"))
    return (pairs.join(lw, left).join(rw, [right, "term"])
            .groupBy(left, right).agg(F.sum(F.col("_wl") * F.col("_wr")).alias(out)))


def pair_scores(pairs: DataFrame, weights: DataFrame, left: str, right: str, key: str,
                out: str = "similarity") -> DataFrame:
    """``pairs`` with the score of each row, 0.0 where the two share no term."""
    scored = shared_scores(pairs.select(left, right).distinct(), weights, left, right, key, out)
    return (pairs.join(scored, [left, right], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0.0))))


# --- neighbours -----------------------------------------------------------------------

def _documents(weights: DataFrame, key: str) -> DataFrame:
    """One row per document: (key, _terms, _weights, _length), positive weights only."""
    return (weights.where((F.col("weight") > 0) & F.col(key).isNotNull()).groupBy(key)
            .agg(F.collect_list(F.struct("term", "weight")).alias("_t"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"))
            .select(key, F.col("_t.term").alias("_terms"), F.col("_t.weight").alias("_weights"), "_length"))


def _chunks(docs: DataFrame, key: str, side: str, chunk: int) -> DataFrame:
    """Neighbouring documents in one row each: their keys, numbers of terms, terms and weights."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, terms, weights = batch.columns
            sizes = terms.value_lengths()
            total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64) + DOCUMENT_SIZE)
            if not len(total):
                continue
            part = (total - 1) * -(-total[-1] // chunk) // total[-1]  # equal parts, each about a chunk at most
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for start, stop in zip(edges[:-1], edges[1:]):
                columns = [c[start:stop] for c in (keys, sizes)] + [c[start:stop].flatten() for c in (terms, weights)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names)

    names = [f"{side}_{name}" for name in ("keys", "sizes", "terms", "weights")]
    kinds = [dict(docs.dtypes)[key], "int", "string", "double"]
    return docs.select(key, "_terms", "_weights").mapInArrow(pack, ", ".join(f"{n} array<{kind}>" for n, kind in zip(names, kinds)))


def _products(sizes: list[np.ndarray], terms: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The dot product of every document of one chunk with every document of another."""
    codes = pd.factorize(np.concatenate(terms))[0]
    sides = codes[:len(terms[0])], codes[len(terms[0]):]
    shared = np.intersect1d(*sides)
    postings = []
    for code, size, weight in zip(sides, sizes, weights):
        own = np.isin(code, shared)
        column = np.searchsorted(shared, code[own])
        order = np.argsort(column, kind="stable")
        postings.append((np.repeat(np.arange(len(size)), size)[own][order], column[order], weight[own][order]))
    total = np.zeros((len(sizes[0]), len(sizes[1])))
    for start in range(0, len(shared), 1024):  # terms at a time, so that a matrix stays small
        dense = []
        for size, (row, column, weight) in zip(sizes, postings):
            part = slice(*np.searchsorted(column, [start, start + 1024]))
            side = np.zeros((len(size), min(1024, len(shared) - start)))
            side[row[part], column[part] - start] = weight[part]
            dense.append(side)
        total += dense[0] @ dense[1].T
    return total


def _best_of_chunk(r, key: str, wanted: int) -> pd.DataFrame:
    """The ``wanted`` best of one chunk for each document of another, and those that tie with the last."""
    total = _products([r.a_sizes, r.b_sizes], [r.a_terms, r.b_terms], [r.a_weights, r.b_weights])
    by_key = np.argsort(r.b_keys)  # ties go to the smaller key
    total, others = total[:, by_key], r.b_keys[by_key]
    itself = pd.Index(others).get_indexer(r.a_keys)
    total[np.flatnonzero(itself >= 0), itself[itself >= 0]] = 0.0
    keep = total > 0
    if len(others) > wanted:
        last = np.partition(total, -wanted, axis=1)[:, -wanted, None]
        above = total > last * (1 + TIE_TOLERANCE)
        tied = keep & ~above & (total >= last * (1 - TIE_TOLERANCE))
        keep = above | (tied & (np.cumsum(tied, axis=1) <= wanted))
    a, b = np.nonzero(keep)
    return pd.DataFrame({key: r.a_keys[a], "neighbour": others[b], "score": total[a, b]})


def _best_of_all(found: list[pd.DataFrame], key: str, wanted: int) -> pd.DataFrame:
    """The ``wanted`` best of several chunks for each document, and those that tie with the last."""
    rows = pd.concat(found, ignore_index=True).sort_values([key, "score"], ascending=[True, False], ignore_index=True)
    place = rows.groupby(key).cumcount()
    last = rows["score"].where(place == wanted - 1).groupby(rows[key]).transform("max").fillna(0.0)
    above = rows["score"] > last * (1 + TIE_TOLERANCE)
    tied = rows[~above & (rows["score"] >= last * (1 - TIE_TOLERANCE))].sort_values([key, "neighbour"])
    return pd.concat([rows[above], tied[tied.groupby(key).cumcount() < wanted]], ignore_index=True)


def _best_of_chunks(key: str, wanted: int):
    """A function for ``mapInPandas``: the ``wanted`` best for each document among all chunks that a task compares it with."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows, most = [], 0, 1 << 18
        for batch in batches:
            for r in batch.itertuples(index=False):
                found.append(_best_of_chunk(r, key, wanted))
                rows += len(found[-1])
                if rows > most:
                    found = [_best_of_all(found, key, wanted)]
                    rows = len(found[0])
                    most = max(most, 2 * rows)
        if found:
            yield _best_of_all(found, key, wanted)

    return best


def top_neighbours(weights: DataFrame, key: str, k: int = 1, offset: int = 0, share: float = 1.0,
                   asked: DataFrame | None = None, chunk: int = 1 << 18) -> DataFrame:
    """For every document, the ``k`` other documents with the largest positive dot
    product, after skipping the ``offset`` best: (key, rank, neighbour, score).

    With ``asked``, a table of keys, only these documents' neighbours are
    searched, among all documents, and the work grows with their number.

    With ``share`` below 1 the search stops earlier: every score is exact and
    the one at each rank is at least ``share`` of the largest possible there.

    A chunk holds about ``chunk`` terms of documents, each counted as 128 more,
    which bounds the memory of a task. Documents are stored once; a step reads
    them from there and passes on no more than the best of each task.
    """
    wanted = offset + k
    docs = stored(_documents(weights, key).withColumn("_size", F.size("_terms") + DOCUMENT_SIZE), "documents")
    # The length at which each chunk begins, longest first. Only lengths and sizes are sorted.
    by_length = running_total(docs.select("_length", "_size"), [F.col("_length").desc()], "_size", "_total", inclusive=False)
    begins = by_length.groupBy(F.floor(F.col("_total") / chunk)).agg(F.max("_length").alias("_length"))
    begins = [r[0] for r in begins.select("_length").distinct().orderBy(F.desc("_length")).collect()]
    open_docs = docs
    if asked is not None:  # stored, as a short list of keys is then sent to the documents instead of shuffling these
        open_docs = docs.join(stored(asked.select(key).distinct(), "asked-keys"), key, "left_semi")
    kind = dict(docs.dtypes)[key]
    best = docs.sparkSession.createDataFrame([], f"{key} {kind}, rank int, neighbour {kind}, score double")
    start, count = 0, 1
    while start < len(begins):
        # Small files are dealt evenly to the tasks.
        ours = stored(_chunks(open_docs, key, "a", chunk), "open-chunks", maxRecordsPerFile=4)
        if ours.isEmpty():
            break
        block = docs.where(F.col("_length") <= begins[start])
        if start + count < len(begins):
            block = block.where(F.col("_length") > begins[start + count])
        others = stored(_chunks(block.repartition(count), key, "b", chunk), "other-chunks", maxRecordsPerFile=4)
        found = (ours.crossJoin(others)
                 .mapInPandas(_best_of_chunks(key, wanted), f"{key} {kind}, neighbour {kind}, score double"))
        best = cut_lineage(_ranked(found.union(best.select(key, "neighbour", "score")), key, wanted, 0))
        start, count = start + count, min(2 * count, 64)
        if start < len(begins):
            # No dot product exceeds the product of both lengths.
            reach = F.col("_length") * (begins[start] * share * (1 + BOUND_SLACK))
            last = best.where(F.col("rank") == wanted).select(key, F.col("score").alias("_last"))
            still = stored(open_docs.select(key, "_length").join(last, key, "left").where(F.coalesce("_last", F.lit(0.0)) <= reach).select(key), "open-keys")
            open_docs = docs.join(still, key, "left_semi")
    return best.where(F.col("rank") > offset)


def near_neighbours(weights: DataFrame, key: str, k: int = 1, terms: int = 16, heaviest: int = 32,
                    rescored: int = 12) -> DataFrame:
    """Near-best neighbours by an index of each term's heaviest documents: (key, rank, neighbour, score).

    A large dot product needs large weights on shared terms. So each document
    looks up the ``heaviest`` documents of the ``terms`` that can add most to
    its score, and the ``rescored`` best by these terms get their exact score.
    The work per document is bounded, so it grows with their number only.
    Every document with a positive score to another one finds a neighbour.
    """
    # Numbers in the order of the keys stand for them, as most rows on the way hold little else.
    docs = cut_lineage(_documents(weights, key).drop("_length").orderBy(key).withColumn("_id", F.monotonically_increasing_id()))
    positive = (docs.select("_id", F.explode(F.arrays_zip("_terms", "_weights")).alias("_t"))
                .select("_id", F.col("_t._terms").alias("term"), F.col("_t._weights").alias("weight")))
    by_weight = Window.partitionBy("term").orderBy(F.col("weight").desc(), "_id")
    index = cut_lineage(positive.withColumn("_r", F.row_number().over(by_weight)).where(F.col("_r") <= heaviest)
                        .select("term", F.col("_id").alias("_other"), F.col("weight").alias("_wn"), "_r"))
    # The second heaviest document: terms of one document only lead nowhere.
    limits = index.where(F.col("_r") == 2).select("term", F.col("_wn").alias("_most"))
    by_gain = Window.partitionBy("_id").orderBy((F.col("weight") * F.col("_most")).desc(), "term")
    leading = (positive.join(limits, "term").withColumn("_l", F.row_number().over(by_gain))
               .where(F.col("_l") <= terms).select("_id", "term", "weight"))
    by_part = Window.partitionBy("_id").orderBy(F.col("_part").desc(), "_other")
    pairs = (leading.join(index, "term").where(F.col("_id") != F.col("_other"))
             .groupBy("_id", "_other").agg(F.sum(F.col("weight") * F.col("_wn")).alias("_part"))
             .withColumn("_p", F.row_number().over(by_part)).where(F.col("_p") <= max(k, rescored)).select("_id", "_other"))
    others = docs.select(F.col("_id").alias("_other"), F.col(key).alias("neighbour"),
                         F.col("_terms").alias("_other_terms"), F.col("_weights").alias("_other_weights"))
    kind = dict(docs.dtypes)[key]
    scores = (pairs.join(others, "_other").join(docs, "_id").drop("_id", "_other")
              .mapInPandas(_exact_scores(key), f"{key} {kind}, neighbour {kind}, score double"))
    return _ranked(scores, key, k, 0)


def _exact_scores(key: str):
    """A function for ``mapInPandas``: the dot product of the two documents in each row."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            names = np.concatenate([*batch["_terms"], *batch["_other_terms"]])
            codes, distinct = pd.factorize(names)
            sizes = [batch[side].str.len().to_numpy() for side in ("_terms", "_other_terms")]
            rows = np.concatenate([np.repeat(np.arange(len(batch)), size) for size in sizes])
            places = rows * len(distinct) + codes  # the same for a term that both documents of a row hold
            own = pd.Series(np.concatenate(batch["_weights"].to_list()), index=places[:sizes[0].sum()])
            found = own.index.get_indexer(places[sizes[0].sum():])
            products = np.where(found >= 0, own.to_numpy()[found], 0.0) * np.concatenate(batch["_other_weights"].to_list())
            scores = np.bincount(rows[sizes[0].sum():], products, len(batch))
            yield batch[[key, "neighbour"]].assign(score=scores)

    return score


def _ranked(scores: DataFrame, key: str, k: int, offset: int) -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + k`` by score; nearly equal scores tie and go by neighbour."""
    falling = Window.partitionBy(key).orderBy(F.col("score").desc(), "neighbour")
    before = F.lag("score").over(falling)
    return (scores.where(F.col("score") > 0)
            .withColumn("_step", F.coalesce((F.col("score") < before * (1 - TIE_TOLERANCE)).cast("int"), F.lit(0)))
            .withColumn("_group", F.sum("_step").over(falling))
            .withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("_group", "neighbour")))
            .where(F.col("rank").between(offset + 1, offset + k)).select(key, "rank", "neighbour", "score"))
