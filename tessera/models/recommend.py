"""Explicit-feedback matrix factorisation (MLlib ALS) and its evaluation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.metrics import rmse
from tessera.operators.numbering import consecutive_row_numbers, running_total
from tessera.session import checkpoint_root, cut_lineage


def fit_als(train: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating",
            rank: int = 10, iterations: int = 5, reg: float = 0.01, seed: int = 1,
            blocks: int | None = None) -> ALSModel:
    """Rank-10 explicit ALS without non-negativity; unseen users or items are dropped on predict.

    Unless given, the user and item block counts follow the input's
    partition count, which adaptive execution sizes to the data.
    """
    checkpoint_root(train.sparkSession)
    n_blocks = blocks or max(2, train.rdd.getNumPartitions())
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=iterations,
              regParam=reg, implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
              seed=seed, numUserBlocks=n_blocks, numItemBlocks=n_blocks)
    return als.fit(train)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predicted ratings (float) for pairs whose user and item were both seen in training."""
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("float"))


def _score_block(ids: np.ndarray, factors: np.ndarray, user: str, k: int):
    """A function for ``mapInPandas`` that merges each user's best so far with a block of items."""
    rows = max(1, (1 << 22) // len(ids))  # users at a time, so that their scores take 16 MB

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                scores = np.stack(part["features"].to_numpy()) @ factors.T
                items, predictions = [], []
                for row, rated, known, best in zip(scores, part["_rated"], part["items"], part["predictions"]):
                    if rated is not None:
                        row[np.asarray(rated, dtype=np.int64)] = -np.inf
                    top = np.argpartition(-row, k - 1)[:k] if len(row) > k else np.arange(len(row))
                    top = top[np.isfinite(row[top])]
                    found, values = np.concatenate([known, ids[top]]), np.concatenate([best, row[top]])
                    order = np.lexsort((found, -values))[:k]
                    items.append(found[order].astype(np.int32))
                    predictions.append(values[order].astype(np.float32))
                yield pd.DataFrame({user: part[user], "features": part["features"], "items": items, "predictions": predictions})

    return score


def recommend_unrated(model: ALSModel, pairs: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id",
                      asked: DataFrame | None = None, block: int = 1024) -> DataFrame:
    """Every user's ``k`` best items without a rating of theirs: (user, rank, item, prediction).

    A prediction is at most the product of both factors' lengths. So items
    come in blocks of falling length, and a user is done once the next block
    can't beat the last of their ``k``. Blocks double in size, up to 65,536
    items. ``asked`` names the users, if not all of ``pairs``; those unknown
    to the model get no rows.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, v: total + v * v))
    ranked = cut_lineage(consecutive_row_numbers(model.itemFactors.select(F.col("id").alias(item), "features", length.alias("_length")),
                                                 [F.col("_length").desc(), F.col(item).asc()], "_place"))
    factors = model.userFactors.select(F.col("id").alias(user), "features")
    open_users = cut_lineage(factors.join((pairs if asked is None else asked).select(user).distinct(), user).select(
        user, "features", F.array().cast("array<int>").alias("items"), F.array().cast("array<float>").alias("predictions")))
    done, start = open_users.limit(0), 0
    while rows := ranked.where(F.col("_place").between(start + 1, start + block + 1)).orderBy("_place").collect():
        rows, after = rows[:block], rows[block:]
        places = ranked.where(F.col("_place").between(start + 1, start + block)).select(
            item, (F.col("_place") - start - 1).cast("int").alias("_at"))
        rated = pairs.join(F.broadcast(places), item).groupBy(user).agg(F.collect_set("_at").alias("_rated"))
        score = _score_block(np.array([r[item] for r in rows]), np.array([r["features"] for r in rows], dtype=np.float32), user, k)
        scored = cut_lineage(open_users.join(rated, user, "left").mapInPandas(score, open_users.schema))
        if not after:
            done = done.union(scored)
            break
        within_reach = length * F.lit(after[0]["_length"] * (1 + 1e-5))
        finished = (F.size("predictions") == k) & (F.array_min("predictions") > within_reach)
        done, open_users = done.union(scored.where(finished)), scored.where(~finished)
        if open_users.isEmpty():
            break
        start, block = start + block, min(2 * block, 1 << 16)
    return (done.select(user, F.posexplode(F.arrays_zip("items", "predictions")).alias("_at", "_r"))
            .select(user, (F.col("_at") + 1).alias("rank"), F.col("_r.items").alias(item), F.col("_r.predictions").alias("prediction")))


def held_out_hits(rated: DataFrame, k: int = 10, liked: float = 4.0, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """One row: how often a model, and plain popularity, recommend the item that a user liked last.

    ``rated`` has one row per user and item, with ``rating`` and ``ts``. Users
    with two ratings and one of ``liked`` or more are tested: the latest such
    rating (equal times: the larger item) is kept from the training rows. Both
    sides recommend ``k`` items that others rated and the user did not. An item
    that nobody else rated is a miss.
    """
    rated = cut_lineage(rated.select(user, item, "rating", "ts"))
    last = F.max(F.when(F.col("rating") >= liked, F.struct("ts", item)))
    held = cut_lineage(rated.groupBy(user).agg(last.alias("_last"), F.count(F.lit(1)).alias("_n"))
                       .where((F.col("_n") > 1) & F.col("_last").isNotNull()).select(user, F.col(f"_last.{item}").alias(item)))
    train = cut_lineage(rated.join(held, [user, item], "left_anti"))
    if held.isEmpty():
        users, by_model, by_popularity = 0, 0, 0
    else:
        users = held.count()
        by_model = recommend_unrated(fit_als(train, user, item), train, k, user, item, held).join(held, [user, item]).count()
        # The held item's place among the user's candidates is its place among all, less the more popular ones they rated.
        counts = train.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
        places = cut_lineage(consecutive_row_numbers(counts, [F.col("_n").desc(), F.col(item).asc()], "_place").select(item, "_place"))
        wanted = held.join(places, item).select(user, F.col("_place").alias("_held"))
        ahead = (train.join(wanted, user).join(places, item).groupBy(user, "_held")
                 .agg(F.count_if(F.col("_place") < F.col("_held")).alias("_rated")))
        by_popularity = ahead.where(F.col("_held") - F.col("_rated") <= k).count()
    rate = [hits / users if users else None for hits in (by_model, by_popularity)]
    return rated.sparkSession.createDataFrame(
        [(users, by_model, by_popularity, *rate)],
        "users bigint, model_hits bigint, popular_hits bigint, model_rate double, popular_rate double")


def _summed_products(rows: list[np.ndarray], users: list[np.ndarray], values: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """For every item of one chunk and of another, the sum over common users of both values' product."""
    by_user = [np.argsort(u, kind="stable") for u in users]
    (row_a, row_b), (user_a, user_b), (value_a, value_b) = ([x[o] for x, o in zip(side, by_user)] for side in (rows, users, values))
    first = np.searchsorted(user_b, user_a)
    count = np.searchsorted(user_b, user_a, "right") - first
    until = np.cumsum(count)
    total, start = np.zeros(shape[0] * shape[1]), 0
    while start < len(count):
        done = until[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(until, done + (1 << 21), "right")))  # so that the products take 16 MB
        n = count[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = np.arange(len(a)) + np.repeat(first[start:stop] - (until[start:stop] - n - done), n)
        total += np.bincount(row_a[a] * shape[1] + row_b[b], value_a[a] * value_b[b], len(total))
        start = stop
    return total.reshape(shape)


def _alike_in_chunks(item: str, similar: str, k: int):
    """A function for ``mapInPandas``: for each item of two chunks the ``k`` most similar ones of the other."""
    def best(total: np.ndarray, items: np.ndarray, others: np.ndarray) -> pd.DataFrame:
        keep = total > 1e-9
        if len(others) > k:
            last = np.partition(total, -k, axis=1)[:, -k, None]
            above = keep & (total > last + 1e-9)
            tied = keep & ~above & (total >= last - 1e-9)
            keep = above | (tied & (np.cumsum(tied, axis=1) <= k))  # others rise, so ties go to the smaller ones
        a, b = np.nonzero(keep)
        return pd.DataFrame({item: items[a], similar: others[b], "score": total[a, b]})

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                (first, row_a), (second, row_b) = (np.unique(x, return_inverse=True) for x in (r.a_items, r.b_items))
                total = _summed_products([row_a, row_b], [r.a_users, r.b_users], [r.a_values, r.b_values], (len(first), len(second)))
                if r.a_chunk == r.b_chunk:
                    np.fill_diagonal(total, 0.0)
                else:
                    yield best(np.ascontiguousarray(total.T), second, first)
                yield best(total, first, second)

    return alike


def similar_items(pairs: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id",
                  block: int = 1024, rows_per_task: int = 1 << 20) -> DataFrame:
    """The ``k`` items that the same users rate most alike: (item, rank, similar_<item>, score).

    The score is the cosine of both items' ratings, each less its user's mean.
    Scores within 1e-9 tie and go by item; only positive ones count. Items lie
    in chunks of at most ``block`` items and about ``rows_per_task`` ratings.
    A task sums the products of two chunks over all their users and passes on
    each item's best only, so neither ratings nor sums multiply in a shuffle.
    """
    rated = pairs.select(F.col(user).alias("_user"), item, F.col("rating").cast("double").alias("_r"))
    means = rated.groupBy("_user").agg(F.avg("_r").alias("_mean"))
    apart = cut_lineage(rated.join(means, "_user").select("_user", item, (F.col("_r") - F.col("_mean")).alias("_d")))
    share = -(-rows_per_task // block)  # what an item counts besides its ratings
    lengths = (apart.groupBy(item).agg(F.sqrt(F.sum(F.col("_d") * F.col("_d"))).alias("_length"), (F.count(F.lit(1)) + share).alias("_size"))
               .where(F.col("_length") > 1e-9))
    places = (running_total(lengths, [item], "_size", "_total", inclusive=False)
              .select(item, "_length", F.floor(F.col("_total") / rows_per_task).alias("_chunk")))
    rows = F.collect_list(F.struct(F.col(item).alias("items"), F.col("_user").alias("users"), (F.col("_d") / F.col("_length")).alias("values")))
    chunks = apart.join(places, item).groupBy("_chunk").agg(rows.alias("_rows"))
    chunks = cut_lineage(chunks).coalesce(16)  # the join has a task for every two partitions
    sides = [chunks.select(F.col("_chunk").alias(f"{s}_chunk"), *(F.col(f"_rows.{c}").alias(f"{s}_{c}") for c in ("items", "users", "values")))
             for s in "ab"]
    kind, similar = dict(pairs.dtypes)[item], f"similar_{item}"
    both = (sides[0].join(sides[1], F.col("a_chunk") <= F.col("b_chunk"))
            .mapInPandas(_alike_in_chunks(item, similar, k), f"{item} {kind}, {similar} {kind}, score double"))
    falling = Window.partitionBy(item).orderBy(F.col("score").desc(), similar)
    lower = F.coalesce((F.col("score") < F.lag("score").over(falling) - 1e-9).cast("int"), F.lit(0))
    return (both.withColumn("_lower", lower).withColumn("_tie", F.sum("_lower").over(falling))
            .withColumn("rank", F.row_number().over(Window.partitionBy(item).orderBy("_tie", similar)))
            .where(F.col("rank") <= k).select(item, "rank", similar, "score"))


def split_report(name: str, pairs: DataFrame, scored: DataFrame, rating: str = "rating") -> DataFrame:
    """One row: split, rows, scored, dropped (unseen user or item) and RMSE over scored rows."""
    rows = pairs.count()
    out = scored.agg(F.count(F.lit(1)).cast("bigint").alias("scored"), rmse(rating, "prediction").alias("rmse"))
    return out.select(F.lit(name).alias("split"), F.lit(rows).cast("bigint").alias("rows"), "scored",
                      (F.lit(rows) - F.col("scored")).cast("bigint").alias("dropped"), "rmse")
