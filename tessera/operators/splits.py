"""Repeatable splits and folds decided by a hash of key columns.

``randomSplit`` depends on how rows are partitioned, so the same seed can give
different sides on another cluster. Hashing the key with the seed gives the
same side for a row wherever and whenever it is computed, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def hash_unit(keys: list[str], seed: int = 1) -> Column:
    """A value in [0, 1) that depends only on the key columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def split_side(keys: list[str], test_fraction: float = 0.2, seed: int = 1) -> Column:
    """``'test'`` for about ``test_fraction`` of keys, else ``'train'``."""
    return F.when(hash_unit(keys, seed) < F.lit(test_fraction), "test").otherwise("train")


def train_test_split(df: DataFrame, keys: list[str], test_fraction: float = 0.2,
                     seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test tables that repeat on every run."""
    unit = hash_unit(keys, seed)
    return df.where(unit >= test_fraction), df.where(unit < test_fraction)


def fold_of(keys: list[str], folds: int, seed: int = 1) -> Column:
    """Fold number 0..folds-1 for cross-validation, from the key and seed."""
    return F.pmod(F.xxhash64(F.lit(seed + 7919), *[F.col(k) for k in keys]), F.lit(folds)).cast("int")
