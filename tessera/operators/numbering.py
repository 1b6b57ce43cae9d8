"""Consecutive numbering and running totals over a global order, without one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead the rows are range-partitioned and sorted (``orderBy``), each
row is tagged with its partition and position inside it, the tagged table is
materialised once (so both uses below see the same assignment), and a tiny
per-partition count table gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _tag_sorted(df: DataFrame, order: list[Column | str]) -> DataFrame:
    tagged = (df.orderBy(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn(
        "__seq", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _POS_BITS))
    return cut_lineage(tagged)


def _partition_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """Sum of ``weight`` over all earlier partitions; one row per partition."""
    per_part = tagged.groupBy("__pid").agg(F.sum(weight).alias("__w"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("__pid", F.coalesce(F.sum("__w").over(before), F.lit(0)).alias("__off"))


def consecutive_row_numbers(df: DataFrame, order: list[Column | str],
                            name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which should be total).

    The offsets table has one row per partition, so broadcasting it is
    bounded by the partition count, not the data.
    """
    tagged = _tag_sorted(df, order)
    offsets = _partition_offsets(tagged, F.lit(1).cast("bigint"))
    out = tagged.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__off") + F.col("__seq") + 1).cast("bigint")) \
              .drop("__pid", "__mid", "__seq", "__off")


def running_total(df: DataFrame, order: list[Column | str], value: str,
                  name: str = "running_total", inclusive: bool = True) -> DataFrame:
    """Add the cumulative sum of ``value`` along ``order`` (inclusive or exclusive)."""
    tagged = _tag_sorted(df, order)
    offsets = _partition_offsets(tagged, F.col(value))
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("__pid").orderBy("__seq").rowsBetween(Window.unboundedPreceding, frame_end)
    local = tagged.withColumn("__local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, F.col("__off") + F.col("__local")) \
              .drop("__pid", "__mid", "__seq", "__off", "__local")


def unique_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a distinct (not consecutive) 64-bit id per row, copies included."""
    return df.withColumn(name, F.monotonically_increasing_id())
