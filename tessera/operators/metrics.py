"""Evaluation metrics as distributed aggregations returning one-row DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import running_total


def exact_roc_auc(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """Exact area under the ROC curve, equal scores counting one half.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N).
    Rows are first reduced to one row per distinct score (partial aggregation
    absorbs hot scores); the count of negatives below each score is a running
    total over the distinct scores, computed without a single partition.
    One row: positives, negatives, auc (null when either class is empty).
    """
    by_score = df.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(positive).cast("bigint").alias("_pos"),
        F.count_if(~positive).cast("bigint").alias("_neg"),
    )
    cum = running_total(by_score, ["_s"], "_neg", name="_neg_below", inclusive=False)
    return cum.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_area"),
    ).select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
    )


def classification_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: total, wrong, error_rate = wrong / total, accuracy = 1 - error_rate."""
    out = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col(label) != F.col(prediction)).cast("bigint").alias("wrong"),
    )
    rate = F.try_divide(F.col("wrong").cast("double"), F.col("total"))
    return out.select("total", "wrong", rate.alias("error_rate"), (F.lit(1.0) - rate).alias("accuracy"))


def rmse(label: str, prediction: str) -> Column:
    """Root mean squared error aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)))
