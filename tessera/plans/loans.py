"""Loan applications: labels, ids, consecutive numbering and a ranking metric.

Rows that share an ``id`` are copies of one loan and count once; only the
unique-id job keeps every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.classification import category_tree, with_probability
from tessera.operators.metrics import exact_roc_auc
from tessera.operators.numbering import consecutive_row_numbers, unique_ids
from tessera.operators.splits import split_side
from tessera.sources.tables import read_table

# The twelve risk features of the modelling table, in output order.
RISK_FEATURES = [
    "grade", "sub_grade", "short_emp", "emp_length_num", "home_ownership", "dti",
    "purpose", "term", "last_delinq_none", "last_major_derog_none", "revol_util",
    "total_rec_late_fee",
]

DEFAULT_ORDER = ["grade", "int_rate", "id"]

# Signed label per distinct loan.
LOAN_SIGNED_LABELS_SQL = """
SELECT DISTINCT id, bad_loans, CASE WHEN bad_loans = 0 THEN 1 ELSE -1 END AS safe_loans
FROM loan_applications
"""

# Consecutive numbers by grade, interest rate and id.
LOAN_ROW_NUMBERS_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY grade, int_rate, id) AS BIGINT) AS row_num
FROM (SELECT DISTINCT id, grade, int_rate FROM loan_applications) l
"""

# Exact ROC area of int_rate for bad loans, by average ranks.
LOAN_INTEREST_RATE_AUC_SQL = """
WITH l AS (SELECT DISTINCT id, int_rate, bad_loans FROM loan_applications),
r AS (
  SELECT bad_loans = 1 AS pos,
         rank() OVER (ORDER BY int_rate) + (count(*) OVER (PARTITION BY int_rate) - 1) / 2.0 AS rk
  FROM l
), c AS (
  SELECT CAST(count(*) FILTER (WHERE pos) AS BIGINT) AS p,
         CAST(count(*) FILTER (WHERE NOT pos) AS BIGINT) AS n,
         sum(rk) FILTER (WHERE pos) AS rs
  FROM r
)
SELECT p AS positives, n AS negatives,
       CASE WHEN p = 0 OR n = 0 THEN NULL
            ELSE (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * n) END AS auc
FROM c
"""


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan id (rows sharing an id are copies)."""
    return loans.dropDuplicates(["id"])


def signed_label(flag: str = "bad_loans"):
    """+1 for a safe loan (flag 0), -1 for any other value."""
    return F.when(F.col(flag) == 0, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def loan_signed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loan's bad-loan flag and signed safety label."""
    loans = distinct_loans(read_table(spark, base_dir, "loan_applications"))
    return loans.select("id", "bad_loans", signed_label().alias("safe_loans"))


def loan_row_numbers(spark: SparkSession, base_dir: str,
                     order: list[str] | None = None) -> DataFrame:
    """Number loans 1..n following ``order`` (default grade, int_rate, id)."""
    keys = order or DEFAULT_ORDER
    loans = distinct_loans(read_table(spark, base_dir, "loan_applications")).select(*dict.fromkeys(keys + ["id"]))
    return consecutive_row_numbers(loans, [F.col(k).asc() for k in keys]).select("id", "row_num")


def loan_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input row, copies included, with a fresh distinct 64-bit id."""
    loans = read_table(spark, base_dir, "loan_applications").select(F.col("id").alias("loan_id"))
    return unique_ids(loans, "row_id")


def feature_table(loans: DataFrame) -> DataFrame:
    """Modelling table: row_num by original id, a fresh id, risk features, signed label."""
    base = distinct_loans(loans).select("id", "bad_loans", *RISK_FEATURES)
    numbered = consecutive_row_numbers(base, [F.col("id").asc()])
    return numbered.select(
        "row_num",
        F.monotonically_increasing_id().alias("id"),
        *RISK_FEATURES,
        signed_label().alias("safe_loans"),
    )


def loan_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loan modelling table (row number, fresh id, features, signed label)."""
    return feature_table(read_table(spark, base_dir, "loan_applications"))


def loan_interest_rate_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well ``int_rate`` ranks bad loans above good ones (exact ROC area)."""
    loans = distinct_loans(read_table(spark, base_dir, "loan_applications")).select("int_rate", "bad_loans")
    return exact_roc_auc(loans, "int_rate", F.col("bad_loans") == 1)


def score_loans(tree, loans: DataFrame) -> DataFrame:
    """Loans with the probability of being safe and a prediction of +1 or -1 by a fitted tree."""
    scored = with_probability(tree.transform(loans))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(-1))


def risk_tree(loans: DataFrame, seed: int = 1, test_fraction: float = 0.2):
    """Fit a decision tree on the training loans; returns (tree, all loans scored)."""
    base = distinct_loans(loans).select("id", split_side(["id"], test_fraction, seed).alias("data_set"),
                                        signed_label().alias("safe_loans"), *RISK_FEATURES)
    tree = category_tree(base.where(F.col("data_set") == "train"), RISK_FEATURES, F.col("safe_loans") == 1)
    return tree, score_loans(tree, base).select("id", "data_set", "safe_loans", "probability", "prediction")


def loan_risk_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan scored by a decision tree on the twelve risk features."""
    return risk_tree(read_table(spark, base_dir, "loan_applications"))[1]
