"""Loans, house sales and profit points against SQL statements of their results."""

import math

import pytest

from tessera.plans import houses, loans, profit
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (loans.loan_signed_labels, loans.LOAN_SIGNED_LABELS_SQL),
    (loans.loan_row_numbers, loans.LOAN_ROW_NUMBERS_SQL),
    (loans.loan_interest_rate_auc, loans.LOAN_INTEREST_RATE_AUC_SQL),
    (houses.house_sales_validation, houses.HOUSE_SALES_VALIDATION_SQL),
    (houses.house_derived_features, houses.HOUSE_DERIVED_FEATURES_SQL),
    (houses.house_feature_means, houses.HOUSE_FEATURE_MEANS_SQL),
    (houses.simple_house_regression, houses.SIMPLE_HOUSE_REGRESSION_SQL),
    (houses.house_line_predictions, houses.HOUSE_LINE_PREDICTIONS_SQL),
    (houses.multiple_house_regression, houses.MULTIPLE_HOUSE_REGRESSION_SQL),
    (houses.multiple_house_predictions, houses.MULTIPLE_HOUSE_PREDICTIONS_SQL),
    (houses.house_weighted_scoring, houses.HOUSE_WEIGHTED_SCORING_SQL),
    (houses.house_rss_derivative, houses.HOUSE_RSS_DERIVATIVE_SQL),
    (houses.house_gradient_descent_multi, houses.HOUSE_GRADIENT_DESCENT_MULTI_SQL),
    (profit.profit_cost_gradient, profit.PROFIT_COST_GRADIENT_SQL),
    (profit.profit_gradient_descent, profit.PROFIT_GRADIENT_DESCENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-6)


def test_row_numbers_are_consecutive_across_partitions(spark):
    from pyspark.sql import functions as F
    from tessera.operators.numbering import consecutive_row_numbers

    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5003)
    out = consecutive_row_numbers(df.repartition(5), ["k", "id"]).collect()
    ordered = sorted(out, key=lambda r: (r.k, r.id))
    assert [r.row_num for r in ordered] == list(range(1, 5001))


def test_unique_ids_cover_copies(spark, odd_dir):
    out = loans.loan_unique_ids(spark, odd_dir)
    rows = out.collect()
    raw = spark.read.parquet(f"{odd_dir}/loan_applications.parquet").count()
    assert len(rows) == raw == len({r.row_id for r in rows})


def test_feature_table_shape(spark, odd_dir):
    out = loans.loan_feature_table(spark, odd_dir)
    rows = out.collect()
    assert [r.row_num for r in sorted(rows, key=lambda r: r.row_num)] == list(range(1, len(rows) + 1))
    assert len({r.id for r in rows}) == len(rows)
    assert {r.safe_loans for r in rows} <= {1, -1}
    assert out.columns[:2] == ["row_num", "id"] and out.columns[-1] == "safe_loans"


def test_auc_small_rows_with_ties(spark):
    from pyspark.sql import functions as F
    from tessera.operators.metrics import exact_roc_auc

    rows = [(0.1, 0), (0.4, 1), (0.35, 0), (0.8, 1), (0.4, 0), (0.4, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = exact_roc_auc(df, "s", F.col("y") == 1).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(got.auc, brute) and got.positives == 3 and got.negatives == 3


def test_descent_rejects_divergence(spark):
    from tessera.models.regression import Moments, batch_gradient_descent

    with pytest.raises(ArithmeticError):
        batch_gradient_descent(Moments(10, 1e4, 1.0, 1e9, 1.0, 1.0), alpha=1.0, iterations=1500)


def test_decimal_rules(spark):
    from tessera.functions.numeric import decimal_or_null

    vals = ["498300.0", " 2300 ", "$1,000", "NA", "", None, "-1.5e3", "1,200"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(decimal_or_null("v")).collect()]
    assert got == [498300.0, 2300.0, None, None, None, None, -1500.0, None]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_validation_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(houses.house_validation_counts(spark, base), duckdb_rows(base, houses.HOUSE_VALIDATION_COUNTS_SQL))


def test_design_rows_and_vectors(spark, odd_dir):
    from tessera.models.regression import design_prediction, design_row

    df = spark.createDataFrame([(2.0, 3.0), (None, 1.0)], "a double, b double")
    rows = df.select(design_row(["a", "b"]).alias("d"), design_prediction([1.0, 2.0, 3.0], ["a", "b"]).alias("p")).collect()
    assert rows[0].d == [1.0, 2.0, 3.0] and rows[0].p == 14.0 and rows[1].p is None
    vec = houses.as_ml_vectors(houses.house_labelled_vectors(spark, odd_dir)).first()
    assert len(vec.features) == 2


def test_risk_tree_probabilities_are_training_shares(spark, odd_dir):
    from collections import defaultdict

    from tessera.plans import loans

    groups = defaultdict(list)
    rows = loans.loan_risk_tree(spark, odd_dir).collect()
    for r in rows:
        assert r.prediction == (1 if r.probability > 0.5 else -1)
        if r.data_set == "train":
            groups[r.probability].append(r.safe_loans == 1)
    assert len(rows) == len({r.id for r in rows}) and len(groups) > 1
    assert all(abs(sum(g) / len(g) - p) < 1e-12 for p, g in groups.items())


def test_model_comparison_equals_numpy(spark, sf_dir):
    import numpy as np

    sales = houses._sales(spark, sf_dir)
    models, errors = houses.compare_models(sales)
    got = {(r.model, r.data_set): (r.sales, r.rmse, r.r2) for r in errors.collect()}
    derived = [c.alias(n) for n, c in houses.derived_columns().items()]
    rows = houses.validate_sales(sales).rows.select("data_set", "price", "sqft_living", "sqft_living15", *derived)
    data = rows.where("log_sqft_living is not null").toPandas()
    train = data[data.data_set == "train"]
    assert len(got) == 6
    for name, feats in houses.COMPARED_FEATURES.items():
        # Centred and scaled, which changes no prediction but the rounding.
        mean, std = train[feats].mean(), train[feats].std()
        design = {s: np.column_stack([np.ones((data.data_set == s).sum()), (data[data.data_set == s][feats] - mean) / std])
                  for s in ("train", "test")}
        weights = np.linalg.lstsq(design["train"], train.price, rcond=None)[0]
        for side, x in design.items():
            price = data[data.data_set == side].price
            sse = ((x @ weights - price) ** 2).sum()
            want = (len(price), (sse / len(price)) ** 0.5, 1 - sse / ((price - price.mean()) ** 2).sum())
            assert got[name, side] == pytest.approx(want, rel=1e-6)
    assert got["m3", "train"][1] <= got["m2", "train"][1] <= got["m1", "train"][1]
    assert houses.compare_models(sales.where("data_set = 'test'"))[1].count() == 0
