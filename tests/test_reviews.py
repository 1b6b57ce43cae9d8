"""Review labels, text features, vocabularies and classifiers."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import reviews as rv
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (rv.review_tokens, rv.REVIEW_TOKENS_SQL),
    (rv.review_stop_words_removed, rv.REVIEW_STOP_WORDS_REMOVED_SQL),
    (rv.review_punctuation_stripped, rv.REVIEW_PUNCTUATION_STRIPPED_SQL),
    (rv.review_rating_binarized, rv.REVIEW_RATING_BINARIZED_SQL),
    (rv.review_rating_labels, rv.REVIEW_RATING_LABELS_SQL),
    (rv.review_keyword_filter, rv.REVIEW_KEYWORD_FILTER_SQL),
    (rv.review_class_distribution, rv.REVIEW_CLASS_DISTRIBUTION_SQL),
    (rv.review_sentiment_by_product, rv.REVIEW_SENTIMENT_BY_PRODUCT_SQL),
    (rv.vocabulary_terms_job, rv.VOCABULARY_TERMS_SQL),
    (rv.review_keyword_counts, rv.REVIEW_KEYWORD_COUNTS_SQL),
    (rv.review_learned_vocabulary, rv.REVIEW_LEARNED_VOCABULARY_SQL),
    (rv.review_logistic_gradient, rv.REVIEW_LOGISTIC_GRADIENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-6)


def test_tokenize_small_rows(spark):
    from tessera.functions.text import tokenize

    # Made-up review texts for the test.
    texts = ["Great!  Zoë's a,b,c\tfine\n", "   ", "", None, "x y Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["great!", "zoë's", "a,b,c", "fine"], [], [], [], ["x y", "z"]]


def test_keyword_filter_is_exact(spark):
    from tessera.functions.text import keyword_filter

    texts = ["great Great great! love\tlove bad bad", None, "wow"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(keyword_filter("t")).collect()] == ["great bad bad", "", "wow"]


def test_stop_words_against_list(spark, odd_dir):
    from pyspark.ml.feature import StopWordsRemover

    from tessera.functions.text import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    stop = set(ENGLISH_STOP_WORDS)
    for r in rv.review_stop_words_removed(spark, odd_dir).collect():
        assert r.filtered == [t for t in r.raw if t.lower() not in stop]


def test_hashed_term_counts(spark):
    rows = [(1, "hello Hello  x", "n", 5), (2, None, "n", 1), (3, "", "n", 1)]
    got = rv.hashed_term_counts(spark.createDataFrame(rows, "review_id bigint, review string, name string, rating int"))
    # Buckets are MurmurHash3 (seed 42) of the token modulo 2^18.
    assert [(r["review_id"], r["count"]) for r in got.orderBy("count").collect()] == [(1, 1), (1, 2)]
    assert got.columns == ["review_id", "bucket", "count"] and dict(got.dtypes)["bucket"] == "int"


def test_split_is_repeatable_and_balanced(spark, sf_dir):
    a = rv.review_train_test_split(spark, sf_dir)
    b = rv.review_train_test_split(spark, sf_dir).repartition(3)
    ra = {r.review_id: r.side for r in a.collect()}
    assert ra == {r.review_id: r.side for r in b.collect()}
    n = len(ra)
    test = sum(1 for s in ra.values() if s == "test")
    assert abs(test - 0.2 * n) <= 3 * math.sqrt(n)


def test_keyword_classifier_invariants(spark, sf_dir):
    out = rv.keyword_sentiment_classifier(spark, sf_dir).collect()
    assert out
    by_text = {}
    for r in out:
        assert 0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5)
        assert r.cleansed and r.label in (0, 1)
        by_text.setdefault(r.cleansed, set()).add(round(r.probability, 12))
    assert all(len(v) == 1 for v in by_text.values())


def test_text_classifier_scores_unrated(spark, odd_dir):
    out = rv.review_text_classifier(spark, odd_dir)
    unrated = rv._reviews(spark, odd_dir).where(F.col("rating").isNull()).count()
    rows = out.collect()
    assert len(rows) == unrated
    assert all(0 < r.probability < 1 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_vocabulary_comparison_shape(spark, sf_dir):
    rows = {r.model: r for r in rv.vocabulary_comparison(spark, sf_dir).collect()}
    assert set(rows) == {"learned", "fixed"}
    assert rows["learned"].total == rows["fixed"].total > 0
    for r in rows.values():
        assert math.isclose(r.error_rate + r.accuracy, 1.0)


def test_handwritten_model_against_numpy(spark, sf_dir):
    import numpy as np

    vocab = [r.term for r in rv._vocabulary(spark, sf_dir).orderBy("position").collect()]
    docs = rv._reviews(spark, sf_dir).where("rating IS NOT NULL AND rating <> 3").collect()
    index = {t: i for i, t in enumerate(vocab)}
    X = np.zeros((len(docs), len(vocab) + 1))
    y = np.array([1.0 if d.rating >= 4 else 0.0 for d in docs])
    X[:, 0] = 1.0
    for r, d in enumerate(docs):
        clean = re.sub(r"[^A-Za-z0-9\s]", "", d.review or "", flags=re.ASCII).lower()
        for tok in re.split(r"[ \t\n\x0b\f\r]+", clean):
            if tok in index:
                X[r, index[tok] + 1] += 1
    w = np.zeros(len(vocab) + 1)
    lls = []
    for _ in range(10):
        s = X @ w
        lls.append(float(np.sum(y * s - np.maximum(s, 0) - np.log1p(np.exp(-np.abs(s))))))
        w = w + 1e-7 * X.T @ (y - 1 / (1 + np.exp(-s)))
    got = {r.position: r.weight for r in rv.handwritten_logistic_regression(spark, sf_dir).collect()}
    for j in range(1, len(vocab) + 1):
        assert math.isclose(got[j], w[j], rel_tol=1e-7, abs_tol=1e-15)
    trace = sorted(rv.logistic_log_likelihood_trace(spark, sf_dir).collect())
    assert [round(t.log_likelihood, 6) for t in trace] == [round(v, 6) for v in lls]
    ev = rv.handwritten_logistic_evaluation(spark, sf_dir).first()
    s = X @ w
    assert ev.total == len(docs) and ev.wrong == int(np.sum((s > 0).astype(int) != y))


def test_keyword_coefficients_match_predictions(spark, sf_dir):
    coef = {r.term: r.coefficient for r in rv.keyword_model_coefficients(spark, sf_dir).collect()}
    assert set(coef) == {"intercept", *rv.SENTIMENT_KEYWORDS}
    for r in rv.keyword_sentiment_classifier(spark, sf_dir).limit(50).collect():
        s = coef["intercept"] + sum(coef[t] for t in r.cleansed.split(" "))
        assert math.isclose(r.probability, 1 / (1 + math.exp(-s)), rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["tiny_dir", "sf_dir", "odd_dir"])
def test_telling_words_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rv.review_telling_words(spark, base), duckdb_rows(base, rv.REVIEW_TELLING_WORDS_SQL), rel=1e-9)


def test_telling_words_without_reviews(spark):
    rows = spark.createDataFrame([(1, "good", 5), (2, "good fine", 4), (3, None, 3)], "review_id int, review string, rating int")
    assert [(r.rank, r.term, r.leaning, r.score) for r in rv.telling_words(rows).collect()] == [(1, "fine", 0, 0.0), (2, "good", 0, 0.0)]
    assert rv.telling_words(rows.limit(0)).count() == 0
