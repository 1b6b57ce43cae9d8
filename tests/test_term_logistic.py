"""Logistic regression with the weights as a table."""

import math

import numpy as np

from tessera.models.term_logistic import fit_terms, predict_terms


def _tables(spark, docs):
    """(key, term, count) and (key, y) of {key: (label, {term: count})}."""
    counts = [(k, t, c) for k, (_, terms) in docs.items() for t, c in terms.items()]
    return (spark.createDataFrame(counts, "id string, term string, count long"),
            spark.createDataFrame([(k, y) for k, (y, _) in docs.items()], "id string, y int"))


def test_fit_is_the_least_loss(spark):
    rng = np.random.default_rng(3)
    # Made-up documents whose labels no plane tells apart; some have no terms at all.
    x = rng.poisson(0.7, (200, 4)).astype(float)
    y = (rng.random(200) < 1 / (1 + np.exp(-(x @ [1.0, -1.5, 0.3, 0.0] + 0.2)))).astype(int)
    docs = {str(i): (int(y[i]), {f"t{j}": int(x[i, j]) for j in range(4) if x[i, j]}) for i in range(200)}
    assert any(not terms for _, terms in docs.values())
    counts, labels = _tables(spark, docs)
    model = fit_terms(counts, labels, "id", max_iter=30, tolerance=1e-9)

    design, w = np.column_stack([np.ones(200), x]), np.zeros(5)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-design @ w))
        w -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (p - y))
    got = {r.term: r.weight for r in model.weights.collect()}
    assert np.allclose([model.intercept] + [got[f"t{j}"] for j in range(4)], w, atol=1e-3)
    assert all(a >= b for a, b in zip(model.losses, model.losses[1:]))

    chance = 1 / (1 + np.exp(-design @ w))
    scored = {r.id: r for r in predict_terms(model, counts, labels, "id").collect()}
    assert len(scored) == 200
    assert all(math.isclose(scored[str(i)].probability, chance[i], abs_tol=1e-3) for i in range(200))


def test_separable_and_single_labels(spark):
    docs = {"a": (1, {"good": 2, "the": 1}), "b": (1, {"good": 1}), "c": (0, {"bad": 1, "the": 1}), "d": (0, {"bad": 3})}
    counts, labels = _tables(spark, docs)
    model = fit_terms(counts, labels, "id")
    new, ids = _tables(spark, {"x": (1, {"good": 1, "unknown": 9}), "y": (0, {"bad": 1})})
    assert {r.id: r.prediction for r in predict_terms(model, new, ids, "id").collect()} == {"x": 1, "y": 0}

    for label in (0, 1):
        part = labels.where(f"y = {label}")
        only = fit_terms(counts, part, "id")
        assert only.weights.count() == 0
        assert {r.prediction for r in predict_terms(only, counts, part, "id").collect()} == {label}
    assert fit_terms(counts.limit(0), labels.limit(0), "id").weights.count() == 0


def test_documents_without_any_term(spark):
    counts, labels = _tables(spark, {"a": (1, {"x": 1}), "b": (1, {}), "c": (0, {})})
    model = fit_terms(counts.limit(0), labels, "id")
    assert math.isclose(model.intercept, math.log(2), abs_tol=1e-6)
