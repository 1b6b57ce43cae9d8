"""Biography weights, similarity, neighbours and clusters."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import biographies as bio
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (bio.bio_tf_idf, bio.BIO_TF_IDF_SQL),
    (bio.bio_tfidf_lookup, bio.BIO_TFIDF_LOOKUP_SQL),
    (bio.bio_pair_similarity, bio.BIO_PAIR_SIMILARITY_SQL),
    (bio.bio_nearest_neighbour, bio.BIO_NEAREST_NEIGHBOUR_SQL),
    (bio.bio_top_k_neighbours, bio.BIO_TOP_K_NEIGHBOURS_SQL),
    (bio.bio_named_neighbours, bio.BIO_NAMED_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-9)


def _rank_order(row):
    """Neighbours by falling score; scores within a relative 1e-9 of a group's best go by uri."""
    rest, out = sorted(row, key=lambda d: (-row[d], d)), []
    while rest:
        tied = [d for d in rest if row[d] >= row[rest[0]] * (1 - 1e-9)]
        out += sorted(tied)
        rest = rest[len(tied):]
    return out


def _brute_scores(spark, base):
    w = defaultdict(dict)
    for r in bio.bio_tf_idf(spark, base).collect():
        if r.weight > 0:
            w[r.uri][r.term] = r.weight
    docs = sorted(bio._docs(spark, base).select("uri").toPandas()["uri"])
    scores = {}
    for q in docs:
        row = {}
        for d in docs:
            if d == q:
                continue
            s = sum(v * w[d].get(t, 0.0) for t, v in w[q].items())
            if s > 0:
                row[d] = s
        scores[q] = row
    return scores


@pytest.fixture(scope="module")
def brute(spark, odd_dir):
    return _brute_scores(spark, odd_dir)


def test_top_k_matches_brute_force(spark, odd_dir, brute):
    got = defaultdict(list)
    for r in bio.top_k_neighbours(bio._docs(spark, odd_dir), k=5, offset=1).collect():
        got[r.uri].append((r.rank, r.neighbour_uri, r.score))
    for q, row in brute.items():
        want = [(i + 2, d, row[d]) for i, d in enumerate(_rank_order(row)[1:6])]
        have = sorted(got.get(q, []))
        assert [(a, b) for a, b, _ in have] == [(a, b) for a, b, _ in want], q
        assert all(math.isclose(x[2], y[2], rel_tol=1e-9) for x, y in zip(have, want))


def test_nearest_neighbour_never_self(spark, odd_dir, brute):
    rows = bio.bio_nearest_neighbour(spark, odd_dir).collect()
    assert all(r.uri != r.neighbour_uri and r.score > 0 for r in rows)
    assert len(rows) == sum(1 for v in brute.values() if v)


@pytest.mark.parametrize("share", [0.9, 0.5])
def test_share_of_the_best_score_is_kept(spark, odd_dir, brute, share):
    rows = bio.top_k_neighbours(bio._docs(spark, odd_dir), k=1, share=share).collect()
    assert {r.uri for r in rows} == {q for q, row in brute.items() if row} and len(rows) == len({r.uri for r in rows})
    for r in rows:
        assert r.uri != r.neighbour_uri and math.isclose(r.score, brute[r.uri][r.neighbour_uri], rel_tol=1e-9)
        assert r.score >= share * max(brute[r.uri].values()) * (1 - 1e-9)


def test_approx_finds_near_best(spark, odd_dir, brute):
    rows = bio.bio_nearest_neighbour_approx(spark, odd_dir).collect()
    assert {r.uri for r in rows} == {q for q, row in brute.items() if row} and len(rows) == len({r.uri for r in rows})
    assert all(r.uri != r.neighbour_uri and math.isclose(r.score, brute[r.uri][r.neighbour_uri], rel_tol=1e-9) for r in rows)
    near = sum(r.score >= 0.9 * max(brute[r.uri].values()) for r in rows)
    assert near >= 0.95 * len(rows)


def test_index_reaches_every_document_with_a_shared_word(spark):
    from tessera.models.similarity import near_neighbours

    # Made-up weights: one word in all documents, words of one document only, and a pair with a light shared word.
    rows = [(f"d{i:02}", "all", 1.0 + i / 100) for i in range(50)] + [(f"d{i:02}", f"own{i}", 9.0) for i in range(50)]
    rows += [("x", "rare", 0.1), ("y", "rare", 0.2), ("z", "alone", 5.0), ("v", "all", 0.0)]
    weights = spark.createDataFrame(rows, "id string, term string, weight double")
    got = {r.id: r for r in near_neighbours(weights, "id", terms=1, heaviest=2, rescored=1).collect()}
    assert set(got) == {f"d{i:02}" for i in range(50)} | {"x", "y"}
    assert got["x"].neighbour == "y" and got["d49"].neighbour == "d48"
    assert all(got[f"d{i:02}"].neighbour == "d49" for i in range(49))
    assert near_neighbours(weights.limit(0), "id").count() == 0


def test_neighbours_of_long_short_and_equal_documents(spark):
    # Made-up texts: copies that tie, one very long text, one without shared words, an empty and a null one.
    texts = {"a": "red fox", "b": "red fox", "c": "red fox", "d": "blue fox", "e": "alone", "f": "", "g": None,
             "h": "red blue green " * 400, "i": "green tea", "j": "green tea leaf"}
    docs = spark.createDataFrame(list(texts.items()), "uri string, text string")
    n = len(texts)
    counts = {d: {w: (t or "").split().count(w) for w in set((t or "").split())} for d, t in texts.items()}
    idf = {w: math.log((n + 1) / (sum(w in c for c in counts.values()) + 1)) for c in counts.values() for w in c}
    for k, offset in ((1, 0), (3, 0), (2, 2), (20, 0)):
        got = {(r.uri, r.rank): r.neighbour_uri for r in bio.top_k_neighbours(docs, k, offset).collect()}
        want = {}
        for q in texts:
            row = {d: sum(c * counts[d].get(w, 0) * idf[w] ** 2 for w, c in counts[q].items()) for d in texts if d != q}
            order = _rank_order({d: s for d, s in row.items() if s > 0})
            want |= {(q, i + 1): d for i, d in enumerate(order) if offset <= i < offset + k}
        assert got == want


def _made_up_weights(spark):
    """Made-up documents of very different length, with copies that tie: a weight table and all positive scores."""
    g = np.random.default_rng(5)
    rows = {f"d{i:03}": {f"t{t}": float(g.integers(1, 9) * (30 if i % 40 == 0 else 1)) for t in set(g.integers(0, 60, 12))} for i in range(200)}
    rows |= {f"copy{i}": dict(rows["d007"]) for i in range(9)} | {f"long{i}": dict(rows["d040"]) for i in range(9)}
    scores = {a: {b: s for b in rows if a != b and (s := sum(w * rows[b].get(t, 0.0) for t, w in rows[a].items()))} for a in rows}
    table = [(d, t, w) for d, terms in rows.items() for t, w in terms.items()]
    return spark.createDataFrame(table, "uri string, term string, weight double"), scores


def test_nearest_in_several_chunks(spark):
    from tessera.models.similarity import top_neighbours

    weights, scores = _made_up_weights(spark)
    got = {r.uri: (r.neighbour, r.score) for r in top_neighbours(weights, "uri", chunk=5000).collect()}
    assert got == {d: (_rank_order(row)[0], max(row.values())) for d, row in scores.items() if row}
    assert top_neighbours(weights.limit(0), "uri").count() == 0


def test_top_k_in_several_chunks(spark):
    from tessera.models.similarity import top_neighbours

    weights, scores = _made_up_weights(spark)
    for k, offset in ((5, 0), (3, 2)):
        got = {(r.uri, r["rank"]): r.neighbour for r in top_neighbours(weights, "uri", k, offset, chunk=5000).collect()}
        assert got == {(d, i + 1): other for d, row in scores.items()
                       for i, other in enumerate(_rank_order(row)[:offset + k]) if i >= offset}


def test_asked_documents_in_several_chunks(spark):
    from tessera.models.similarity import top_neighbours

    weights, scores = _made_up_weights(spark)
    names = ["d001", "d040", "copy3", "unknown"]
    asked = spark.createDataFrame([(d,) for d in names + names], "uri string")
    got = {r.uri: r.neighbour for r in top_neighbours(weights, "uri", asked=asked, chunk=5000).collect()}
    assert got == {d: _rank_order(scores[d])[0] for d in names[:3]}


def test_a_task_passes_on_the_best_of_all_its_chunks():
    import pandas as pd

    from tessera.models.similarity import _best_of_chunks

    # Made-up chunks of one-word documents: a weight is a score, and d0 to d2 tie.
    def pair(others):
        return {"a_keys": np.array(["q", "d1"], object), "a_sizes": np.array([1, 1]), "a_terms": np.array(["x", "x"], object),
                "a_weights": np.array([1.0, 1.0]), "b_keys": np.array(list(others), object), "b_sizes": np.ones(len(others), int),
                "b_terms": np.array(["x"] * len(others), object), "b_weights": np.array(list(others.values()))}

    chunks = [{"d2": 3.0, "e": 1.0, "f": 2.0}, {"d1": 3.0, "g": 2.5}, {"h": 9.0, "d0": 3.0, "i": 0.5}]
    frames = [pd.DataFrame([pair(chunks[0]), pair(chunks[1])]), pd.DataFrame([pair(chunks[2])])]
    found = pd.concat(_best_of_chunks("uri", 2)(iter(frames)))
    got = {u: sorted(zip(rows["neighbour"], rows["score"])) for u, rows in found.groupby("uri")}
    assert got == {"q": [("d0", 3.0), ("d1", 3.0), ("h", 9.0)], "d1": [("d0", 3.0), ("d2", 3.0), ("h", 9.0)]}


def test_documents_without_words_or_key_count(spark):
    from tessera.models.similarity import numbered_documents, tf_idf

    # Made-up rows.
    docs = spark.createDataFrame([("b", "x y x"), ("a", "x"), (None, "y z"), ("c", ""), ("d", None)], "uri string, text string")
    numbers, counted = numbered_documents(docs, "uri", "text")
    assert [r.uri for r in numbers.orderBy("number").collect()] == [None, "a", "b", "c", "d"]
    weights = tf_idf(counted, "number", "words", numbers.count()).join(numbers, "number", "left")
    got = {(r.uri, r.term): (r.tf, r.df, r.weight) for r in weights.collect()}
    assert got == {(r.uri, r.term): (r.tf, r.df, r.weight) for r in tf_idf(docs, "uri", "text").collect()} and len(got) == 5


def test_only_asked_documents_are_passed_on(spark, monkeypatch):
    from tessera.models import similarity as sim

    weights, _ = _made_up_weights(spark)
    kept, stored = {}, sim.stored
    monkeypatch.setattr(sim, "stored", lambda df, label, **options: kept.setdefault(label, []).append(stored(df, label, **options)) or kept[label][-1])
    asked = spark.createDataFrame([("d001",), ("d001",), ("copy3",)], "uri string")
    assert sim.top_neighbours(weights, "uri", asked=asked, chunk=5000).count() == 2
    assert kept["asked-keys"][0].count() == 2
    assert all({k for r in chunks.collect() for k in r.a_keys} <= {"d001", "copy3"} for chunks in kept["open-chunks"])


def test_exact_scores_of_joined_documents():
    import pandas as pd

    from tessera.models.similarity import _exact_scores

    rows = pd.DataFrame({"uri": ["a", "a", "b"], "neighbour": ["b", "c", "c"],
                         "_terms": [np.array(["x", "y"], object)] * 2 + [np.array(["y"], object)],
                         "_weights": [np.array([2.0, 3.0])] * 2 + [np.array([5.0])],
                         "_other_terms": [np.array(["y"], object), *[np.array(["z", "x"], object)] * 2],
                         "_other_weights": [np.array([5.0]), *[np.array([1.0, 7.0])] * 2]})
    found = list(_exact_scores("uri")(iter([rows.iloc[:0], rows])))
    assert [list(f["score"]) for f in found] == [[15.0, 14.0, 0.0]]


def _vectors(weights):
    """Dense rows by uri, for brute-force distances."""
    rows = weights.collect()
    at = {t: i for i, t in enumerate(sorted({r.term for r in rows}))}
    out = {}
    for r in rows:
        out.setdefault(r.uri, np.zeros(len(at)))[at[r.term]] = r.weight
    return out, len(at)


@pytest.mark.parametrize(("folder", "k"), [("sf_dir", 3), ("odd_dir", 7)])
def test_every_document_is_nearest_to_its_own_centre(spark, request, folder, k):
    docs = bio._docs(spark, request.getfixturevalue(folder))
    clusters = {r.uri: r.cluster for r in bio.fit_clusters(docs, k).collect()}
    assert len(clusters) == docs.count() and set(clusters.values()) == set(range(k))
    vectors, size = _vectors(bio.weights_of(docs))
    own = {u: vectors.get(u, np.zeros(size)) for u in clusters}
    centres = [np.mean([own[u] for u, c in clusters.items() if c == i], axis=0) for i in range(k)]
    for u, c in clusters.items():
        distances = [float(np.sum((own[u] - m) ** 2)) for m in centres]
        assert distances[c] <= min(distances) * (1 + 1e-6)


def test_clusters_of_few_distinct_vectors(spark):
    from tessera.models.clustering import k_means

    rows = [("a", "x", 1.0), ("b", "x", 1.0), ("c", "y", 2.0)]
    keys = spark.createDataFrame([(k,) for k in "abcd"], "uri string")
    found = {r.uri: r.cluster for r in k_means(spark.createDataFrame(rows, "uri string, term string, weight double"), keys, "uri", 5).collect()}
    assert found["a"] == found["b"] and len({found["a"], found["c"], found["d"]}) == 3
    assert k_means(spark.createDataFrame([], "uri string, term string, weight double"), keys.limit(0), "uri", 2).count() == 0


def test_cluster_topics_shape(spark, sf_dir):
    rows = bio.bio_cluster_topics(spark, sf_dir).collect()
    sizes = {r.cluster: r.size for r in rows}
    assert sum(sizes.values()) == bio._docs(spark, sf_dir).count()
    for c in sizes:
        ranks = sorted((r.rank, -r.mean_weight) for r in rows if r.cluster == c)
        assert [x[0] for x in ranks] == list(range(1, 11))
        assert [x[1] for x in ranks] == sorted(x[1] for x in ranks)


def test_cluster_centres_are_member_means(spark, odd_dir):
    from collections import defaultdict

    docs = bio._docs(spark, odd_dir)
    assigned = bio.fit_clusters(docs)
    centres = defaultdict(dict)
    for r in bio.cluster_centres(docs, assigned).collect():
        centres[r.cluster][r.term] = r.weight
    members = defaultdict(list)
    for r in assigned.collect():
        members[r.cluster].append(r.uri)
    w = defaultdict(dict)
    for r in bio.bio_tf_idf(spark, odd_dir).collect():
        w[r.uri][r.term] = r.weight
    for c, uris in members.items():
        for term, value in list(centres[c].items())[:50]:
            mean = sum(w[u].get(term, 0.0) for u in uris) / len(uris)
            assert math.isclose(value, mean, rel_tol=1e-6, abs_tol=1e-9)
