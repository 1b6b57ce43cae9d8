"""Rating line parsing, summaries and the ALS recommender."""

import math

import pytest

from tessera.plans import ratings as rt
from tessera.sources.ratings import parse_rating_lines, rating_line_counts
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (rt.rating_lines_ingest, rt.RATING_LINES_INGEST_SQL),
    (rt.rating_value_distribution, rt.RATING_VALUE_DISTRIBUTION_SQL),
    (rt.rating_good_labels, rt.RATING_GOOD_LABELS_SQL),
    (rt.rating_item_mean_rmse, rt.RATING_ITEM_MEAN_RMSE_SQL),
    (rt.movie_similar_movies, rt.MOVIE_SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-6)


def test_small_lines(spark):
    lines = ["1::2::3.5::100", "1::2::3.5::100", "1::2::3.5::100\r", "3::4::7::1", "5::6::0.5::9::x",
             "user::movie::rating::timestamp", "", "7:: 8 ::4::1", "9::10::five::1", "0::1::1::1",
             "2147483648::1::1::1", "11::12::5.0::-3", "13,14,4,5"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_rating_lines(df)
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [(1, 2, 3.5, 100), (11, 12, 5.0, -3)]
    c = rating_line_counts(df).first()
    assert (c.lines, c.valid, c.repeated, c.invalid) == (13, 2, 2, 9)


def test_repeats_are_found_by_line_not_by_value(spark):
    lines = ["1::2::3.5::100", "1::2::3.50::100", "01::2::3.5::100", "1::2::3.5::100\r", "1::2::3.5::100", None, ""]
    rows = parse_rating_lines(spark.createDataFrame([(x,) for x in lines], "line string")).rows
    assert rows.columns == ["user_id", "movie_id", "rating", "ts"]
    assert [tuple(r) for r in rows.collect()] == [(1, 2, 3.5, 100)] * 3


def test_latest_rating_wins(spark):
    from tessera.sources.ratings import latest_rating_per_pair

    df = spark.createDataFrame([(1, 1, 2.0, 5), (1, 1, 4.0, 9), (1, 1, 3.0, 9), (2, 1, 1.0, 1)],
                               "user_id int, movie_id int, rating float, ts bigint")
    got = sorted(tuple(r) for r in latest_rating_per_pair(df).collect())
    assert got == [(1, 1, 4.0, 9), (2, 1, 1.0, 1)]


def test_repeated_and_odd_lines_count_once_per_pair(spark, tmp_path):
    # Made-up lines: repeats, a later rating of the same pair, a tie in time, and lines that are no ratings.
    lines = ["1::2::3.5::100", "1::2::3.5::100", "1::2::3.5::100\r", "1::2::3.50::100", "1::2::4::200",
             "1::3::2::5", "1::3::4::5", "2::2::1::7", None, "", "2::2::9::8", "a::b::c::d"]
    folder = str(tmp_path / "rating_lines.parquet")
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(folder)
    got = sorted(tuple(r) for r in rt.rating_value_distribution(spark, str(tmp_path)).collect())
    assert got == [(1.0, 1, 1 / 3), (4.0, 2, 2 / 3)]
    assert tuple(rt.rating_item_mean_rmse(spark, str(tmp_path)).first()) == (3, 2, pytest.approx(math.sqrt(1.5)))
    spark.createDataFrame([], "line string").write.mode("overwrite").parquet(folder)
    assert rt.rating_value_distribution(spark, str(tmp_path)).count() == 0


def test_als_reports(spark, sf_dir):
    rep = {r.split: r for r in rt.als_rmse_by_split(spark, sf_dir).collect()}
    total = rt.pairs(spark, sf_dir).count()
    assert rep["train"].rows + rep["test"].rows == total
    assert rep["train"].dropped == 0 and rep["test"].dropped >= 0
    assert rep["test"].scored + rep["test"].dropped == rep["test"].rows
    assert 0 <= rep["train"].rmse < rep["test"].rmse


def test_als_predictions_are_factor_products(spark, sf_dir):
    model, train, test, pred = rt.als_run(spark, sf_dir)
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    rows = pred.collect()
    assert rows and all(math.isfinite(r.prediction) for r in rows)
    for r in rows[:200]:
        dot = sum(a * b for a, b in zip(users[r.user_id], items[r.movie_id]))
        assert math.isclose(r.prediction, dot, rel_tol=1e-4, abs_tol=1e-4)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_line_counts_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rt.rating_line_counts_job(spark, base), duckdb_rows(base, rt.RATING_LINE_COUNTS_SQL))


def test_als_factors_reproduce_predictions(spark, odd_dir):
    factors = {(r.side, r.id): r.factors for r in rt.als_factors(spark, odd_dir).collect()}
    assert all(len(v) == 10 for v in factors.values())
    for r in rt.als_recommender(spark, odd_dir).limit(100).collect():
        dot = sum(a * b for a, b in zip(factors[("user", r.user_id)], factors[("movie", r.movie_id)]))
        assert math.isclose(r.prediction, dot, rel_tol=1e-4, abs_tol=1e-4)


def test_new_files_are_seen_by_the_next_query(spark, tmp_path):
    # Made-up ratings: every user rates every movie of its half.
    folder = tmp_path / "rating_lines.parquet"

    def add(first):
        lines = [(f"{u}::{m}::{1 + (u + m) % 5}::978300760",) for u in range(first, first + 12) for m in range(1, 9)]
        spark.createDataFrame(lines, "line string").write.mode("append").parquet(str(folder))

    def rows():
        return rt.rating_good_labels(spark, str(tmp_path)).count()

    add(1)
    assert rt.als_factors(spark, str(tmp_path)).count() == 20 and rows() == 96
    add(20)
    assert rows() == 192


@pytest.mark.parametrize("block", [3, 1024])
def test_recommendations_are_the_best_unrated(spark, block):
    import numpy as np

    from tessera.models import recommend

    # Made-up ratings: user 1 rated all movies but two, user 9 rated every movie.
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 9) for m in range(30) if (m * 7 + u) % (u + 1) == 0 or u == 1 and m > 1]
    rows += [(9, m, 3.0) for m in range(30)]
    rated = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    model = recommend.fit_als(rated)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    movies = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    got = {}
    for r in recommend.recommend_unrated(model, rated, k=4, block=block).collect():
        got.setdefault(r.user_id, {})[r["rank"]] = (r.movie_id, r.prediction)
    seen = {(u, m) for u, m, _ in rows}
    for u, factors in users.items():
        open_ = sorted((float(factors @ f) for m, f in movies.items() if (u, m) not in seen), reverse=True)[:4]
        mine = got.get(u, {})
        assert sorted(mine) == list(range(1, len(open_) + 1))
        assert all((u, m) not in seen for m, _ in mine.values())
        assert np.allclose([mine[i + 1][1] for i in range(len(open_))], open_, atol=1e-4)
    assert 9 not in got


def test_held_out_hits(spark):
    from tessera.models import recommend

    # Made-up ratings; user 90 has one rating only, user 91 likes nothing, movie 500 has a single rating.
    rows = [(u, m, float((u * m) % 5 + 1), (u * 31 + m * 17) % 7) for u in range(1, 25) for m in range(40) if (u * m + u) % 3]
    rows += [(90, 1, 5.0, 1), (91, 1, 2.0, 1), (91, 2, 1.0, 1), (92, 500, 5.0, 9), (92, 3, 5.0, 1)]
    rated = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts bigint")
    by_user = {}
    for u, m, r, ts in rows:
        by_user.setdefault(u, []).append((ts, m, r))
    held = {u: max((ts, m) for ts, m, r in seen if r >= 4)[1] for u, seen in by_user.items()
            if len(seen) > 1 and any(r >= 4 for _, _, r in seen)}
    train = [(u, m, r) for u, m, r, _ in rows if held.get(u) != m]
    n = {}
    for _, m, _ in train:
        n[m] = n.get(m, 0) + 1
    model = recommend.fit_als(spark.createDataFrame(train, "user_id int, movie_id int, rating float"))
    users = {r.id: r.features for r in model.userFactors.collect()}
    movies = {r.id: r.features for r in model.itemFactors.collect()}
    popular = modelled = 0
    for u, m in held.items():
        own = {x for v, x, _ in train if v == u}
        free = [x for x in n if x not in own]
        popular += m in sorted(free, key=lambda x: (-n[x], x))[:5]
        modelled += m in sorted(free, key=lambda x: -sum(a * b for a, b in zip(users[u], movies[x])))[:5]
    got = recommend.held_out_hits(rated, k=5).first()
    assert (got.users, got.popular_hits) == (len(held), popular) and 0 < popular < len(held)
    assert abs(got.model_hits - modelled) <= 1  # the fit's sums depend on the order of rows
    assert got.model_rate == got.model_hits / got.users and got.popular_rate == popular / len(held)
    none = recommend.held_out_hits(rated.where("user_id > 89 AND user_id < 92")).first()
    assert tuple(none) == (0, 0, 0, None, None)


def test_similar_items_in_several_blocks(spark):
    from tessera.models.recommend import similar_items

    # Made-up ratings; user 1 rated everything, user 50 gives every movie the same.
    rows = [(u, m, float((u * m + m) % 5 + 1)) for u in range(1, 40) for m in range(30) if u == 1 or (u + m) % 3]
    rows += [(50, m, 4.0) for m in range(30)] + [(50, 99, 4.0)]
    rated = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    one = {(r.movie_id, r["rank"]): (r.similar_movie_id, round(r.score, 9)) for r in similar_items(rated, 5).collect()}
    many = {(r.movie_id, r["rank"]): (r.similar_movie_id, round(r.score, 9))
            for r in similar_items(rated, 5, block=7, rows_per_task=50).collect()}
    assert one == many and len(one) > 100 and not any(m == 99 for m, _ in one)
    assert similar_items(rated.limit(0)).count() == 0


def test_summed_products_in_several_parts():
    import numpy as np

    from tessera.models.recommend import _summed_products

    # Made-up values of 3,000 users for 40 and 50 items: more products than are formed at a time.
    g = np.random.default_rng(1)
    dense = [g.normal(size=(3000, n)) * (g.random((3000, n)) < 0.9) for n in (40, 50)]
    users, rows = zip(*(np.nonzero(d) for d in dense))
    total = _summed_products(list(rows), list(users), [d[d != 0] for d in dense], (40, 50))
    assert np.allclose(total, dense[0].T @ dense[1])
