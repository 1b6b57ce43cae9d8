"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from tessera.plans import biographies, loans, profit, ratings, reviews


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(profit.profit_cost_gradient(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(x1), IsNotNull(y)]" in plan
    assert "ReadSchema: struct<x1:double,y:double>" in plan
    plan = _plan(loans.loan_signed_labels(spark, sf_dir))
    assert "ReadSchema: struct<id:bigint,bad_loans:int>" in plan


def test_hot_group_aggregates_partially_before_shuffle(spark, sf_dir):
    # The tree form lists operators top down: the shuffle on name sits above
    # the partial aggregate that feeds it.
    plan = _plan(reviews.review_sentiment_by_product(spark, sf_dir), mode="simple")
    shuffle = plan.index("Exchange hashpartitioning(name")
    assert plan.index("partial_count", shuffle) > shuffle


def test_per_group_top_k_is_limited_before_shuffle(spark, sf_dir):
    docs = biographies._docs(spark, sf_dir)
    assigned = biographies.fit_clusters(docs)
    plan = _plan(biographies.cluster_topics(docs, assigned))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reviews_are_filtered_and_projected_before_copies_are_dropped(spark, sf_dir):
    labels = _plan(reviews.review_rating_labels(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(rating)]" in labels
    counts = _plan(reviews.review_class_distribution(spark, sf_dir), mode="simple")
    shuffled = counts[:counts.rindex("Exchange")]
    assert "review#" not in shuffled and "name#" not in shuffled


def test_movie_means_shuffle_ratings_by_pair_only(spark, sf_dir):
    plan = _plan(ratings.rating_item_mean_rmse(spark, sf_dir), mode="simple")
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert plan.count("Exchange hashpartitioning(") == 2  # the other one holds a row per movie and task


def test_rating_counts_do_not_shuffle_line_texts(spark, sf_dir):
    plan = _plan(ratings.rating_value_distribution(spark, sf_dir), mode="simple")
    assert "Exchange hashpartitioning(user_id" in plan and "clean#" not in plan


def test_similar_items_gather_ratings_once_per_chunk(spark, monkeypatch):
    from tessera.models import recommend

    stored, store = [], recommend.cut_lineage
    monkeypatch.setattr(recommend, "cut_lineage", lambda df: stored.append(_plan(df, mode="simple")) or store(df))
    # Made-up ratings of 30 movies in several chunks.
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 20) for m in range(30)]
    rated = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    assert recommend.similar_items(rated, block=7, rows_per_task=50).count() > 0
    chunks, = (plan for plan in stored if "collect_list" in plan)
    assert "Exchange" not in chunks[:chunks.index("collect_list")]
