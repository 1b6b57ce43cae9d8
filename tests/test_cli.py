"""Standalone jobs over raw files staged from the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera import cli
from tessera.plans import biographies, houses, reviews
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, odd_dir, tmp_path_factory):
    """Raw input files written from the odd tables: text lines and CSV with headers."""
    root = tmp_path_factory.mktemp("raw")
    read_table(spark, odd_dir, "bank_lines").select("line").coalesce(2).write \
        .option("lineSep", "\n").text(str(root / "bank"))
    read_table(spark, odd_dir, "rating_lines").select("line").coalesce(2).write \
        .option("lineSep", "\n").text(str(root / "ratings"))
    bios = read_table(spark, odd_dir, "biographies").select(
        F.col("uri").alias("_c0"), F.col("name").alias("_c1"), F.col("text").alias("_c2"))
    bios.coalesce(1).write.option("header", True).option("escape", '"').csv(str(root / "bios"))
    for name in ["house_sales", "loan_applications", "profit_points"]:
        read_table(spark, odd_dir, name).coalesce(2).write.option("header", True).csv(str(root / name))
    vocab = read_table(spark, odd_dir, "vocabulary_lines").orderBy("line_no").select("term").collect()
    (root / "vocab.txt").write_text("\n".join(r.term for r in vocab))
    return root


def test_ratings_ingest_job(spark, raw, tmp_path):
    out = cli.main(["ratings-ingest", "--input", str(raw / "ratings"), "--output", str(tmp_path)])
    assert out["lines"] == out["valid"] + out["repeated"] + out["invalid"]
    assert spark.read.parquet(str(tmp_path / "ratings")).count() == out["valid"]


def test_bio_tfidf_job(spark, odd_dir, raw, tmp_path):
    out = cli.main(["bio-tfidf", "--input", str(raw / "bios"), "--output", str(tmp_path)])
    assert out["rows"] == biographies.bio_tf_idf(spark, odd_dir).count()


def test_house_validate_job(spark, odd_dir, raw, tmp_path):
    out = cli.main(["house-validate", "--input", str(raw / "house_sales"), "--output", str(tmp_path)])
    assert out["kept"] == houses.house_sales_validation(spark, odd_dir).count()
    assert out["kept"] + out["rejected"] == out["distinct_rows"] <= out["read"]


@pytest.fixture(scope="module")
def reviews_csv(spark, odd_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("reviews") / "csv"
    read_table(spark, odd_dir, "product_reviews").coalesce(1).write.option("header", True) \
        .option("escape", '"').csv(str(path))
    return str(path)


def test_house_regression_jobs(spark, odd_dir, raw, tmp_path):
    one = cli.main(["house-simple-regression", "--input", str(raw / "house_sales"), "--output", str(tmp_path / "s")])
    want = houses.simple_house_regression(spark, odd_dir).first().asDict()
    assert one.keys() == want.keys()
    assert all(math.isclose(one[k], want[k], rel_tol=1e-9) for k in want)
    cli.main(["house-multiple-regression", "--input", str(raw / "house_sales"), "--output", str(tmp_path / "m")])
    got = spark.read.parquet(str(tmp_path / "m" / "test_predictions"))
    assert got.count() == houses.multiple_house_predictions(spark, odd_dir).count()


def test_review_classifier_jobs(spark, odd_dir, reviews_csv, tmp_path):
    out = cli.main(["keyword-classifier", "--input", reviews_csv, "--output", str(tmp_path / "k")])
    assert out["test_rows"] == reviews.keyword_sentiment_classifier(spark, odd_dir).count() > 0
    out = cli.main(["vocabulary-comparison", "--input", reviews_csv, "--output", str(tmp_path / "v")])
    assert {m["model"] for m in out["models"]} == {"learned", "fixed"}
    out = cli.main(["cross-validation", "--input", reviews_csv, "--output", str(tmp_path / "c")])
    assert all(0.5 < m["mean_auc"] <= 1 for m in out["mean_auc"])


def test_saved_chain_scores_a_later_batch(spark, odd_dir, reviews_csv, tmp_path):
    cli.main(["text-classifier", "--input", reviews_csv, "--output", str(tmp_path / "fit")])
    out = cli.main(["review-scores", "--input", reviews_csv, "--input2", str(tmp_path / "fit" / "text_chain"),
                    "--output", str(tmp_path / "later")])
    scores = {r.review_id: r.probability for r in spark.read.parquet(str(tmp_path / "later" / "scores")).collect()}
    assert out["scored"] == len(scores) == reviews._reviews(spark, odd_dir).count()
    first = spark.read.parquet(str(tmp_path / "fit" / "predictions")).collect()
    assert first and all(math.isclose(scores[r.review_id], r.probability, rel_tol=1e-12) for r in first)


def test_bio_clusters_job(spark, odd_dir, raw, tmp_path):
    out = cli.main(["bio-clusters", "--input", str(raw / "bios"), "--output", str(tmp_path)])
    assert sum(s["count"] for s in out["sizes"]) == biographies._docs(spark, odd_dir).count()


def test_loan_risk_tree_job(spark, raw, tmp_path):
    from pyspark.ml import PipelineModel

    from tessera.plans import loans

    out = cli.main(["loan-risk-tree", "--input", str(raw / "loan_applications"), "--output", str(tmp_path)])
    assert out["train"]["error_rate"] < 0.5 and out["test"]["total"] > 0
    tree = PipelineModel.load(str(tmp_path / "risk_tree"))
    unseen = spark.createDataFrame([(None,) * 12], ", ".join(
        f"{c} {'string' if c in ('grade', 'sub_grade', 'home_ownership', 'purpose', 'term') else 'double'}"
        for c in loans.RISK_FEATURES))
    assert 0 <= loans.score_loans(tree, unseen).first()["probability"] <= 1


def test_recommendations_job(spark, raw, tmp_path):
    out = cli.main(["movie-recommendations", "--input", str(raw / "ratings"), "--output", str(tmp_path)])
    assert out["recommendations"] > 0
    assert cli.main(["similar-movies", "--input", str(raw / "ratings"), "--output", str(tmp_path)])["similar_movies"] > 0


def test_readings_publish_job(spark, odd_dir, tmp_path):
    cli.main(["readings-publish", "--input", f"{odd_dir}/reading_messages.parquet", "--output", str(tmp_path)])
    got = spark.read.parquet(str(tmp_path / "published"))
    assert got.select("key").distinct().count() == read_table(spark, odd_dir, "reading_messages").count()


def test_profit_and_loan_jobs(spark, raw, tmp_path):
    last = cli.main(["profit-descent", "--input", str(raw / "profit_points"), "--output", str(tmp_path / "p")])
    assert last["step"] == 1500 and math.isfinite(last["theta1"])
    loans = cli.main(["loan-features", "--input", str(raw / "loan_applications"), "--output", str(tmp_path / "l")])
    assert loans["loans"] > 0


def test_handwritten_job_reads_plain_word_list(spark, odd_dir, raw, tmp_path):
    reviews_csv = tmp_path / "reviews"
    read_table(spark, odd_dir, "product_reviews").coalesce(1).write.option("header", True) \
        .option("escape", '"').csv(str(reviews_csv))
    out = cli.main(["handwritten-logistic", "--input", str(reviews_csv), "--input2", str(raw / "vocab.txt"),
                    "--output", str(tmp_path / "o")])
    got = {r.term: r.weight for r in spark.read.parquet(str(tmp_path / "o" / "term_weights")).collect()}
    want = {r.term: r.weight for r in reviews.handwritten_logistic_regression(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[t], want[t], rel_tol=1e-9, abs_tol=1e-18) for t in got)
    assert len(out["log_likelihood"]) == 10


def test_text_classifier_chain_reloads(spark, odd_dir, tmp_path):
    from pyspark.ml import PipelineModel

    reviews_csv = tmp_path / "reviews"
    read_table(spark, odd_dir, "product_reviews").coalesce(1).write.option("header", True) \
        .option("escape", '"').csv(str(reviews_csv))
    cli.main(["text-classifier", "--input", str(reviews_csv), "--output", str(tmp_path / "o")])
    chain = PipelineModel.load(str(tmp_path / "o" / "text_chain"))
    unrated = reviews._reviews(spark, odd_dir).where(F.col("rating").isNull())
    again = {r.review_id: r.probability
             for r in chain.transform(unrated).select("review_id", "probability").collect()}
    saved = {r.review_id: r.probability for r in spark.read.parquet(str(tmp_path / "o" / "predictions")).collect()}
    assert saved.keys() == again.keys()
    assert all(math.isclose(saved[k], again[k][1], rel_tol=1e-12) for k in saved)


def test_als_job_keeps_factors(spark, raw, tmp_path):
    from pyspark.ml.recommendation import ALSModel

    out = cli.main(["als", "--input", str(raw / "ratings"), "--output", str(tmp_path)])
    splits = {s["split"]: s for s in out["splits"]}
    assert splits["train"]["dropped"] == 0 and splits["test"]["rows"] > 0
    model = ALSModel.load(str(tmp_path / "als_model"))
    assert model.userFactors.count() > 0 and model.rank == 10


def test_readings_stream_job(spark, odd_dir, tmp_path):
    from tessera.plans.readings import current_usage
    from tests.conftest import assert_same_rows

    msgs = tmp_path / "messages"
    read_table(spark, odd_dir, "reading_messages").coalesce(2).write.parquet(str(msgs))
    out = cli.main(["readings-stream", "--input", str(msgs), "--input2", f"{odd_dir}/power_usage.parquet",
                    "--output", str(tmp_path / "o")])
    from tessera.streaming import readings as rd

    table = rd.read_keyed_table(spark, str(tmp_path / "o" / "usage"))
    assert out["locations"] == table.count()
    assert_same_rows(table, [tuple(r) for r in current_usage(spark, odd_dir).collect()], rel=1e-9)

    out = cli.main(["readings-stream", "--input", str(msgs), "--input2", f"{odd_dir}/power_usage.parquet",
                    "--output", str(tmp_path / "text"), "--as-text"])
    assert out["locations"] == table.count()
    out = cli.main(["readings-totals", "--input", str(msgs), "--output", str(tmp_path / "totals")])
    assert out["locations"] == table.where("last_batch is not null").count()
