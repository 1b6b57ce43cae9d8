"""Standalone jobs: ``python -m tessera <job> --input PATH [--input2 PATH] --output PATH``.

Each job reads raw files the way they are delivered (text lines, CSV with a
header, Parquet message files), runs one of the library's plans on Spark and
writes its results, rejects and fitted models under ``--output``. A short
JSON summary (counts, metrics) is printed at the end.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import build_session


def _write(df: DataFrame, path: str) -> None:
    """Write Parquet; an existing output is an error, never replaced."""
    df.write.mode("error").parquet(path)


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


# --- bank -------------------------------------------------------------------------------

def bank_ingest_job(spark: SparkSession, args) -> dict:
    """Bank files as text lines -> customers, rejects and the age summaries."""
    from tessera.plans import bank
    from tessera.sources.tables import read_text_lines

    parsed = bank.ingest(spark, read_text_lines(spark, args.input))
    _write(parsed.rows, f"{args.output}/customers")
    _write(parsed.rejects, f"{args.output}/rejects")
    customers = spark.table(bank.BANK_VIEW)
    _write(bank.age_histogram(spark, customers, args.bound), f"{args.output}/age_histogram")
    _write(bank.marital_histogram(spark, customers, args.marital), f"{args.output}/marital_histogram")
    return _rows(bank.row_counts(customers, args.bound))[0]


def bank_export_job(spark: SparkSession, args) -> dict:
    """Bank files as text lines -> cleaned customers written as ';'-separated files."""
    from tessera.plans import bank
    from tessera.sources.tables import read_text_lines

    parsed = bank.ingest(spark, read_text_lines(spark, args.input), view=None)
    back = bank.export_customers(spark, parsed.rows, f"{args.output}/customers_text",
                                 with_education=not args.without_education)
    return {"written": back.count()}


# --- loans and houses ---------------------------------------------------------------

def loan_features_job(spark: SparkSession, args) -> dict:
    """Every CSV file of the loan folder (header, inferred types) -> modelling table."""
    from tessera.plans import loans
    from tessera.sources.delimited import read_csv_inferred

    table = loans.feature_table(read_csv_inferred(spark, args.input))
    _write(table, f"{args.output}/loan_features")
    return {"loans": spark.read.parquet(f"{args.output}/loan_features").count()}


def loan_risk_job(spark: SparkSession, args) -> dict:
    """Loan CSV files -> decision tree (saved), every loan scored, error rate per data set."""
    from tessera.operators.metrics import classification_error
    from tessera.plans import loans
    from tessera.sources.delimited import read_csv_inferred

    tree, scored = loans.risk_tree(read_csv_inferred(spark, args.input))
    tree.write().save(f"{args.output}/risk_tree")
    _write(scored, f"{args.output}/scored_loans")
    written = spark.read.parquet(f"{args.output}/scored_loans")
    return {side: _rows(classification_error(written.where(F.col("data_set") == side), "safe_loans", "prediction"))[0]
            for side in ("train", "test")}


def house_validate_job(spark: SparkSession, args) -> dict:
    """Sale CSV files (header, all text) -> valid sales, rejects with raw text, counts."""
    from tessera.plans import houses
    from tessera.sources.delimited import read_csv_strings

    sales = read_csv_strings(spark, args.input)
    parsed = houses.validate_sales(sales)
    _write(parsed.rows, f"{args.output}/valid_sales")
    _write(parsed.rejects, f"{args.output}/rejects")
    return _rows(houses.validation_counts(sales))[0]


def house_simple_job(spark: SparkSession, args) -> dict:
    """Sale CSV files -> closed-form price-on-area fit (cast sales registered as a view)."""
    from tessera.plans import houses
    from tessera.sources.delimited import read_csv_strings

    fit = houses.simple_regression(spark, read_csv_strings(spark, args.input))
    _write(fit, f"{args.output}/simple_fit")
    return _rows(fit)[0]


def house_multiple_job(spark: SparkSession, args) -> dict:
    """Sale CSV files -> coefficients of both models, test predictions, test feature means."""
    from tessera.plans import houses
    from tessera.sources.delimited import read_csv_strings

    sales = read_csv_strings(spark, args.input)
    models = houses.fit_house_models(sales)
    _write(houses.coefficients(spark, models), f"{args.output}/coefficients")
    _write(houses.model_predictions(sales, models), f"{args.output}/test_predictions")
    valid = houses.validate_sales(sales).rows.where(F.col("data_set") == "test")
    means = houses.feature_means(houses.derived_features(valid))
    return {"test_feature_means": _rows(means)}


def house_comparison_job(spark: SparkSession, args) -> dict:
    """Sale CSV files -> errors and coefficients of three price models."""
    from tessera.plans import houses
    from tessera.sources.delimited import read_csv_strings

    models, errors = houses.compare_models(read_csv_strings(spark, args.input))
    _write(errors, f"{args.output}/comparison")
    return {"coefficients": _rows(houses.coefficients(spark, models)) if models else []}


def profit_descent_job(spark: SparkSession, args) -> dict:
    """Point CSV (header, inferred types) -> logged gradient-descent steps."""
    from tessera.plans import profit
    from tessera.sources.delimited import read_csv_inferred

    points = read_csv_inferred(spark, args.input).where(F.col("x1").isNotNull() & F.col("y").isNotNull())
    steps = profit.gradient_descent(spark, points)
    _write(steps, f"{args.output}/descent_steps")
    return _rows(steps)[-1]


# --- ratings ------------------------------------------------------------------------

def ratings_ingest_job(spark: SparkSession, args) -> dict:
    """Rating file as text lines -> typed ratings, rejects, line counts."""
    from tessera.sources.ratings import parse_rating_lines, rating_line_counts
    from tessera.sources.tables import read_text_lines

    lines = read_text_lines(spark, args.input)
    parsed = parse_rating_lines(lines)
    _write(parsed.rows, f"{args.output}/ratings")
    _write(parsed.rejects, f"{args.output}/rejects")
    return _rows(rating_line_counts(lines))[0]


def als_job(spark: SparkSession, args) -> dict:
    """Rating lines -> ALS on training pairs; test predictions, RMSE per split, factors."""
    from pyspark import StorageLevel

    from tessera.models import recommend
    from tessera.plans import ratings
    from tessera.sources.ratings import latest_rating_per_pair, parse_rating_lines
    from tessera.sources.tables import read_text_lines

    rows = parse_rating_lines(read_text_lines(spark, args.input)).rows
    pairs = latest_rating_per_pair(rows).select("user_id", "movie_id", "rating") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    train, test = ratings.als_split(pairs)
    model = recommend.fit_als(train)
    model.write().save(f"{args.output}/als_model")
    test_pred = recommend.predict(model, test)
    _write(test_pred.select("user_id", "movie_id", "rating", "prediction"), f"{args.output}/test_predictions")
    report = recommend.split_report("train", train, recommend.predict(model, train)).unionByName(
        recommend.split_report("test", test, test_pred))
    summary = {"splits": _rows(report)}
    pairs.unpersist()
    return summary


def recommendations_job(spark: SparkSession, args) -> dict:
    """Rating lines -> ALS on all pairs (saved with its factors); the best unrated movies of every user."""
    from tessera.models import recommend
    from tessera.session import cut_lineage
    from tessera.sources.ratings import latest_rating_per_pair, parse_rating_lines
    from tessera.sources.tables import read_text_lines

    rows = parse_rating_lines(read_text_lines(spark, args.input)).rows
    pairs = cut_lineage(latest_rating_per_pair(rows).select("user_id", "movie_id", "rating"))
    model = recommend.fit_als(pairs)
    model.write().save(f"{args.output}/als_model")
    _write(recommend.recommend_unrated(model, pairs), f"{args.output}/recommendations")
    return {"recommendations": spark.read.parquet(f"{args.output}/recommendations").count()}


def similar_movies_job(spark: SparkSession, args) -> dict:
    """Rating lines -> for every movie the ten that the same users rate most alike."""
    from tessera.models import recommend
    from tessera.sources.ratings import latest_rating_per_pair, parse_rating_lines
    from tessera.sources.tables import read_text_lines

    rows = parse_rating_lines(read_text_lines(spark, args.input)).rows
    _write(recommend.similar_items(latest_rating_per_pair(rows)), f"{args.output}/similar_movies")
    return {"similar_movies": spark.read.parquet(f"{args.output}/similar_movies").count()}


# --- reviews --------------------------------------------------------------------------

def _reviews(spark: SparkSession, path: str, infer: bool) -> DataFrame:
    from tessera.sources.delimited import REVIEW_COLUMNS, parse_review_csv, read_csv_inferred, read_csv_quoted

    if infer:
        return read_csv_inferred(spark, path)
    return parse_review_csv(read_csv_quoted(spark, path, REVIEW_COLUMNS)).rows


def keyword_classifier_job(spark: SparkSession, args) -> dict:
    """Review CSV (header, inferred types) -> keyword model, saved, and test predictions."""
    from tessera.plans import reviews

    model, preds = reviews.keyword_sentiment(_reviews(spark, args.input, infer=True))
    model.write().save(f"{args.output}/keyword_model")
    _write(preds, f"{args.output}/test_predictions")
    return {"test_rows": spark.read.parquet(f"{args.output}/test_predictions").count()}


def telling_words_job(spark: SparkSession, args) -> dict:
    """Review CSV -> the most telling words as plain lines in rank order, usable as a vocabulary file."""
    from tessera.plans.reviews import telling_words

    words = telling_words(_reviews(spark, args.input, infer=True)).select("rank", "term").coalesce(1).sortWithinPartitions("rank")
    words.select("term").write.mode("error").text(f"{args.output}/vocabulary")
    return {"words": spark.read.text(f"{args.output}/vocabulary").count()}


def vocabulary_comparison_job(spark: SparkSession, args) -> dict:
    """Review CSV with doubled-quote escaping -> held-out error of both vocabularies."""
    from tessera.plans import reviews

    out = reviews.compare_vocabularies(spark, _reviews(spark, args.input, infer=False))
    _write(out, f"{args.output}/comparison")
    return {"models": _rows(out)}


def handwritten_logistic_job(spark: SparkSession, args) -> dict:
    """Review CSV plus a plain-text word list -> ten gradient-ascent steps; weights and trace."""
    from tessera.models import logistic as hlr
    from tessera.plans import reviews
    from tessera.sources.vocabulary import read_vocabulary_file, vocabulary_terms

    vocab = read_vocabulary_file(spark, args.input2)
    feats = reviews.handwritten_features(_reviews(spark, args.input, infer=False), vocab)
    res = hlr.gradient_ascent(feats, len(vocabulary_terms(vocab)))
    _write(reviews.term_weights(spark, vocab, res.weights), f"{args.output}/term_weights")
    trace = spark.createDataFrame(res.trace, "iteration int, log_likelihood double, score_sum double")
    _write(trace, f"{args.output}/log_likelihood")
    return {"intercept": res.weights[0], "log_likelihood": [t[1] for t in res.trace]}


def text_classifier_job(spark: SparkSession, args) -> dict:
    """Review CSV -> fitted tokenizer/keyword/logistic chain (saved) scoring unrated reviews."""
    from tessera.plans import reviews

    model, preds = reviews.text_classifier(_reviews(spark, args.input, infer=False))
    model.write().save(f"{args.output}/text_chain")
    _write(preds, f"{args.output}/predictions")
    return {"scored": spark.read.parquet(f"{args.output}/predictions").count()}


def review_scores_job(spark: SparkSession, args) -> dict:
    """Review CSV (``--input``) scored by the chain that text-classifier saved (``--input2``), without fitting."""
    from tessera.plans import reviews

    _write(reviews.saved_chain_scores(args.input2, _reviews(spark, args.input, infer=False)), f"{args.output}/scores")
    return {"scored": spark.read.parquet(f"{args.output}/scores").count()}


def cross_validation_job(spark: SparkSession, args) -> dict:
    """Review CSV -> tuned hashed-term model; mean AUC per setting and predictions."""
    from tessera.plans import reviews

    cv, metrics, preds = reviews.tuned_classifier(spark, _reviews(spark, args.input, infer=False))
    cv.bestModel.write().save(f"{args.output}/best_model")
    _write(preds, f"{args.output}/predictions")
    return {"mean_auc": _rows(metrics)}


# --- biographies -------------------------------------------------------------------------

def _biographies(spark: SparkSession, path: str) -> DataFrame:
    """Biography CSV whose header names the columns _c0, _c1, _c2."""
    from tessera.plans.biographies import distinct_documents
    from tessera.sources.delimited import read_csv_strings

    raw = read_csv_strings(spark, path)
    return distinct_documents(raw.select(F.col("_c0").alias("uri"), F.col("_c1").alias("name"),
                                         F.col("_c2").alias("text")))


def bio_tfidf_job(spark: SparkSession, args) -> dict:
    from tessera.plans import biographies

    _write(biographies.weights_of(_biographies(spark, args.input)), f"{args.output}/tf_idf")
    return {"rows": spark.read.parquet(f"{args.output}/tf_idf").count()}


def bio_clusters_job(spark: SparkSession, args) -> dict:
    """Biography CSV -> k-means clusters listed by cluster, and their centres as (cluster, term, weight)."""
    from tessera.plans import biographies

    docs = _biographies(spark, args.input)
    assigned = biographies.fit_clusters(docs, k=args.k)
    _write(biographies.cluster_centres(docs, assigned), f"{args.output}/centres")
    _write(assigned.orderBy("cluster", "uri"), f"{args.output}/clusters")
    sizes = assigned.groupBy("cluster").count().orderBy("cluster")
    return {"sizes": _rows(sizes)}


# --- readings ---------------------------------------------------------------------------

def readings_stream_job(spark: SparkSession, args) -> dict:
    """Message Parquet folder (or Kafka) plus the stored usage table -> upserted usage table.

    ``--input`` is the message folder, ``--input2`` the stored usage table.
    With ``--kafka-servers`` and ``--topic`` the messages come from Kafka; with
    ``--keyspace`` and ``--store-table`` the sums go to a Cassandra table
    instead of the keyed Parquet table (both need their connectors). With
    ``--as-text`` the table keeps usage as text, as such a store does.
    """
    from tessera.streaming import readings as rd

    table, quarantine = f"{args.output}/usage", f"{args.output}/quarantine"
    initialise = rd.initialise_store if args.as_text else rd.initialise_table
    initialise(spark.read.parquet(args.input2), table)
    if args.kafka_servers:
        stream = rd.kafka_stream(spark, args.kafka_servers, args.topic)
    else:
        stream = rd.message_stream(spark, args.input, max_files_per_trigger=args.max_files)
    once = not args.continuous
    external = args.keyspace and args.store_table
    sink = (rd.KeyedStoreUpsert.cassandra(args.keyspace, args.store_table) if external
            else rd.TextStoreUpsert(table) if args.as_text else None)
    upsert = rd.start_upsert(stream, table, f"{args.output}/_checkpoint_upsert", once, sink=sink)
    bad = rd.start_quarantine(stream, quarantine, f"{args.output}/_checkpoint_quarantine", once)
    upsert.awaitTermination()
    bad.awaitTermination()
    if external:
        return {"written_to": f"{args.keyspace}.{args.store_table}"}
    return {"locations": rd.read_keyed_table(spark, table, rd.TEXT_SCHEMA if args.as_text else rd.TABLE_SCHEMA).count()}


def readings_totals_job(spark: SparkSession, args) -> dict:
    """Message Parquet folder -> each location's consumption, repeated readings counted once."""
    from tessera.streaming import readings as rd

    stream = rd.message_stream(spark, args.input, max_files_per_trigger=args.max_files)
    totals = rd.metered_totals(stream, f"{args.output}/tables", not args.continuous)()
    _write(totals, f"{args.output}/totals")
    return {"locations": spark.read.parquet(f"{args.output}/totals").count()}


def readings_publish_job(spark: SparkSession, args) -> dict:
    """Received messages -> payloads under fresh UUID keys, to a folder or Kafka topic."""
    from tessera.streaming import readings as rd

    published = rd.publish(spark.read.parquet(args.input))
    if args.kafka_servers:
        rd.write_messages(published, "", "kafka", args.topic, args.kafka_servers)
    else:
        rd.write_messages(published, f"{args.output}/published", "parquet")
    return {"published": True}


JOBS: dict[str, Callable[[SparkSession, argparse.Namespace], dict]] = {
    "bank-ingest": bank_ingest_job,
    "bank-export": bank_export_job,
    "loan-features": loan_features_job,
    "loan-risk-tree": loan_risk_job,
    "house-validate": house_validate_job,
    "house-simple-regression": house_simple_job,
    "house-multiple-regression": house_multiple_job,
    "profit-descent": profit_descent_job,
    "ratings-ingest": ratings_ingest_job,
    "als": als_job,
    "movie-recommendations": recommendations_job,
    "similar-movies": similar_movies_job,
    "keyword-classifier": keyword_classifier_job,
    "vocabulary-comparison": vocabulary_comparison_job,
    "telling-words": telling_words_job,
    "house-comparison": house_comparison_job,
    "handwritten-logistic": handwritten_logistic_job,
    "text-classifier": text_classifier_job,
    "review-scores": review_scores_job,
    "cross-validation": cross_validation_job,
    "bio-tfidf": bio_tfidf_job,
    "bio-clusters": bio_clusters_job,
    "readings-stream": readings_stream_job,
    "readings-totals": readings_totals_job,
    "readings-publish": readings_publish_job,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=True)
    p.add_argument("--input2", help="second input (word list, stored usage table, saved chain)")
    p.add_argument("--output", required=True)
    p.add_argument("--master", help="Spark master; omit under spark-submit")
    p.add_argument("--bound", type=int, default=30)
    p.add_argument("--marital", default="single")
    p.add_argument("--without-education", action="store_true")
    p.add_argument("--k", type=int, default=3)
    p.add_argument("--max-files", type=int)
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic")
    p.add_argument("--keyspace")
    p.add_argument("--store-table")
    p.add_argument("--as-text", action="store_true", help="keep usage as text in the keyed table")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = build_session(f"tessera-{args.job}", master=args.master)
    summary = JOBS[args.job](spark, args)
    print(json.dumps(summary, default=str))
    return summary
