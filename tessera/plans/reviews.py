"""Product reviews: labels, text features, vocabularies and sentiment classifiers.

Rows sharing a ``review_id`` are exact copies, so every job keeps one row
per id: after filtering and projecting where that leaves less to shuffle. All text work stays in Spark SQL expressions and MLlib stages.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import (ENGLISH_STOP_WORDS, FIXED_VOCABULARY, SENTIMENT_KEYWORDS, keyword_filter,
                                    split_whitespace, strip_punctuation, tokenize)
from tessera.models import classification as clf
from tessera.models.classification import DEFAULT_BUCKETS
from tessera.models import logistic as hlr
from tessera.models.term_logistic import fit_terms, predict_terms
from tessera.operators.metrics import classification_error, exact_roc_auc
from tessera.operators.numbering import consecutive_row_numbers
from tessera.operators.splits import fold_of, split_side
from tessera.session import cut_lineage, scratch_path
from tessera.sources.tables import read_table
from tessera.sources.vocabulary import vocabulary_from_lines, vocabulary_terms

# --- statements of results (DuckDB dialect) -------------------------------------

_REVIEWS = "(SELECT DISTINCT * FROM product_reviews)"
_KEYWORDS_SQL = ", ".join(f"'{k}'" for k in SENTIMENT_KEYWORDS)
_TOKENS_SQL = r"list_filter(coalesce(regexp_split_to_array(lower(review), '\s+'), []), lambda x: x <> '')"
_VOCAB_SQL = r"""(
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position, t AS term
  FROM (SELECT line_no, regexp_replace(term, '^\s+|\s+$', '', 'g') AS t FROM vocabulary_lines) v
  WHERE t <> ''
)"""

_STOP_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
_RAW_SQL = r"list_filter(coalesce(regexp_split_to_array(review, '\s+'), []), lambda x: x <> '')"

# Whitespace tokens as written, and the same without English stop words (any case).
REVIEW_STOP_WORDS_REMOVED_SQL = f"""
SELECT review_id, raw, list_filter(raw, lambda x: lower(x) NOT IN ({_STOP_SQL})) AS filtered
FROM (SELECT review_id, {_RAW_SQL} AS raw FROM {_REVIEWS} r) t
"""

# Tokens of each review.
REVIEW_TOKENS_SQL = f"""
SELECT review_id, {_TOKENS_SQL} AS tokens, CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens
FROM {_REVIEWS} r
"""

# Reviews without characters other than ASCII letters, digits and whitespace.
REVIEW_PUNCTUATION_STRIPPED_SQL = rf"""
SELECT review_id, regexp_replace(review, '[^A-Za-z0-9\s]', '', 'g') AS clean FROM {_REVIEWS} r
"""

# Ratings as 0/1 by the threshold 2.0.
REVIEW_RATING_BINARIZED_SQL = f"""
SELECT review_id, CAST(rating AS DOUBLE) AS rating, CASE WHEN rating > 2.0 THEN 1.0 ELSE 0.0 END AS flag
FROM {_REVIEWS} r WHERE rating IS NOT NULL
"""

# Label and signed sentiment of each rated review.
REVIEW_RATING_LABELS_SQL = f"""
SELECT review_id, rating, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label,
       CASE WHEN rating >= 4 THEN 1 WHEN rating <= 2 THEN -1 END AS sentiment
FROM {_REVIEWS} r WHERE rating IS NOT NULL
"""

_CLEANSED_SQL = f"array_to_string(list_filter(string_split(coalesce(review, ''), ' '), lambda x: x IN ({_KEYWORDS_SQL})), ' ')"

# Reviews reduced to their sentiment keywords.
REVIEW_KEYWORD_FILTER_SQL = f"""
SELECT review_id, cleansed FROM (SELECT review_id, {_CLEANSED_SQL} AS cleansed FROM {_REVIEWS} r) c
WHERE cleansed <> ''
"""

# Reviews per label among rated, non-neutral reviews with a keyword.
REVIEW_CLASS_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label, CAST(count(*) AS BIGINT) AS reviews
FROM {_REVIEWS} r
WHERE rating IS NOT NULL AND rating <> 3 AND review IS NOT NULL AND {_CLEANSED_SQL} <> ''
GROUP BY 1
"""

# Rated reviews per product name.
REVIEW_SENTIMENT_BY_PRODUCT_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE rating >= 4) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE rating <= 2) AS BIGINT) AS negative,
       avg(rating) AS avg_rating
FROM {_REVIEWS} r WHERE rating IS NOT NULL GROUP BY name
"""

# The ordered word list with positions.
VOCABULARY_TERMS_SQL = f"SELECT position, term FROM {_VOCAB_SQL} v"

# Occurrences of each vocabulary term per review.
REVIEW_KEYWORD_COUNTS_SQL = f"""
WITH t AS (SELECT review_id, unnest({_TOKENS_SQL}) AS term FROM {_REVIEWS} r)
SELECT t.review_id, v.position, v.term, CAST(count(*) AS BIGINT) AS count
FROM t JOIN {_VOCAB_SQL} v ON t.term = v.term GROUP BY 1, 2, 3
"""

# Corpus and document frequencies with ranks (ties broken by term).
REVIEW_LEARNED_VOCABULARY_SQL = f"""
WITH t AS (SELECT review_id, unnest({_TOKENS_SQL}) AS term FROM {_REVIEWS} r),
c AS (SELECT term, CAST(count(*) AS BIGINT) AS term_count,
             CAST(count(DISTINCT review_id) AS BIGINT) AS doc_count FROM t GROUP BY term)
SELECT term, term_count, doc_count, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY term_count DESC, term) AS INTEGER) AS rank FROM c) x
WHERE rank <= {DEFAULT_BUCKETS}
"""

# Gradient of the vocabulary logistic model at zero weights.
REVIEW_LOGISTIC_GRADIENT_SQL = rf"""
WITH v AS {_VOCAB_SQL},
y AS (SELECT review_id, review, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS y
      FROM {_REVIEWS} r WHERE rating IS NOT NULL AND rating <> 3),
tok AS (
  SELECT y, unnest(regexp_split_to_array(lower(regexp_replace(coalesce(review, ''),
         '[^A-Za-z0-9\s]', '', 'g')), '\s+')) AS term FROM y
),
d AS (SELECT v.position, v.term, sum(tok.y - 0.5) AS derivative
      FROM v LEFT JOIN tok ON tok.term = v.term GROUP BY v.position, v.term),
n AS (SELECT count(*) AS n, sum(y - 0.5) AS d0 FROM y)
SELECT 0 AS position, CAST(NULL AS VARCHAR) AS term, d0 AS derivative, n * ln(0.5) AS log_likelihood FROM n
UNION ALL
SELECT position, term, coalesce(derivative, 0.0), n * ln(0.5) FROM d, n
"""

# The 193 words that best tell positive from negative reviews; scores within a relative 1e-9 tie.
REVIEW_TELLING_WORDS_SQL = rf"""
WITH y AS (SELECT review_id, review, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS y
      FROM {_REVIEWS} r WHERE rating IS NOT NULL AND rating <> 3),
n AS (SELECT sum(y)::DOUBLE AS p, sum(1 - y)::DOUBLE AS q FROM y),
w AS (SELECT DISTINCT review_id, y, unnest(regexp_split_to_array(lower(regexp_replace(review, '[^A-Za-z0-9\s]', '', 'g')),
      '\s+')) AS term FROM y),
c AS (SELECT term, CAST(sum(y) AS BIGINT) AS a, CAST(sum(1 - y) AS BIGINT) AS b FROM w WHERE term <> '' GROUP BY term),
s AS (SELECT term, a, b, sign(a * q - b * p)::INTEGER AS leaning,
             CASE WHEN p * q * (p + q - a - b) = 0 THEN 0.0
                  ELSE (p + q) * (a * q - b * p) ** 2 / (p * q * (a + b) * (p + q - a - b)) END AS score FROM c, n),
t AS (SELECT *, CASE WHEN score < lag(score) OVER (ORDER BY score DESC, term) * (1 - 1e-9) THEN 1 ELSE 0 END AS step FROM s),
g AS (SELECT *, sum(step) OVER (ORDER BY score DESC, term) AS tie FROM t)
SELECT CAST(row_number() OVER (ORDER BY tie, term) AS INTEGER) AS rank, term, a, b, leaning, score FROM g
QUALIFY row_number() OVER (ORDER BY tie, term) <= 193
"""


# --- shared steps ----------------------------------------------------------------

def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (rows sharing an id are copies)."""
    return reviews.dropDuplicates(["review_id"])


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_reviews(read_table(spark, base_dir, "product_reviews"))


def _review_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review table as stored, for jobs that filter and project before they drop copies."""
    return read_table(spark, base_dir, "product_reviews")


def _vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary_from_lines(read_table(spark, base_dir, "vocabulary_lines"))


def rating_label(rating: str = "rating", threshold: int = 4):
    """1 when the rating reaches ``threshold`` stars, else 0."""
    return F.when(F.col(rating) >= threshold, 1).otherwise(0).cast("int")


def signed_sentiment(rating: str = "rating"):
    """+1 for 4-5 stars, -1 for 1-2 stars, null for 3 stars."""
    return F.when(F.col(rating) >= 4, 1).when(F.col(rating) <= 2, -1).cast("int")


def labelled_non_neutral(reviews: DataFrame, neutral: int | None = 3) -> DataFrame:
    """Rated reviews with a 0/1 label; the neutral rating is dropped unless ``neutral`` is None."""
    rated = reviews.where(F.col("rating").isNotNull())
    if neutral is not None:
        rated = rated.where(F.col("rating") != neutral)
    return rated.withColumn("label", rating_label())


# --- simple row jobs ----------------------------------------------------------------

def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowercased whitespace tokens of each review and their number."""
    toks = tokenize("review")
    return _reviews(spark, base_dir).select("review_id", toks.alias("tokens"), F.size(toks).alias("n_tokens"))


def review_punctuation_stripped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review without characters other than ASCII letters, digits and whitespace."""
    return _reviews(spark, base_dir).select("review_id", strip_punctuation("review").alias("clean"))


def review_rating_binarized(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Each rated review's rating as double with a 0/1 flag above ``threshold``."""
    r = F.col("rating").cast("double")
    rated = distinct_reviews(_review_rows(spark, base_dir).where(F.col("rating").isNotNull()))
    return rated.select("review_id", r.alias("rating"), F.when(r > threshold, 1.0).otherwise(0.0).alias("flag"))


def review_rating_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rated review with its 0/1 label and signed sentiment."""
    rated = distinct_reviews(_review_rows(spark, base_dir).where(F.col("rating").isNotNull()))
    return rated.select("review_id", "rating", rating_label().alias("label"), signed_sentiment().alias("sentiment"))


def review_keyword_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review reduced to its sentiment keywords (reviews without any dropped)."""
    out = _review_rows(spark, base_dir).select("review_id", keyword_filter("review").alias("cleansed"))
    return distinct_reviews(out.where(F.col("cleansed") != ""))


def review_stop_words_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw whitespace tokens and the same tokens without English stop words (any case)."""
    raw = _reviews(spark, base_dir).select("review_id", split_whitespace("review").alias("raw"))
    remover = StopWordsRemover(inputCol="raw", outputCol="filtered", stopWords=ENGLISH_STOP_WORDS,
                               caseSensitive=False)
    return remover.transform(raw).select("review_id", "raw", "filtered")


def review_sentiment_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: rated reviews, positives, negatives and mean rating.

    A plain hash aggregate: map-side partial aggregation means the hot
    product contributes one partial row per task, not all its reviews.
    """
    rated = distinct_reviews(_review_rows(spark, base_dir).where(F.col("rating").isNotNull()))
    return rated.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(F.col("rating") >= 4).cast("bigint").alias("positive"),
        F.count_if(F.col("rating") <= 2).cast("bigint").alias("negative"),
        F.avg("rating").alias("avg_rating"),
    )


def review_train_test_split(spark: SparkSession, base_dir: str, seed: int = 1,
                            test_fraction: float = 0.2) -> DataFrame:
    """Each review's side of a repeatable 80/20 split."""
    return _reviews(spark, base_dir).select(
        "review_id", split_side(["review_id"], test_fraction, seed).alias("side"))


def vocabulary_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered word list with 1-based positions."""
    return _vocabulary(spark, base_dir)


def review_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per label as the keyword classifier sees them."""
    rows = distinct_reviews(keyword_rows(_review_rows(spark, base_dir)).select("review_id", "label"))
    return rows.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


# --- vocabularies and term counts --------------------------------------------------

def _token_rows(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", F.explode(tokenize("review")).alias("term"))


def keyword_counts(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per review and vocabulary term present: its count. The join lets Spark broadcast a small vocabulary."""
    return (_token_rows(reviews).join(vocabulary, "term")
            .groupBy("review_id", "position", "term").agg(F.count(F.lit(1)).alias("count")))


def review_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review, the count of each vocabulary term it contains."""
    return keyword_counts(_reviews(spark, base_dir), _vocabulary(spark, base_dir)) \
        .select("review_id", "position", "term", "count")


def learned_vocabulary(reviews: DataFrame, max_terms: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every distinct token with corpus and document frequency, ranked by frequency.

    Counting per (review, term) first gives document frequency without a
    distinct-count; ranks come from a distributed consecutive numbering.
    """
    per_doc = _token_rows(reviews).groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("c"))
    per_term = per_doc.groupBy("term").agg(F.sum("c").cast("bigint").alias("term_count"),
                                           F.count(F.lit(1)).cast("bigint").alias("doc_count"))
    ranked = consecutive_row_numbers(per_term, [F.col("term_count").desc(), F.col("term").asc()], "rank")
    return ranked.where(F.col("rank") <= max_terms).select(
        "term", "term_count", "doc_count", F.col("rank").cast("int").alias("rank"))


def review_learned_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with corpus and document frequency, ranked."""
    return learned_vocabulary(_reviews(spark, base_dir))


def hashed_term_counts(reviews: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Token counts per review in MLlib's hashed term buckets."""
    tokens = reviews.select("review_id", F.coalesce(tokenize("review"), F.array().cast("array<string>")).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="vector", numFeatures=buckets).transform(tokens)
    sparse = hashed.select("review_id", F.unwrap_udt("vector").alias("v"))
    return (sparse.select("review_id", F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
            .select("review_id", F.col("e.indices").alias("bucket"), F.col("e.values").cast("bigint").alias("count")))


def review_hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review, token counts in 2^18 hashed buckets."""
    return hashed_term_counts(_reviews(spark, base_dir))


# --- keyword classifier ---------------------------------------------------------------

def keyword_rows(reviews: DataFrame) -> DataFrame:
    """Rated, non-neutral reviews with a label and at least one sentiment keyword."""
    labelled = labelled_non_neutral(reviews)
    return (labelled.withColumn("cleansed", keyword_filter("review"))
            .where(F.col("cleansed") != ""))


def keyword_sentiment(reviews: DataFrame, seed: int = 1, test_fraction: float = 0.2):
    """Train on the training side of a hash split; return (model, test predictions)."""
    kept = distinct_reviews(keyword_rows(reviews).select("review_id", "name", "cleansed", "label"))
    rows = kept.withColumn("_kw", F.split("cleansed", " "))
    side = split_side(["review_id"], test_fraction, seed)
    train = rows.where(side == "train")
    test = rows.where(side == "test")
    model = clf.keyword_count_model(train, "_kw", SENTIMENT_KEYWORDS)
    scored = clf.with_probability(model.transform(test))
    return model, scored.select("review_id", "name", "cleansed", "label", "probability", "prediction")


def keyword_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the eleven-keyword classifier."""
    return keyword_sentiment(_review_rows(spark, base_dir))[1]


def keyword_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword classifier's fitted weights: one row per keyword plus the intercept."""
    model, _ = keyword_sentiment(_review_rows(spark, base_dir))
    lr = model.stages[-1]
    rows = [("intercept", 0, float(lr.intercept))]
    rows += [(k, i + 1, float(c)) for i, (k, c) in enumerate(zip(SENTIMENT_KEYWORDS, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def compare_vocabularies(spark: SparkSession, reviews: DataFrame, seed: int = 1,
                         test_fraction: float = 0.1) -> DataFrame:
    """Held-out error of a learned full vocabulary and of the fixed twenty words."""
    rated = distinct_reviews(labelled_non_neutral(reviews, neutral=None).select("review_id", "label", "review"))
    # Both fits and both predictions read the tokens.
    rows = cut_lineage(rated.select("review_id", "label", tokenize("review").alias("tokens")))
    side = split_side(["review_id"], test_fraction, seed)
    train, test = rows.where(side == "train"), rows.where(side == "test")

    def counts(part: DataFrame) -> DataFrame:
        return (part.select("review_id", F.explode("tokens").alias("term"))
                .groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("count")))

    learned = fit_terms(counts(train), train.select("review_id", F.col("label").alias("y")), "review_id")
    predicted = {
        "learned": predict_terms(learned, counts(test), test, "review_id"),
        "fixed": clf.keyword_count_model(train, "tokens", FIXED_VOCABULARY).transform(test)
        .withColumn("prediction", F.col("prediction").cast("int")),
    }
    parts = [classification_error(scored, "label", "prediction")
             .select(F.lit(name).alias("model"), "wrong", "total", "error_rate", "accuracy")
             for name, scored in predicted.items()]
    return parts[0].unionByName(parts[1])


def vocabulary_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of the learned and the fixed vocabulary models."""
    return compare_vocabularies(spark, _review_rows(spark, base_dir))


def text_classifier(reviews: DataFrame):
    """Fit tokenizer, keyword counts and logistic regression on rated reviews; score unrated ones."""
    train = distinct_reviews(reviews.where(F.col("rating").isNotNull())).withColumn("label", rating_label())
    new = distinct_reviews(reviews.where(F.col("rating").isNull()))
    model = clf.text_chain("review", SENTIMENT_KEYWORDS).fit(train)
    scored = clf.with_probability(model.transform(new))
    return model, scored.select("review_id", "probability", "prediction")


def review_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrated reviews scored by the fitted tokenizer-counts-logistic chain."""
    return text_classifier(_review_rows(spark, base_dir))[1]


def saved_chain_scores(chain_path: str, reviews: DataFrame) -> DataFrame:
    """Every review scored by a chain that an earlier run saved; nothing is fitted and ratings play no part."""
    chain = PipelineModel.load(chain_path)
    scored = clf.with_probability(chain.transform(distinct_reviews(reviews.select("review_id", "review"))))
    return scored.select("review_id", "probability", "prediction")


def review_saved_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the text chain, then score all reviews with the saved copy."""
    path = scratch_path(spark, "text-chain")
    text_classifier(_review_rows(spark, base_dir))[0].write().save(path)
    return saved_chain_scores(path, _review_rows(spark, base_dir))


def tuned_classifier(spark: SparkSession, reviews: DataFrame, reg_params=(0.1, 0.01), folds: int = 3,
                     seed: int = 1):
    """Three-fold tuned hashed-term logistic regression; returns (cv model, metrics, predictions).

    Text is tokenised and hashed once; the rated rows are cached and only the
    logistic regression is refitted for each fold and setting.
    """
    features = clf.hashed_term_features("review")
    rated = (features.transform(distinct_reviews(reviews.where(F.col("rating").isNotNull())))
             .select("review_id", rating_label().cast("double").alias("label"),
                     fold_of(["review_id"], folds, seed).alias("_fold"), "_features")
             .persist(StorageLevel.MEMORY_AND_DISK))
    new = features.transform(distinct_reviews(reviews.where(F.col("rating").isNull())))
    cv = clf.cross_validate(rated, clf.short_logistic(), list(reg_params), "_fold", folds)
    rated.unpersist()
    best = list(reg_params)[max(range(len(reg_params)), key=lambda i: (cv.avgMetrics[i], -i))]
    metrics = spark.createDataFrame([(float(p), float(m)) for p, m in zip(reg_params, cv.avgMetrics)],
                                    "reg_param double, mean_auc double")
    scored = clf.with_probability(cv.bestModel.transform(new))
    out = scored.select("review_id", F.lit(float(best)).alias("reg_param"), "probability", "prediction")
    return cv, metrics, out


def review_tuning_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean three-fold ROC area per penalty setting of the tuned classifier."""
    return tuned_classifier(spark, _review_rows(spark, base_dir))[1]


def review_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrated reviews scored by the tuned hashed-term classifier."""
    return tuned_classifier(spark, _review_rows(spark, base_dir))[2]


# --- hand-written logistic regression ------------------------------------------------

def handwritten_features(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows (review_id, y, feats) for 1-2 and 4-5 star reviews, cached for the iterations."""
    rows = distinct_reviews(reviews.where(F.col("rating").isNotNull() & (F.col("rating") != 3))
                            .select("review_id", rating_label().alias("y"), "review"))
    feats = hlr.sparse_term_counts(rows, "review", vocabulary).select("review_id", "y", "feats")
    return hlr.cache_features(feats)


def telling_words(reviews: DataFrame, k: int = 193) -> DataFrame:
    """The ``k`` words that best tell positive from negative reviews, by the chi-square statistic.

    (rank, term, positive, negative, leaning, score): a review counts once for
    each of its words. Nearly equal scores tie and go by term. Words at the
    cut-off that tie are narrowed down by term first, so no task sees them all.
    """
    rows = cut_lineage(distinct_reviews(reviews.where(F.col("rating").isNotNull() & (F.col("rating") != 3))
                                        .select("review_id", rating_label().alias("y"), "review")))
    p, n = rows.agg(F.coalesce(F.sum("y"), F.lit(0)).cast("double"), F.count(F.lit(1)).cast("double")).first()
    words = rows.select("y", F.explode(F.array_distinct(split_whitespace(F.lower(strip_punctuation("review"))))).alias("term"))
    positive, negative = F.col("positive"), F.col("negative")
    with_word, lean = positive + negative, positive * F.lit(n - p) - negative * F.lit(p)
    score = F.coalesce(F.try_divide(F.lit(n) * lean * lean, F.lit(p * (n - p)) * with_word * (F.lit(n) - with_word)), F.lit(0.0))
    scored = cut_lineage(words.groupBy("term").agg(F.sum("y").cast("bigint").alias("positive"),
                                                   F.sum(1 - F.col("y")).cast("bigint").alias("negative"))
                         .select("term", "positive", "negative", F.signum(lean).cast("int").alias("leaning"), score.alias("score")))
    last = scored.orderBy(F.desc("score")).limit(k).agg(F.coalesce(F.min("score"), F.lit(0.0))).first()[0]
    tied = F.col("score") <= last * (1 + 1e-9)
    best = scored.where(~tied).union(scored.where(tied & (F.col("score") >= last * (1 - 1e-9))).orderBy("term").limit(k))
    falling = Window.orderBy(F.desc("score"), "term")  # at most 2k rows
    step = F.coalesce((F.col("score") < F.lag("score").over(falling) * (1 - 1e-9)).cast("int"), F.lit(0))
    return (best.withColumn("_step", step).withColumn("_tie", F.sum("_step").over(falling))
            .withColumn("rank", F.row_number().over(Window.orderBy("_tie", "term"))).where(F.col("rank") <= k)
            .select("rank", "term", "positive", "negative", "leaning", "score"))


def review_telling_words(spark: SparkSession, base_dir: str, k: int = 193) -> DataFrame:
    """An ordered vocabulary for the hand-written sentiment model."""
    return telling_words(_review_rows(spark, base_dir), k)


def handwritten_fit(spark: SparkSession, base_dir: str, step: float = 1e-7, iterations: int = 10):
    """Fit the hand-written model; returns (vocabulary, features, result)."""
    vocab = _vocabulary(spark, base_dir)
    n_terms = len(vocabulary_terms(vocab))
    feats = handwritten_features(_review_rows(spark, base_dir), vocab)
    return vocab, feats, hlr.gradient_ascent(feats, n_terms, step, iterations)


def term_weights(spark: SparkSession, vocab: DataFrame, weights: list[float]) -> DataFrame:
    """Vocabulary terms with their fitted weights (intercept excluded)."""
    w = spark.createDataFrame([(i, float(v)) for i, v in enumerate(weights) if i > 0],
                              "position int, weight double")
    return vocab.join(w, "position").select("term", "position", "weight")


def handwritten_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vocabulary term's weight after ten gradient-ascent steps."""
    vocab, feats, res = handwritten_fit(spark, base_dir)
    feats.unpersist()
    return term_weights(spark, vocab, res.weights)


def logistic_log_likelihood_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood and score sum before each of the ten steps."""
    _, feats, res = handwritten_fit(spark, base_dir)
    feats.unpersist()
    return spark.createDataFrame(res.trace, "iteration int, log_likelihood double, score_sum double")


def _final_scores(feats: DataFrame, weights: list[float]) -> DataFrame:
    s = hlr.score_expr(weights)
    return feats.select("review_id", "y", s.alias("score")).select(
        "review_id", "y", "score", hlr.probability(F.col("score")).alias("probability"),
        (F.col("y") - hlr.probability(F.col("score"))).alias("error"))


def handwritten_logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, probability and error of each review under the fitted weights."""
    _, feats, res = handwritten_fit(spark, base_dir)
    feats.unpersist()  # a later read of the same plan would find the cached rows, not new files
    return _final_scores(feats, res.weights)


def handwritten_logistic_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error rate, accuracy and ROC area of the fitted weights on their own rows."""
    _, feats, res = handwritten_fit(spark, base_dir)
    scores = _final_scores(feats, res.weights).withColumn(
        "prediction", F.when(F.col("score") > 0, 1).otherwise(0))
    auc = exact_roc_auc(scores, "score", F.col("y") == 1).first()["auc"]
    err = classification_error(scores, "y", "prediction")
    feats.unpersist()
    return err.withColumn("auc", F.lit(auc).cast("double"))


def review_logistic_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient for every weight and the log-likelihood at zero weights, one full pass."""
    vocab = _vocabulary(spark, base_dir)
    n_terms = len(vocabulary_terms(vocab))
    feats = handwritten_features(_review_rows(spark, base_dir), vocab)
    p = hlr.gradient_pass(feats, [0.0] * (n_terms + 1))
    feats.unpersist()
    grads = spark.createDataFrame([(i, float(g)) for i, g in enumerate(p.gradient)],
                                  "position int, derivative double")
    out = grads.join(vocab, "position", "left").select(
        "position", "term", "derivative", F.lit(p.log_likelihood).alias("log_likelihood"))
    return out
