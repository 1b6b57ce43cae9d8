"""Movie ratings: parse the rating lines, summarise, label, and fit ALS.

Jobs that need one rating per (user, movie) keep the latest by timestamp,
ties going to the higher rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import recommend
from tessera.operators.splits import split_side
from tessera.session import cut_lineage
from tessera.sources.ratings import latest_rating_per_pair, parse_rating_lines, rating_line_counts
from tessera.sources.tables import read_table

# Distinct valid rating lines, typed (DuckDB dialect).
RATING_LINES_INGEST_SQL = r"""
WITH l AS (SELECT DISTINCT regexp_replace(line, '\r$', '') AS l FROM rating_lines),
f AS (SELECT string_split(l, '::') AS f FROM l)
SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id,
       CAST(f[3] AS FLOAT) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM f
WHERE len(f) = 4
  AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
  AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) BETWEEN 1 AND 2147483647
  AND TRY_CAST(f[2] AS BIGINT) BETWEEN 1 AND 2147483647
  AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5.0
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

# Lines read, distinct valid lines, repeats of valid lines and invalid lines.
RATING_LINE_COUNTS_SQL = r"""
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS l FROM rating_lines),
v AS (SELECT l, regexp_full_match(l, '[0-9]+::[0-9]+::[0-9]+(\.[0-9]+)?::-?[0-9]+') AS shape FROM l),
k AS (
  SELECT l, coalesce(shape
    AND TRY_CAST(string_split(l, '::')[1] AS BIGINT) BETWEEN 1 AND 2147483647
    AND TRY_CAST(string_split(l, '::')[2] AS BIGINT) BETWEEN 1 AND 2147483647
    AND TRY_CAST(string_split(l, '::')[3] AS DOUBLE) BETWEEN 0.5 AND 5.0
    AND TRY_CAST(string_split(l, '::')[4] AS BIGINT) IS NOT NULL, false) AS ok FROM v
)
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l) FILTER (WHERE ok) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE ok) - count(DISTINCT l) FILTER (WHERE ok) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid
FROM k
"""

_LATEST = f"""
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating
FROM ({RATING_LINES_INGEST_SQL}) r GROUP BY user_id, movie_id
"""

# Pairs per rating value and their share.
RATING_VALUE_DISTRIBUTION_SQL = f"""
SELECT rating, CAST(count(*) AS BIGINT) AS pairs, count(*) / sum(count(*)) OVER () AS share
FROM ({_LATEST}) p GROUP BY rating
"""

# One rating per pair with a good flag above 2.0.
RATING_GOOD_LABELS_SQL = f"""
SELECT user_id, movie_id, rating, CASE WHEN rating > 2.0 THEN 1.0 ELSE 0.0 END AS good FROM ({_LATEST}) p
"""

# Error of predicting each pair by its movie's mean rating.
RATING_ITEM_MEAN_RMSE_SQL = f"""
WITH p AS ({_LATEST}),
m AS (SELECT movie_id, avg(rating) AS mean FROM p GROUP BY movie_id)
SELECT CAST(count(*) AS BIGINT) AS pairs, CAST(count(DISTINCT p.movie_id) AS BIGINT) AS movies,
       sqrt(avg(pow(m.mean - p.rating, 2))) AS rmse
FROM p JOIN m USING (movie_id)
"""

# The ten movies most alike by the cosine of ratings less their user's mean; scores within 1e-9 tie.
MOVIE_SIMILAR_MOVIES_SQL = f"""
WITH d AS (SELECT user_id, movie_id, rating::DOUBLE - avg(rating::DOUBLE) OVER (PARTITION BY user_id) AS d FROM ({_LATEST}) p),
n AS (SELECT movie_id, sqrt(sum(d * d)) AS n FROM d GROUP BY movie_id),
s AS (SELECT a.movie_id AS a, b.movie_id AS b, sum(a.d * b.d) AS s
      FROM d a JOIN d b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id),
c AS (SELECT a, b, s / (x.n * y.n) AS score FROM s JOIN n x ON x.movie_id = a JOIN n y ON y.movie_id = b
      WHERE x.n > 1e-9 AND y.n > 1e-9),
t AS (SELECT *, CASE WHEN score < lag(score) OVER (PARTITION BY a ORDER BY score DESC, b) - 1e-9 THEN 1 ELSE 0 END AS lower
      FROM c WHERE score > 1e-9),
g AS (SELECT *, sum(lower) OVER (PARTITION BY a ORDER BY score DESC, b) AS tie FROM t)
SELECT a AS movie_id, CAST(row_number() OVER (PARTITION BY a ORDER BY tie, b) AS INTEGER) AS rank, b AS similar_movie_id, score
FROM g QUALIFY row_number() OVER (PARTITION BY a ORDER BY tie, b) <= 10
"""


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings, one per distinct valid rating line."""
    return parse_rating_lines(read_table(spark, base_dir, "rating_lines")).rows


def rating_line_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, distinct valid lines, repeated valid lines and invalid lines."""
    return rating_line_counts(read_table(spark, base_dir, "rating_lines"))


def pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rating per (user, movie): the latest, ties to the higher rating."""
    return latest_rating_per_pair(ratings(spark, base_dir)).select("user_id", "movie_id", "rating")


def rating_lines_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings parsed from the rating lines."""
    return ratings(spark, base_dir)


def value_distribution(p: DataFrame) -> DataFrame:
    """Pairs per rating value and their share of all pairs.

    The share's denominator is a scalar subquery over the handful of
    per-value counts, so no step gathers data rows in one place.
    """
    counts = p.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))
    total = counts.select(F.sum("pairs")).scalar()
    return counts.withColumn("share", F.col("pairs") / total)


def rating_value_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs per rating value and their share."""
    return value_distribution(pairs(spark, base_dir))


def rating_good_labels(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Each pair's rating with a 0/1 flag above ``threshold``."""
    return pairs(spark, base_dir).withColumn(
        "good", F.when(F.col("rating") > threshold, 1.0).otherwise(0.0))


def item_mean_rmse(p: DataFrame) -> DataFrame:
    """RMSE of predicting each pair by its movie's mean rating, without a join.

    Per movie, Σ(mean − r)² = Σr² − (Σr)²/n, so one aggregation by movie
    (partial aggregation absorbs a hot movie) and one global fold suffice.
    """
    r = F.col("rating").cast("double")
    per_movie = p.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2"))
    sq = F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0))
    return per_movie.agg(
        F.sum("n").cast("bigint").alias("pairs"),
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.sqrt(F.try_divide(F.sum(sq), F.sum("n"))).alias("rmse"),
    )


def rating_item_mean_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the movie-mean baseline over all pairs."""
    return item_mean_rmse(pairs(spark, base_dir))


def als_split(p: DataFrame, test_fraction: float = 0.2, seed: int = 1):
    """Training and test pairs, about 80/20 by a hash of (user, movie)."""
    side = split_side(["user_id", "movie_id"], test_fraction, seed)
    return p.where(side == "train"), p.where(side == "test")


def als_run(spark: SparkSession, base_dir: str):
    """Fit ALS on the training pairs; returns (model, train, test, test predictions)."""
    # ALS and the split reports make several passes; parse the lines once.
    train, test = als_split(cut_lineage(pairs(spark, base_dir)))
    model = recommend.fit_als(train)
    return model, train, test, recommend.predict(model, test)


def als_recommender(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALS predictions for test pairs whose user and movie were seen in training."""
    return als_run(spark, base_dir)[3].select("user_id", "movie_id", "rating", "prediction")


def als_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The learned factors kept by the ALS job: (side 'user' or 'movie', id, factors)."""
    model = als_run(spark, base_dir)[0]
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), "id", "features")
    return users.unionByName(movies).withColumnRenamed("features", "factors")


def als_rmse_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, scored, dropped and RMSE of the ALS model on each split."""
    model, train, test, test_pred = als_run(spark, base_dir)
    train_pred = recommend.predict(model, train)
    return recommend.split_report("train", train, train_pred).unionByName(
        recommend.split_report("test", test, test_pred))


def movie_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten unrated movies each user is predicted to rate highest, by a model of all ratings."""
    rated = cut_lineage(pairs(spark, base_dir))
    return recommend.recommend_unrated(recommend.fit_als(rated), rated, k)


def movie_recommendation_hits(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """How often the model, and the most-rated movies, include the movie each user liked last."""
    return recommend.held_out_hits(latest_rating_per_pair(ratings(spark, base_dir)), k)


def movie_similar_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every movie the ten that the same users rate most alike."""
    return recommend.similar_items(pairs(spark, base_dir), k)
