"""Biographies: TF-IDF weights, pair similarity, neighbours and k-means topics.

A uri identifies one document; rows sharing a uri are copies and count once.
Terms are the text lowercased and split at whitespace with punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.models import similarity as sim
from tessera.models.clustering import k_means
from tessera.sources.tables import read_table

_DOCS = "(SELECT DISTINCT * FROM biographies)"
_TOK = r"list_filter(coalesce(regexp_split_to_array(lower(text), '\s+'), []), lambda x: x <> '')"

# TF-IDF weight of every term of every document (DuckDB dialect).
BIO_TF_IDF_SQL = f"""
WITH d AS (SELECT uri, text FROM {_DOCS} b),
n AS (SELECT count(*) AS n FROM d),
t AS (SELECT uri, unnest({_TOK}) AS term FROM d),
tf AS (SELECT uri, term, CAST(count(*) AS BIGINT) AS tf FROM t GROUP BY uri, term),
df AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term)
SELECT uri, term, tf, df, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (term), n
"""

# Weights of the people named as sources of similarity requests.
BIO_TFIDF_LOOKUP_SQL = f"""
WITH w AS ({BIO_TF_IDF_SQL}),
names AS (SELECT DISTINCT source_name AS name FROM similarity_requests),
p AS (SELECT DISTINCT b.name, b.uri FROM {_DOCS} b JOIN names ON b.name = names.name)
SELECT p.name, p.uri, w.term, w.weight FROM p JOIN w ON p.uri = w.uri
"""

# Raw dot product for each requested pair of documents.
BIO_PAIR_SIMILARITY_SQL = f"""
WITH w AS ({BIO_TF_IDF_SQL}),
b AS (SELECT DISTINCT uri, name FROM {_DOCS} x),
p AS (
  SELECT r.request_id, s.uri AS source_uri, t.uri AS target_uri
  FROM similarity_requests r JOIN b s ON s.name = r.source_name JOIN b t ON t.name = r.target_name
),
sc AS (
  SELECT p.request_id, p.source_uri, p.target_uri, sum(ws.weight * wt.weight) AS similarity
  FROM p JOIN w ws ON ws.uri = p.source_uri JOIN w wt ON wt.uri = p.target_uri AND wt.term = ws.term
  GROUP BY 1, 2, 3
)
SELECT p.request_id, p.source_uri, p.target_uri, coalesce(sc.similarity, 0.0) AS similarity
FROM p LEFT JOIN sc USING (request_id, source_uri, target_uri)
"""

# Best other document per document; near-equal scores go to the smaller uri.
BIO_NEAREST_NEIGHBOUR_SQL = f"""
WITH p AS (SELECT uri, term, weight FROM ({BIO_TF_IDF_SQL}) w WHERE weight > 0),
s AS (
  SELECT a.uri, b.uri AS other, sum(a.weight * b.weight) AS score
  FROM p a JOIN p b ON a.term = b.term AND a.uri <> b.uri GROUP BY 1, 2
),
m AS (SELECT uri, max(score) AS best FROM s GROUP BY uri)
SELECT s.uri, min(s.other) AS neighbour_uri, arg_min(s.score, s.other) AS score
FROM s JOIN m USING (uri)
WHERE m.best > 0 AND s.score >= m.best - abs(m.best) * 1e-9
GROUP BY s.uri
"""

# Five best other documents per document, ranks 1..5; scores within a relative 1e-9
# of the previous one share its tie group, and a tie group is ordered by uri.
BIO_TOP_K_NEIGHBOURS_SQL = f"""
WITH p AS (SELECT uri, term, weight FROM ({BIO_TF_IDF_SQL}) w WHERE weight > 0),
s AS (
  SELECT a.uri, b.uri AS other, sum(a.weight * b.weight) AS score
  FROM p a JOIN p b ON a.term = b.term AND a.uri <> b.uri GROUP BY 1, 2
),
g AS (
  SELECT *, CASE WHEN lag(score) OVER w - score > abs(lag(score) OVER w) * 1e-9 THEN 1 ELSE 0 END AS gap
  FROM s WHERE score > 0 WINDOW w AS (PARTITION BY uri ORDER BY score DESC, other)
),
t AS (SELECT *, sum(gap) OVER (PARTITION BY uri ORDER BY score DESC, other) AS grp FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY grp, other) AS rk FROM t)
SELECT uri, CAST(rk AS INTEGER) AS rank, other AS neighbour_uri, score FROM r WHERE rk <= 5
"""


# The nearest neighbour, with names, of everyone named as a source of a request.
BIO_NAMED_NEIGHBOURS_SQL = f"""
WITH b AS (SELECT DISTINCT uri, name FROM {_DOCS} x)
SELECT a.name AS source_name, n.uri, n.neighbour_uri, o.name AS neighbour_name, n.score
FROM ({BIO_NEAREST_NEIGHBOUR_SQL}) n JOIN b a ON a.uri = n.uri JOIN b o ON o.uri = n.neighbour_uri
WHERE a.name IN (SELECT source_name FROM similarity_requests)
"""


def distinct_documents(bios: DataFrame) -> DataFrame:
    """One row per uri (rows sharing a uri are copies)."""
    return bios.dropDuplicates(["uri"])


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_documents(read_table(spark, base_dir, "biographies"))


def weights_of(docs: DataFrame) -> DataFrame:
    """Long-form TF-IDF weights of one-row-per-document biographies."""
    return sim.tf_idf(docs, "uri", "text")


def _shared_weights(docs: DataFrame) -> DataFrame:
    """Weights of the terms that stand in several documents: others never add to a score."""
    return weights_of(docs).where(F.col("df") > 1)


def bio_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """(uri, term, tf, df, weight) for every term of every biography."""
    return weights_of(_docs(spark, base_dir))


def tfidf_lookup(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Weights of every document whose name is a requested source name (exact match)."""
    names = requests.select(F.col("source_name").alias("name")).distinct()
    people = docs.join(names, "name").select("name", "uri")
    return people.join(weights_of(docs), "uri").select("name", "uri", "term", "weight")


def bio_tfidf_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of the people named as request sources."""
    return tfidf_lookup(_docs(spark, base_dir), read_table(spark, base_dir, "similarity_requests"))


def pair_similarity(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and matching (source, target) documents: their raw TF-IDF dot product."""
    people = docs.select("name", "uri")
    pairs = (requests
             .join(people.withColumnRenamed("uri", "source_uri").withColumnRenamed("name", "source_name"),
                   "source_name")
             .join(people.withColumnRenamed("uri", "target_uri").withColumnRenamed("name", "target_name"),
                   "target_name")
             .select("request_id", "source_uri", "target_uri"))
    w = weights_of(docs).select("uri", "term", "weight")
    return sim.pair_scores(pairs, w, "source_uri", "target_uri", "uri", "similarity") \
        .select("request_id", "source_uri", "target_uri", "similarity")


def bio_pair_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw TF-IDF dot product of each requested pair of people."""
    return pair_similarity(_docs(spark, base_dir), read_table(spark, base_dir, "similarity_requests"))


def _ranked_neighbours(docs: DataFrame, k: int = 1, offset: int = 0, share: float = 1.0,
                       asked: DataFrame | None = None) -> DataFrame:
    """(uri, rank, neighbour_uri, score) of all documents, or of those in ``asked`` (column ``uri``)."""
    numbers, counted = sim.numbered_documents(docs, "uri", "text")
    weights = sim.tf_idf(counted, "number", "words", numbers.count()).where(F.col("df") > 1)
    if asked is not None:
        asked = asked.join(numbers, "uri").select("number")
    found = sim.top_neighbours(weights, "number", k, offset, share, asked)
    others = numbers.select(F.col("number").alias("neighbour"), F.col("uri").alias("neighbour_uri"))
    return found.join(numbers, "number").join(others, "neighbour").select("uri", "rank", "neighbour_uri", "score")


def top_k_neighbours(docs: DataFrame, k: int = 5, offset: int = 0, share: float = 1.0) -> DataFrame:
    """The ``k`` best other documents per document by dot product, after ``offset``.

    Scores may fall to ``share`` of the best ones for a shorter search.
    """
    return _ranked_neighbours(docs, k, offset, share)


def bio_top_k_neighbours(spark: SparkSession, base_dir: str, k: int = 5, offset: int = 0) -> DataFrame:
    """The five best other biographies per biography, best first."""
    return top_k_neighbours(_docs(spark, base_dir), k, offset)


def bio_nearest_neighbour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best other biography per biography (exact)."""
    return top_k_neighbours(_docs(spark, base_dir), k=1).select("uri", "neighbour_uri", "score")


def named_neighbours(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Who is most like each person in ``names`` (column ``name``, matched exactly), among all documents."""
    people = docs.select("uri", "name")
    asked = people.join(names.select("name"), "name", "left_semi")
    near = _ranked_neighbours(docs, asked=asked)
    others = people.select(F.col("uri").alias("neighbour_uri"), F.col("name").alias("neighbour_name"))
    return (near.join(asked, "uri").join(others, "neighbour_uri")
            .select(F.col("name").alias("source_name"), "uri", "neighbour_uri", "neighbour_name", "score"))


def bio_named_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most similar other person of everyone named as a source of a similarity request."""
    requests = read_table(spark, base_dir, "similarity_requests")
    return named_neighbours(_docs(spark, base_dir), requests.select(F.col("source_name").alias("name")))


def bio_nearest_neighbour_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """A near-best other biography per biography with its exact score, for work that grows with their number only."""
    near = sim.near_neighbours(_shared_weights(_docs(spark, base_dir)), "uri")
    return near.select("uri", F.col("neighbour").alias("neighbour_uri"), "score")


def fit_clusters(docs: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """(uri, name, cluster) by Euclidean k-means on TF-IDF vectors with one dimension per term."""
    clusters = k_means(weights_of(docs), docs, "uri", k, seed, max_iter)
    return docs.select("uri", "name").join(clusters, "uri")


def bio_clusters(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Each biography with its k-means cluster, listed by cluster."""
    return fit_clusters(_docs(spark, base_dir), k, seed).orderBy("cluster", "uri")


def cluster_centres(docs: DataFrame, assigned: DataFrame) -> DataFrame:
    """Each cluster's centre in long form: (cluster, term, weight), the mean weight over its documents.

    Terms whose mean is zero are left out.
    """
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    w = weights_of(docs).where(F.col("weight") != 0).select("uri", "term", "weight")
    sums = w.join(assigned.select("uri", "cluster"), "uri").groupBy("cluster", "term").agg(F.sum("weight").alias("_sum"))
    return sums.join(F.broadcast(sizes), "cluster").select("cluster", "term", (F.col("_sum") / F.col("size")).alias("weight"))


def bio_cluster_centres(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """The k-means centres as (cluster, term, weight) rows."""
    docs = _docs(spark, base_dir)
    return cluster_centres(docs, fit_clusters(docs, k, seed))


def cluster_topics(docs: DataFrame, assigned: DataFrame, top: int = 10) -> DataFrame:
    """Size and heaviest terms (mean weight over the cluster's documents) per cluster.

    Ranking uses ``row_number() <= top`` per cluster, which Spark limits
    within each task before the shuffle, so a large cluster does not move
    all its terms to one task.
    """
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    w = weights_of(docs).select("uri", "term", "weight")
    sums = w.join(assigned.select("uri", "cluster"), "uri").groupBy("cluster", "term") \
        .agg(F.sum("weight").alias("_sum"))
    means = sums.join(F.broadcast(sizes), "cluster").withColumn("mean_weight", F.col("_sum") / F.col("size"))
    rank = Window.partitionBy("cluster").orderBy(F.col("mean_weight").desc(), F.col("term").asc())
    return (means.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)
            .select("cluster", F.col("size").cast("bigint"), F.col("rank").cast("int"), "term", "mean_weight"))


def bio_cluster_topics(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Cluster sizes and the ten heaviest terms of each cluster."""
    docs = _docs(spark, base_dir)
    return cluster_topics(docs, fit_clusters(docs, k, seed))
