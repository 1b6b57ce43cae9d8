"""Every corpus operation applied to a folder's ``documents`` or ``pages`` table.

Each function takes a session and the folder and returns one row per
document, page or piece, with digests in place of long values so that results
can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (contour_whitening, line_rules, merkle_manifest, packing, repeated_strings, secret_index, simhash,
                         site_style, unigram_counts, url_templates, word_bpe)
from tessera.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
BASE_SECRETS = ("assign", "access", "hex")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the rules above, else by its path template.

    A page's path ends in the number of the document it shows; where that
    document is labelled, so is the page (good: of quality and not toxic).
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = (read_table(spark, sf_dir, "labels").groupBy("doc_id")
              .agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")))
    shown = F.regexp_extract(url_templates.url_path(F.col("url")), r"/([0-9]{1,18})(?:[.][a-z]+)?/?$", 1)
    labelled = pages.withColumn("doc_id", shown.try_cast("bigint")).join(labels, "doc_id", "left")
    return (url_templates.judge_urls(labelled, URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "template", "purity"))


def word_bpe_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary."""
    return word_bpe.encode_documents(read_table(spark, sf_dir, "documents"), word_bpe.read_vocabulary(), keep_ids=False)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return site_style.extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle=3, radius=2)
    lowest = groups.groupBy("near_group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(lowest, "near_group").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _of_kind(kinds: tuple[str, ...]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = secret_index.find_secrets(docs).select("doc_id", "secrets")
    counts = [F.size(_of_kind((k,))).cast("bigint").alias(f"n_{k}") for k in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind(BASE_SECRETS)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048: one row per piece."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), packing.read_ranks(), keep_ids=False)


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document under the piece vocabulary."""
    return unigram_counts.count_tokens(read_table(spark, sf_dir, "documents"), unigram_counts.read_pieces())


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and the keep-or-reject verdict of every document."""
    return line_rules.judge_documents(read_table(spark, sf_dir, "documents"))


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    cleaned = repeated_strings.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def dataset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit every document against the root of the table's Merkle tree.

    To show that changes are found, about a seventh of the documents is
    audited with a length that is one too high.
    """
    docs = read_table(spark, sf_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle_manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    recorded = leaf(F.col("n_chars"))
    path, root = merkle_manifest.build_manifest(docs.select(
        "lang", F.col("doc_id").alias("key"), recorded.alias("hash"),
        F.when(changed, leaf(F.col("n_chars") + 1)).otherwise(recorded).alias("found")), "lang")
    siblings = F.transform(F.array_compact("siblings"), lambda s: F.lower(F.hex(s)))
    folded = F.lower(F.hex("folded"))
    return merkle_manifest.audit_leaves(spark, path).select(
        F.col("key").alias("doc_id"), F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root).cast("string").alias("root"), F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.lit(root)).alias("verified"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector on the 32 strongest components, scaled to unit variance: one row per vector and component."""
    vectors = read_table(spark, sf_dir, "embeddings")
    fitted = contour_whitening.fit_whitening(vectors, components=32)
    error = contour_whitening.identity_error(vectors, fitted)
    rows = contour_whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(F.lit(fitted.explained).cast("array<double>"), F.col("at")).alias("explained"),
                       F.lit(error).alias("identity_error"))
