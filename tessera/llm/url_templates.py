"""URL filtering by a tree of path templates with labelled purity.

Per host, path segments that look variable (numbers, hashes, long slugs)
become wildcards. Then, from the deepest segment up, sibling branches whose
labelled share of good pages does not differ significantly from their
siblings' together are merged into one wildcard branch. A template is
rejected if its share of good labels, smoothed by the share over all labels,
is below a threshold. Explicit rules for domains and paths come first.

Everything runs as DataFrame expressions. A null URL or one without
``://`` has an empty host and path, which form a template of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.broadcasts import counted_side
from tessera.session import cut_lineage

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VARIABLE = r"^[0-9]+([.][a-z]+)?$|^[0-9a-fA-F-]{8,}$|[0-9]{3,}|^.{25,}$"
ROUNDS_KEPT = 4  # levels merged between two materialised tables
SIMILAR_Z = 2.6  # normal deviate up to which a branch counts as like its siblings
PRIOR_LABELS = 5.0
LEAST_PURITY = 0.5


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only), with any port."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def path_template(path: Column) -> Column:
    """The non-empty path segments with variable ones as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit("*")).otherwise(s))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits (``domain/path`` text) and its verdict, or nulls.

    A rule fits its domain and all subdomains where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the last one that fits is outermost
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def with_wildcard(template: Column, level: int) -> Column:
    """The template with ``*`` as its segment number ``level``."""
    return F.transform(template, lambda s, i: F.when(i == level - 1, F.lit("*")).otherwise(s))


def merge_branches(branches: DataFrame) -> DataFrame:
    """Add ``merged``: each ``host, template`` branch's template after merging similar siblings.

    ``branches`` also has ``labelled`` and ``good`` counts.
    """
    size = F.size("template")
    # Only labelled branches can differ from their siblings, which have equally many segments. Where all
    # those of a host and length have the same segment, it becomes a wildcard without further ado.
    segments = branches.where("labelled > 0").select("host", size.alias("size"), F.posexplode("template").alias("at", "segment"))
    varied = (segments.groupBy("host", "size", "at").agg(F.min("segment").alias("a"), F.max("segment").alias("b"))
              .where("a < b").select(F.col("at") + 1).distinct())
    levels = sorted((r[0] for r in varied.collect()), reverse=True)
    merged = branches.withColumn("merged", F.transform(
        "template", lambda s, i: F.when(F.array_contains(F.lit(levels).cast("array<int>"), i + 1), s).otherwise(F.lit("*"))))
    for done, level in enumerate(levels, 1):
        nodes = (merged.where((F.col("labelled") > 0) & (size >= level)).groupBy("host", "merged")
                 .agg(F.sum("labelled").alias("n"), F.sum("good").alias("g"))
                 .withColumn("parent", with_wildcard(F.col("merged"), level)))
        shares = nodes.groupBy("host", "parent").agg((F.sum("g") / F.sum("n")).alias("share"))
        deviation = F.abs(F.col("g") - F.col("n") * F.col("share"))
        usual = SIMILAR_Z * F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share"))) + 0.5
        apart = counted_side(nodes.join(shares, ["host", "parent"]).where(deviation > usual)
                             .select("host", "merged", F.lit(True).alias("apart")))
        merged = merged.join(apart, ["host", "merged"], "left").select(
            *branches.columns,
            F.when(F.col("apart"), F.col("merged")).otherwise(with_wildcard(F.col("merged"), level)).alias("merged"))
        if done % ROUNDS_KEPT == 0:
            merged = cut_lineage(merged)
    return merged


def template_purity(pages: DataFrame) -> DataFrame:
    """``host, template, merged, purity`` from pages with ``host, template, good`` (null: no label)."""
    branches = pages.groupBy("host", "template").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good"))
    branches = cut_lineage(branches)
    merged = merge_branches(branches)
    prior = branches.agg(F.try_divide(F.sum("good"), F.sum("labelled"))).first()[0]
    smoothed = (F.col("g") + PRIOR_LABELS * (1.0 if prior is None else prior)) / (F.col("n") + PRIOR_LABELS)
    nodes = (merged.groupBy("host", "merged").agg(F.sum("labelled").alias("n"), F.sum("good").alias("g"))
             .withColumn("purity", smoothed))
    return merged.join(nodes.select("host", "merged", "purity"), ["host", "merged"]).select("host", "template", "merged", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", good: str = "good") -> DataFrame:
    """Add ``host, path, rule, verdict, template, purity`` to pages with a URL and an optional label.

    Columns of the same names, and one named ``merged``, are replaced.
    """
    split = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
             .withColumn("template", path_template(F.col("path"))))
    tree = counted_side(template_purity(split.select("host", "template", F.col(good).alias("good"))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return (split.drop("merged", "purity").join(tree, ["host", "template"], "left")
            .withColumns({"rule": rule, "verdict": F.coalesce(verdict, own),
                          "template": F.concat(F.lit("/"), F.array_join("merged", "/"))}).drop("merged"))
