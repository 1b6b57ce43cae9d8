"""Main-text extraction with a site style tree.

The pages of a host are merged into one tree of element styles. A node's
importance is high where its content varies from page to page: a text that
occurs on ``c`` of the host's ``m`` pages has the normalised entropy
``log c / log m``, and a node's content importance is one less the mean
entropy of the texts below it, as if a few more pages had unique texts.
Varying sequences of child styles add a little. The style itself weighs this:
elements made for navigation, adverts, notices, forms or comments count for a
fraction, with all they contain, which settles hosts with too few pages to
compare. Names do not count for a branch that holds most of the host's varying
text, such as a form around the whole page. A branch is noise if it and all nodes below it are under the
threshold. Noise is dropped from every page of the host; the other blocks are
the page's text.

A null page has an empty text. Copies of a page count as one page of their host.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.broadcasts import counted_side
from tessera.llm.html_blocks import text_blocks
from tessera.llm.rows import map_rows
from tessera.llm.url_templates import url_host
from tessera.session import cut_lineage

LEAST_IMPORTANCE = 0.5
UNIQUE_PAGES = 4.0       # pages with unique texts assumed besides those of the host
VARIETY_WEIGHT = 0.1
SECONDARY_WEIGHT = 0.3
MOST_TEXT = 2 / 3        # share of the host's varying text that makes a branch important whatever its name
SECONDARY = re.compile(
    r"^(nav|footer|aside|form|menu|dialog)\b|^(?!h[1-6]|article|main|body|html).*[.](?:[a-z0-9_]+-)*(ads?|advert\w*|banner|breadcrumbs?|"
    r"comments?|cookies?|consent|footer|form|login|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(-[a-z0-9_]+)*([.]|$)|^header\b")


def page_nodes(html: str | None) -> set[tuple[str, str, int, int]]:
    """Distinct ``(branch, kind, digest, length)`` of a page: texts of leaf branches and child styles of inner ones."""
    found, children = set(), {}
    for path, text in text_blocks(html):
        branch = ">".join(path)
        found.add((branch, "text", xxhash.xxh64_intdigest(text) - (1 << 63), len(text)))
        for i in range(1, len(path)):
            children.setdefault(">".join(path[:i]), []).append(path[i])
    for branch, styles in children.items():
        found.add((branch, "style", xxhash.xxh64_intdigest(" ".join(styles)) - (1 << 63), 0))
    return found


def _with_parents(branch: str) -> Column:
    """The branch itself and all branches that contain it."""
    styles = F.split(branch, ">")
    return F.transform(F.sequence(F.lit(1), F.size(styles)), lambda i: F.array_join(F.slice(styles, F.lit(1), i), ">"))


def style_tree(pages: DataFrame, html: str = "html", host: str = "host") -> DataFrame:
    """``host, branch, importance`` of every node of every host's style tree.

    A node is as important as the most important one of itself and those below it.
    """

    def make():
        return lambda hosts, copies, texts: [(h, p, *n) for h, p, t in zip(hosts, copies, texts) for n in page_nodes(t)]

    keyed = pages.select(F.col(host).alias("host"), F.xxhash64(html).alias("page"), html)
    nodes = map_rows(keyed, make, "host string, page bigint, branch string, kind string, digest bigint, length bigint").distinct()
    sizes = keyed.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("m"))
    same = nodes.groupBy("host", "branch", "kind", "digest", "length").agg(F.count("*").alias("c"))
    # Per branch: occurrences and their summed c log c, from which both entropies follow; the same by characters.
    sums = cut_lineage(same.groupBy("host", "branch", "kind").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.ln("c")).alias("clogc"),
        F.sum(F.col("length") * F.col("c")).alias("chars"), F.sum(F.col("length") * F.col("c") * F.ln("c")).alias("chars_clogc")))
    sizes = sizes.join(sums.groupBy("host").agg(F.sum("chars").alias("all_chars"), F.sum("chars_clogc").alias("all_clogc")), "host")
    above = (sums.where("kind = 'text'").withColumn("branch", F.explode(_with_parents("branch")))
             .groupBy("host", "branch").agg(*[F.sum(c).alias(c) for c in ("n", "clogc", "chars", "chars_clogc")]))
    looks = sums.where("kind = 'style'").select("host", "branch", F.col("n").alias("looks"), F.col("clogc").alias("looks_clogc"))
    log_m = F.ln(F.greatest("m", F.lit(2)))  # the only page of a host has entropies of zero anyway
    content = 1 - F.col("clogc") / F.col("n") / log_m
    variety = F.coalesce((F.ln("looks") - F.col("looks_clogc") / F.col("looks")) / log_m, F.lit(0.0))
    measured = F.least(F.lit(1.0), content * (1 + VARIETY_WEIGHT * variety))
    varying, all_varying = F.col("chars") - F.col("chars_clogc") / log_m, F.col("all_chars") - F.col("all_clogc") / log_m
    leading = varying > F.greatest(F.lit(1.0), MOST_TEXT * all_varying)
    secondary = F.element_at(F.split("branch", ">"), -1).rlike(SECONDARY.pattern)
    tree = cut_lineage(above.join(looks, ["host", "branch"], "left").join(sizes, "host").select(
        "host", "branch", F.when(secondary & ~leading, SECONDARY_WEIGHT).otherwise(1.0).alias("weight"),
        F.when(leading, 1.0).otherwise((F.col("m") * measured + UNIQUE_PAGES) / (F.col("m") + UNIQUE_PAGES)).alias("measured")))
    # Weights hold for all nodes below theirs, importance for all nodes above.
    weights = tree.where(F.col("weight") < 1).select("host", F.col("branch").alias("parent"), "weight")
    weighted = (tree.select("host", "branch", "measured", F.explode(_with_parents("branch")).alias("parent"))
                .join(weights, ["host", "parent"], "left").groupBy("host", "branch")
                .agg((F.first("measured") * F.coalesce(F.min("weight"), F.lit(1.0))).alias("importance")))
    return (weighted.select("host", F.explode(_with_parents("branch")).alias("branch"), "importance")
            .groupBy("host", "branch").agg(F.max("importance").alias("importance")))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text``: the blocks of each page outside its host's unimportant branches.

    Blocks are joined by an empty line. Pages without a host share one tree.
    """
    hosted = pages.select(key, url, html, url_host(F.col(url)).alias("host"))
    dropped = (style_tree(hosted.withColumnRenamed(html, "html")).where(F.col("importance") < LEAST_IMPORTANCE)
               .groupBy("host").agg(F.collect_set("branch").alias("dropped")))

    def make():
        def text(page, unimportant):
            kept, verdicts, unimportant = [], {}, set(unimportant or ())
            for path, block in text_blocks(page):
                if path not in verdicts:
                    verdicts[path] = ">".join(path) not in unimportant  # a noisy branch above would make this one noise
                if verdicts[path]:
                    kept.append(block)
            return "\n\n".join(kept)

        return lambda keys, urls, texts, drops: [(k, u, text(t, d)) for k, u, t, d in zip(keys, urls, texts, drops)]

    joined = hosted.join(counted_side(dropped), "host", "left").select(key, url, html, "dropped")
    kind = pages.schema[key].dataType.simpleString()
    return map_rows(joined, make, f"`{key}` {kind}, `{url}` string, text string", slice_rows=128)
