"""Secret scanning through a trigram index.

Each rule's pattern is turned into a Boolean query over character trigrams:
alternatives of which one must hold, each a set of trigrams that must all
occur. The index lists, for every trigram that some rule needs, the texts
that contain it (by a hash of the text, so copies share an entry). Only texts
that satisfy a rule's query are matched against its pattern; a rule without
mandatory trigrams is matched against all texts. A hash collision or a
trigram met elsewhere in the text only costs a match attempt.

Everything runs as DataFrame expressions. A null text is empty and has no
spans; copies of a text have equal spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.broadcasts import counted_side


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    # Up to the key's own end line whatever stands between; of a key without one, its headers and body.
    SecretRule("private_key",
               r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):[A-Za-z0-9 ,-]*+)*+[A-Za-z0-9+/=\s\\]*)"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

MOST_ALTERNATIVES = 64
SPANS = "array<struct<start:int,order:int,stop:int,kind:string>>"
BREAK = "\0"  # stands for text of unknown content between literal runs


def _runs(tokens) -> list[str]:
    """The literal runs a match can consist of: one string per alternative, runs parted by BREAK."""
    found = [""]
    for op, value in tokens:
        if op is sre.LITERAL:
            parts = [chr(value)]
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            parts = [chr(v) for _, v in value]
        elif op is sre.BRANCH:
            parts = [r for branch in value[1] for r in _runs(branch)]
        elif op is sre.SUBPATTERN:
            parts = _runs(value[3])
        elif op is sre.AT:
            continue
        elif op is sre.MAX_REPEAT:
            low, high, inner = value
            parts = [r if high == 1 else r + BREAK for r in _runs(inner)] if low else [BREAK]
            if (low, high) == (0, 1):
                parts = ["", *_runs(inner)]
        else:
            parts = [BREAK]
        if len(found) * len(parts) > MOST_ALTERNATIVES:
            parts = [BREAK]
        found = [a + b for a in found for b in parts]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams that a matching text must contain; empty if there are none."""
    alternatives = {
        frozenset(run[i:i + 3] for run in runs.lower().split(BREAK) for i in range(len(run) - 2))
        for runs in _runs(sre_parser.parse(pattern))}
    # A set that contains another alternative adds nothing; an empty one means that any text may match.
    least = [a for a in alternatives if not any(b < a for b in alternatives)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def build_index(docs: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """Postings ``trigram, text_key`` of the given trigrams, case folded, each once."""
    folded = docs.select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in trigrams]))
    return folded.select(F.explode(held).alias("trigram"), "text_key").distinct()


def find_candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``text_key, rules``: texts in the intersected postings of at least one rule, with those rules."""
    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    rules = []
    for kind, query in queries.items():
        alternatives = [reduce(Column.__and__, [F.array_contains("held", g) for g in sorted(a)]) for a in query]
        rules.append(F.when(reduce(Column.__or__, alternatives), F.lit(kind)))
    return held.select("text_key", F.array_compact(F.array(*rules)).alias("rules")).where(F.size("rules") > 0)


def matches(text: Column, rule: SecretRule) -> Column:
    """Array of (hit, value): each whole match and the group that holds the secret."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))


def rule_spans(text: Column, rule: SecretRule, order: int, whole: bool = True) -> Column:
    """Array of (start, order, stop, kind) of the rule's matches, in code points, stop exclusive.

    If not ``whole``, a span begins at the secret value, which ends its match.
    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    steps = F.zip_with(
        F.split(text, rule.pattern, -1), matches(text, rule),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["hit"]).alias("hit"),
                                F.length(m["value"]).alias("value")))
    none = F.array().cast(SPANS)

    def step(done, s):
        start = done["at"] + s["gap"]
        stop = start + F.coalesce(s["hit"], F.lit(0))
        span = F.struct((start if whole else stop - s["value"]).alias("start"), F.lit(order).alias("order"), stop.alias("stop"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(stop.alias("at"),
                        F.when(s["value"] >= rule.least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def merged_spans(spans: Column) -> Column:
    """Sorted spans with overlapping ones as one, of the kind of the longest (of equals, the first)."""
    def step(done, s):
        last, length = F.try_element_at(done, F.lit(-1)), s["stop"] - s["start"]
        joined = F.struct(last["start"].alias("start"), F.greatest(last["longest"], length).alias("longest"),
                          F.greatest(last["stop"], s["stop"]).alias("stop"),
                          F.when(length > last["longest"], s["kind"]).otherwise(last["kind"]).alias("kind"))
        own = F.struct(s["start"].alias("start"), length.alias("longest"), s["stop"].alias("stop"), s["kind"].alias("kind"))
        return F.when(s["start"] < last["stop"], F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), joined)).otherwise(
            F.array_append(done, own))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,longest:int,stop:int,kind:string>>"), step)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each of the merged spans as ``<kind>``."""
    def piece(s, end):
        return F.when(s.isNull(), F.substr(text, end + 1)).otherwise(  # after the last span only text remains
            F.concat(F.substr(text, end + 1, s["start"] - end), F.lit("<"), s["kind"], F.lit(">")))

    return F.array_join(F.zip_with(spans, F.concat(F.array(F.lit(0)), spans["stop"]), piece), "")


def _marked(docs: DataFrame, text: str, rules: tuple[SecretRule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with their candidate rules, and each rule's condition to be matched at all."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    marked = docs.withColumn("__text_key", F.xxhash64(text))
    if indexed:
        trigrams = sorted({g for q in indexed.values() for a in q for g in a})
        candidates = counted_side(find_candidates(build_index(docs, trigrams, text), indexed))
        marked = marked.join(candidates.select(F.col("text_key").alias("__text_key"), F.col("rules").alias("__rules")),
                             "__text_key", "left")
    tests = {}
    for r in rules:
        rest = F.col(text).rlike(r.pattern)
        tests[r.kind] = F.array_contains("__rules", r.kind) & rest if r.kind in indexed else rest
    return marked, tests


def _all_spans(text: str, rules: tuple[SecretRule, ...], tests: dict[str, Column], whole: bool) -> Column:
    spans = [F.when(tests[r.kind], rule_spans(F.col(text), r, i, whole)).otherwise(F.array().cast(SPANS))
             for i, r in enumerate(rules)]
    return F.array_sort(F.concat(*spans))


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES,
                 name: str = "secrets") -> DataFrame:
    """Add ``name``: the spans of all rules, ordered by start and then by the rules' order."""
    marked, tests = _marked(docs, text, rules)
    found = _all_spans(text, rules, tests, whole=True)
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns if c != name], found.alias(name))


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Replace each secret by ``<kind>``, keeping a rule's text before its value; other columns stay.

    All rules see the original text, so none hides a part of another's match.
    """
    marked, tests = _marked(docs, text, rules)
    found = marked.withColumn("__spans", merged_spans(_all_spans(text, rules, tests, whole=False)))
    clean = F.when(F.size("__spans") > 0, replaced(F.col(text), F.col("__spans"))).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*[F.col(f"`{c}`") for c in docs.columns])
