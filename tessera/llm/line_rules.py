"""Line-first document cleaning and the word statistics that reject a document outright.

Every line is judged on its own: lines of words with symbol tails
(punctuation; not Markdown or program code), lines of labels with separators
between them (navigation; not rows of a table, list items or quotes), licence, rights or cookie notices and whole sentences seen many times
before (boilerplate) are removed. Refrains and repeated lines of code stay,
but count as lost words. A document that loses more than half of its words
this way is rejected, and so is one that is too short or repeats itself.

A null text counts as empty; an empty text has no words and is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_rows

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

SYMBOL_TAIL = re.compile(rb"[^\s#*$%&|<>!?][.,]?(?:[#*$%&<>]{2,}|!{2,}|\?{2,})(?=\s|$)")
SEPARATOR = re.compile(rb"(?:^|\s)(?:[|>]|\xc2\xbb|\xe2\x80\xa2|\xc2\xb7)(?=\s|$)")
BEFORE_CAPITAL = re.compile(SEPARATOR.pattern[:-len(rb"(?=\s|$)")] + rb"(?=\s+[A-Z\xc3-\xf4]|\s*$)")
FEW_SEPARATORS = 2  # up to which the labels must be capitalised, as "x > 0" and "ls | sort" are no menus
MARKDOWN = re.compile(rb"(?<!\S)([*_`~]{1,3})(?=\S).*?\S\1[.,:;!?]*(?=\s|$)")
# Statements, calls, operators, nested type arguments and shell commands with options.
CODE = re.compile(rb"[;{}]\s*$|\w\([^()]*\)[:;{]?\s*$|\s(?:[=!<>+*/%&|-]?=|->|=>|&&|\|\||<<|>>)\s|\w::\w|\w<[\w<>, ]+>|\|\s+\w+\s+--?\w")
ITEM_MARK = re.compile(rb"\s*(?:>|\xe2\x80\xa2|\xc2\xb7)\s")  # of a quoted line or list item
MARKS = re.compile(rb"[#*$%&<>|]|!!|\?\?|\xc2[\xb7\xbb]|\xe2\x80\xa2")  # without one, neither rule above applies
NOTICE = re.compile(
    rb"all rights reserved|licensed under|released under the|this (?:site|website) uses cookies"
    rb"|accept (?:all )?cookies|terms of (?:use|service)|privacy policy|enable javascript", re.I)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules; shares are of a line's or document's words."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    symbol_tails: float = 0.3
    separators: float = 0.2
    notice_words: int = 30
    max_lost: float = 0.5
    copies: int = 6          # of a line of at least so many words that may stay
    copied_words: int = 4


def repeated_window_words(words: list[bytes], size: int) -> int:
    """Number of words that lie in a run of ``size`` words found twice or more in the list."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    ids = np.array([number[w] for w in words], dtype=np.int64)
    # One integer per window; renumbered before a further word could overflow it.
    key, distinct = ids[:n], len(number)
    for k in range(1, size):
        if distinct * len(number) >= 1 << 62:
            values, key = np.unique(key, return_inverse=True)
            distinct = len(values)
        key = key * len(number) + ids[k:k + n]
        distinct *= len(number)
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(key, twice)
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(size):
        covered[k:k + n] |= starts
    return int(covered.sum())


def table_rows(lines: list[bytes]) -> set[int]:
    """Numbers of the lines in tables: runs of lines with equally many pipes that start with one or hold a line of dashes."""
    found: set[int] = set()
    at = 0
    for (pipes, framed), run in groupby(lines, lambda x: (x.count(b"|"), x.lstrip().startswith(b"|"))):
        run = list(run)
        if pipes and len(run) > 1 and (framed or any(b"--" in x and not x.strip(b"|:- \t\r") for x in run)):
            found.update(range(at, at + len(run)))
        at += len(run)
    return found


def line_fails(line: bytes, n_words: int, rules: LineRules, in_table: bool = False) -> bool:
    """Whether a line with ``n_words`` words breaks the punctuation, navigation or notice rule."""
    if MARKS.search(line):
        tails = len(SYMBOL_TAIL.findall(line)) - len(MARKDOWN.findall(line))
        if tails > rules.symbol_tails * n_words and not CODE.search(line):
            return True
        separators = len(SEPARATOR.findall(line))
        if separators <= FEW_SEPARATORS:
            separators = len(BEFORE_CAPITAL.findall(line))
        separators -= ITEM_MARK.match(line) is not None
        if not in_table and separators > rules.separators * n_words and not CODE.search(line):
            return True
    return n_words <= rules.notice_words and NOTICE.search(line) is not None


def judge_text(text: str | None, rules: LineRules) -> tuple:
    """Statistics, both verdicts and the cleaned text of one document."""
    raw = (text or "").encode()
    words = raw.split()
    n_words = len(words)
    n_repeat = repeated_window_words(words, rules.window)
    seen: Counter[bytes] = Counter()
    kept_lines, kept_words, n_dup_lines = [], 0, 0
    lines = raw.split(b"\n")
    tables = table_rows(lines) if b"|" in raw else ()
    for i, line in enumerate(lines):
        in_line = len(line.split())
        if in_line:
            n_dup_lines += line in seen
            seen[line] += 1
            if seen[line] > rules.copies and in_line >= rules.copied_words:
                continue
            if line_fails(line, in_line, rules, i in tables):
                continue
            if seen[line] == 1:  # repeated lines may stay, but do not speak for the document
                kept_words += in_line
        kept_lines.append(line)
    base_failed = n_words < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * n_words
    kept = not base_failed and n_words - kept_words <= rules.max_lost * n_words
    n_spaces = len(raw) - len(raw.translate(None, SPACES))
    return (n_words, len(text or "") - n_spaces, len(raw) - len(raw.translate(None, SYMBOLS)), n_dup_lines,
            n_repeat, base_failed, kept, kept_words, b"\n".join(kept_lines).decode())


VERDICTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept boolean, kept_words bigint")


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its key, word statistics and verdicts."""
    kind = docs.schema[key].dataType.simpleString()

    def make():
        return lambda keys, texts: [(k, *judge_text(t, rules)[:-1]) for k, t in zip(keys, texts)]

    return map_rows(docs.select(key, text), make, f"`{key}` {kind}, {VERDICTS}")


def clean_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, all columns kept, with failing lines removed from the text."""

    def make():
        # The verdict goes last, the cleaned text takes the place of the old one.
        def convert(*columns):
            out = []
            for row in zip(*columns):
                judged = judge_text(row[at], rules)
                if judged[6]:
                    out.append((*row[:at], judged[-1], *row[at + 1:]))
            return out
        return convert

    at = docs.columns.index(text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_rows(docs, make, schema)


def with_length(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """Set ``length`` to the text's code points where the table has such a column."""
    return docs.withColumn(length, F.length(text).cast("bigint")) if length in docs.columns else docs
