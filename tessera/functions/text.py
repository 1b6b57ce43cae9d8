"""Text cleaning and tokenising as column expressions.

All functions return ``Column`` objects built from Spark SQL built-ins, so they
stay inside whole-stage code generation (higher-order array functions are
interpreted but still run in the JVM, with no Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven sentiment keywords of the keyword classifier, in feature order.
SENTIMENT_KEYWORDS = [
    "awesome", "great", "fantastic", "amazing", "love", "horrible",
    "bad", "terrible", "awful", "wow", "hate",
]

# The fixed twenty-word vocabulary of the vocabulary comparison, in feature order.
FIXED_VOCABULARY = [
    "love", "great", "easy", "old", "little", "perfect", "loves", "well",
    "able", "car", "broke", "less", "even", "waste", "disappointed", "work",
    "product", "money", "would", "return",
]

# English stop words: MLlib's default English list for StopWordsRemover, in its order.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

# Java regex: space, tab, newline, vertical tab, form feed, carriage return.
# A no-break space is deliberately not whitespace.
WHITESPACE_RUN = r"\s+"
# Everything that is not an ASCII letter, digit or whitespace.
NON_ALNUM_SPACE = r"[^A-Za-z0-9\s]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(c: str | Column) -> Column:
    """Split at whitespace runs, dropping empty pieces; null text gives ``[]``."""
    pieces = F.split(_col(c), WHITESPACE_RUN)
    kept = F.filter(pieces, lambda x: x != F.lit(""))
    return F.coalesce(kept, F.array().cast("array<string>"))


def tokenize(c: str | Column) -> Column:
    """Lowercase and split at whitespace; punctuation stays attached."""
    return split_whitespace(F.lower(_col(c)))


def strip_punctuation(c: str | Column, pattern: str = NON_ALNUM_SPACE) -> Column:
    """Delete every character matching ``pattern`` (default: not ASCII alnum or space)."""
    return F.regexp_replace(_col(c), pattern, "")


def keyword_filter(c: str | Column, keywords: list[str] = SENTIMENT_KEYWORDS) -> Column:
    """Keep, in order and with repeats, the single-space pieces equal to a keyword.

    Matching is exact: case, punctuation, tabs and newlines all count, so
    ``'Great'`` and ``'great!'`` do not match ``'great'``. Null text gives ``''``.
    """
    words = F.array(*[F.lit(k) for k in keywords])
    pieces = F.split(F.coalesce(_col(c), F.lit("")), " ")
    kept = F.filter(pieces, lambda x: F.array_contains(words, x))
    return F.array_join(kept, " ")


def term_counts(tokens: str | Column, vocabulary: list[str]) -> Column:
    """Array of per-term occurrence counts (as doubles), one entry per vocabulary term."""
    toks = _col(tokens)
    return F.array(*[
        F.size(F.filter(toks, lambda x, t=t: x == F.lit(t))).cast("double")
        for t in vocabulary
    ])
