"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word. Dynamic
programming over the word's positions keeps the best score and, with it,
only the number of pieces. Ties go to the piece that starts first, scores
add up in the same order and unknown characters cost ten below the lowest
score, as in the tokenizers library, so counts equal its encodings' lengths.

Words are separated by white space and marked at their start. A null or
empty text has no tokens.
"""

from __future__ import annotations

import os
import re

import ahocorasick
from pyspark.sql import DataFrame

from tessera.llm.rows import map_rows

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
# White space by the Unicode property; str.split() would also cut at the separators U+001C to U+001F.
SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


class PieceCounter(dict):
    """Number of pieces by word, computed on demand."""

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool = True):
        super().__init__()
        self.byte_fallback = byte_fallback
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        marked = WORD_START + word
        # By position: best score, pieces, and whether the last one is unknown. A run of unknown
        # characters is one piece, or one for each byte with byte fallback.
        best: list[tuple[float, int, bool] | None] = [(0.0, 0, False)] + [None] * len(marked)
        matches = self.pieces.iter(marked)
        end, found = next(matches, (len(marked), None))
        for at in range(len(marked)):
            single = False
            top = None
            while end == at:  # longest first
                length, score = found
                before = best[at + 1 - length]
                single |= length == 1
                total = score + before[0]
                if top is None or total > top[0]:
                    top = (total, before[1] + 1, False)
                end, found = next(matches, (len(marked), None))
            if not single:
                before = best[at]
                total = self.unknown + before[0]
                if top is None or total > top[0]:
                    more = len(marked[at].encode()) if self.byte_fallback else not before[2]
                    top = (total, before[1] + more, True)
            best[at + 1] = top
        self[word] = count = best[-1][1]
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        text = text or ""
        words = [w for w in SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "doc_id", text: str = "text",
                 byte_fallback: bool = True) -> DataFrame:
    """``key, n_tokens`` of every document for a vocabulary of pieces and scores."""

    def make():
        counter = PieceCounter(vocabulary, byte_fallback)
        return lambda keys, texts: [(k, counter.count(t)) for k, t in zip(keys, texts)]

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), make, f"`{key}` {kind}, n_tokens bigint")


def read_pieces(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of the piece vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
