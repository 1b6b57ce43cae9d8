"""Byte-pair encoding with word ends, merged in numpy rounds over many words at once.

The symbols of all new words of a slice stand in one flat array. Every round
looks up all neighbouring pairs by binary search over the sorted pair keys
of the merge table, finds each word's lowest rank, joins those pairs and
drops finished words, so the Python work is per round, not per word.

Results equal those of the tokenizers library for the same file, special
tokens in the text included. A null text is empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from tessera.llm.rows import map_rows

CACHED_WORDS = 300_000
LONG_WORD = 2000  # bytes from which a word is merged pair by pair


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of a tokenizer file, as sorted arrays."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.size = 1 + max(vocab.values())
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]], dtype=np.int64)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and merged token by pair key."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each (non-empty) word's ids end."""
        if not words:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        if any(len(w) >= LONG_WORD for w in words):
            parts = iter(np.split(*self._split([w for w in words if len(w) < LONG_WORD])))
            found = [self.encode_long_word(w) if len(w) >= LONG_WORD else next(parts) for w in words]
            return np.concatenate(found), np.cumsum([len(f) for f in found])
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.array([len(w) for w in words])
        ids = self.inner[flat]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self.last[flat[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.where(found, self.ranks[at], len(self.keys))
            lowest = np.full(len(words), len(self.keys))
            np.minimum.at(lowest, word[:-1], rank)
            # Words without a pair to merge are finished.
            active = lowest[word] < len(self.keys)
            done_ids.append(ids[~active])
            done_words.append(word[~active])
            take = found & (rank == lowest[word[:-1]])
            # Of overlapping pairs (a a a) the leftmost joins first, so every second one of a run stays.
            index = np.arange(len(take))
            run_start = np.maximum.accumulate(np.where(take & ~np.concatenate([[False], take[:-1]]), index, 0))
            take &= (index - run_start) % 2 == 0
            ids[:-1][take] = self.merged[at[take]]
            active[1:][take] = False
            ids, word = ids[active], word[active]
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        ids = ids[np.argsort(word, kind="stable")]
        return ids, np.cumsum(np.bincount(word, minlength=len(words)))


    def _split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.encode_words(words)
        return ids, ends[:-1]

    def encode_long_word(self, word: bytes) -> np.ndarray:
        """Token ids of one word. Only the neighbours of a merged pair are looked up again."""
        flat = np.frombuffer(word, dtype=np.uint8)
        ids = [*self.inner[flat[:-1]].tolist(), int(self.last[flat[-1]])]
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))

        def pair_at(i: int) -> list[tuple[int, int, int, int]]:
            key = ids[i] * self.size + ids[after[i]]
            return [(found[0], i, key, found[1])] if (found := self.pairs.get(key)) else []

        pairs = [p for i in range(len(ids) - 1) for p in pair_at(i)]
        heapify(pairs)  # lowest rank first, then leftmost
        while pairs:
            _, i, key, merged = heappop(pairs)
            j = after[i]
            if ids[i] < 0 or j < 0 or ids[i] * self.size + ids[j] != key:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    for pair in pair_at(k):
                        heappush(pairs, pair)
        return np.array([i for i in ids if i >= 0], dtype=np.int64)


class WordEncoder:
    """Encodes texts through a bounded cache of their space-separated chunks."""

    def __init__(self, table: MergeTable):
        self.table = table
        # Ids as bytes and tokens each followed by a space, by chunk and by word.
        self.cache: dict[str, tuple[bytes, str]] = {}
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, table.special)) + ")")

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks without special tokens and white space runs that matter."""
        order = list(chunks)
        parts = []
        for chunk in order:
            # Characters are lower-cased one by one, without the rule for a final sigma.
            text = unicodedata.normalize("NFC", chunk)
            text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
            parts.append([w.encode() for w in self.table.split.findall(text)])
        known = self.words
        words = list({w for p in parts for w in p} - known.keys())
        ids, ends = self.table.encode_words(words)
        packed, tokens, start = ids.astype("<u4").tobytes(), [self.table.tokens[i] for i in ids.tolist()], 0
        for w, end in zip(words, ends.tolist()):
            known[w] = packed[4 * start:4 * end], " ".join(tokens[start:end]) + " "
            start = end
        for chunk, p in zip(order, parts):
            self.cache[chunk] = (known[p[0]] if len(p) == 1 else
                                 (b"".join([known[w][0] for w in p]), "".join([known[w][1] for w in p])))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Ids (little-endian unsigned 32-bit) and decoded text of each text."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
            self.words.clear()
        split = []
        for text in texts:
            pieces = self.special.split(text or "") if "<|" in (text or "") else [text or ""]
            split.append([p if p in self.table.special else p.replace("\n", " ").split(" ") for p in pieces])
        self.learn({c for t in split for p in t if not isinstance(p, str) for c in p} - self.cache.keys())
        out = []
        for pieces in split:
            found = []
            for p in pieces:
                if isinstance(p, str):
                    found.append((np.array([self.table.special[p]], dtype="<u4").tobytes(), p + " "))
                else:
                    found += map(self.cache.__getitem__, p)
            out.append((b"".join([f[0] for f in found]), "".join([f[1] for f in found])[:-1]))
        return out


def encode_documents(docs: DataFrame, file: bytes, key: str = "doc_id", text: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Per document: token count, digests of the ids and of the decoded text, and both themselves if kept."""

    def make():
        encoder = WordEncoder(MergeTable(file))

        def convert(keys, texts):
            return [(k, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest(),
                     np.frombuffer(ids, dtype="<i4") if keep_ids else None, back if keep_ids else None)
                    for k, (ids, back) in zip(keys, encoder.encode(texts))]

        return convert

    kind = docs.schema[key].dataType.simpleString()
    rows = map_rows(docs.select(key, text), make,
                    f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
                    "ids array<int>, decoded string")
    return rows if keep_ids else rows.drop("ids", "decoded")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The word-end vocabulary's tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()
