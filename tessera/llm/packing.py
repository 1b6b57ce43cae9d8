"""Fixed-length training sequences by sum-of-squares packing.

Documents are tokenised, closed with an end token and cut only where longer
than a sequence. Pieces are dealt evenly over a few packers; each packer
places a piece where the sum of the squared numbers of open sequences per
remaining gap becomes smallest, which keeps every gap size available and so
wastes little. Pieces come longest first, so short ones fill the last gaps.
A packer holds only the ids of its open sequences and streams through its
pieces.

A null text is an empty document: a single end token. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from math import ceil

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.rows import map_rows

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space too long for the pattern's lookahead, which keeps a state per character.
LONG_SPACE = regex.compile(r"\p{White_Space}{2000,}")
PIECES_PER_PACKER = 1 << 15
CACHED_WORDS = 400_000
NO_PLACE = np.iinfo(np.int64).max


class SpacedWords(dict):
    """Token ids (as bytes) of " word", filled on demand.

    A single space before a word always starts a new token, so a text is the
    concatenation of its space-separated words, unless white space runs on
    past a space: then ``KeyError`` asks for the text to be encoded whole.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word.isspace():
            raise KeyError(word)
        ids = self.encode(" " + word)
        self[word] = ids
        return ids


def byte_bpe_encoder(ranks: bytes):
    """A function from text to token ids (little-endian unsigned 32-bit) for a rank file's content."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    one_word = tiktoken.Encoding("byte_bpe_word", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    end_of_text = packed([len(table)])

    def spaced(text: str) -> bytes:
        # A white-space run is a word of its own, but for its last character if a word follows.
        done, at = [], 0
        for run in LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            done += packed(coder.encode_ordinary(text[at:run.start()])), packed(one_word.encode_ordinary(text[run.start():stop]))
            at = stop
        return b"".join([*done, packed(coder.encode_ordinary(text[at:]))])

    def whole(text: str) -> bytes:
        return end_of_text.join(map(spaced, text.split(END_OF_TEXT)))

    words = SpacedWords(lambda word: packed(coder.encode_ordinary(word)))

    def encode(text: str) -> bytes:
        if END_OF_TEXT in text:
            return whole(text)
        if len(words) > CACHED_WORDS:
            words.clear()
        first, *rest = text.split(" ")
        try:
            return whole(first) + b"".join(map(words.__getitem__, rest))
        except KeyError:
            return whole(text)

    return encode


def token_pieces(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                 length: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` tokens; a longer document's first piece takes the remainder."""

    def make():
        encode = byte_bpe_encoder(ranks)
        end = np.array([end_id], dtype="<u4").tobytes()

        def convert(keys, texts):
            out = []
            for k, t in zip(keys, texts):
                ids = encode(t or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, n % length or length, 0
                while start < n:
                    part = ids[4 * start:4 * stop]
                    out.append((k, piece, start, stop - start, zlib.crc32(part),
                                np.frombuffer(part, dtype="<i4") if keep_ids else None))
                    start, stop, piece = stop, stop + length, piece + 1
            return out

        return convert

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), make,
                    f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")


class SumOfSquares:
    """Places pieces one by one; ``place`` returns (sequence number, offset).

    A new sequence is opened only for a piece that fits in no open one.
    """

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, dtype=np.int64)  # open sequences by gap
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.sequences = 0

    def place(self, size: int) -> tuple[int, int]:
        n, full = self.count, self.length
        # Change of the sum of squares for each gap the piece fits in; a filled sequence leaves the count.
        change = 2 * (n[:full - size] - n[size:full]) + 2
        if size < full:
            change[0] = 1 - 2 * n[size]
        change[n[size:full] == 0] = NO_PLACE
        best = int(change.argmin()) if len(change) else 0
        if not len(change) or change[best] == NO_PLACE:
            sequence, gap = self.sequences, full
            self.sequences += 1
        else:
            gap = size + best
            sequence = self.open[gap].pop()
            n[gap] -= 1
        if gap > size:
            self.open[gap - size].append(sequence)
            n[gap - size] += 1
        return sequence, full - gap


def pack_pieces(pieces: DataFrame, packers: int, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``; pieces of one sequence lie back to back from 0."""
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)
    at = pieces.columns.index("length")

    def run(batches):
        packer, base = SumOfSquares(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch.column(at).to_pylist()]
            new = [pa.array([base + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema=arrow)

    longest_first = pieces.repartition(packers).sortWithinPartitions(
        F.desc("length"), *[c for c in pieces.columns if c not in ("length", "ids")])
    return longest_first.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                   length: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack all documents: one row per piece with its ids, sequence and offset.

    A sequence's tokens are its pieces' ids in order of ``offset``.
    """
    pieces = token_pieces(docs, ranks, key, text, length, end_id, keep_ids)
    # About four bytes a token: a long document brings many pieces.
    size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    packers = max(1, ceil((size[0] + size[1] / (4 * length)) / PIECES_PER_PACKER))
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), packers, length)


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary's rank file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()
