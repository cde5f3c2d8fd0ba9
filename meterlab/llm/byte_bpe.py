"""Byte-level BPE encoding and decoding of texts with a public vocabulary.

The vocabulary (a file of base64 tokens and ranks) is written out as a sentencepiece BPE model:
each token's bytes become printable characters, its score is its negative rank, and nothing is
normalised. sentencepiece then merges the same pairs in the same order as the ranks ask for. Texts
are first cut into pre-tokens by the vocabulary's split pattern, and each one is encoded by itself.
Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from meterlab.llm.batches import add_text_columns

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 150_000

#: Printable Latin-1 characters stand for their own byte, the other bytes for U+0100 and up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: an integer, a 32-bit float, or a length and its bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def as_characters(data: bytes) -> str:
    """Write bytes as the characters that stand for them in the model."""
    return data.decode("latin-1").translate(_BYTE_CHARS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a BPE model with these tokens, in the order of their ranks."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [(as_characters(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(("⁇", 0.0, unknown))
    model = b"".join(
        _field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind))
        for piece, score, kind in pieces
    )
    none = (1 << 64) - 1
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    trainer += _field(41, none) + _field(42, none) + _field(43, none)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normalizer)


class _PieceIds(dict):
    """Ids of each pre-token as bytes, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pieces: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.ranks, self.pieces = ranks, pieces

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        rank = self.ranks.get(data)  # a pre-token that is a token itself needs no merges
        ids = self.pieces.encode(as_characters(data)) if rank is None else [rank]
        out = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return out


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise ValueError("the vocabulary's ranks must run from 0 without gaps")
        self.tokens = pa.array(tokens, pa.large_binary())
        model = sentencepiece_model(tokens)
        self.known = _PieceIds(ranks, sentencepiece.SentencePieceProcessor(model_proto=model))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, self.split(text or ""))) for text in texts]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each row of ids; none for a null."""
        ids = pc.fill_null(ids.cast(pa.large_binary()), b"")
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1]
        numbers = np.frombuffer(data or b"", "<u4")[at[0] // 4 : at[-1] // 4]
        out = self.tokens.take(pa.array(numbers))
        ends = np.frombuffer(out.buffers()[1], np.int64) if len(out) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends[(at - at[0]) // 4]), out.buffers()[2]]
        )


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec of a vocabulary, made once in each Python process."""
    return Codec(rank_file)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Contents of a vocabulary file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    Special tokens are never produced: their strings are ordinary text. A null or empty text has
    no ids. All columns and rows are kept.
    """

    def compute(texts: pa.Array) -> list[list[bytes]]:
        return [codec(vocabulary).encode(texts.to_pylist())]

    return add_text_columns(docs, text, "token_ids binary", compute)


def decode_ids(docs: DataFrame, vocabulary: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids of each row stand for, empty for none."""

    def compute(rows: pa.Array) -> list[pa.Array]:
        return [codec(vocabulary).decode(rows).cast(pa.binary())]

    return add_text_columns(docs, ids, "decoded binary", compute)
