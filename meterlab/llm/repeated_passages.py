"""Removal of passages that an earlier document holds, found by difference-cover anchors.

A passage repeats when 13 words in a row also stand in a document with a smaller id. Hashing only
the 7-word windows at positions 0, 1 and 3 modulo 7 is enough to find them: for any two positions
there is a shift below 7 that takes both to such a position, so two equal 13-word windows share an
aligned anchor. Anchors that several documents hold are then extended to all 13-word windows around
them, and only these are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.batches import add_text_columns
from meterlab.llm.postings import FIELDS, bucket_count, gather, pack_places, places_by_key, scatter
from meterlab.llm.words import covered, split_words, text_slices, window_hashes

WINDOW, PERIOD, COVER = 13, 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
_NO_ID = np.iinfo(np.int64).max


def _flat(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every place in an array of packed places."""
    packed = [row or b"" for row in places.to_pylist()]
    sizes = np.array([len(row) // 4 for row in packed], int)
    return np.repeat(np.arange(len(packed)), sizes), np.frombuffer(b"".join(packed), np.int32)


def _postings(texts: DataFrame, buckets: int, extend: bool) -> DataFrame:
    """Anchors of all texts, or with ``extend`` the windows around the anchors in ``places``.

    Within a slice of texts, a hash is passed on for the smallest id only. The slice itself shows
    that the other documents repeat it, so a passage that a third of all texts share is sent once
    for each slice, not for each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_slices(batch.column(2)):
                words = split_words(part)
                size = WINDOW if extend else ANCHOR
                start, hashes = window_hashes(words, words.hashes(), size)
                place = start - words.first[words.text[start]]
                if extend:
                    row, anchor = _flat(batch.column(3).slice(begin, len(part)))
                    near = np.maximum(words.first[row] + anchor - PERIOD + 1, words.first[row])
                    change = np.zeros(len(words.start) + 1, int)
                    np.add.at(change, near, 1)
                    np.add.at(change, words.first[row] + anchor + 1, -1)
                    chosen = np.cumsum(change)[start] > 0
                else:
                    chosen = np.isin(place % PERIOD, COVER)
                hashes, place, text = hashes[chosen], place[chosen], words.text[start[chosen]]
                keys = np.asarray(batch.column(0).slice(begin, len(part)))
                docs = np.asarray(pc.fill_null(batch.column(1).slice(begin, len(part)), _NO_ID))
                least, most = _extremes(hashes, docs[text])
                ask, known = docs[text] == least, (docs[text] > least) | (not extend) & (most > least)
                yield from scatter(hashes[ask], place[ask], text[ask], keys, docs, buckets)
                yield from scatter(hashes[:0], place[known], text[known], keys, docs, buckets)

    return texts.mapInArrow(run, FIELDS)


def _extremes(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest id among the holders of each hash."""
    order = np.argsort(hashes)
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least, most = np.empty_like(docs), np.empty_like(docs)
    if len(hashes):
        sizes = np.diff(begins, append=len(hashes))
        least[order] = np.repeat(np.minimum.reduceat(docs[order], begins), sizes)
        most[order] = np.repeat(np.maximum.reduceat(docs[order], begins), sizes)
    return least, most


def _repeats(postings: DataFrame, buckets: int, shared: bool) -> DataFrame:
    """Places by key whose hash a smaller id holds, or with ``shared`` any other id.

    A bucket's places go back packed by the bucket of their text, not as a row for each text.
    """

    def resolve(table: pa.Table) -> pa.Table:
        asked = pc.greater(pc.binary_length(table["hashes"]), 0)
        hashes, places, keys, docs = gather(table.filter(asked))
        _, known_places, known_keys, _ = gather(table.filter(pc.invert(asked)))
        least, most = _extremes(hashes, docs)
        found = (most > least) if shared else (docs > least)
        return pack_places(np.append(keys[found], known_keys), np.append(places[found], known_places), buckets)

    def unpack(table: pa.Table) -> pa.Table:
        _, places, keys, _ = gather(table)
        return places_by_key(keys, places)

    found = postings.groupBy("bucket").applyInArrow(resolve, FIELDS)
    return found.groupBy("bucket").applyInArrow(unpack, "key long, places binary")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``n_words``, ``n_removed`` and ``kept_text`` for every row.

    A word goes when it stands in a window of 13 words that also begins in a document with a
    smaller id; windows are judged on the texts as given. The kept words are joined by single
    spaces. A null or empty text has no words, a null id counts as larger than all others, and rows
    with one id do not remove each other's passages.
    """
    texts = docs.select(
        F.xxhash64(id_column, "text").alias("key"), F.col(id_column).cast("long").alias("doc"), "text"
    )
    buckets = bucket_count(texts)
    dealt = texts.repartition("key")
    anchors = _repeats(_postings(texts, buckets, extend=False), buckets, shared=True)
    windows = _postings(dealt.join(anchors, "key"), buckets, extend=True)
    repeats = _repeats(windows, buckets, shared=False)

    def compute(part: pa.Array, places: pa.Array) -> list:
        words = split_words(part)
        row, place = _flat(places)
        gone = covered(words.first[row] + place, WINDOW, len(words.start))
        kept = []
        for text, first, end in zip(part.to_pylist(), words.first, words.first[1:], strict=False):
            own = (text or "").encode().split()
            if gone[first:end].any():
                own = [word for word, cut in zip(own, gone[first:end].tolist(), strict=True) if not cut]
            kept.append(b" ".join(own).decode())
        removed = np.bincount(words.text[gone], minlength=len(part))
        return [pa.array(words.count), pa.array(removed), kept]

    fields = "n_words long, n_removed long, kept_text string"
    judged = add_text_columns(dealt.join(repeats, "key", "left"), "text", fields, compute, "places")
    return judged.select(F.col("doc").alias(id_column), "n_words", "n_removed", "kept_text")
