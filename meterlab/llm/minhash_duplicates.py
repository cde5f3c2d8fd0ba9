"""Near-duplicate documents by a Hamming join of MinHash signatures, confirmed on whole texts.

A document's signature has 32 parts of 16 bits, each the hash of its smallest 5-word shingle under
one of 32 orders. Two texts with Jaccard similarity s differ in each part with probability 1 - s.
The signature is cut into eight chunks of four parts. When at most 15 parts differ, some chunk
differs in at most one part (the pigeonhole principle), so each chunk is looked up four times, with
one of its parts left out each time. All pairs within that distance share a key. A pair that is just
85 per cent similar shares none with a probability below 1 in 10 million.

Documents with equal sets of shingles are one class and take part once. Classes that share a key
gather around the smallest of them, and their whole sets are compared (see ``set_groups``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.set_groups import name_components, set_classes, shingle_sets, shingles_of, unite_groups
from meterlab.llm.words import mixed, text_slices

PARTS = 32
CHUNKS = 8
PER_CHUNK = PARTS // CHUNKS

_SEEDS = mixed(np.arange(1, PARTS + 1, dtype=np.uint64))
_FACTORS = mixed(_SEEDS) | np.uint64(1)
_WITHOUT = ~(np.uint64(0xFFFF) << np.arange(0, 64, 16, dtype=np.uint64))


def signatures(shingles: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """32 parts of 16 bits for each text; ``text`` is the ascending index of each shingle's text."""
    held, first = np.unique(text, return_index=True)
    parts = np.zeros((texts, PARTS), np.uint16)
    for i in range(PARTS if len(held) else 0):
        least = np.minimum.reduceat((shingles ^ _SEEDS[i]) * _FACTORS[i], first)
        parts[held, i] = mixed(least) >> np.uint64(48)
    return parts


def lookup_keys(parts: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk without one of its parts."""
    keys = mixed(parts.view(np.uint64)[:, :, None] & _WITHOUT) ^ _SEEDS.reshape(CHUNKS, PER_CHUNK)
    return mixed(keys).reshape(len(parts), PARTS).view(np.int64)


def _describe(texts: DataFrame) -> DataFrame:
    """Class, size and lookup keys of each text's set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in text_slices(batch.column(1)):
                _, text, shingles = shingle_sets(part)
                size, classes = set_classes(shingles, text, len(part))
                parts = signatures(shingles, text, len(part))
                signature = pa.array([row.tobytes() for row in parts], pa.binary())
                ids = batch.column(0).slice(begin, len(part))
                columns = [ids, pa.array(classes), pa.array(size), signature]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "class", "size", "signature"])

    doc = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc {doc}, class long, size long, signature binary")


def _keys(classes: DataFrame) -> DataFrame:
    """One row for each class and lookup key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, PARTS)
            columns = [pa.array(np.repeat(np.asarray(batch.column(0)), PARTS)), pa.array(lookup_keys(parts).ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["class", "key"])

    return classes.select("class", "signature").mapInArrow(run, "class long, key long")


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id", percent: int = 85) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two texts are linked when their sets of 5-word shingles, with A-Z in lower case, have a Jaccard
    similarity of at least ``percent`` per cent (85 or more). A text of one to four words has one
    shingle. ``component_id`` is the smallest id that links lead to, the row's own included, and the
    row with that id is kept. Null and empty texts have no shingles and no links. Rows that repeat an
    id are kept or dropped alike. A null id never names a component that has another id. An empty
    table gives no rows. Other columns of the input are not read.
    """
    if percent < 85:
        raise ValueError("the signatures find similarities of 85 per cent and more")
    texts = docs.select(F.col(id_column).alias("doc"), "text")
    described = _describe(texts).checkpoint()
    classes = described.where("size > 0").groupBy("class").agg(F.min("signature").alias("signature"))
    keys = _keys(classes)
    groups = keys.groupBy("key").agg(F.min("class").alias("group"), F.max("class").alias("last"))
    members = keys.join(groups.where("group < last"), "key").select("group", "class").distinct().checkpoint()
    links = unite_groups(members, shingles_of(texts, described, members), percent)
    component = F.col("component_id")
    return name_components(described, links).select(
        F.col("doc").alias(id_column),
        F.col("size").alias("n_shingles"),
        component,
        component.eqNullSafe(F.col("doc")).alias("kept"),
    )
