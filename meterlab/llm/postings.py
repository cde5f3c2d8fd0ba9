"""Which texts hold the same hash: postings packed into arrays, one row per slice and hash bucket.

A corpus has about as many word windows as words. Packed, thousands of them travel through a
shuffle as one row; each bucket then holds a bounded share of all hashes and is resolved alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = "bucket int, hashes binary, places binary, counts binary, keys binary, docs binary"
_NAMES = [field.split()[0] for field in FIELDS.split(", ")]
#: Bytes of text whose windows share a bucket.
BUCKET_BYTES = 24 << 20


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """Number of buckets for the windows of all texts; it grows with the corpus."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // BUCKET_BYTES


def scatter(
    hashes: np.ndarray,
    places: np.ndarray,
    text: np.ndarray,
    keys: np.ndarray,
    docs: np.ndarray,
    buckets: int,
    short: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Pack postings by bucket.

    ``places`` and ``text`` say where each hash stands, ``keys`` and ``docs`` hold two numbers for
    each text. Without hashes the postings need no resolving and are spread by their keys. ``short``
    hashes travel as their last 32 bits: in a bucket, few different ones are then equal, and a
    caller that uses them to find candidates only has some more of these.
    """
    by = hashes >> np.uint64(32) if len(hashes) else keys[text].view(np.uint64)
    bucket = (by % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    sent = hashes.astype(np.uint32) if short else hashes
    rows = []
    for begin, end in zip(cuts, cuts[1:], strict=False):
        part = order[begin:end]
        runs = np.flatnonzero(np.diff(text[part], prepend=-1))
        held = text[part[runs]]
        values = (
            sent[part] if len(sent) else sent,
            places[part].astype(np.int32),
            np.diff(runs, append=len(part)).astype(np.int32),
            keys[held],
            docs[held],
        )
        rows.append((int(bucket[part[0]]), *(v.tobytes() for v in values)))
    if rows:
        columns = [pa.array(column) for column in zip(*rows, strict=True)]
        columns[0] = columns[0].cast(pa.int32())
        yield pa.RecordBatch.from_arrays(columns, names=_NAMES)


def gather(table: pa.Table, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, places, keys and docs of all postings in packed rows."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    counts = joined("counts", np.int32)
    keys, docs = (np.repeat(joined(name, np.int64), counts) for name in ("keys", "docs"))
    return joined("hashes", np.uint32 if short else np.uint64), joined("places", np.int32), keys, docs


def pack_places(keys: np.ndarray, places: np.ndarray, buckets: int) -> pa.Table:
    """Places of texts, given by their keys, packed by the bucket of each key."""
    names, text = np.unique(keys, return_inverse=True)
    order = np.argsort(text, kind="stable")
    none = np.zeros(0, np.uint64)
    types = [pa.int32(), *[pa.binary()] * (len(_NAMES) - 1)]
    schema = pa.schema(list(zip(_NAMES, types, strict=True)))
    return pa.Table.from_batches(scatter(none, places[order], text[order], names, names, buckets), schema)


def places_by_key(keys: np.ndarray, places: np.ndarray, name: str = "places") -> pa.Table:
    """One row per key with its places, packed."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order].astype(np.int32)
    cuts = np.append(np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0)), len(keys))
    packed = [places[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table({"key": pa.array(keys[cuts[:-1]]), name: pa.array(packed, pa.binary())})
