"""Near-duplicate documents by an exact Jaccard join over 5-word shingles, partitioned vertically.

All shingles have one global order, rare ones first. Two similar sets must share a shingle among
the first fifth of each, so only documents that do are compared. The order is cut into fragments:
the overlap of a pair is counted in each fragment by itself, and the counts are summed per pair.

Documents with equal sets are one class and are compared once. Classes that share such a shingle
gather around one of them, and their whole sets are compared (see ``set_groups``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.postings import FIELDS, bucket_count, gather, scatter
from meterlab.llm.set_groups import name_components, set_classes, shingle_sets, shingles_of, unite_groups
from meterlab.llm.words import text_slices

#: Shingles fall into this many slots, which are ordered by how often their shingles occur.
SLOTS = 1 << 16


def _shared(packed: DataFrame, percent: int) -> DataFrame:
    """Those postings whose shingle another class of comparable size has as well."""

    def resolve(table: pa.Table) -> pa.Table:
        shingles, places, classes, sizes = gather(table, short=True)
        place = np.lexsort((classes, sizes, shingles))
        shingles, classes, sizes, places = shingles[place], classes[place], sizes[place], places[place]
        same = shingles[1:] == shingles[:-1]
        new = np.append(True, ~same | (classes[1:] != classes[:-1]))[: len(classes)]
        shingles, classes, sizes, places = shingles[new], classes[new], sizes[new], places[new]
        beside = (shingles[1:] == shingles[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        shared = np.append(beside, False) | np.append(False, beside) if len(shingles) else new[:0]
        bucket = int(table["bucket"][0].as_py()) << 32
        columns = {"shingle": shingles + np.int64(bucket), "class": classes, "size": sizes, "place": places}
        return pa.table({name: values[shared] for name, values in columns.items()})

    return packed.groupBy("bucket").applyInArrow(resolve, "shingle long, class long, size long, place int")


def _shared_prefixes(texts: DataFrame, order: np.ndarray, percent: int, buckets: int) -> DataFrame:
    """Class, size and lone shingles of the sets that share a shingle of their first fifth.

    Sets that are similar at 80 per cent have, together, at most a quarter of the smaller one's
    size not in common. So a shared shingle of one set's first fifth stands in the other's first
    half, and only the first halves are compared here. ``lone`` counts the shingles of the first
    fifth that no set of comparable size has: no partner can have them either. A set that shares
    less than a fifth of its size in the first half has no partner and is left out; most texts that
    only quote a passage go that way.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                shingles, text, hashes = shingle_sets(part, order)
                size, classes = set_classes(hashes, text, len(part))
                place = np.arange(len(text)) - np.concatenate([[0], np.cumsum(size)])[text]
                early = place <= size[text] // 2
                # Equal sets of a slice are passed on once.
                once = np.zeros(len(part), bool)
                once[np.unique(classes, return_index=True)[1]] = True
                early &= once[text]
                yield from scatter(shingles[early], place[early], text[early], classes, size, buckets, short=True)

    shared = _shared(texts.select("text").mapInArrow(prefixes, FIELDS), percent).checkpoint()
    lone = F.ceil(F.col("size") / 5) - F.count_if(F.expr("5 * place < size"))
    sets = shared.groupBy("class", "size").agg(F.count("*").alias("shared"), lone.alias("lone"))
    able = sets.where("5 * shared >= size and 4 * lone <= size").select("class", "lone")
    return shared.where("place <= size div 5").drop("place").join(able, "class")


def _slot_order(counts: DataFrame) -> np.ndarray:
    """Rank of each slot, the rarest first."""
    total = np.zeros(SLOTS, np.int64)
    for row in counts.collect():  # one row for each slot
        total[row["slot"]] = row["n"]
    order = np.empty(SLOTS, np.uint64)
    order[np.argsort(total, kind="stable")] = np.arange(SLOTS)
    return order


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", percent: int = 80) -> DataFrame:
    """``n_shingles`` and ``component_id`` for every row.

    Two texts are linked when their sets of 5-word shingles, with A-Z in lower case, have a Jaccard
    similarity of at least ``percent`` per cent (80 or more). ``component_id`` is the smallest id
    that links lead to, the row's own included. Null and empty texts have no shingles and no links.
    A null id never names a component that has another id.
    """
    if percent < 80:
        raise ValueError("the prefixes hold for similarities of 80 per cent and more")
    texts = docs.select(F.col(id_column).alias("doc"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        names = ["doc", "class", "size", "slots"]
        for batch in batches:
            for begin, part in text_slices(batch.column(1)):
                _, text, hashes = shingle_sets(part)
                slots += np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=SLOTS)
                size, classes = set_classes(hashes, text, len(part))
                nothing = pa.nulls(len(part), pa.list_(pa.int64()))
                ids = batch.column(0).slice(begin, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(classes), pa.array(size), nothing], names)
        counted = pa.array([slots.tolist()], pa.list_(pa.int64()))
        none = [pa.nulls(1, kind) for kind in (doc_type, pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*none, counted], names)

    doc = texts.schema["doc"].dataType
    doc_type = pa.int32() if doc.simpleString() == "int" else pa.int64()
    fields = f"doc {doc.simpleString()}, class long, size long, slots array<long>"
    described = texts.mapInArrow(describe, fields).checkpoint()
    slots = described.where("slots is not null").select(F.posexplode("slots").alias("slot", "n"))
    order = _slot_order(slots.groupBy("slot").agg(F.sum("n").alias("n")))
    sets = described.where("slots is null").select("doc", "class", "size")

    buckets = bucket_count(texts)
    shared = _shared_prefixes(texts, order, percent, buckets).checkpoint()
    leaders = shared.groupBy("shingle").agg(F.min(F.struct("lone", "class")).alias("leader"))
    members = shared.join(leaders, "shingle").select(F.col("leader.class").alias("group"), "class").distinct()
    members = members.checkpoint()
    links = unite_groups(members, shingles_of(texts, sets, members, order), percent)
    return name_components(sets, links).select(
        F.col("doc").alias(id_column), F.col("size").alias("n_shingles"), "component_id"
    )
