"""Centroid clustering of vectors in whole numbers, by popcounts over bit planes.

A vector's 64 components are rounded down to whole numbers. Bit plane i packs bit i of all 64 into
one 64-bit word; the highest plane carries the sign. A dot product is then a weighted sum of the
popcounts of each plane of one vector AND each plane of the other, and squared distances follow
from dot products. All results are exact, so they do not depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 64
#: Components become whole multiples of 1 / SCALE.
SCALE = 1024
#: Whole numbers below 2 to this power have squared distances that fit a 64-bit integer.
MAX_BITS = 27
#: Rows compared at a time.
CHUNK = 4096


def pack_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 whole numbers in two's complement: one word for each row and plane."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    """What a set bit of each plane adds to a component."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of every row of ``ones`` with every row of ``others``, both given as planes."""
    weights = plane_weights(ones.shape[1])
    total = np.zeros((len(ones), len(others)), np.int64)
    for i, weight in enumerate(weights):
        shared = np.bitwise_count(ones[:, i, None, None] & others[None])
        total += weight * (shared.astype(np.int64) @ weights)
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one in a tie, and the squared distance."""
    weights = plane_weights(vectors.shape[1])
    lengths = np.zeros(len(vectors), np.int64)
    for i, weight in enumerate(weights):
        lengths += weight * (np.bitwise_count(vectors[:, i, None] & vectors).astype(np.int64) @ weights)
    own = np.diagonal(dot_products(centroids, centroids))
    distances = lengths[:, None] + own - 2 * dot_products(vectors, centroids)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def component_sums(vectors: np.ndarray) -> np.ndarray:
    """Sum of each of the 64 components over all rows, from the set bits of each plane."""
    bits = np.unpackbits(np.ascontiguousarray(vectors).view(np.uint8), axis=1, bitorder="little")
    counts = bits.reshape(len(vectors), vectors.shape[1], WIDTH).sum(axis=0, dtype=np.int64)
    return plane_weights(vectors.shape[1]) @ counts


def _whole_numbers(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``numbers`` of the rows with 64 components, none null, NaN or infinite."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(vector) == WIDTH) & usable)
    return kept.select(F.col(id_column).alias("id"), F.transform(values, lambda x: F.floor(x * SCALE)).alias("numbers"))


def _planes_of(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, planes)


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
    clusters: int = 8, rounds: int = 10, seed: int = 3,
) -> DataFrame:
    """Nearest of ``clusters`` centroids for every vector, after ``rounds`` rounds of averaging.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``. A round assigns
    every vector to its nearest centroid (the smaller number in a tie) and moves each centroid that
    has vectors to their mean, rounded down. Returned are the id, ``cluster``, ``distance`` (squared),
    its sums over the cluster and over all rows (``cluster_inertia``, ``inertia``), and
    ``centroid_sha256``, a digest of the centroid's components.

    Rows whose vector is null, has another length than 64 or a component that is null, NaN or
    infinite are left out. Repeated rows count as often as they occur. With fewer vectors than
    clusters, each vector starts one. Vectors without an id are the last to start one. An empty
    table gives no rows. Components of 131,072 and more raise a ValueError, as squared distances
    would not fit a 64-bit integer. Other columns of the input are not read.
    """
    whole = _whole_numbers(vectors, id_column, vector)
    low, high = whole.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    low, high = low or 0, high or 0
    planes = max(low if low >= 0 else -low - 1, high if high >= 0 else -high - 1).bit_length() + 1
    if planes > MAX_BITS + 1:
        raise ValueError(f"components from {low / SCALE} to {high / SCALE} are too large for exact distances")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.asarray(batch.column(1).flatten()).reshape(-1, WIDTH)
            for begin in range(0, len(numbers), CHUNK):
                words = pack_planes(numbers[begin : begin + CHUNK], planes)
                ids = batch.column(0).slice(begin, len(words))
                yield pa.RecordBatch.from_arrays([ids, pa.array(map(bytes, words), pa.binary())], ["id", "planes"])

    id_type = whole.schema["id"].dataType.simpleString()
    packed = whole.mapInArrow(pack, f"id {id_type}, planes binary").checkpoint()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(digest.asc_nulls_last(), "planes").limit(clusters).collect()
    centres = np.array([np.frombuffer(row["planes"], np.uint64) for row in first]).reshape(-1, planes)

    for _ in range(rounds if first else 0):
        centres = _averages(packed, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), CHUNK):
                part = batch.slice(begin, CHUNK)
                cluster, distance = nearest(_planes_of(part.column(1), planes), centres)
                columns = [part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, f"id {id_type}, cluster int, distance long").checkpoint()
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    numbers = component_values(centres)
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in numbers.tolist()]

    def by_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return assigned.select(
        F.col("id").alias(id_column),
        "cluster",
        "distance",
        by_cluster([sums.get(i, 0) for i in range(len(centres))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )


def component_values(planes: np.ndarray) -> np.ndarray:
    """The 64 whole numbers of each row, from its bit planes."""
    return np.array([component_sums(row[None]) for row in planes], np.int64).reshape(-1, WIDTH)


def _averages(packed: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors. Tasks return one row for each cluster."""
    planes = centres.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centres), np.int64)
        sums = np.zeros((len(centres), WIDTH), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), CHUNK):
                words = _planes_of(batch.column(1).slice(begin, CHUNK), planes)
                cluster, _ = nearest(words, centres)
                for i in np.unique(cluster):
                    sums[i] += component_sums(words[cluster == i])
                count += np.bincount(cluster, minlength=len(centres))
        rows = [pa.array(np.arange(len(centres))), pa.array(count), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "sums"])

    parts = packed.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(WIDTH)]
    numbers = component_values(centres)
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).collect():
        if row["n"]:
            numbers[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(WIDTH)]
    return pack_planes(numbers, planes)
