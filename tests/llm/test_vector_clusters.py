"""Clustering by bit planes against plain arithmetic on whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from meterlab.llm.vector_clusters import cluster_vectors, dot_products, pack_planes

FIELDS = "vec_id long, embedding array<float>, label int, cluster string, id string"


def plain_clusters(rows: list[tuple], rounds: int = 10) -> list[tuple]:
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    numbers = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in kept], np.int64)
    first = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest())[:8]
    centres = numbers[first]
    for step in range(rounds + 1):
        distances = ((numbers[:, None] - centres) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if step < rounds:
            for k in set(cluster.tolist()):
                centres[k] = numbers[cluster == k].sum(axis=0) // (cluster == k).sum()
    distance = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted(
        (kept[i][0], int(k), int(distance[i]), int(distance[cluster == k].sum()), int(distance.sum()), digests[k])
        for i, k in enumerate(cluster)
    )


@pytest.mark.parametrize("n", [300, 5])
def test_clusters_equal_plain_arithmetic(spark, n):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 4)).tolist()) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(3)]
    unusable = [(2000, None), (2001, [1.0] * 63), (2002, [1.0] * 63 + [None]), (2003, [math.nan] * 64), (2004, [math.inf] * 64)]
    vectors = spark.createDataFrame([(*row, 1, "c", "x") for row in rows + unusable], FIELDS)
    assert sorted(map(tuple, cluster_vectors(vectors.repartition(3)).collect())) == plain_clusters(rows)


def test_no_vectors_and_too_large_ones(spark):
    none = spark.createDataFrame([(1, None, 1, "c", "x")], FIELDS)
    assert cluster_vectors(none).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, 1, "c", "x")], FIELDS))


def test_popcounts_give_dot_products():
    numbers = np.random.default_rng(2).integers(-2000, 2000, (40, 64))
    planes = pack_planes(numbers, 12)
    assert (dot_products(planes, planes[:7]) == numbers @ numbers[:7].T).all()
