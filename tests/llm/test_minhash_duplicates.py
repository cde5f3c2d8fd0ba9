"""Near-duplicates by signatures against a comparison of all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from meterlab.llm import set_groups
from meterlab.llm.minhash_duplicates import find_near_duplicates, lookup_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(rows: list[tuple]) -> set[tuple]:
    sets = [(i, shingles(text)) for i, text in rows]
    component = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    return {(i, len(a), component[i], component[i] == i) for i, a in sets}


def test_groups_equal_a_comparison_of_all_pairs(corpus, texts):
    got = {tuple(row) for row in find_near_duplicates(corpus).collect()}
    assert got == plain_groups([row[:2] for row in texts])
    assert find_near_duplicates(corpus.where(F.lit(False))).count() == 0


def test_large_groups_of_related_texts_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(set_groups, "GROUP", 8)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base, rows = words[:120], []
    for i in range(60):  # related texts, of which neighbours are near-duplicates
        text = [w if (k + i // 2) % 5 else f"{w}x{i // 2}" for k, w in enumerate(base)] if i % 2 == 0 else rows[-1][1].split()
        if i % 2:
            text[rng.randrange(len(text))] = "changed"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join([*base, f"end{i}"])) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(row) for row in find_near_duplicates(docs).collect()} == plain_groups(rows)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 16, (500, 32)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(32, 15, replace=False)] += 1
    assert (lookup_keys(one) == lookup_keys(other)).any(axis=1).all()
    assert not (lookup_keys(one) == lookup_keys(rng.permutation(one))).any(axis=1).all()
