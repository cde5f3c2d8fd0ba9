"""The Merkle manifest against a plain version that builds each tree level by level."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from meterlab.llm.merkle_manifest import addresses, build_manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, leaf int, root string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple, text: str | None) -> str:
    values = (*row[:4], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands left and right of its way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    ways[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf_of(r, r[4]))) for s in sources]
    trees = [tree([leaf_of(r, r[4]) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    result = []
    for group, (subroot, ways), top in zip(groups, trees, tops, strict=True):
        for row, way in zip(group, ways, strict=True):
            text = row[4]
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf_of(row, text)
            for left, right in way + top:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in way + top))
            result.append((row[0], leaf_of(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(result)


def test_manifest_equals_trees_built_level_by_level(spark):
    rows = [(i, "big", "en", i, f"Text É {i}") for i in range(4400)]
    rows += [(5000 + i, f"s{i % 19}", None, None, "SAME" if i % 3 else None) for i in range(300)]
    rows += [(6000, None, "en", 0, ""), (6001, "", "de", 9, "x"), (6002, "ß", "de", 9, "y"), (7, "big", "en", 7, "Text É 7")]
    docs = spark.createDataFrame([(*row, 1, "r", 2) for row in rows], FIELDS)
    got = sorted(tuple(row) for row in build_manifest(docs.repartition(5)).collect())
    assert got == plain_manifest(rows)
    assert 0 < sum(not row[6] for row in got) < len(got) / 4


def test_manifest_of_few_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", 3, "One", 1, "r", 2)], FIELDS)
    row = build_manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == sha("")
    assert build_manifest(docs.where(F.lit(False))).count() == 0


def test_addresses_keep_lower_subtrees_together():
    top, middle, leaves = addresses(3)
    assert top.tolist() == [0] and middle[:3].tolist() == [1, 18, 35]
    assert leaves[:17].tolist() == [*range(2, 18), 19]
    assert sorted(a for level in addresses(5) for a in level) == list(range(sum(16**i for i in range(5))))
