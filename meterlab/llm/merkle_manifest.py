"""Merkle manifest of a corpus: digests that prove, document by document, what a dataset holds.

Documents are leaves, in order of their id within each source. Sixteen neighbouring nodes have one
parent; the roots of all sources are the leaves of one more tree. Trees are cut into aligned blocks
of 256 leaves, which Spark spreads over its tasks whatever the size of a source. The roots of the
blocks are cut into blocks again, until one is left.

Inside a block the digests lie in van Emde Boas order: a subtree is split at half its height, its
upper part is stored first and then each lower part, by the same rule. Neighbours in the tree are
neighbours in memory at any cache size, and a node's address follows from its level and place.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN = 16
#: Levels of a block's nodes, its root included: 16 x 16 leaves.
LEVELS = 3
BLOCK = FAN ** (LEVELS - 1)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Van Emde Boas address of every node of a full subtree, for each level from its root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    start = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FAN ** len(upper))
    return upper + [(start[:, None] + level).ravel() for level in lower]


def digest(parts: bytes) -> bytes:
    """SHA-256 in lower-case hexadecimal digits."""
    return hashlib.sha256(parts).hexdigest().encode()


class Block:
    """An aligned subtree over at most 256 neighbouring nodes of a tree."""

    def __init__(self, leaves: list[bytes], total: int):
        """``total`` is the number of the tree's nodes on the level of the leaves."""
        self.nodes = np.zeros(sum(map(len, addresses(LEVELS))), "S64")
        self.counts = [len(leaves)]
        self.nodes[addresses(LEVELS)[-1][: len(leaves)]] = leaves
        while total > 1 and len(self.counts) < LEVELS:
            runs = -(-self.counts[-1] // FAN)
            parents = [digest(b"".join(self.run(len(self.counts) - 1, i))) for i in range(runs)]
            self.counts.append(runs)
            self.nodes[addresses(LEVELS)[-len(self.counts)][:runs]] = parents
            total = -(-total // FAN)

    def run(self, height: int, number: int) -> list[bytes]:
        """The neighbouring nodes that have one parent, from left to right."""
        end = min(FAN * (number + 1), self.counts[height])
        return self.nodes[addresses(LEVELS)[-1 - height][FAN * number : end]].tolist()

    @property
    def root(self) -> bytes:
        return self.run(len(self.counts) - 1, 0)[0]

    def siblings(self, place: int) -> list[bytes]:
        """What stands to the left and to the right of a leaf's way up, two values for each level."""
        sides = []
        for height in range(len(self.counts) - 1):
            run = self.run(height, place // FAN)
            sides += [b"".join(run[: place % FAN]), b"".join(run[place % FAN + 1 :])]
            place //= FAN
        return sides


def fold(leaf: bytes, sides: list[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(sides[::2], sides[1::2], strict=True):
        leaf = digest(left + leaf + right)
    return leaf


def _field(value: Column) -> Column:
    """A value with its length in bytes before it, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` within its tree, from 0, and the tree's number of rows ``total``.

    Rows are sorted over all tasks. Each task's rows of a tree are counted, and the counts of the
    tasks before are added to the place within the task, so no tree has to fit in one task.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("task", F.shiftright("row", 33))
    counts = ranged.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")
    counts = counts.select("tree", "task", before.alias("shift"), F.sum("n").over(tree).alias("total"))
    return ranged.join(counts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The root of each block, numbered and counted like the nodes."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["total"][0].as_py()
        columns = {
            "tree": rows["tree"].slice(0, 1),
            "place": pa.array([rows["place"][0].as_py() // BLOCK]),
            "total": pa.array([-(-total // BLOCK)]),
            "digest": pa.array([Block(rows["digest"].cast(pa.binary()).to_pylist(), total).root.decode()]),
        }
        return pa.table(columns)

    blocks = nodes.select("tree", "place", "total", "digest", F.expr(f"place div {BLOCK}").alias("block"))
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree string, place long, total long, digest string")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nodes by level of blocks, and each tree's root with the level ``top`` of its last block."""
    levels, roots = [nodes], None
    while True:
        above = _block_roots(levels[-1]).checkpoint()
        done = above.where("total = 1").select("tree", "digest", F.lit(len(levels) - 1).alias("top"))
        roots = done if roots is None else roots.union(done)
        above = above.where("total > 1")
        if above.isEmpty():
            return levels, roots
        levels.append(above)


_WAY = "tree string, place long, sides array<binary>"


def _ways(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Siblings on the way from each node to the root, given those of its block in ``above``."""

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        built = Block(rows["digest"].cast(pa.binary()).to_pylist(), rows["total"][0].as_py())
        rest = block["sides"][0].as_py()
        sides = [built.siblings(i) + rest for i in range(len(rows))]
        return pa.table({"tree": rows["tree"], "place": rows["place"], "sides": pa.array(sides, pa.list_(pa.binary()))})

    return _by_block(nodes.select("tree", "place", "total", "digest"), above).applyInArrow(run, _WAY)


def _by_block(nodes: DataFrame, above: DataFrame):
    """Nodes and the siblings of their block, brought together by tree and block."""
    nodes = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    return nodes.groupBy("tree", "block").cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block"))


def _all_ways(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Siblings above every block of the lowest level.

    ``tops`` has the siblings above each tree's root, and the level of the tree's last block.
    """

    def starts(level: int) -> DataFrame:
        return tops.where(F.col("top") == level).select("tree", F.lit(0).cast("long").alias("place"), "sides")

    ways = starts(len(levels) - 1)
    for level in range(len(levels) - 1, 0, -1):
        ways = _ways(levels[level], ways).union(starts(level - 1))
    return ways


def build_manifest(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's leaf, roots and proof, and whether the proof holds for the document shown.

    A leaf is the digest of doc_id, source, lang, n_chars and text. ``subroot`` is the root of the
    document's source, ``root`` that of the corpus, ``proof_sha256`` the digest of all siblings on
    the way there. To show that a proof catches a change, the text of each document whose id has a
    CRC-32 divisible by 5 is shown in lower case (A-Z only). ``folded_root`` is the root that follows
    from the document shown, and ``verified`` tells whether it is the root of the corpus.

    Null fields have a leaf of their own kind; empty and null texts differ. Rows that share an id are
    ordered by their leaves, and repeated rows are leaves each. Rows without a source form a source.
    An empty table gives no rows. Other columns of the input are not read.
    """
    fields = [_field(F.col(name)) for name in (id_column, "source", "lang", "n_chars")]
    shown = F.when(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.translate("text", _UPPER, _LOWER))
    leaves = docs.select(
        F.col(id_column).alias("id"),
        # Sorts like the source itself, null first.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.sha2(F.concat(*fields, _field(F.col("text"))), 256).alias("digest"),
        F.when(shown != F.col("text"), F.sha2(F.concat(*fields, _field(shown)), 256)).alias("changed"),
    ).checkpoint()
    nodes = _numbered(leaves, "id", "digest").checkpoint()

    levels, subroots = _levels(nodes)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "top")
    sources = _numbered(sources, "source").checkpoint()
    upper, roots = _levels(sources)
    root = roots.first()
    root = root["digest"] if root else None

    nothing = F.array().cast("array<binary>")
    ways = _ways(sources, _all_ways(upper, roots.select("tree", "top", nothing.alias("sides"))))
    tops = sources.join(ways.select("place", "sides"), "place").select(F.col("source").alias("tree"), "top", "sides")
    id_type = leaves.schema["id"].dataType.simpleString()

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        digests = rows["digest"].cast(pa.binary()).to_pylist()
        built = Block(digests, rows["total"][0].as_py())
        above = block["sides"][0].as_py()
        proofs, folded = [], []
        for i, (leaf, changed) in enumerate(zip(digests, rows["changed"].cast(pa.binary()).to_pylist(), strict=True)):
            sides = built.siblings(i) + above
            proofs.append(digest(b"".join(sides)).decode())
            folded.append(fold(changed or leaf, sides).decode())
        subroot = pa.repeat(block["subroot"][0], len(rows))
        return pa.table({"id": rows["id"], "leaf": rows["digest"], "subroot": subroot, "proof": proofs, "folded": folded})

    blocks = _all_ways(levels, tops).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    proved = _by_block(nodes, blocks).applyInArrow(
        prove, f"id {id_type}, leaf string, subroot string, proof string, folded string"
    )
    return proved.select(
        F.col("id").alias(id_column),
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(root)).alias("verified"),
    )
