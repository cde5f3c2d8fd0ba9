"""Sets of shingles in groups: which are similar, and which documents hang together through them.

Candidate searches bring sets together in groups, each around a leader. A group is dealt into parts of
bounded size, the leader stands in each, and every part compares its sets. Only groups of several
parts that this leaves divided are compared part by part as well. Near copies of one text are united
by the first comparison, so the second one is left to large groups of texts that are alike but not
near-duplicates; its cost grows with the square of such a group, spread over many tasks. Each task
returns at most one link for a set, so pairs never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.components import connected_components
from meterlab.llm.words import Words, mixed, span_hashes, split_words, text_slices, window_hashes

SHINGLE = 5
#: Sets of one group that a task compares with each other.
GROUP = 512
#: Different shingles in a fragment of the global order.
FRAGMENT = 4096
#: Up to so many ids of 8 bytes each are sent to all executors.
SENT_IDS = 1_000_000
#: Copies of one text are looked up in so many groups.
SALTS = 16


def shingle_sets(texts: pa.Array, order: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct shingles of each text in global order, the text of each, and their plain hashes.

    A text of one to four words has its whole word sequence as its only shingle. ``order`` ranks
    the slots, and its rank replaces the slot in a shingle's number; without it the order is that
    of the hashes.
    """
    words: Words = split_words(texts)
    hashes = words.hashes(fold_case=True)
    start, shingles = window_hashes(words, hashes, SHINGLE)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    whole = span_hashes(hashes, words.first[short], words.first[short + 1])
    hashes, text = np.append(shingles, whole), np.append(words.text[start], short)
    shingles = hashes
    if order is not None:
        slot = (shingles >> np.uint64(48)).astype(np.int64)
        shingles = order[slot] << np.uint64(48) | shingles & np.uint64((1 << 48) - 1)
    place = np.lexsort((shingles, text))
    shingles, text, hashes = shingles[place], text[place], hashes[place]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new], hashes[new]


def set_classes(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a number that equal sets share."""
    size = np.bincount(text, minlength=texts)
    first = np.concatenate([[0], np.cumsum(size)])
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes + np.uint64(1)), out=sums[1:])
    return size, mixed(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)).view(np.int64)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``percent`` per cent with which.

    The order of the shingles is cut into fragments. Overlaps are counted in each fragment by itself
    and summed for each pair of sets.
    """
    size = np.array([len(values) for values in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    common = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], common[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, [begin, begin + FRAGMENT])
        held = np.zeros((len(sets), FRAGMENT), np.float32)
        held[row[a:b], column[a:b] - begin] = 1
        shared += (held @ held.T).astype(np.int64)
    np.fill_diagonal(shared, size)
    return 100 * shared >= percent * (size[:, None] + size - shared)


def unite(linked: np.ndarray) -> np.ndarray:
    """The smallest row that links lead to from each row of a symmetric table."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b that unite the similar classes of each group, at most one for each class.

    ``groups`` has the columns group, part and class; what stands in one part is compared.
    """

    def run(rows: pa.Table) -> pa.Table:
        classes = np.asarray(rows["class"])
        label = unite(similar_sets([np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()], percent))
        hung = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": classes[hung], "b": classes[label[hung]]})

    return groups.join(sets, "class").groupBy("group", "part").applyInArrow(run, "a long, b long")


def shingles_of(texts: DataFrame, described: DataFrame, members: DataFrame, order: np.ndarray | None = None) -> DataFrame:
    """``shingles`` of the classes in ``members``, from one text of each.

    ``texts`` has the columns doc and text, ``described`` the class of each doc. While few documents
    are needed, their ids go to all executors and no text is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                shingles, text, hashes = shingle_sets(part, order)
                size, classes = set_classes(hashes, text, len(part))
                packed = [x.tobytes() for x in np.split(shingles, np.cumsum(size)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(classes), pa.array(packed, pa.binary())], ["class", "shingles"])

    wanted = described.join(members.select("class").distinct(), "class").groupBy("class")
    chosen = wanted.agg(F.min("doc").alias("chosen")).select("chosen").checkpoint()
    few = chosen.count() <= SENT_IDS
    held = texts.join(F.broadcast(chosen) if few else chosen, F.col("doc").eqNullSafe(F.col("chosen")), "left_semi")
    sets = held.select("text").mapInArrow(run, "class long, shingles binary")
    return sets.dropDuplicates(["class"]).checkpoint()


def unite_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b that unite all similar classes which share a group.

    ``members`` has the columns group and class, each pair once; a group is named for its leader.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    members = members.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("class"), "parts")).checkpoint()
    leaders = members.where("class = group").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    around = members.where("class <> group").union(leaders.select(members.columns))
    links = _compare(around, sets, percent).checkpoint()

    large = members.where("parts > 1").join(connected_components(links), F.col("class") == F.col("vertex"), "left")
    divided = large.groupBy("group").agg(F.count_distinct(F.coalesce("component", "class")).alias("n")).where("n > 1")
    other = F.explode(F.expr("filter(sequence(0, parts - 1), other -> other <> part)"))
    pairs = members.join(divided, "group").select("group", "class", "part", "parts", other.alias("other"))
    pairs = pairs.select("group", F.expr("least(part, other) * parts + greatest(part, other)").alias("part"), "class")
    return links.union(_compare(pairs, sets, percent))


def name_components(described: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest doc that links between classes lead to.

    ``described`` has the doc, class and size of each text. Empty sets are linked with nothing. A null
    doc names no component that has another doc.
    """
    classes = described.where("size > 0").groupBy("class").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    united = classes.join(connected_components(links), F.col("class") == F.col("vertex"), "left")
    united = united.where("copies > 1 or vertex is not null")
    united = united.select("class", "first", F.coalesce("component", "class").alias("component"))
    smallest = united.groupBy("component").agg(F.min("first").alias("smallest"))
    # One text may have very many copies, so they are looked up in several groups.
    salts = F.explode(F.expr(f"sequence(0, {SALTS - 1})")).alias("salt")
    names = united.join(smallest, "component").select("class", "smallest", salts)
    salted = described.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    named = salted.join(names, ["class", "salt"], "left")
    return named.withColumn("component_id", F.coalesce("smallest", "doc")).drop("smallest", "salt")
