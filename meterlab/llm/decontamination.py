"""Benchmark decontamination: BM25 search of every training passage in an index of test items.

The test items form an inverted index of word pairs whose postings carry BM25 weights, divided by the score that
the item's own text reaches, so that 1 means all of the item. Every passage of every text queries
the index by block-max WAND: items whose upper bounds stay under the threshold are skipped, all
others are scored. A hit counts when the passage also repeats word triples of both halves of the
item, the question and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.batches import add_text_columns
from meterlab.llm.words import Words, split_words, text_slices, window_hashes

K1, B = 1.2, 0.75
#: Items whose index is sent to the workers together; others follow in further passes.
ITEMS_PER_INDEX = 20_000
#: Items in a block of postings that share an upper bound.
BLOCK = 64
_PAST_END = np.iinfo(np.int64).max
_MARKS = list(b".,;:!?\"'()")


def _folded(words: Words) -> np.ndarray:
    """Hashes of words in lower case without one closing mark."""
    closing = np.isin(words.data[words.end - 1], _MARKS) & (words.end - words.start > 1)
    return words.hashes(fold_case=True, trim=closing)


@dataclass
class Statistics:
    """Number of all test items, their mean and greatest length, and in how many items each word pair occurs."""

    items: int
    mean: float
    longest: int
    pairs: np.ndarray
    spread: np.ndarray


def item_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word pair of each item once, and the item."""
    start, pairs = window_hashes(words, _folded(words), 2)
    pairs, item = np.unique(np.stack([pairs, words.text[start].astype(np.uint64)]), axis=1)
    return pairs, item.astype(np.int64)


@dataclass
class Index:
    """Inverted index of test items; ``terms`` is in order, postings of term i start at first[i]."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    most: np.ndarray
    triples: list[tuple[np.ndarray, np.ndarray]]
    passage: int

    @classmethod
    def build(cls, ids: list, texts: list[str], known: Statistics | None = None) -> Index:
        """Index some items, weighted by the statistics of all; without these, the items are all."""
        words = split_words(pa.array(texts, pa.string()))
        hashes, sizes = _folded(words), words.count
        start, pairs = window_hashes(words, hashes, 2)
        entries = np.stack([pairs, words.text[start].astype(np.uint64)])
        (term, item), count = np.unique(entries, axis=1, return_counts=True)
        item = item.astype(np.int64)
        terms, first, spread = np.unique(term, return_index=True, return_counts=True)
        known = known or Statistics(len(ids), sizes.mean(), int(sizes.max()), terms, spread)
        overall = known.spread[np.searchsorted(known.pairs, terms)]
        rarity = np.repeat(np.log1p((known.items - overall + 0.5) / (overall + 0.5)), spread)
        damping = K1 * (1 - B + B * sizes[item] / known.mean)
        weights = rarity * count * (K1 + 1) / (count + damping)
        weights /= np.bincount(item, weights, len(ids))[item]  # its own text scores 1
        start, triples = window_hashes(words, hashes, 3)
        of_item, halves = words.text[start], []
        for i, size in enumerate(sizes):
            own = triples[slice(*np.searchsorted(of_item, [i, i + 1]))]
            halves.append((own[: (len(own) + 1) // 2], own[len(own) // 2 :]) if size >= 3 else (own, own))
        return cls(
            ids, terms, np.append(first, len(item)), item, weights, np.maximum.reduceat(weights, first),
            halves, 2 * max(32, known.longest),
        )

    def search(self, query: np.ndarray, threshold: float) -> dict[int, float]:
        """All items that a set of terms (positions in ``terms``) scores at the threshold or above."""
        lists = []
        for t in query:
            span = slice(self.first[t], self.first[t + 1])
            items, weights = self.items[span], self.weights[span]
            blocks, begins = np.unique(items // BLOCK, return_index=True)
            bounds = dict(zip(blocks.tolist(), np.maximum.reduceat(weights, begins).tolist(), strict=True))
            lists.append([int(items[0]), 0, items, weights, float(self.most[t]), bounds])

        def move(postings: list, item: int) -> None:
            place = int(np.searchsorted(postings[2], item))
            postings[1] = place
            postings[0] = int(postings[2][place]) if place < len(postings[2]) else _PAST_END

        found = {}
        while True:
            lists.sort(key=lambda postings: postings[0])
            bound, pivot = 0.0, None
            for postings in lists:
                bound += postings[4]
                if bound >= threshold:
                    pivot = postings[0]
                    break
            if pivot is None or pivot == _PAST_END:
                return found
            block = pivot // BLOCK
            ahead = [postings for postings in lists if postings[0] <= pivot]
            if sum(postings[5].get(block, 0.0) for postings in ahead) < threshold:
                later = [postings[0] for postings in lists if postings[0] > pivot]
                following = min([(block + 1) * BLOCK, *later])
                for postings in ahead:
                    move(postings, following)
                continue
            score = 0.0
            for postings in ahead:
                move(postings, pivot)
                if postings[0] == pivot:
                    score += float(postings[3][postings[1]])
                    move(postings, pivot + 1)
            if score >= threshold:
                found[pivot] = score

    def hits(self, texts: pa.Array, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Text, item, score, and overlap with question and answer of all confirmed hits."""
        words = split_words(texts)
        hashes = _folded(words)
        pairs = np.zeros(len(hashes), np.uint64)
        first, pairs_there = window_hashes(words, hashes, 2)
        pairs[first] = pairs_there
        place = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        known = self.terms[place] == pairs
        bound = np.concatenate([[0.0], np.cumsum(np.where(known, self.most[place], 0.0))])
        # Passages overlap by half, so that one of them holds any item whole.
        step = self.passage // 2
        passages = np.maximum(1, -(-words.count // step) - 1) * (words.count > 0)
        text = np.repeat(np.arange(len(texts)), passages)
        number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        start = words.first[text] + number * step
        end = np.minimum(start + self.passage, words.first[text + 1])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for p in np.flatnonzero(bound[end] - bound[start] >= threshold - 1e-9).tolist():
            span = slice(start[p], end[p])
            query = np.unique(place[span][known[span]])
            if self.most[query].sum() < threshold:
                continue
            for item, score in self.search(query, threshold).items():
                inside = split_triples(hashes[span])
                parts = [float(np.isin(half, inside).mean()) if len(half) else 1.0 for half in self.triples[item]]
                if min(parts) >= overlap:
                    key = int(text[p]), item
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *parts))
        for (row, item), values in sorted(best.items()):
            yield row, item, *values


def split_triples(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all windows of three terms, as the index holds them."""
    one = Words(*[np.zeros(0, np.uint8)] * 4, text=np.zeros(len(hashes), np.int64), first=np.zeros(2))
    return window_hashes(one, hashes, 3)[1]


def with_spread(items: DataFrame) -> DataFrame:
    """Add to each item its word count ``size``, and ``spread``: its word pairs and how many items hold each."""

    def compute(texts: pa.Array) -> list[list]:
        words = split_words(texts)
        pairs, item = item_pairs(words)
        order = np.argsort(item, kind="stable")
        cuts = np.searchsorted(item[order], np.arange(1, len(texts)))
        return [words.count.tolist(), [own.tolist() for own in np.split(pairs.view(np.int64)[order], cuts)]]

    items = items.withColumn("key", F.xxhash64("text"))
    items = add_text_columns(items, "text", "size bigint, pairs array<bigint>", compute).checkpoint()
    pairs = items.select("key", F.explode("pairs").alias("pair"))
    counted = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    spread = pairs.distinct().join(counted, "pair").groupBy("key").agg(F.collect_list(F.struct("pair", "n")).alias("spread"))
    return items.drop("pairs").join(spread, "key").drop("key").checkpoint()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    threshold: float = 0.6,
    overlap: float = 0.5,
) -> DataFrame:
    """One row per text and test item that it holds, with the score of its best passage.

    ``benchmark`` has the columns item_id and text; items of fewer than two words are never found,
    equal items each get their rows. Null and empty texts hold nothing; a repeated row repeats its hits.
    """
    docs = docs.select(F.col(id_column).alias("doc"), "text")
    doc, item = docs.schema["doc"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    fields = f"`{id_column}` {doc}, item_id {item}, score double, question_overlap double, answer_overlap double"
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]"))
    items = with_spread(items)
    total, mean, longest = items.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    items = items.toLocalIterator()
    found = docs.sparkSession.createDataFrame([], fields)
    while block := list(islice(items, ITEMS_PER_INDEX)):
        spread = dict(pair for row in block for pair in row["spread"])
        pairs, counts = np.array(list(spread), np.int64).view(np.uint64), np.array(list(spread.values()))
        order = np.argsort(pairs)
        known = Statistics(total, mean, longest, pairs[order], counts[order])
        index = Index.build([row["item_id"] for row in block], [row["text"] for row in block], known)

        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, texts in text_slices(batch.column(1)):
                    if hits := list(index.hits(texts, threshold, overlap)):
                        rows, items, *values = map(list, zip(*hits, strict=True))
                        docs = batch.column(0).slice(begin, len(texts)).take(pa.array(rows))
                        items = pa.array([index.ids[i] for i in items])
                        names = [id_column, "item_id", "score", "question_overlap", "answer_overlap"]
                        yield pa.RecordBatch.from_arrays([docs, items, *map(pa.array, values)], names=names)

        found = found.union(docs.mapInArrow(run, fields))
    return found
