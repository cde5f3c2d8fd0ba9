"""Toxicity scores by a small convolutional network over hashed words.

A word's embedding is the sum of two hashed ones, for the word and for its first letters, so that
inflected forms share what was learnt. Filters of widths 1 to 3 slide over the whole text, each
keeps its largest response, and a logistic layer turns these into a score. All labelled texts count:
Spark deals them into parts of bounded size, each part improves the network in numpy on its own texts,
and the mean of the parts' networks is the next one. The score decides by 0.5, and a threshold for each
language is calibrated on labelled texts that training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.batches import add_text_columns
from meterlab.llm.words import span_hashes, split_words, text_slices

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
PREFIX_BYTES = 4
#: A hashed feature is learnt when this many training texts hold it.
LEAST_TEXTS = 3
#: One in this many labelled texts calibrates the thresholds and is not trained on.
CALIBRATION = 5
#: Texts that improve a network together, and how often the networks of several parts are averaged.
PART_TEXTS, MEETINGS = 4000, 2
#: Thresholds are exact to one part in this many.
SCORE_STEPS = 10_000
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64)[_LOWER]
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()*|#$%&"))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two feature numbers for each word, and the first word of each text.

    Marks at the end of a word are ignored. Two empty words follow each text, so that every filter
    has a place to stand in a text of any length.
    """
    words = split_words(texts)
    end = words.end.copy()
    for _ in range(3):
        end -= _MARKS[words.data[end - 1]] & (end - words.start > 1)
    values = _VALUE[words.data]
    whole = span_hashes(values, words.start, end) % (BUCKETS - 1) + 1
    prefix = span_hashes(values, words.start, np.minimum(end, words.start + PREFIX_BYTES))
    place = np.arange(len(end)) + WIDTHS[-1] * words.text - words.text
    features = np.zeros((len(end) + (WIDTHS[-1] - 1) * len(texts), 2), np.int64)
    features[place, 0] = whole
    features[place, 1] = (prefix ^ np.uint64(0x5BD1E995)) % (BUCKETS - 1) + 1
    return features, words.first + (WIDTHS[-1] - 1) * np.arange(len(texts) + 1)


@dataclass
class Network:
    """Weights: embeddings, filters (a row of taps for each width), output weights and bias."""

    embedding: np.ndarray
    taps: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def values(self) -> list[np.ndarray]:
        return [self.embedding, self.taps, self.output, self.bias]

    def flat(self) -> np.ndarray:
        """All weights in rows of equal length."""
        flat = np.concatenate([value.ravel() for value in self.values()])
        return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)

    def with_flat(self, rows: np.ndarray) -> Network:
        """A network of the same shape with the weights of ``flat``."""
        ends = np.cumsum([value.size for value in self.values()])
        parts = np.split(rows.ravel()[: ends[-1]], ends[:-1])
        return Network(*(part.reshape(value.shape).copy() for part, value in zip(parts, self.values(), strict=True)))

    @classmethod
    def start(cls, leaning: np.ndarray, used: np.ndarray, rng: np.random.Generator) -> Network:
        """Small random weights, but for one dimension that holds each feature's leaning.

        The first filter of each width passes that dimension on; unused features are zero.
        """
        embedding = rng.normal(0, 0.02, (BUCKETS, SIZE)) * used[:, None]
        embedding[:, 0] = leaning * used
        taps = rng.normal(0, 0.1, (sum(WIDTHS), SIZE, FILTERS))
        taps[:, 0, 0] = 1.0
        output = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
        output[::FILTERS] = 1.0
        return cls(embedding, taps, output, np.full(1, -2.0))

    def responses(self, parts: np.ndarray) -> np.ndarray:
        """Responses of all filters at each word, from the products of embeddings and taps."""
        out, tap = [], 0
        for width in WIDTHS:
            response = parts[:, tap].copy()
            for k in range(1, width):
                response[:-k] += parts[k:, tap + k]
            out.append(response)
            tap += width
        return np.concatenate(out, axis=1)

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of texts between 0 and 1."""
        table = np.einsum("vs,tsf->vtf", self.embedding, self.taps).astype(np.float32)
        responses = self.responses(table[features[:, 0]] + table[features[:, 1]])
        # The last of the two empty words never begins a filter.
        spans = np.stack([first[:-1], first[1:] - 1], axis=1).ravel()
        pooled = np.maximum(np.maximum.reduceat(responses, spans, axis=0)[::2], 0)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.bias[0])))

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list:
        """Gradients of the weighted log loss; only the words that won the pooling have a part in it."""
        words = self.embedding[features].sum(1)
        parts = words @ self.taps.transpose(1, 0, 2).reshape(SIZE, -1)
        responses = self.responses(parts.reshape(len(words), -1, FILTERS))
        best = np.stack([responses[a : b - 1].argmax(0) + a for a, b in zip(first, first[1:], strict=False)])
        filters = np.arange(responses.shape[1])
        pooled = np.maximum(responses[best, filters], 0)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.bias[0]))) - labels) * weights / len(labels)
        back = error[:, None] * self.output * (pooled > 0)
        embedding, taps, tap = np.zeros_like(self.embedding), np.zeros_like(self.taps), 0
        for number, width in enumerate(WIDTHS):
            own = slice(number * FILTERS, (number + 1) * FILTERS)
            for k in range(width):
                place = np.minimum(best[:, own] + k, len(words) - 1)
                taps[tap] = np.einsum("bf,bfs->sf", back[:, own], words[place])
                change = back[:, own, None] * self.taps[tap].T
                for part in (0, 1):
                    np.add.at(embedding, features[place, part], change)
                tap += 1
        return [embedding, taps, error @ pooled, np.array([error.sum()])]


def _leaning(held: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How far a feature's share of toxic texts stands out from chance, in standard errors above 3."""
    share = held.sum(0) / texts.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / texts[0] + 1 / texts[1]))
    z = (held[1] / texts[1] - held[0] / texts[0]) / error
    return np.sign(z) * np.clip(np.abs(z) - 3, 0, 6) / 2


def _rows_of(texts: pa.Array) -> list[np.ndarray]:
    """The word features of each text."""
    parts = [word_features(part) for _, part in text_slices(texts)]
    return [f[a:b] for f, first in parts for a, b in zip(first, first[1:], strict=False)]


def held_features(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For both labels, the number of texts that hold each feature."""
    held = np.zeros((2, BUCKETS))
    for row, label in zip(rows, labels, strict=True):
        held[label, np.unique(row)] += 1
    return held


def first_network(held: np.ndarray, texts: np.ndarray, seed: int = 1) -> tuple[Network, np.ndarray]:
    """The network that training starts from, and which features it learns."""
    used = held.sum(0) >= LEAST_TEXTS
    used[0] = False
    return Network.start(_leaning(held, texts), used, np.random.default_rng(seed)), used


def improve(
    network: Network, used: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, share: float, rounds: int, seed: int = 1
) -> Network:
    """Adam over the texts, in place; ``share`` of all texts is toxic, and both classes weigh the same."""
    rng = np.random.default_rng(seed)
    share = np.clip(share, 0.01, 0.99)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    values = network.values()
    means, squares, step = [0 * v for v in values], [0 * v for v in values], 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            step += 1
            first = np.cumsum([0, *(len(rows[i]) for i in batch)])
            changes = network.gradients(np.concatenate([rows[i] for i in batch]), first, labels[batch], weights[batch])
            changes[0] *= used[:, None]
            for value, change, mean, square in zip(values, changes, means, squares, strict=True):
                mean += 0.1 * (change - mean)
                square += 0.001 * (change**2 - square)
                value -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _rounds(texts: int, rounds: int = 6) -> int:
    """Few texts are gone through more often."""
    return max(rounds, 1 + 100 * 64 // max(1, texts))


def train(texts: list[str], labels: np.ndarray, rounds: int = 6, seed: int = 1) -> Network:
    """Fit a network on texts with labels 0 and 1."""
    rows = _rows_of(pa.array(texts, pa.string()))
    network, used = first_network(held_features(rows, labels), np.bincount(labels, minlength=2), seed)
    return improve(network, used, rows, labels, labels.mean(), _rounds(len(rows), rounds), seed)


def train_on_all(texts: DataFrame) -> Network | None:
    """Fit a network on all rows of ``text``, ``toxic`` and ``part``, each part whole in one partition.

    None without texts of both labels.
    """
    counts = dict(texts.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return None
    number = np.array([counts[0], counts[1]])
    parts = -(-int(number.sum()) // PART_TEXTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS))
        for batch in batches:
            held += held_features(_rows_of(batch.column("text")), batch.column("toxic").to_numpy())
        toxic, feature = np.nonzero(held)
        yield pa.RecordBatch.from_pydict({"toxic": toxic, "feature": feature, "n": held[toxic, feature].astype(np.int64)})

    held = np.zeros((2, BUCKETS))
    found = texts.select("text", "toxic").mapInArrow(count, "toxic long, feature long, n long")
    found = found.groupBy("toxic", "feature").agg(F.sum("n").alias("n")).toPandas()
    held[found["toxic"], found["feature"]] = found["n"]
    network, used = first_network(held, number)
    meetings = 1 if parts == 1 else MEETINGS
    rounds = -(-_rounds(int(number.sum())) // meetings) if parts == 1 else 1
    columns = [f"w{i}" for i in range(SIZE)]

    for meeting in range(meetings):

        def learn(batches: Iterator[pa.RecordBatch], start: Network = network, seed: int = 1 + meeting) -> Iterator[pa.RecordBatch]:
            by_part: dict[int, list] = {}
            for batch in batches:
                labels = batch.column("toxic").to_pylist()
                for part, row, label in zip(batch.column("part").to_pylist(), _rows_of(batch.column("text")), labels, strict=True):
                    by_part.setdefault(part, []).append((row.astype(np.int32), label))
            for own in by_part.values():
                rows, labels = [row for row, _ in own], np.array([label for _, label in own])
                better = improve(start.with_flat(start.flat()), used, rows, labels, number[1] / number.sum(), rounds, seed)
                weights = better.flat()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), *map(pa.array, weights.T)], names=["place", *columns])

        better = texts.select("text", "toxic", "part").mapInArrow(learn, "place long, " + ", ".join(f"{c} double" for c in columns))
        mean = better.groupBy("place").agg(*(F.avg(c).alias(c) for c in columns)).toPandas().sort_values("place")
        network = network.with_flat(mean[columns].to_numpy())
    return network


def thresholds_by_language(counts: DataFrame) -> dict[str, float]:
    """For each language the threshold with the best F1, or 0.5 with fewer than 5 toxic texts.

    ``counts`` has the texts ``n`` and the toxic ones ``hits`` for each ``lang`` and score ``step``.
    """
    out = {}
    for lang, own in counts.toPandas().sort_values("step", ascending=False).groupby("lang"):
        hits, steps = own["hits"].cumsum().to_numpy(), own["step"].to_numpy()
        if hits[-1] < 5:
            continue
        best = int((2 * hits / (own["n"].cumsum().to_numpy() + hits[-1])).argmax())
        below = steps[best + 1] if best + 1 < len(steps) else 0
        out[str(lang)] = float((steps[best] + below) / 2 / SCORE_STEPS)
    return out


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """``score``, ``predicted`` (score of 0.5 or more) and ``flagged`` (by the language's threshold).

    Learns from all labelled texts that are not held out: ``held_out`` marks the fifth of all ids, by CRC-32, that never trains or calibrates. The score
    depends on the text alone. Null and empty texts are scored as texts without words. Without
    labels of both classes every score is 0.
    """
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))
    docs = docs.select(F.col(id_column), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    docs = docs.withColumn("held_out", held_out)
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy(id_column).agg(F.max("toxic").alias("toxic"))
    marked = marked.where(~held_out)
    parts = max(1, -(-marked.count() // PART_TEXTS))
    # Texts are shuffled once: they meet their labels in the partition that is their part.
    labelled = docs.where(~F.col("held_out")).repartition(parts, id_column).join(marked.repartition(parts, id_column), id_column)
    labelled = labelled.coalesce(parts).select(
        "text", "lang", F.col("toxic").cast("long").alias("toxic"),
        F.xxhash64(id_column, "text").alias("order"), F.spark_partition_id().alias("part"),
    )
    labelled = labelled.sortWithinPartitions("order").persist()
    kept_back = F.pmod(F.shiftright("order", 20), F.lit(CALIBRATION)) == 0
    network, thresholds = train_on_all(labelled.where(~kept_back)), {}
    if network:

        def score(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(network.score(*word_features(texts)), pa.float64())]

        scored = add_text_columns(labelled.where(kept_back).select("text", "lang", "toxic"), "text", "score double", score)
        step = F.floor(F.col("score") * SCORE_STEPS).alias("step")
        thresholds = thresholds_by_language(scored.groupBy("lang", step).agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")))
    labelled.unpersist()

    def compute(texts: pa.Array, langs: pa.Array) -> list[pa.Array]:
        scores = network.score(*word_features(texts)) if network else np.zeros(len(texts))
        limits = np.array([thresholds.get(lang, 0.5) for lang in langs.to_pylist()])
        return [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32)), pa.array(scores >= limits)]

    fields = "score double, predicted int, flagged boolean"
    return add_text_columns(docs, "text", fields, compute, "lang").drop("text", "lang")
