"""Quality rules: word statistics of each text and perplexity bands of each language.

The language model predicts each byte from the four before it, with modified Kneser-Ney smoothing.
Spark counts the five-byte grams of all texts by language and smooths them with joins and windows
whose groups hold at most 256 rows, one for each byte. A gram that only one text holds counts as
unseen: a text must not vouch for itself. The finished model is a pair of arrays for each language,
sorted grams and their log probabilities. It grows with the corpus, and texts are scored against
as much of it at a time as a worker holds. A text is rejected when its perplexity lies outside
its language's band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.batches import add_text_columns
from meterlab.llm.words import Words, covered, span_hashes, split_words, text_bytes, text_slices
from meterlab.llm.words import window_hashes

#: Bytes in a gram.
ORDER = 5
#: Grams of the model that texts are scored against at a time, of 12 bytes each.
GRAMS_PER_PASS = 4_000_000
#: Different grams that a task counts before it passes them on.
COUNTED_GRAMS = 1_000_000

_MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_FOLDED[list(b"\t\n\v\f\r")] = 32


def gram_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The gram that ends at each byte, last byte lowest; zeros stand before a text's first byte.

    Letters A-Z count as a-z, and all white space as a space.
    """
    keys = folded = _FOLDED[data]
    for have, more in ((1, 1), (2, 2), (4, 1)):
        longer = keys.copy()
        longer[have:] |= (keys if more == have else folded)[:-have] << np.uint64(8 * have)
        keys = longer
    for place in range(ORDER - 1):
        begins = offsets[:-1][np.diff(offsets) > place] + place
        keys[begins] &= np.uint64(256 ** (place + 1) - 1)
    return keys


def _totals(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different key in order, with the sums of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[begins], *(np.add.reduceat(v[order], begins) if len(keys) else v for v in values)


def _grams_of_texts(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different grams, how often each occurs, and in how many texts."""
    pairs = np.sort((keys << np.uint64(24)) | text.astype(np.uint64))
    begins = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
    grams = pairs[begins] >> np.uint64(24)
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[first], np.diff(begins[first], append=len(pairs)), np.diff(first, append=len(grams))


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language and gram: occurrences ``n``, 0 for a gram that only one text holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, ...]]] = {}
        waiting = 0

        def merged(name: str) -> tuple[np.ndarray, ...]:
            return _totals(*map(np.concatenate, zip(*held[name], strict=True)))

        def rows() -> Iterator[pa.RecordBatch]:
            for name in held:
                grams, n, texts = merged(name)
                names = pa.array([name]).take(pa.array(np.zeros(len(grams), np.int32)))
                columns = [names, pa.array(grams.view(np.int64)), pa.array(n), pa.array(texts)]
                yield pa.record_batch(columns, ["lang", "gram", "n", "texts"])

        for batch in batches:
            for begin, texts in text_slices(batch.column(0)):
                langs = batch.column(1).slice(begin, len(texts)).fill_null("").dictionary_encode()
                data, offsets = text_bytes(texts)
                keys, text_of = gram_keys(data, offsets), np.repeat(np.arange(len(texts)), np.diff(offsets))
                lang_of = np.asarray(langs.indices)[text_of]
                for number, name in enumerate(langs.dictionary.to_pylist()):
                    own = lang_of == number
                    found = _grams_of_texts(keys[own], text_of[own])
                    held.setdefault(name, []).append(found)
                    waiting += len(found[0])
            if waiting > 2 * COUNTED_GRAMS:
                held = {name: [merged(name)] for name in held}
                waiting = sum(len(parts[0][0]) for parts in held.values())
                if waiting > COUNTED_GRAMS:
                    yield from rows()
                    held, waiting = {}, 0
        yield from rows()

    counted = docs.select(text, lang).mapInArrow(run, "lang string, gram long, n long, texts long")
    shared = F.when(F.sum("texts") > 1, F.sum("n")).otherwise(0)
    return counted.groupBy("lang", "gram").agg(shared.alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney discounts of each language and length for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.8), (3 - 4 * y * n4 / n3, 2.7)
    bounded = [F.least(F.greatest(value, F.lit(0.1)), F.lit(most)) for value, most in raw]
    return counts.groupBy("lang", "length").agg(F.array(F.lit(0.0), *bounded).alias("discounts"))


def _ending(length: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit(256**length - 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``log2``: the log probability of the last byte of every counted gram, after the bytes before.

    A shorter gram counts the different bytes that stand before it in grams seen.
    """
    levels = [counts.select("lang", "gram", "n")]
    for length in range(ORDER - 1, 0, -1):
        before = F.count_if(F.col("n") > 0).alias("n")
        levels.append(levels[-1].groupBy("lang", _ending(length).alias("gram")).agg(before))
    levels = [level.withColumn("length", F.lit(ORDER - i)) for i, level in enumerate(levels)]
    grams = reduce(DataFrame.union, levels).checkpoint()
    taken = F.get("discounts", F.least("n", F.lit(3)).cast("int"))
    grams = grams.join(_discounts(grams), ["lang", "length"]).withColumn("taken", taken)
    context = Window.partitionBy("lang", "length", F.shiftright("gram", 8))
    grams = grams.select(
        "lang",
        "length",
        "gram",
        (F.col("n") - F.col("taken")).alias("rest"),
        F.sum("n").over(context).alias("total"),
        F.sum("taken").over(context).alias("left"),
    ).checkpoint()
    mixed = (F.col("rest") + F.col("left") * F.col("lower")) / F.col("total")
    p = F.when(F.col("total") > 0, mixed).otherwise(F.col("lower")).alias("p")
    smoothed = grams.where("length = 1").withColumn("lower", F.lit(1 / 256)).select("lang", "gram", p)
    for length in range(2, ORDER + 1):
        lower = smoothed.select("lang", F.col("gram").alias("ending"), F.col("p").alias("lower"))
        rows = grams.where(F.col("length") == length).withColumn("ending", _ending(length - 1))
        smoothed = rows.join(lower, ["lang", "ending"]).select("lang", "gram", p)
    return smoothed.select("lang", "gram", F.log2("p").cast("float").alias("log2"))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum a value of each byte over each text."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark keys that occur twice or more, and those equal to an earlier key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of that text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.union1d(breaks + 1, words.offsets[:-1])
    start = start[start < len(words.data)]
    ends = words.offsets[np.searchsorted(words.offsets, start, "right")]
    end = np.minimum(np.append(breaks, len(words.data))[np.searchsorted(breaks, start)], ends)
    begun = np.searchsorted(words.start, start)
    filled = begun < np.searchsorted(words.start, end)
    start, end, text = start[filled], end[filled], words.text[begun[filled]]
    _, later = _repeated(_in_text(span_hashes(words.data.astype(np.uint64) + np.uint64(1), start, end), text))
    return np.bincount(text[later], minlength=len(words.count))


def word_statistics(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words, their characters, symbol characters, repeated lines and repeated words of each text."""
    words = split_words(texts)
    inside = ((words.data & 0xC0) != 0x80) & (_FOLDED[words.data] != 32)
    start, hashes = window_hashes(words, words.hashes(), 3)
    twice, _ = _repeated(_in_text(hashes, words.text[start]))
    again = covered(start[twice], 3, len(words.start))
    return (
        words.count,
        _per_text(inside, words.offsets),
        _per_text(_MARKS[words.data], words.offsets),
        _repeated_lines(words),
        np.bincount(words.text[again], minlength=len(texts)),
    )


Model = dict[str, tuple[np.ndarray, np.ndarray]]


def _loaded(model: DataFrame) -> Model:
    """Sorted grams and their log probabilities by language."""
    table = model.toArrow()  # at most about GRAMS_PER_PASS rows
    langs = table["lang"].combine_chunks().dictionary_encode()
    of_row, grams, log2 = np.asarray(langs.indices), table["gram"].to_numpy(), table["log2"].to_numpy()
    loaded = {}
    for number, name in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(of_row == number)
        own = own[np.argsort(grams[own])]
        loaded[name] = grams[own].view(np.uint64), log2[own]
    return loaded


def _bits(texts: pa.Array, langs: pa.Array, model: Model) -> np.ndarray:
    """Bits for each text under its language's model; grams outside ``model`` add none."""
    data, offsets = text_bytes(texts)
    keys, langs = gram_keys(data, offsets), langs.fill_null("").dictionary_encode()
    lang_of = np.repeat(np.asarray(langs.indices), np.diff(offsets))
    bits = np.zeros(len(data))
    for number, name in enumerate(langs.dictionary.to_pylist()):
        grams, log2 = model.get(name, (keys[:0], bits[:0]))
        if len(grams):
            own = np.flatnonzero(lang_of == number)
            place = np.minimum(np.searchsorted(grams, keys[own]), len(grams) - 1)
            bits[own] = -np.where(grams[place] == keys[own], log2[place], 0)
    return _per_text(bits, offsets) / np.maximum(np.diff(offsets), 1)


def _scored(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add word statistics and the log2 perplexity per byte of each text under its language's model."""
    passes = 1 + model.count() // GRAMS_PER_PASS

    def part(number: int) -> Model:
        return _loaded(model.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == number))

    def first(texts: pa.Array, langs: pa.Array, loaded: Model = part(0)) -> list[pa.Array]:
        return [*map(pa.array, word_statistics(texts)), pa.array(_bits(texts, langs, loaded))]

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "log2_perplexity double"
    )
    if passes == 1:
        return add_text_columns(docs, "text", fields, first, "lang").drop("text")
    docs = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    scored = add_text_columns(docs, "text", fields, first, "lang").drop("text").checkpoint()
    sums = [scored.select("row_key", "log2_perplexity")]
    for number in range(1, passes):

        def more(texts: pa.Array, langs: pa.Array, loaded: Model = part(number)) -> list[pa.Array]:
            return [pa.array(_bits(texts, langs, loaded))]

        added = add_text_columns(docs, "text", "log2_perplexity double", more, "lang")
        sums.append(added.select("row_key", "log2_perplexity").checkpoint())
    # Equal rows have equal parts, so the mean over all passes is right for rows that repeat too.
    whole = reduce(DataFrame.union, sums).groupBy("row_key").agg((passes * F.avg("log2_perplexity")).alias("whole"))
    return scored.join(whole, "row_key").withColumn("log2_perplexity", F.col("whole")).drop("row_key", "whole")


def _bands(scored: DataFrame, width: float) -> DataFrame:
    """Bounds of each language: ``width`` times the shortest range that holds half of its texts.

    Texts of another kind do not move that range while they are fewer than half.
    """
    steps = 100
    cuts = F.percentile_approx("log2_perplexity", [i / steps for i in range(steps + 1)], 1000)
    halves = F.transform(
        F.sequence(F.lit(0), F.lit(steps // 2)),
        lambda i: F.struct(
            (F.get("cuts", i + steps // 2) - F.get("cuts", i)).alias("size"), F.get("cuts", i).alias("begin")
        ),
    )
    half = scored.groupBy("lang").agg(cuts.alias("cuts")).select("lang", F.array_min(halves).alias("half"))
    middle = F.col("half.begin") + F.col("half.size") / 2
    reach = F.greatest(F.col("half.size"), F.lit(0.02)) * width
    return half.select("lang", (middle - reach).alias("lower"), (middle + reach).alias("upper"))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", width: float = 8.0) -> DataFrame:
    """Word statistics, perplexity and verdict for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated 3-word
    windows. ``kept``: not ``base_failed``, and perplexity within the language's band, which
    reaches ``width`` times the length of the shortest range with half of its texts to either side.
    A null text has no words, a null language is a language of its own. Rows may repeat; each gets
    its row.
    """
    docs = docs.select(F.col(id_column), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    scored = _scored(docs, kneser_ney(count_grams(docs).checkpoint()).checkpoint())
    too_short, too_repetitive = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    scored = scored.withColumn("base_failed", too_short | too_repetitive).checkpoint()
    bands = _bands(scored.where(~F.col("base_failed")), width)
    inside = F.col("log2_perplexity").between(F.col("lower"), F.col("upper"))
    judged = scored.join(F.broadcast(bands), "lang", "left")  # two numbers for each language
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
