"""Personal data: patterns, and terms that give the people behind them away.

Addresses and numbers are found by pattern; each distinct one is a protected entity. A term in the
same text may reveal it as well. How strongly it does is measured over the corpus: the pointwise
mutual information of term and entity, as a share of the entity's own information content. Texts,
entities and terms are all counted in distinct texts. Terms above the disclosure threshold are
removed too, wherever they stand in a text that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.batches import add_text_columns
from meterlab.llm.words import Words, mixed, span_hashes, split_words, text_slices, window_hashes

KINDS = ["email", "ip", "card", "phone"]
#: Bits of the filters that limit counting to possible terms and copies; a collision only costs time.
FILTER_BITS = 20
#: Hash functions by which near copies are recognised: copies that share half of their word triples
#: are missed once in 2^16.
SKETCHES = 16

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Stands for each character of an entity, so that no part of it counts as a term.
_BLANK = "\0"
_MIX = np.random.default_rng(7).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data in a text, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


def _digest(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without the marks around them, and a hash of each; words with an entity are left out."""
    words = split_words(texts)
    inner = np.flatnonzero(_IN_TERM[words.data])
    begun, ended = np.searchsorted(inner, words.start), np.searchsorted(inner, words.end)
    blanks = np.concatenate([[0], np.cumsum(words.data == 0)])
    used = (begun < ended) & (blanks[words.start] == blanks[words.end])
    text = words.text[used]
    words = replace(
        words, start=inner[begun[used]], end=inner[ended[used] - 1] + 1, text=text,
        first=np.searchsorted(text, np.arange(len(texts) + 1)),
    )
    return words, words.hashes().view(np.int64)


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` of personal data, and for texts with any their ``entities`` and ``rest``.

    ``rest`` is the text with its entities blanked out, each character by one.
    """

    def compute(texts: pa.Array) -> list[list]:
        all_spans, entities, rests = [], [], []
        for value in texts.to_pylist():
            spans = find_spans(value or "")
            all_spans.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            entities.append(list({_digest(value[a:b]) for _, a, b in spans}))
            parts, done = [], 0
            for _, a, b in sorted(spans, key=lambda span: span[1:]):
                parts += [value[done:a], _BLANK * (b - max(a, done))]
                done = max(done, b)
            rests.append("".join([*parts, value[done:]]) if spans else None)
        return [all_spans, entities, rests]

    return add_text_columns(docs, text, f"spans {_SPANS}, entities array<bigint>, rest string", compute)


def _slots(hashes: DataFrame, column: str) -> np.ndarray:
    """A table of 2^20 bits, of the same size for any corpus, with the bits of all ``hashes`` set."""
    mask = (1 << FILTER_BITS) - 1
    table = np.zeros(mask + 1, bool)
    slots = hashes.select(F.col(column).bitwiseAND(mask).alias("slot")).distinct()
    table[[row["slot"] for row in slots.toLocalIterator()]] = True
    return table


def count_texts(docs: DataFrame, copied: DataFrame, terms: DataFrame) -> DataFrame:
    """``texts``: in how many distinct texts each of the ``terms`` (hashes in column term) occurs.

    ``copied`` holds the hashes of repeated texts (column copy). All other texts are summed up where
    they are read; only the terms of possible copies are kept apart by text.
    """
    mask = (1 << FILTER_BITS) - 1
    wanted, repeated = _slots(terms, "term"), _slots(copied, "copy")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(0)):
                words, hashes = _terms(texts)
                seen = wanted[hashes & mask]
                copies = np.asarray(batch.column(1).slice(begin, len(texts)))[words.text[seen]]
                pairs = pa.table({"term": hashes[seen], "text": words.text[seen], "copy": copies})
                once = pairs.group_by(["term", "text", "copy"]).aggregate([])
                copy = pa.array(np.asarray(once["copy"]), mask=~repeated[np.asarray(once["copy"]) & mask])
                once = pa.table({"term": once["term"], "copy": copy})
                counts = once.group_by(["term", "copy"]).aggregate([([], "count_all")])
                yield from counts.select(["term", "copy", "count_all"]).to_batches()

    counted = docs.select("text", "copy").mapInArrow(run, "term long, copy long, n long")
    counted = terms.select("term").distinct().join(counted, "term").groupBy("term", "copy").agg(F.sum("n").alias("n"))
    return counted.groupBy("term").agg(F.sum(F.when(F.col("copy").isNull(), F.col("n")).otherwise(1)).alias("texts"))


def _sketched(texts: DataFrame) -> DataFrame:
    """Add ``terms``, the distinct terms of each text, and ``sketch``, the least hashes of its word triples."""

    def compute(rests: pa.Array) -> list[list]:
        words, hashes = _terms(rests)
        start, triples = window_hashes(words, hashes.view(np.uint64), 3)
        cuts = np.searchsorted(words.text[start], np.arange(len(rests) + 1))
        terms, sketches = [], []
        for i in range(len(rests)):
            own = hashes[words.first[i] : words.first[i + 1]]
            parts = triples[cuts[i] : cuts[i + 1]]
            parts = parts if len(parts) else span_hashes(own.view(np.uint64), np.array([0]), np.array([len(own)]))
            terms.append(np.unique(own).tolist())
            sketches.append([int(mixed(parts ^ mix).min().view(np.int64)) for mix in _MIX])
        return [terms, sketches]

    return add_text_columns(texts, "rest", "terms array<bigint>, sketch array<bigint>", compute)


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float, evidence: int) -> DataFrame:
    """Pairs of entity and term whose disclosure reaches the threshold.

    Disclosure is log(N n(e,t) / n(e) n(t)) / log(N / n(e)): 1 if the term occurs with the entity
    only, 0 if it says nothing about it. A pair needs ``evidence`` texts that are not near copies of
    each other, for the words of one passage go with its entities in all its copies.
    """
    copies = docs.groupBy("copy").count()
    distinct = found.where(F.size("entities") > 0).dropDuplicates(["copy"])
    holding = distinct.select("copy", F.explode("entities").alias("entity"))
    often = holding.groupBy("entity").agg(F.count("*").alias("holders")).where(F.col("holders") >= evidence)
    holding = holding.join(often, "entity").checkpoint()
    texts = _sketched(distinct.join(holding.select("copy").distinct(), "copy", "left_semi").select("copy", "rest"))
    texts = texts.drop("rest").checkpoint()
    sketches = texts.select("copy", F.posexplode("sketch").alias("place", "least"))
    leaders = sketches.groupBy("place", "least").agg(F.min("copy").alias("leader"))
    family = sketches.join(leaders, ["place", "least"]).groupBy("copy").agg(F.min("leader").alias("family"))
    pairs = holding.join(family, "copy").join(texts, "copy")
    pairs = pairs.select("entity", "holders", "family", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("entity", "term", "holders", "family").count().groupBy("entity", "term", "holders")
    pairs = pairs.agg(F.sum("count").alias("both"), F.count("*").alias("families"))
    pairs = pairs.where(F.col("families") >= evidence).checkpoint()
    total = copies.select(F.count("*").alias("total"))
    counted = count_texts(docs, copies.where("count > 1"), pairs)
    measured = pairs.join(counted, "term").join(total)
    mutual = F.log(F.col("total") * F.col("both") / (F.col("holders") * F.col("texts")))
    own = F.log(F.greatest(F.col("total") / F.col("holders"), F.lit(2.0)))
    return measured.where(mutual / own >= threshold).select("entity", "term")


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", threshold: float = 0.8, evidence: int = 3
) -> DataFrame:
    """``spans`` of personal data and ``terms``, spans of the terms that disclose it, for every row.

    ``row`` identifies a row by its id and text; equal rows get equal results. A null or empty
    text has no spans.
    """
    docs = docs.select(F.col(id_column), "text", F.xxhash64("text").alias("copy"))
    keyed = docs.withColumn("row", F.xxhash64(id_column, "text"))
    found = find_entities(keyed).drop("text").checkpoint()
    held = found.select("copy", F.explode("entities").alias("entity")).distinct()
    revealed = held.join(disclosing_terms(docs, found, threshold, evidence), "entity")
    revealed = revealed.groupBy("copy").agg(F.collect_set("term").alias("revealed"))
    holding = found.where(F.size("entities") > 0).select("copy", "row").distinct()
    revealed = holding.join(revealed, "copy").drop("copy")  # by row, so that copies are spread

    def locate(rests: pa.Array, revealed: pa.Array) -> list[list]:
        words, hashes = _terms(rests)
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        spans = []
        for i, terms in enumerate(revealed.to_pylist()):
            own = slice(words.first[i], words.first[i + 1])
            hit = np.isin(hashes[own], np.array(terms or [], np.int64))
            begin = characters[words.offsets[i]]
            start, end = (characters[edge[own][hit]] - begin for edge in (words.start, words.end))
            spans.append([{"kind": "term", "start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
        return [spans]

    located = add_text_columns(found.join(revealed, "row", "left"), "rest", f"terms {_SPANS}", locate, "revealed")
    return located.select(id_column, "row", "spans", "terms")


def remove_personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, and disclosing terms by [TERM].

    All other columns and all rows are kept, texts without personal data unchanged.
    """
    marked = find_personal_data(docs, id_column).where(F.size("spans") > 0)
    marked = marked.groupBy(F.col("row").alias("__row")).agg(F.first(F.concat("spans", "terms")).alias("__spans"))
    keyed = docs.withColumn("__row", F.xxhash64(id_column, "text"))

    def compute(texts: pa.Array, spans: pa.Array) -> list[list]:
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            begin, parts = 0, []
            for mark in sorted(marks or (), key=lambda m: (m["start"], -m["end"])):
                if mark["start"] >= begin:
                    parts += [text[begin : mark["start"]], f"[{mark['kind'].upper()}]"]
                begin = max(begin, mark["end"])
            out.append("".join([*parts, text[begin:]]) if parts else text)
        return [out]

    joined = keyed.join(marked, "__row", "left")
    return add_text_columns(joined, "text", "text string", compute, "__spans").select(docs.columns)
