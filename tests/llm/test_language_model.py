"""The language model of the quality rules: scores against plain code, and bands under a flood of junk."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from meterlab.llm import perplexity
from meterlab.llm.perplexity import ORDER, judge_quality

FIELDS = "doc_id long, text string, lang string"


def _grams(text: str) -> list[bytes]:
    folded = bytes(32 if b in b" \t\n\v\f\r" else b for b in text.encode()).lower()
    padded = bytes(ORDER - 1) + folded
    return [padded[i : i + ORDER] for i in range(len(folded))]


def _plain_scores(texts: list[str]) -> list[float]:
    """Modified Kneser-Ney of one language in dictionaries, straight from its definition."""
    occurrences, holders = Counter(), Counter()
    for text in texts:
        occurrences.update(_grams(text))
        holders.update(set(_grams(text)))
    levels = {ORDER: {g: n if holders[g] > 1 else 0 for g, n in occurrences.items()}}
    for length in range(ORDER - 1, 0, -1):
        before = defaultdict(int)
        for gram, n in levels[length + 1].items():
            before[gram[1:]] += n > 0
        levels[length] = before
    p = {b"": 1 / 256}
    for length in range(1, ORDER + 1):
        counts = levels[length]
        n1, n2, n3, n4 = (max(1, sum(n == k for n in counts.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cut = [
            0,
            min(0.9, max(0.1, 1 - 2 * y * n2 / n1)),
            min(1.8, max(0.1, 2 - 3 * y * n3 / n2)),
            min(2.7, max(0.1, 3 - 4 * y * n4 / n3)),
        ]
        total, left = defaultdict(int), defaultdict(float)
        for gram, n in counts.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += cut[min(n, 3)]
        for gram, n in counts.items():
            lower, of = p[gram[1:]], total[gram[:-1]]
            p[gram] = (n - cut[min(n, 3)] + left[gram[:-1]] * lower) / of if of else lower
    return [-sum(math.log2(p[g]) for g in _grams(text)) / max(1, len(_grams(text))) for text in texts]


@pytest.mark.parametrize("per_pass", [None, 1500])
def test_scores_equal_plain_kneser_ney(spark, corpus, texts, monkeypatch, per_pass):
    if per_pass:  # the model is then larger than what is loaded at a time
        monkeypatch.setattr(perplexity, "GRAMS_PER_PASS", per_pass)
    rows = [row for row in texts if row[2] == "fr"]
    want = sorted(zip((row[0] for row in rows), _plain_scores([row[1] or "" for row in rows]), strict=True))
    got = sorted((r["doc_id"], r["log2_perplexity"]) for r in judge_quality(corpus).where("lang = 'fr'").collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want], abs=1e-4)


def test_junk_is_rejected_when_it_makes_up_a_third_of_a_language(spark):
    rng = random.Random(8)
    syllables = ["ta", "mi", "no", "ren", "sol", "ka", "du", "vi", "per", "lo"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(600)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(200)]
    junk = [" ".join("".join(rng.choices("qwxzjkvbnmph0123&", k=7)) for _ in range(120)) for _ in range(100)]
    rows = [(i, text, "en") for i, text in enumerate(prose + junk)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, FIELDS)).where("kept").collect()}
    assert not any(i >= 200 for i in kept)
    assert len(kept) >= 196
