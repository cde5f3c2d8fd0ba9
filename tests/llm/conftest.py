"""A small corpus with odd rows: nulls, empty and repeated rows, long texts and clashing names."""

from __future__ import annotations

import random

import pytest

FIELDS = "doc_id long, text string, lang string, source string, row int, key string, spans int, label string"


def made_up_texts() -> list[tuple]:
    """Rows of random words; some are copies, near copies or share a passage."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]
    rows: list[tuple] = []
    passage = rng.choices(words, k=40)
    for i in range(60):
        text = rng.choices(words, k=rng.randint(55, 160))
        if i % 4 == 1:  # a near copy
            text = rows[-1][1].split()
            text[rng.randrange(len(text))] = "changed"
        if i % 5 == 2:
            text[20:20] = passage
        rows.append((i, " ".join(text), "en" if i % 3 else "fr", f"s{i % 7}"))
    rows += [(60, rows[3][1], "en", "s1"), (61, rows[3][1].upper(), None, None), (62, None, "en", "s1")]
    rows += [(63, "", "en", "s1"), (64, " \n\t ", "en", "s1"), (65, "two words", "en", "s1"), (66, "Two  words", "en", "s1")]
    rows += [(67, "a b c d e f g " * 3000, "en", "s1"), rows[5], rows[5]]
    return [(*row, 1, "k", 2, "l") for row in rows]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(made_up_texts(), FIELDS)


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()
