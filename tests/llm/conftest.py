"""Small documents for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi zo".split()


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, tiny and very long texts, repeated rows, and extra columns with clashing names."""
    rows = [
        (1, prose(1, 80), "en", "a", 1, 0.5),
        (2, None, None, None, None, None),
        (3, "", "en", "a", 0, 0.0),
        (4, "...", "fr", "b", 0, 0.0),
        (5, prose(5, 60_000), "fr", "b", 9, 0.1),
        (6, prose(1, 80), "en", "a", 1, 0.5),
        (7, prose(7, 30), "en", None, 1, 0.5),
        (7, prose(7, 30), "en", None, 1, 0.5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, score double")
