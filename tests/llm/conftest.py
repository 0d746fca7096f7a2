"""Small invented corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

# Extra columns whose names the operators also use for their own results.
SCHEMA = "doc_id long, text string, lang string, id long, doc string, kept boolean, n_words string, sum double"


@pytest.fixture
def frame(spark):
    """Build documents from (id, text) pairs, with extra columns of clashing names."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", 7, "x", None, "y", 0.5) for i, t in rows], SCHEMA)
    return build


@pytest.fixture
def prose():
    """Invented text of so many words, the same for the same seed."""
    def write(seed, n, words=4000):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(words)}" + ("." if rng.random() < 0.1 else "") for _ in range(n))
    return write
