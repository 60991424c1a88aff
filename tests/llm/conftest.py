"""Small made-up documents with the odd rows every operator has to handle."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, stratum string, n_words int, ids string, `row` int"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up texts: NULL, empty, blank, very long, repeated rows, near copies, control strings."""
    rng = random.Random(3)
    words = ["the", "rain", "über", "été", "coño", "river", "a", "stone", "x1", "漢字", "42", "walks", "slowly"]
    texts = [None, "", "   \n\t", "word", "two words", "<|endoftext|> and <|im_end|>", "a  b   c ", " lead", "trail ",
             "same line\nsame line\nother\nsame line", "\x00 zero ▁ mark", "12 34 !! ##"]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(5, 60))) for _ in range(40)]
    texts += [texts[20] + " more", texts[20], texts[21]]
    texts.append(" ".join(rng.choice(words) for _ in range(30_000)))
    rows = [(i * 7, t, ["en", "de", None][i % 3], "s", 1, "y", 5) for i, t in enumerate(texts)]
    return rows + [rows[25], rows[25]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as documents, with extra columns named like the operators' own."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where(F.lit(False))
