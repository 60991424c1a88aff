"""Groups of similar documents against all pairs of shingle sets, and the sketches' estimates."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import setsketch


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def groups(rows, percent: int = 85) -> dict:
    """Expected ``doc_id -> (n_shingles, component)`` by comparing all pairs."""
    sets = {key: shingle_set(text) for key, text in rows}
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.fixture(scope="module")
def edited_rows(odd_rows) -> list[tuple]:
    """The odd rows and made-up texts edited step by step, so that the ends of a chain are far apart."""
    rng = random.Random(5)
    rows = {r[0]: r[1] for r in odd_rows}
    for start in range(1000, 1600, 100):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for i in range(40):
            rows[start + i] = " ".join(words)
            words[rng.randrange(150)] = f"new{i}"
            if start > 1200:
                words[rng.randrange(150)] = f"more{i}"
    return list(rows.items())


@pytest.mark.parametrize("room", [8_000_000, 6_000], ids=["whole clusters", "divided clusters"])
def test_groups_equal_all_pairs(spark, edited_rows, room):
    docs = spark.createDataFrame(edited_rows + edited_rows[20:23], "doc_id long, text string").repartition(4)
    docs = docs.withColumns({"node": F.lit("x"), "component": F.lit(1), "n_shingles": F.lit(2)})
    rows = setsketch.similar_documents(docs, room=room).collect()
    assert len(rows) == len(edited_rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(edited_rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_rows_without_an_id(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (None, "only here it is"), (None, None), (4, "")]
    found = setsketch.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(None, 2, 3, False), (3, 2, 3, True), (None, 2, None, False), (None, 0, None, False), (4, 0, 4, True)], key=repr)


def test_no_documents(no_docs):
    assert setsketch.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("similarity", [0.3, 0.6, 0.85, 0.95])
def test_estimates_are_near_the_truth(similarity):
    rng = np.random.default_rng(1)
    errors = []
    for n in (40, 400, 4000):
        common = round(n * similarity)
        a = rng.integers(0, 1 << 63, n, np.uint64)
        b = np.concatenate([a[:common], rng.integers(0, 1 << 63, (n - common) // 3, np.uint64)])
        truth = common / (len(a) + len(b) - common)
        errors.append(setsketch.estimate(setsketch.sketch(a), setsketch.sketch(b), len(a), len(b)) - truth)
    assert np.abs(errors).max() < 0.1


def test_sketches_of_parts_merge():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 1 << 63, 900, np.uint64), rng.integers(0, 1 << 63, 70, np.uint64)
    whole = setsketch.sketch(np.concatenate([a, b]))
    assert (setsketch.merge(setsketch.sketch(a), setsketch.sketch(b)) == whole).all()
