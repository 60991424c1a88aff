"""The filter and source audits against plain counts over every document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tabforge.llm import filter_audit, source_audit

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def failing(text: str) -> set[str]:
    words = WORD.findall(text)
    conditions = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {name for name, failed in conditions.items() if failed}


def filter_counts(rows, labels) -> dict:
    """Expected audit from (doc_id, text, lang) rows, by removing one document after the other."""
    docs = []
    for key, text, lang in rows:
        fails = failing(text or "")
        if key is not None and any(k is not None and k < key and (t or "") == (text or "") for k, t, _ in rows):
            fails.add("E")
        docs.append((lang or "", fails, *labels.get(key, (None, None))))
    out = {}
    for part in {d[0] for d in docs}:
        mine = [d[1:] for d in docs if d[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(name in d[0] for d in mine) - len(gone), sum(d[0] == {name} for d in mine),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (found, order, step), counts in out.items():
            if found == part:
                counts.append(shapley[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def filtered_rows(odd_rows):
    """The odd rows, rows without an id, and texts that pass or fail single filters."""
    long = " ".join(f"w{i}" for i in range(250))
    extra = [(None, long, "en"), (None, long, "en"), (900, long, "en"), (901, long, "de"), (902, long + " $", "en"),
             (903, long.upper(), "en"), (904, "same " * 300, "en"), (905, long + " é" * 3, ""), (906, "ABC " * 250 + "*", "en")]
    return [(r[0], r[1], r[2]) for r in odd_rows] + extra


def test_filter_audit_equals_plain_filtering(spark, filtered_rows):
    docs = spark.createDataFrame(filtered_rows, "doc_id long, text string, lang string").repartition(4)
    docs = docs.withColumns({"part": F.lit("x"), "fails": F.lit(3), "digest": F.lit("y")})
    labels = {0: (1, 0), 7: (0, 1), 70: (1, 1), 900: (1, 0), 901: (None, 1), 904: (0, 0), 906: (1, None)}
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(906, 1, 0), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, known).collect()
    assert len(rows) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == filter_counts(filtered_rows, labels)


def test_filter_audit_of_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(no_docs, labels).count() == 0


def test_sums_hold_counts_beyond_32_bits():
    many = 3 << 33
    sums = (many * filter_audit.step_outcomes()[0b00101] + 5 * filter_audit.step_outcomes()[0]).to_bytes(
        filter_audit.SUM_BYTES, "little")
    counts = filter_audit.step_counts("en", sums)
    first = {name: values[0] for name, values in counts.items() if name not in ("part", "filter_order", "step")}
    assert first == {"kept": 5, "removed": many, "redundant": 0, "unique_fails": 0, "good_lost": 0, "toxic_lost": 0,
                     "shapley": 60 * many}


def divergence(rows, min_documents: int, top: int) -> set[tuple]:
    """Expected audit from (text, lang, source) rows, term by term."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    out = set()
    for lang, documents in in_docs.items():
        kept = [t for t, n in documents.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        groups = {s: c for (found, s), c in counts.items() if found == lang}
        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        order = lambda values: enumerate(sorted(values, key=lambda x: (-x[1], x[0].encode())), 1)
        for s in groups:
            pairs = [(h, sum(abs(p[s][t] - p[h][t]) for t in kept)) for h in groups if h != s]
            terms = [(t, p[s][t] - whole[t]) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            out |= {(lang, s, "pair", h, v, i) for i, (h, v) in order(pairs)}
            out |= {(lang, s, "term", t, v, i) for i, (t, v) in order(terms) if i <= top}
    return out


@pytest.mark.parametrize("room", [(500_000, 4_000_000), (7, 5)], ids=["one block", "many blocks"])
def test_source_audit_equals_plain_sums(spark, odd_rows, room):
    sources = ["a", "b", None, "ü", "", "hot", "hot", "hot"]
    rows = [(r[1], r[2], sources[i % 8]) for i, r in enumerate(odd_rows)]
    # A source without a term, and languages with one source or without a common term.
    rows += [("12 !!", "en", "no terms"), ("Only one", "xx", "a"), ("rare", "yy", "a"), (None, "yy", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    docs = docs.withColumns({"term": F.lit(1), "number": F.lit("x"), "doc_id": F.lit(0)})
    found = source_audit.audit_sources(docs, min_documents=4, top_terms=5, block_postings=room[0], block_cells=room[1])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == divergence(rows, 4, 5)


def test_source_audit_of_no_documents(no_docs):
    assert source_audit.audit_sources(no_docs.withColumn("source", F.lit("a"))).count() == 0
