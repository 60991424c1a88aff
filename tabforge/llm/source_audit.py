"""How the sources of a language differ in their words.

Each (language, source) group gives every common term of the language a
smoothed share of its words, in whole billionths.  Two groups are as far
apart as the sum of their differences over all terms.  Most terms are
absent from most groups, so the sum is taken as a sparse matrix product,
row by row: a group starts from the distance it would have if both sides
had no word at all, and then scatters its own terms through an index from
terms to groups into one dense accumulator over its peers, which corrects
those baselines.  No pair of postings is ever emitted.

All arithmetic is on whole numbers, so results do not depend on the order
in which counts meet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.tokens import ragged
from tabforge.session import scratch_path

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# A task hands on its counts when it holds this many.
HELD_TERMS = 200_000
# Entries of the term index, and cells of the accumulators, that one task handles.
BLOCK_POSTINGS = 500_000
BLOCK_CELLS = 4_000_000

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
ROWS_SCHEMA = "lang string, number long, sums array<long>"
# Terms are runs of ASCII letters and of characters beyond ASCII; all other bytes part them.
_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
TO_TERMS = bytes(b | 0x20 if 0x41 <= b < 0x5B else b if b in _LETTERS else 0x20 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, with A-Z lowered."""
    return text.translate(TO_TERMS).split()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group; the empty term marks that the group occurs."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def held() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (found, docs) in counts.items() for term, n in found.items()]
        lang, source, term, n, docs = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for group, text in zip(zip(langs, sources), batch.column(2).cast(pa.binary())):
            found, docs = counts.setdefault(group, (Counter({b"": 0}), Counter()))
            words = terms(text.as_py() or b"")
            found.update(words)
            docs.update(set(words))
            if len(found) > HELD_TERMS:
                yield held()
                counts.clear()
        if sum(len(found) for found, _ in counts.values()) > HELD_TERMS:
            yield held()
            counts.clear()
    yield held()


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term, in whole billionths plus 1, by exact division; 0 if there are no terms."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    part = F.call_function("div", scaled, (total + SMOOTHING * n_terms).cast("decimal(19,0)"))
    return F.when(n_terms > 0, 1 + part).otherwise(F.lit(0)).cast("long")


def accumulate(key: tuple, table: pa.Table) -> pa.Table:
    """Corrections to the baseline distances that one block of terms brings, for some groups against all peers.

    Rows without a term give each peer's share of an absent term.  For a
    group g and a peer h the block adds, over the terms of g, how much
    farther g is from an h without the term; and for terms of both, what
    that assumed wrongly.  The same is done from h's side, and the latter
    correction is only entered where h comes after g.
    """
    number, value = table["number"].to_numpy(), table["p"].to_numpy()
    term = table["term"].combine_chunks().dictionary_encode()
    marker = np.asarray(term.is_null())
    zero = np.zeros(int(marker.sum()), np.int64)
    zero[number[marker]] = value[marker]
    rows = np.sort(number[marker & table["is_row"].to_numpy(zero_copy_only=False)])

    code = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)[~marker]
    number, value = number[~marker], value[~marker]
    by_term = np.argsort(code, kind="stable")
    peers, shares = number[by_term], value[by_term]
    starts = np.searchsorted(code[by_term], np.arange(len(term.dictionary) + 1))
    by_group = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[by_group], np.arange(len(zero) + 1))

    sums = []
    for g in rows.tolist():
        mine = by_group[bounds[g]:bounds[g + 1]]
        p, own = value[mine], code[mine]
        base = np.abs(zero[g] - zero)
        # Sum of |p - zero[h]| over the terms, for all peers h at once: those below and those above.
        ordered = np.sort(p)
        before = np.concatenate([[0], np.cumsum(ordered)])
        below = np.searchsorted(ordered, zero)
        total = zero * below - before[below] + (before[-1] - before[below]) - zero * (len(p) - below) - base * len(p)
        lengths = starts[own + 1] - starts[own]
        h, q, p = ragged(peers, starts[own], lengths), ragged(shares, starts[own], lengths), np.repeat(p, lengths)
        later = h > g
        h, q, p = h[later], q[later], p[later]
        np.add.at(total, h, np.abs(p - q) - np.abs(p - zero[h]) - np.abs(zero[g] - q) + base[h])
        sums.append(total)
    return pa.table({"lang": pa.array([key[0].as_py()] * len(rows), pa.string()), "number": pa.array(rows, pa.int64()),
                     "sums": pa.array(sums, pa.list_(pa.int64()))})


def _counted(docs: DataFrame, min_documents: int) -> DataFrame:
    """Stored counts ``lang, source, term, n, lang_n, is_new`` of the kept terms, and an empty term for every group."""
    spark = docs.sparkSession
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    counts = (docs.select(text("lang"), text("source"), "text").mapInArrow(_count, COUNTS_SCHEMA)
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same_term = Window.partitionBy("lang", "term")
    kept = (counts.select("lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"),
                          (F.col("source") == F.min("source").over(same_term)).alias("is_new"),
                          F.sum("docs").over(same_term).alias("in_docs"))
            .where((F.col("in_docs") >= min_documents) | (F.col("term") == "")).drop("in_docs"))
    written = scratch_path(spark, "source-terms")
    kept.write.parquet(written)
    return spark.read.schema(kept.schema).parquet(written)


def _groups(kept: DataFrame) -> DataFrame:
    """One stored row per group: its place among its language's sources, totals, and share of an absent term."""
    spark = kept.sparkSession
    is_term = F.col("term") != ""
    groups = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if(is_term).alias("postings"), F.count_if(is_term & F.col("is_new")).alias("new"))
    of_lang = Window.partitionBy("lang")
    groups = groups.select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
                           F.sum("new").over(of_lang).alias("n_terms"), F.sum("postings").over(of_lang).alias("postings"),
                           F.count(F.lit(1)).over(of_lang).alias("peers"),
                           (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("number"))
    groups = groups.withColumn("zero", share(F.lit(0), F.col("total"), F.col("n_terms")))
    written = scratch_path(spark, "source-groups")
    groups.write.parquet(written)
    return spark.read.schema(groups.schema).parquet(written)


def _distances(terms: DataFrame, groups: DataFrame, block_postings: int, block_cells: int) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both directions."""
    # Terms are cut into blocks; if the accumulators of all groups are too large for a task, so are the groups.
    blocks = F.floor(F.col("postings") / block_postings) + 1
    slices = F.floor(F.col("peers") * F.col("peers") / block_cells) + 1
    spread = [F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")]
    is_row = (F.col("number") % F.col("slices") == F.col("slice")).alias("is_row")
    postings = (terms.select("lang", "number", "term", "p", slices.alias("slices"),
                             F.pmod(F.xxhash64("term"), blocks).alias("block"), *spread))
    markers = (groups.select("lang", "number", F.lit(None).cast("string").alias("term"), F.col("zero").alias("p"),
                             slices.alias("slices"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "peers")
               .select("lang", "number", "term", "p", "slices", "block", *spread))
    columns = ["lang", "block", "slice", "number", "term", "p", is_row]
    sums = (postings.select(*columns).unionByName(markers.select(*columns))
            .groupBy("lang", "block", "slice").applyInArrow(accumulate, ROWS_SCHEMA))
    pairs = (sums.select("lang", "number", F.posexplode("sums").alias("peer", "value")).where("number != peer")
             .groupBy("lang", F.least("number", "peer").alias("low"), F.greatest("number", "peer").alias("high"))
             .agg(F.sum("value").alias("value")))
    side = lambda name: groups.select("lang", F.col("number").alias(name), F.col("source").alias(f"{name}_source"),
                                      F.col("zero").alias(f"{name}_zero"), *(["n_terms"] if name == "low" else []))
    named = (pairs.join(side("low"), ["lang", "low"]).join(side("high"), ["lang", "high"])
             .withColumn("value", F.col("value") + F.col("n_terms") * F.abs(F.col("low_zero") - F.col("high_zero"))))
    both = F.array(*[F.struct(F.col(f"{a}_source").alias("source"), F.col(f"{b}_source").alias("item"))
                     for a, b in (("low", "high"), ("high", "low"))])
    return named.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                  block_postings: int = BLOCK_POSTINGS, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` ranks the other sources of the language by their distance.
    Part ``term`` ranks the terms that the source uses more than the whole
    language, up to ``top_terms``.  Terms in fewer than ``min_documents``
    documents of the language are left out.

    ``docs`` has ``text, lang, source``; NULL in any of them is an empty
    string.  Sources without a term take part; in a language without a
    common term all distances are 0.  Repeated rows all count.  An empty
    table gives no rows, and other columns are not read.
    """
    kept = _counted(docs, min_documents)
    groups = _groups(kept)
    terms = (kept.where("term != ''").join(groups, ["lang", "source"])
             .withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms"))))
    over = F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    telling = (terms.where(F.col("n") > 0).select("lang", "source", F.col("term").alias("item"), over.alias("value"))
               .where("value > 0"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                        F.row_number().over(order).alias("rank"))
    return (ranked(_distances(terms, groups, block_postings, block_cells), "pair")
            .unionByName(ranked(telling, "term").where(F.col("rank") <= top_terms)))
