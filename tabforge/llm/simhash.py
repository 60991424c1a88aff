"""Near-duplicate documents by SimHash, joined on deletion-variant signatures.

A fingerprint has 64 bits, each the majority among the hashes of the
document's shingles.  Two fingerprints that differ in at most ``distance``
bits are cut into so few segments that one segment differs by one bit at
most (two segments for two bits).  Every segment is indexed once for each
of its bits with that bit left out, so such a pair shares a signature: an
equality join finds it and the distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64
# Signatures shared by more fingerprints than this are split further.
CROWDED = 1000
# More ids than this are joined by a shuffle, however small their compressed file is; a broadcast id takes some 140 bytes.
MAX_BROADCAST_IDS = 250_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and A-Z are lowered.  A text
    with fewer words than a shingle has one shingle of all of them.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``u < v`` of distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits.

    A fingerprint has a bounded number of others within the distance, so
    the pairs grow with the fingerprints, not with their square.  A
    signature that more than ``crowded`` fingerprints share is split by the
    bits outside its segment: cut into one part more than may differ there,
    two links' ends agree in a part, so no link is lost.
    """
    segments = distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    inside = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks, rest = [], []
    for mask in inside:
        outside = [b for b in range(BITS) if not mask >> b & 1] or list(range(BITS))
        parts = [sum(1 << b for b in outside[i::distance + 1]) for i in range(distance + 1)]
        for b in range(BITS):
            if mask >> b & 1:
                masks.append(F.lit(signed(mask & ~(1 << b))))
                rest.append(F.array(*[F.lit(signed(p)) for p in parts]))
    # The few bytes of the fingerprints would end up in one or two tasks, which then make all signatures.
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fingerprint").where("fingerprint is not null").distinct().repartition(parts, "fingerprint")
    signatures = (distinct.select("fingerprint", F.posexplode(F.array(*masks)).alias("variant", "mask"))
                  .select("fingerprint", F.col("variant").cast("short").alias("variant"),
                          F.col("fingerprint").bitwiseAND(F.col("mask")).alias("signature")))
    key = ["variant", "signature"]
    shared = signatures.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Few signatures are shared. They are stored, so that the joins below do not derive all signatures again.
    # Spark takes generated rows for no larger than what they come from and would collect them for a broadcast.
    kept = stored(signatures.hint("merge").join(shared, key), "shared-signatures")
    plain = kept.where(F.col("n") <= crowded).select("fingerprint", *key, F.lit(-1).alias("part"), F.lit(0).cast("long").alias("value"))
    split = (kept.where(F.col("n") > crowded)
             .select("fingerprint", *key, F.posexplode(F.element_at(F.array(*rest), F.col("variant") + 1)).alias("part", "mask"))
             .select("fingerprint", *key, "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")))
    indexed = plain.unionByName(split)
    other = indexed.withColumnRenamed("fingerprint", "other")
    return (indexed.hint("merge").join(other, [*key, "part", "value"])
            .where((F.col("fingerprint") < F.col("other"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance))
            .select(F.col("fingerprint").alias("u"), F.col("other").alias("v")).distinct())


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
             distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fingerprint`` of every row, stored; and ``fingerprint, first_doc, component`` of distinct fingerprints.

    Both have about a row for each document, in files of a few bytes a row.
    Spark would take them for small and collect them for a broadcast, so
    joins with them always shuffle.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = stored(rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words),
                                    "doc_id long, fingerprint long"), "simhash")
    groups = connected_components(near_links(prints, distance)).select(F.col("node").alias("fingerprint"), "component")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    return prints, first.hint("merge").join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document's SimHash and its group of near-duplicates.

    Documents belong together when a chain of links joins them;
    ``component_id`` is the smallest id of the group.  Texts that are NULL
    or have no word share the fingerprint 0 and are linked like any others.
    Repeated rows are kept; a NULL id never names a group that has another
    id.  Other columns of ``docs`` are not read.

    Fingerprints are stored once in the shared checkpoint folder, and all
    joins run on distinct fingerprints, so any number of exact copies adds
    nothing to them.
    """
    prints, named = _grouped(docs, id_column, text_column, shingle_words, distance)
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    ids = named.hint("merge").join(smallest, "component").select("fingerprint", "component_id")
    return (prints.hint("merge").join(ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    In a group without ids, and among rows with the same id, the smallest
    fingerprint decides; of rows that are equal in both, any one is kept.
    Only rows whose id is repeated need their fingerprint a second time.
    """
    prints, named = _grouped(docs, id_column, text_column, shingle_words, distance)
    first = (named.groupBy("component")
             .agg(F.min(F.struct(F.col("first_doc").isNull().alias("nameless"), "first_doc", "fingerprint")).alias("first"))
             .select("first.first_doc", F.col("first.fingerprint").alias("first_print")))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("fingerprint") == F.col("first_print"))
    # Ids whose rows are not simply kept: none opens a group, or there are several to choose from.
    unsettled = (prints.hint("merge").join(first, is_first, "left").groupBy("doc_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count("first_print").alias("n_first"))
                 .where("n > 1 or n_first = 0").select("doc_id", (F.col("n_first") > 0).alias("repeated")))
    unsettled = stored(unsettled, "simhash-unsettled")
    if unsettled.count() > MAX_BROADCAST_IDS:
        unsettled = unsettled.hint("merge")
    same_id = lambda ids: docs[id_column].cast("long").eqNullSafe(ids["doc_id"])
    kept = docs.join(unsettled, same_id(unsettled), "left_anti")
    repeated = unsettled.where("repeated")
    if repeated.isEmpty():
        return kept

    @F.pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = (docs.join(repeated, same_id(repeated), "left_semi")
            .select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                    F.col(id_column).cast("long").alias("doc_id"), fingerprint_of(F.col(text_column)).alias("fingerprint")))
    chosen = rows.join(first, is_first, "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return kept.union(chosen.select("row.*"))
