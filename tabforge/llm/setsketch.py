"""Near-duplicate documents by SetSketch registers.

Every register of a sketch keeps the least of its hash values over a
document's shingles, rounded to a power of ``BASE`` and truncated to one
byte.  Sketches of parts merge by taking the greater byte, and two sets
agree in a register about as often as they share shingles.

Eight registers make a band.  Documents that agree in a whole band may be
alike, and so may those that such agreements connect: they form a cluster.
Only a cluster's texts are fetched.  Inside it the likelihood of both
sketches rules out most pairs, and the others are confirmed on their full
shingle sets.  A document is never compared with one that it is already
connected to, so a large group of copies costs about one comparison a
document, and every document is linked to the smallest of its group only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components, stored

SHINGLE_WORDS = 3
MIN_PERCENT = 85
# A band is read as one 64-bit number, so it has eight registers.  Two sets with 85 % in common share none
# of 40 bands about three times in a million.
BANDS = 40
REGISTERS = 8 * BANDS
BASE = 1.1
RATE = 20.0
# Pairs are confirmed unless the likelihood of their sketches peaks this far below the least similarity: five
# standard deviations.
MARGIN = 0.1
# Characters of text that one comparing task holds.
ROOM = 8_000_000
# Documents of a divided cluster that every part of it holds, so that they connect the parts.
GUIDES = 16

PRINTS_SCHEMA = "doc_id long, n_shingles long, content binary, sketch array<long>"
LINKS_SCHEMA = "u long, v long"

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = _RNG.integers(0, 1 << 62, SHINGLE_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A-Z are lowered and ASCII white space parts words.  Fewer words than a
    shingle make one shingle together; no word makes none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * _MIX[i]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MIX[-1])


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of shingle hashes, as bytes; an empty set has only zeros."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint8)
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(hashes), 1024):
        values = _FACTORS[:, None] * low[None, a:a + 1024]
        values += high[None, a:a + 1024]
        np.minimum(least, values.min(axis=1), out=least)
    # A uniform minimum becomes an exponential one, as the smallest of RATE draws for every shingle.
    drawn = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, 255).astype(np.uint8)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sketched sets."""
    return np.maximum(a, b)


def likelihood_slope(similarity, greater, smaller, n_a, n_b):
    """Slope, at ``similarity``, of the log-likelihood of two sketches; above its peak it is negative.

    ``greater`` registers are greater in the first sketch and ``smaller``
    ones in the second; the sets have ``n_a`` and ``n_b`` elements.
    """
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    step = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * step) / np.log(BASE)
    rise = lambda x: step / (1 - x * step) / np.log(BASE)
    a, b = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    equal = REGISTERS - greater - smaller
    return (equal * (v * rise(a) + u * rise(b)) / (1 - chance(a) - chance(b))
            - greater * v * rise(a) / chance(a) - smaller * u * rise(b) / chance(b))


def estimate(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Most likely share of common elements of two sketched sets of known size."""
    greater, smaller = int((a > b).sum()), int((a < b).sum())
    low, high = 0.0, min(n_a, n_b) / max(n_a, n_b)
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if likelihood_slope(middle, greater, smaller, n_a, n_b) > 0 else (low, middle)
    return low


def _prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, sketches = [], [], []
        for text in batch.column(1).cast(pa.binary()):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            contents.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            sketches.append(sketch(hashes).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "content", "sketch"])


def confirmed_links(table: pa.Table, min_percent: int) -> pa.Table:
    """Links from the documents of a cluster, or of a part of it, to the smallest one that each is connected to.

    ``table`` has ``node, label, asks, text``: nodes with the same label are
    connected already, and only nodes that ask are compared with the rest.
    """
    node, label = table["node"].to_numpy(), table["label"].to_numpy().copy()
    sets = [shingles(t.as_py()) for t in table["text"].cast(pa.large_binary())]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    # Shingles are renumbered, so that a document's own can be marked in one small table.
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mine = np.zeros(len(known), bool)
    least = min_percent / 100 - MARGIN
    for i in np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False)).tolist():
        near = 100 * np.minimum(sizes, sizes[i]) >= min_percent * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(near & (label != label[i]))
        greater, smaller = (sketches[others] > sketches[i]).sum(1), (sketches[others] < sketches[i]).sum(1)
        others = others[likelihood_slope(least, greater, smaller, sizes[others], sizes[i]) >= 0]
        if not len(others):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        mine[own] = True
        for j in others.tolist():
            if label[j] != label[i]:
                common = int(np.count_nonzero(mine[flat[starts[j]:starts[j] + sizes[j]]]))
                if 100 * common >= min_percent * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
        mine[own] = False
    _, group = np.unique(label, return_inverse=True)
    smallest = np.full(group.max() + 1, node.max())
    np.minimum.at(smallest, group, node)
    linked = smallest[group] != node
    return pa.table({"u": node[linked], "v": smallest[group][linked]})


def _clusters(prints: DataFrame) -> DataFrame:
    """``node, component`` of the documents that share a band, directly or through others."""
    bands = prints.select(F.col("doc_id").alias("node"), F.posexplode("sketch").alias("band", "value"))
    shared = (bands.groupBy("band", "value").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("band", "value", "first"))
    # Generated rows are larger than Spark takes them for, so they are kept out of a broadcast.
    links = bands.hint("merge").join(shared, ["band", "value"]).where("node != first").select("first", "node")
    return connected_components(links, "first", "node")


def _compare(members: DataFrame, keys: list[str], min_percent: int) -> DataFrame:
    def links(table: pa.Table) -> pa.Table:
        return confirmed_links(table, min_percent)

    return members.select(*keys, "node", "label", "asks", "text").groupBy(*keys).applyInArrow(links, LINKS_SCHEMA)


def near_links(texts: DataFrame, clusters: DataFrame, min_percent: int = MIN_PERCENT, room: int = ROOM) -> DataFrame:
    """Stored links ``u, v`` that connect all documents of ``texts`` (``node, text``) that are alike.

    A cluster with more than ``room`` characters is divided.  Its parts are
    first connected within themselves and through some common guides.  Then
    only documents outside the cluster's largest group still ask, in parts
    of their own, all other parts.
    """
    members = stored(texts.join(clusters, "node").withColumn("size", F.length("text") + 100), "cluster-texts")
    parts = (F.floor(F.sum("size") / room) + 1).alias("parts")
    divided = members.groupBy("component").agg(parts, F.count(F.lit(1)).alias("n"))
    place = lambda n: F.pmod(F.xxhash64("node"), n)
    rows = members.join(divided, "component")
    guide = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")) < GUIDES)
    first = (rows.withColumn("part", F.explode(F.when(guide, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                                               .otherwise(F.array(place(F.col("parts"))))))
             .withColumns({"label": F.col("node"), "asks": F.lit(True)}))
    links = stored(_compare(first, ["component", "part"], min_percent), "near-links")
    large = divided.where("parts > 1").select("component", "parts")
    if large.isEmpty():
        return links
    labels = connected_components(links).select("node", F.col("component").alias("label"))
    rows = (members.join(large, "component").join(labels, "node", "left")
            .withColumn("label", F.coalesce("label", "node")))
    rows = stored(rows, "divided-clusters")
    main = (rows.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("component").agg(F.max_by("label", "n").alias("main")))
    rows = rows.join(main, "component")
    asking = rows.where("label != main")
    rounds = asking.groupBy("component").agg((F.floor(F.sum("size") / room) + 1).alias("rounds"))
    asking = (asking.join(rounds, "component").withColumn("round", place(F.col("rounds")))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("asks", F.lit(True)))
    asked = (rows.join(rounds, "component").withColumn("part", place(F.col("parts")))
             .withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1))).withColumn("asks", F.lit(False)))
    columns = ["component", "part", "round", "node", "label", "asks", "text"]
    rest = _compare(asking.select(columns).unionByName(asked.select(columns)), ["component", "part", "round"], min_percent)
    return links.unionByName(stored(rest, "near-links"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_percent: int = MIN_PERCENT, room: int = ROOM) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents that share most of their word shingles.

    Two documents are linked if their common shingles are at least
    ``min_percent`` of all that either has; ``component_id`` is the smallest
    id that a chain of links reaches, and that document is ``kept``.

    Texts that are NULL or have no word are linked with nothing.  Repeated
    rows are kept and get the same answer; if rows repeat an id with another
    text, the groups of both texts may join.  A row without an id belongs to
    the group of an equal text that has one, else its ``component_id`` is
    NULL; it is never ``kept``.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = stored(rows.mapInArrow(_prints, PRINTS_SCHEMA), "setsketches")
    # Of documents with equal sets only the first is compared, so exact copies add nothing.
    first = prints.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"))
    only_first = prints.join(first.select("content", F.col("node").alias("doc_id")), ["content", "doc_id"], "left_semi")
    clusters = _clusters(only_first)
    links = near_links(rows.withColumnRenamed("doc_id", "node"), clusters, min_percent, room)
    groups = connected_components(links).select("node", "component")
    named = first.join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    # Empty sets have one content, which is not looked up, so they never meet in one task.
    content = F.when(F.col("n_shingles") > 0, F.col("content"))
    found = (prints.select("doc_id", "n_shingles", content.alias("content")).join(named, "content", "left")
             .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
