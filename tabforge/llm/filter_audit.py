"""How quality filters interact: what each would remove at every place in every order.

Five filters can be applied in 120 orders, and a document leaves at the
first filter it fails.  Which of the 600 steps (120 orders of 5) that is
depends only on the set of filters it fails, its mask.  Every mask is
therefore mapped once to a big integer with a 64-bit field for each step,
1 where such a document is removed.  Adding up the integers of a part's
documents counts all steps at once; a field overflows only beyond 2**64
documents.  The sum is unpacked into one row per step.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import scratch_path

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

ORDERS = list(permutations(range(len(FILTERS))))
STEPS = len(ORDERS) * len(FILTERS)
# A field for every step and one that counts the documents; once each for all, good and toxic documents.
FIELDS = STEPS + 1
KINDS = 3
SUM_BYTES = FIELDS * KINDS * 8
# A task hands on its sums when it holds this many parts: about 30 MB.
MAX_PARTS = 2000
# The tasks' sums are first added up in this many lanes for each part.
LANES = 64

CHECKED_SCHEMA = "doc_id long, part string, fails int, digest binary"
SUMS_SCHEMA = "part string, lane int, sums binary"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: bytes, n_chars: int) -> int:
    """Mask of the filters A to D that a UTF-8 text of ``n_chars`` characters fails.

    A: fewer than 200 words; B: under half of the words are distinct; C:
    over 3 % of the characters are A-Z; D: the text holds one of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (int(len(words) < MIN_WORDS)
            | int(100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | int(100 * capitals > MAX_CAPITALS_PERCENT * n_chars) << 2
            | int(len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts, texts = batch.columns
        chars = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        fails, digests = [], []
        for text, n_chars in zip(texts.cast(pa.binary()), chars):
            text = text.as_py() or b""
            fails.append(failed_filters(text, n_chars))
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays([ids, parts, pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                                         names=["doc_id", "part", "fails", "digest"])


@cache
def step_outcomes() -> list[int]:
    """The big integer of every case; a case is a mask, plus 32 if the document is good and 64 if it is toxic."""
    out = []
    for case in range(4 << len(FILTERS)):
        fields = np.zeros((KINDS, FIELDS), "<u8")
        of_kinds = [0, *(kind for kind in (1, 2) if case >> len(FILTERS) + kind - 1 & 1)]
        fields[of_kinds, STEPS] = 1
        for at, order in enumerate(ORDERS):
            step = next((s for s, f in enumerate(order) if case >> f & 1), None)
            if step is not None:
                fields[of_kinds, at * len(FILTERS) + step] = 1
        out.append(int.from_bytes(fields.tobytes(), "little"))
    return out


def _sums(totals: dict[str, int], lane: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "part": pa.array(list(totals), pa.string()), "lane": pa.array([lane] * len(totals), pa.int32()),
        "sums": pa.array([n.to_bytes(SUM_BYTES, "little") for n in totals.values()], pa.binary())})


def _add_cases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the documents' integers for each part that the task sees."""
    lane = TaskContext.get().partitionId() % LANES
    totals: dict[str, int] = defaultdict(int)
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["part", "case"]).aggregate([([], "count_all")])
        for row in counts.to_pylist():
            totals[row["part"]] += row["count_all"] * step_outcomes()[row["case"]]
            if len(totals) >= MAX_PARTS:
                yield _sums(totals, lane)
                totals.clear()
    yield _sums(totals, lane)


def _add_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the given sums for each part; all rows of a part and lane are in one task."""
    totals: dict[tuple[str, int], int] = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["part"], row["lane"]] += int.from_bytes(row["sums"], "little")
    for (part, lane), total in totals.items():
        yield _sums({part: total}, lane)


def step_counts(part: str, sums: bytes) -> dict[str, list]:
    """The fields of a part's sum as columns with a row for every order and step."""
    width = len(FILTERS)
    counts = np.frombuffer(sums, "<u8").reshape(KINDS, FIELDS).astype(np.int64)
    removed, good, toxic = (c[:STEPS].reshape(-1, width) for c in counts)
    filters = np.array(ORDERS)
    # As the first filter each removes all that fail it, as the last one all that fail nothing else.
    fails, alone, shapley = (np.zeros(width, np.int64) for _ in range(3))
    fails[filters[:, 0]] = removed[:, 0]
    alone[filters[:, -1]] = removed[:, -1]
    np.add.at(shapley, filters, removed)
    flat = {"kept": counts[0, STEPS] - removed.cumsum(axis=1), "removed": removed, "redundant": fails[filters] - removed,
            "unique_fails": alone[filters], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[filters]}
    return {"part": [part] * STEPS,
            "filter_order": ["".join(FILTERS[f] for f in order) for order in ORDERS for _ in order],
            "step": pa.array(np.tile(np.arange(1, width + 1), len(ORDERS)), pa.int32()),
            **{name: values.ravel() for name, values in flat.items()}}


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _add_sums(batches):
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pydict(step_counts(row["part"], row["sums"]))


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang") -> DataFrame:
    """Counts per part, filter order and step for the filters A to D and E, "a copy of a document with a smaller id".

    ``kept`` documents pass this step, ``removed`` ones leave here,
    ``redundant`` ones would but have left before, ``unique_fails`` fail
    this filter only; ``good_lost`` and ``toxic_lost`` are the removed ones
    labelled so; ``shapley`` is what the filter removes over all orders.

    A NULL text is empty and a NULL part is the empty string.  Every part
    has all 600 rows; an empty table has none.  Repeated rows all count, and
    none is a copy of another with the same id.  A row without an id is no
    copy and has none.  Of several labels for an id, any that says 1 counts.
    """
    spark = docs.sparkSession
    written = scratch_path(spark, "filter-checks")
    (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                 F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.col(text_column).alias("text"))
     .mapInArrow(_check, CHECKED_SCHEMA).write.parquet(written))
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(written)
    # The first of each text is found by a partial minimum and marked by its own id, so many copies skew no join.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    flags = labels.groupBy(F.col(id_column).cast("long").alias("doc_id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    is_copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    case = (F.col("fails") + F.when(is_copy, 16).otherwise(0) + F.coalesce(F.col("good"), F.lit(0)) * 32
            + F.coalesce(F.col("toxic"), F.lit(0)) * 64)
    cases = (checked.join(first, ["digest", "doc_id"], "left").join(flags, "doc_id", "left")
             .select("part", case.alias("case")))
    lanes = cases.mapInArrow(_add_cases, SUMS_SCHEMA).repartition("part", "lane").mapInArrow(_add_sums, SUMS_SCHEMA)
    # With one lane left, all sums of a part meet.
    return lanes.withColumn("lane", F.lit(0)).repartition("part").mapInArrow(_unpack, AUDIT_SCHEMA)
