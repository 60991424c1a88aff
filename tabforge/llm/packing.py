"""Packing of tokenized documents into fixed windows, in bounded space.

Every partition streams its documents once.  A document's full windows are
emitted at once; its remainder goes to the open window where it fits best.
Only a fixed number of windows stay open: when a remainder fits none of
them and no window is free, the fullest is emitted.  The windows still open
at the end of each partition are merged across groups of partitions by the
same rule, so what is left over does not grow with the number of partitions.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tokens import encoded_documents, tokenizer_path
from tabforge.session import scratch_path

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 64
# Partitions whose leftovers are merged in one task.
MERGED_PARTITIONS = 16

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "part int, window long, offset long, open boolean")

# Words that a task remembers: about 200 MB.
KNOWN_WORDS = 600_000


class OpenWindows:
    """A fixed number of partly filled windows; ``put`` returns the window it emits, if any."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, int]] = []  # (filled, window), ascending
        self.items: dict[int, list] = {}
        self.next = 0

    def new_window(self) -> int:
        self.next += 1
        return self.next - 1

    def put(self, item, length: int) -> tuple[int, list] | None:
        emitted = None
        at = bisect_right(self.open, (self.size - length, self.next)) - 1
        if at >= 0:
            filled, window = self.open.pop(at)
        else:
            if len(self.open) >= self.most:
                fullest = self.open.pop()[1]
                emitted = fullest, self.items.pop(fullest)
            filled, window = 0, self.new_window()
        self.items.setdefault(window, []).append((item, filled))
        if filled + length == self.size and emitted is None:
            return window, self.items.pop(window)
        insort(self.open, (filled + length, window))
        return emitted


def _place(batches: Iterable[pa.RecordBatch], path: str, end: int, size: int, most: int, known_words: int
           ) -> Iterator[pa.RecordBatch]:
    """Pieces of a partition's documents with their window and the offset in it."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    windows = OpenWindows(size, most)
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
    types = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.int64(), pa.bool_()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for keys, ids, sizes in encoded_documents(batches, path, end, known_words):
        data = memoryview(ids.astype("<u4", copy=False)).cast("B")
        out: list[tuple] = []
        at = 0
        for key, total in zip(keys, sizes.tolist()):
            for start in range(0, total, size):
                length = min(size, total - start)
                crc = zlib.crc32(data[4 * (at + start):4 * (at + start + length)])
                piece = (key, start, length, crc, total, part)
                if length == size:
                    out.append((*piece, windows.new_window(), 0, False))
                elif done := windows.put(piece, length):
                    out.extend((*p, done[0], offset, False) for p, offset in done[1])
            at += total
        yield rows(out)
    yield rows([(*p, w, offset, True) for w, items in windows.items.items() for p, offset in items])


def _merge(left: pd.DataFrame, size: int, most: int) -> pd.DataFrame:
    """Pack the leftover pieces of a group of partitions anew, longest first."""
    left = left.sort_values(["length", "doc_id", "start", "part", "window"], ascending=[False, True, True, True, True])
    windows = OpenWindows(size, most)
    where = np.zeros((len(left), 2), np.int64)

    def note(done: tuple[int, list] | None) -> None:
        for row, offset in done[1] if done else ():
            where[row] = done[0], offset

    for row, length in enumerate(left["length"].tolist()):
        note(windows.put(row, length))
    for done in windows.items.items():
        note(done)
    return left.assign(part=-1 - left["part"] // MERGED_PARTITIONS, window=where[:, 0], offset=where[:, 1])


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", end: int = 1,
                   window_tokens: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS,
                   tokenizer: str | None = None, known_words: int = KNOWN_WORDS) -> DataFrame:
    """One row per piece: where each part of each document lies in the packed sequences.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  A NULL or empty text is a document of the end token alone; a
    text longer than a window is cut at multiples of the window.  Repeated
    rows are packed as documents of their own; an empty table gives no rows.
    Other columns of ``docs`` are not read.  ``sequence_id`` is unique, not
    gapless.  A task remembers the ids of ``known_words`` words: fewer take
    less memory and more time.

    Placements are written once to the shared checkpoint folder, since the
    merge of leftovers and the result must see the same windows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    place = partial(_place, path=tokenizer or tokenizer_path("byte_bpe_50k.json"), end=end, size=window_tokens,
                    most=open_windows, known_words=known_words)
    written = scratch_path(spark, "packed")
    rows.mapInArrow(place, PIECE_SCHEMA).write.parquet(written)
    placed = spark.read.schema(PIECE_SCHEMA).parquet(written)
    merged = (placed.where("open")
              .withColumn("merge_group", F.floor(F.col("part") / MERGED_PARTITIONS))
              .groupBy("merge_group")
              .applyInPandas(lambda left: _merge(left.drop(columns="merge_group"), window_tokens, 1 << 30),
                             PIECE_SCHEMA))
    # A partition numbers fewer than 2^40 windows, so the two numbers make one id.
    sequence = F.shiftleft(F.col("part").cast("long"), 40) + F.col("window")
    return placed.where("not open").unionByName(merged).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset")


def padding_report(pieces: DataFrame, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row: sequences, tokens and the share of padding when every sequence is filled to the window."""
    per = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    return per.agg(F.count(F.lit(1)).alias("sequences"), F.sum("tokens").alias("tokens"),
                   (1 - F.sum("tokens") / (F.count(F.lit(1)) * window_tokens)).alias("padding"))
