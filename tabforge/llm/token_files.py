"""Token shards in the Zstandard seekable format: one independent frame per document.

A shard is a sequence of ordinary Zstandard frames, one for each document,
then a skippable frame with the document ids, then the format's own seek
table: the compressed size, plain size and checksum of every frame.  A
reader fetches the two tables from the end of the file and decompresses
only the frames of the documents it is asked for.  Any Zstandard tool can
also decompress a shard from front to back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.store import new_file, open_store
from tabforge.llm.tokens import encoded_documents, encoder, tokenizer_path
from tabforge.session import scratch_path

# Values of the seekable format: the skippable frames' magic numbers, the
# seek table's closing magic number, and the descriptor bit for checksums.
SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENT_IDS_MAGIC = 0x184D2A5D
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

NO_ID = -(1 << 63)
# Words that a writing task remembers: about 300 MB, for a tenth less time than with the usual number.
KNOWN_WORDS = 1_000_000
SHARD_SCHEMA = "path string, first_doc long, n_documents long, n_tokens long, id_bytes int"
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _u32(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


class ShardWriter:
    """Appends documents to one open shard; ``close`` writes the tables."""

    def __init__(self, out, id_bytes: int, level: int = 1):
        self.out, self.kind = out, f"<u{id_bytes}"
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.keys: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        plain = ids.astype(self.kind).tobytes()
        frame = self.packer.compress(plain)
        self.out.write(frame)
        self.keys.append(NO_ID if key is None else key)
        self.entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.tokens += len(ids)

    def close(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        self.out.write(_u32(DOCUMENT_IDS_MAGIC, len(keys)) + keys)
        # The seek table lists every frame, the one with the ids included.
        entries = np.array([*self.entries, (8 + len(keys), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], ENTRY)
        footer = _u32(len(entries)) + bytes([HAS_CHECKSUMS]) + _u32(SEEKABLE_MAGIC)
        self.out.write(_u32(SEEK_TABLE_MAGIC, entries.nbytes + len(footer)) + entries.tobytes() + footer)
        self.out.close()


class ShardReader:
    """Reads a shard's tables, then single documents by their place in it."""

    def __init__(self, path: str, id_bytes: int):
        store, inner = open_store(path)
        self.file, self.kind, self.path = store.open_input_file(inner), f"<u{id_bytes}", path
        size = self.file.size()
        footer = self.file.read_at(9, size - 9)
        frames, descriptor, magic = int.from_bytes(footer[:4], "little"), footer[4], footer[5:]
        if magic != _u32(SEEKABLE_MAGIC) or descriptor != HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(frames * ENTRY.itemsize, size - 9 - frames * ENTRY.itemsize)
        entries = np.frombuffer(table, ENTRY)
        offsets = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        self.keys = np.frombuffer(self.file.read_at(int(entries["packed"][-1]) - 8, int(offsets[-2]) + 8), "<i8")
        self.entries, self.offsets = entries[:-1], offsets[:-2]
        self.plain = zstandard.ZstdDecompressor()

    def document(self, at: int) -> np.ndarray:
        """Token ids of the document at place ``at``; raises ValueError if its frame is damaged."""
        packed, size, checksum = self.entries[at].tolist()
        try:
            plain = self.plain.decompress(self.file.read_at(packed, int(self.offsets[at])), max_output_size=size)
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged frame {at} in {self.path}") from error
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"damaged frame {at} in {self.path}")
        return np.frombuffer(plain, self.kind)

    def places(self, wanted: Sequence[int] | None) -> np.ndarray:
        return np.arange(len(self.keys)) if wanted is None else np.flatnonzero(np.isin(self.keys, wanted))


def _write(batches: Iterable[pa.RecordBatch], folder: str, path: str, end: int) -> Iterator[pa.RecordBatch]:
    id_bytes = 2 if max(encoder(path, KNOWN_WORDS).vocabulary - 1, end) < 1 << 16 else 4
    shard = writer = None
    for keys, ids, sizes in encoded_documents(batches, path, end, KNOWN_WORDS):
        if writer is None:
            shard = new_file(folder, ".tokens.zst")
            store, inner = open_store(shard)
            writer = ShardWriter(store.open_output_stream(inner, compression=None), id_bytes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        for key, a, b in zip(keys, bounds[:-1].tolist(), bounds[1:].tolist()):
            writer.add(key, ids[a:b])
    if writer is not None:
        writer.close()
        yield pa.RecordBatch.from_pydict({
            "path": [shard], "first_doc": [writer.keys[0]], "n_documents": [len(writer.keys)],
            "n_tokens": [writer.tokens], "id_bytes": pa.array([id_bytes], pa.int32())})


def write_token_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", end: int = 2,
                       tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Tokenize documents into shards in ascending id order; returns the manifest of the shards.

    Documents are range-partitioned by id, so each task writes one shard of
    consecutive documents and no task sees them all.  A NULL text is an
    empty document; a NULL id sorts first; rows with equal ids keep both,
    ordered by text.  An empty table gives an empty manifest.  The manifest
    is stored beside the shards and names only files of attempts that counted.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-shards")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    write = partial(_write, folder=f"{folder}/shards", path=tokenizer or tokenizer_path("byte_bpe_50k.json"), end=end)
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/manifest")


def _read(batches: Iterable[pa.RecordBatch], wanted: Sequence[int] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            reader = ShardReader(shard["path"], shard["id_bytes"])
            sizes = reader.entries["plain"].astype(np.int64) // shard["id_bytes"]
            starts = shard["start"] + np.cumsum(sizes) - sizes
            places = reader.places(wanted)
            for some in np.array_split(places, max(1, int(sizes[places].sum()) // 4_000_000)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if k == NO_ID else k for k in reader.keys[some].tolist()], pa.int64()),
                    pa.array(starts[some]),
                    pa.array([reader.document(i).astype(np.uint32).view(np.int32) for i in some],
                             pa.list_(pa.int32()))], names=["doc_id", "start", "ids"])


def read_token_shards(manifest: DataFrame, wanted: Sequence[int] | None = None, digest: bool = False) -> DataFrame:
    """Documents of the shards: ``doc_id, start, ids``; ``start`` counts the ids of all documents before.

    ``wanted`` limits the read to some document ids: other documents'
    frames are neither read nor decompressed.  With ``digest`` the ids are
    replaced by their number and CRC-32 (``n_tokens, ids_crc32``), so they
    do not leave the task that read them.
    """
    # One manifest row stands for a whole shard, so this order is over few rows.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # With a stated number of partitions, the few small rows are not merged into one task, which would read all shards.
    spread = shards.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    if not digest:
        return spread.mapInArrow(partial(_read, wanted=wanted), "doc_id long, start long, ids array<int>")
    return spread.mapInArrow(partial(_digests, wanted=wanted), "doc_id long, start long, n_tokens long, ids_crc32 long")


def _digests(batches: Iterable[pa.RecordBatch], wanted: Sequence[int] | None) -> Iterator[pa.RecordBatch]:
    for part in _read(batches, wanted):
        ids = part.column("ids")
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])
