"""Token operators against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabforge.llm import packing, pieces, token_counts, token_files
from tabforge.llm.store import write_bytes
from tabforge.llm.tokens import encoder, tokenizer_path

TEXTS = st.text(st.sampled_from(" \n\tab.'sé漢1▁\x00\x1c 😀"), max_size=20)


def plain_ids(text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_word_encoder_equals_the_tokenizer(texts):
    ids, sizes = encoder(tokenizer_path("byte_bpe_50k.json")).encode(texts, 7)
    want = [plain_ids(t, 7) for t in texts]
    assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == [len(w) for w in want]


@pytest.mark.parametrize("opening", ["\n", "\t", "\u00a0", "\n\n", "\r\n ", " \n"])
def test_texts_that_open_with_white_space(opening):
    path = tokenizer_path("byte_bpe_50k.json")
    text = opening + "Hello world"
    for texts in ([text], ["plain words", text, "Hello world", text + opening]):
        ids, _ = encoder(path).encode(texts, 7)
        assert ids.tolist() == [i for t in texts for i in plain_ids(t, 7)]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_suffix_array_encoding_equals_sentencepiece(texts):
    path = tokenizer_path("piece_bpe_32k.model")
    want = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts) if texts else []
    assert pieces.piece_model(path).encode(texts) == want


def test_long_texts_without_spaces_are_encoded_in_sections(monkeypatch):
    monkeypatch.setattr(pieces, "SECTION_CHARS", 40)
    path = tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(6)
    texts = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("漢字日本語中国人大学。", "abcdeé漢", "a", "😀x") for n in (41, 3000)]
    texts.append(" ".join(texts))
    model = pieces.PieceModel(path)
    assert len(model.sections(texts[1])) > 10 and model.sections(texts[5]) == [texts[5]]
    assert all("".join(model.sections(t)) == t for t in texts)
    assert model.encode(texts) == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)


def test_pieces_round_trip(odd_docs, odd_rows, no_docs):
    encoded = pieces.encode_pieces(odd_docs)
    back = sorted((r.doc_id, r.text) for r in pieces.decode_pieces(encoded).collect())
    assert back == sorted((r[0], (r[1] or "").replace("▁", " ")) for r in odd_rows)
    assert pieces.encode_pieces(no_docs, digest=True).count() == 0


def test_packed_pieces_cover_every_document_once(odd_docs, odd_rows, no_docs):
    rows = packing.pack_documents(odd_docs, window_tokens=256, open_windows=3).collect()
    want = {r[0]: plain_ids(r[1], 1) for r in odd_rows}
    copies = defaultdict(int)
    for r in odd_rows:
        copies[r[0]] += 1
    covered = defaultdict(int)
    sequences = defaultdict(list)
    for r in rows:
        ids = want[r.doc_id][r.start:r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32, r.length) == (len(want[r.doc_id]), checksum(ids), len(ids))
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {k: copies[k] * len(v) for k, v in want.items()}
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(covered.values()) > 0.97 * 256 * len(sequences)
    assert packing.pack_documents(no_docs).count() == 0


def test_several_tasks_read_the_shards(spark, scratch):
    manifest = None
    for part in range(6):
        docs = spark.range(100 * part, 100 * part + 100).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
        shards = token_files.write_token_shards(docs, folder=f"{scratch}/{part}")
        manifest = manifest.unionByName(shards) if manifest else shards
    read = token_files.read_token_shards(manifest, digest=True).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in read}) > 1
    assert sorted((r.doc_id, r.start) for r in read) == [(i, i * read[0].n_tokens) for i in range(600)]


def test_shards_read_back_in_id_order(spark, odd_docs, odd_rows, no_docs):
    manifest = token_files.write_token_shards(odd_docs)
    ordered = sorted(odd_rows, key=lambda r: (r[0], r[1] or ""))
    got = sorted(token_files.read_token_shards(manifest, digest=True).collect(), key=lambda r: r.start)
    start = 0
    for row, (key, text, *_) in zip(got, ordered, strict=True):
        ids = plain_ids(text, 2)
        assert tuple(row) == (key, start, len(ids), checksum(ids))
        start += len(ids)
    some = token_files.read_token_shards(manifest, wanted=[21, 28]).collect()
    assert {r.doc_id: list(r.ids) for r in some} == {r[0]: plain_ids(r[1], 2) for r in odd_rows if r[0] in (21, 28)}
    assert token_files.read_token_shards(token_files.write_token_shards(no_docs)).count() == 0


def test_damaged_frame_is_reported(scratch):
    path = f"{scratch}/one.zst"
    with open(path, "wb") as out:
        writer = token_files.ShardWriter(out, 2)
        writer.add(5, np.arange(100))
        writer.add(None, np.arange(0))
        writer.close()
    reader = token_files.ShardReader(path, 2)
    assert reader.document(0).tolist() == list(range(100)) and len(reader.document(1)) == 0
    with open(path, "r+b") as out:
        # Deliberately corrupted for the test.
        out.seek(20)
        out.write(b"\xff\x00\xff")
    with pytest.raises(ValueError, match="damaged frame 0"):
        token_files.ShardReader(path, 2).document(0)


def test_separator_scan_stitches_blocks(spark, scratch):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 9, 2], "b": [9], "c": [], "d": [1, 2, 3, 4, 5, 6, 7], "e": [5] * 12 + [9]}
    rows, want = [], []
    for name, ids in files.items():
        write_bytes(f"{scratch}/{name}", [np.array(ids, "<u2").tobytes()])
        rows.append((f"{scratch}/{name}", 2 * len(ids)))
        start = ordinal = 0
        for at, i in enumerate(ids):
            if i == 9 or at + 1 == len(ids):
                want.append((f"{scratch}/{name}", ordinal, start, at + 1 - start, i == 9))
                start, ordinal = at + 1, ordinal + 1
    table = spark.createDataFrame(rows + rows[:1], "path string, n_bytes long")
    for block in (1, 3, 4, 100):
        got = token_counts.count_tokens(table, separator=9, block_tokens=block).collect()
        assert sorted(map(tuple, got)) == sorted(want)
