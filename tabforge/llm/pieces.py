"""SentencePiece encoding and decoding by matching all pieces at once in a suffix array.

A batch's new words are joined into one text and its suffixes are sorted.
Every piece of the vocabulary is then looked up by binary search: the
suffixes that start with it form one range, which gives all of its
occurrences.  These occurrences are edges from a start to an end; laid out
by position, they answer at once which piece spans two neighbouring parts
of a word.  The relaxation merges, word by word, the neighbours whose edge
has the best score until no edge spans two of them, as the byte-fallback
BPE models of SentencePiece define it.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tokens import slices, tokenizer_path

SPACE = "▁"
_UNIT = re.compile(r" *[^ ]+| +")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
# Characters of one suffix array; a longer word has one of its own.
INDEXED_CHARS = 500_000
# Longer words are encoded in sections of about this size where that is possible.
SECTION_CHARS = 50_000
# A worker forgets its words beyond this many.
MAX_KNOWN_WORDS = 1_000_000


class PieceModel:
    """A SentencePiece BPE model with byte fallback and the identity normalizer."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [0] * 256
        self.plain: list[bytes] = []
        texts: list[tuple[str, int]] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(_BYTE.fullmatch(piece)[1], 16)] = i
                self.plain.append(bytes([int(_BYTE.fullmatch(piece)[1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.plain.append(b"")
            else:
                self.plain.append(piece.replace(SPACE, " ").encode())
                texts.append((piece.replace(SPACE, " "), i))
        self.longest = max(len(t) for t, _ in texts)
        # A smaller rank is a better score; equal scores fall to the leftmost pair.
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        self.rank = np.unique(-scores, return_inverse=True)[1].tolist()
        # Characters as two-byte codes in sort order; 0 ends a word, 1 is any character of no piece.
        letters = sorted({c for t, _ in texts for c in t})
        self.code = np.ones(0x110000, ">u2")
        self.code[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.code[0] = 0
        self.ids = np.array([i for _, i in texts])
        self.sizes = np.array([len(t) for t, _ in texts])
        codes = [self.code[[ord(c) for c in t]].tobytes() for t, _ in texts]
        width = 2 * self.longest
        self.low = np.array([c.ljust(width, b"\0") for c in codes], f"S{width}")
        self.high = np.array([c.ljust(width, b"\xff") for c in codes], f"S{width}")
        # Characters that stand side by side in a piece: no piece reaches over any other boundary.
        self.neighbours = np.unique(np.concatenate([self._pairs(t) for t, _ in texts]))
        self.known: dict[str, tuple[int, ...]] = {}

    def _pairs(self, text: str) -> np.ndarray:
        codes = self.code[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].astype(np.uint32)
        return codes[:-1] << 16 | codes[1:]

    def sections(self, word: str) -> list[str]:
        """A long word cut where no piece reaches across, so that its parts can be encoded one by one.

        Scripts without spaces have such places everywhere; a word without
        any stays whole.
        """
        if len(word) <= SECTION_CHARS:
            return [word]
        cuts = np.append(np.flatnonzero(~np.isin(self._pairs(word), self.neighbours)) + 1, len(word)).tolist()
        parts, start = [], 0
        for cut, following in zip(cuts, [*cuts[1:], len(word) + SECTION_CHARS + 1]):
            if following - start > SECTION_CHARS:
                parts.append(word[start:cut])
                start = cut
        return parts

    def edges(self, text: str) -> np.ndarray:
        """Piece id for every start and length in ``text``, or -1."""
        codes = self.code[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        n = len(codes)
        padded = np.zeros(n + self.longest, ">u2")
        padded[:n] = codes
        windows = np.lib.stride_tricks.as_strided(padded, (n, self.longest), (2, 2))
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        ordered = suffixes[order]
        low = np.searchsorted(ordered, self.low, "left")
        count = np.searchsorted(ordered, self.high, "right") - low
        found = np.repeat(np.arange(len(count)), count)
        starts = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        spans = np.full((n, self.longest + 1), -1, np.int32)
        spans[starts, self.sizes[found]] = self.ids[found]
        return spans

    def relax(self, spans: np.ndarray, first: int, size: int, text: str) -> tuple[int, ...]:
        """Ids of the word at ``first``: merge neighbours by the best spanning edge until none is left."""
        at = spans[first:first + size].tolist()
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        rank, longest = self.rank, self.longest
        heap = [(rank[at[i][2]], i, i + 1, i + 2) for i in range(size - 1) if at[i][2] >= 0]
        heapq.heapify(heap)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after[a] != b or b >= size or after[b] != c:
                continue
            after[a], after[b] = c, -1
            if c < size:
                before[c] = a
                d = after[c]
                if d - a <= longest and (p := at[a][d - a]) >= 0:
                    heapq.heappush(heap, (rank[p], a, c, d))
            z = before[a]
            if z >= 0 and c - z <= longest and (p := at[z][c - z]) >= 0:
                heapq.heappush(heap, (rank[p], z, a, c))
        out: list[int] = []
        a = 0
        while a < size:
            b = after[a]
            piece = at[a][b - a]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(self.bytes[x] for x in text[first + a].encode("utf-8", "replace"))
            a = b
        return tuple(out)

    def learn(self, words: Sequence[str]) -> None:
        """Encode new words; every word keeps the spaces that lead it."""
        divided = {w: parts for w in words if len(w) > SECTION_CHARS and len(parts := self.sections(w)) > 1}
        if divided:
            sections = {p for parts in divided.values() for p in parts if p not in self.known}
            self.learn(list(sections.union(words).difference(divided)))
            self.known.update((w, tuple(i for p in parts for i in self.known[p])) for w, parts in divided.items())
            for part in sections.difference(words):
                del self.known[part]
            return
        group: list[str] = []
        chars = 0
        for i, word in enumerate(words):
            group.append(word)
            chars += len(word) + 1
            if chars >= INDEXED_CHARS or i + 1 == len(words):
                text = "\0".join(group)
                spans, first = self.edges(text), 0
                for each in group:
                    self.known[each] = self.relax(spans, first, len(each), text)
                    first += len(each) + 1
                group, chars = [], 0

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of each text; an empty text has none."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {}
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append(_UNIT.findall(" " + text))
            else:
                split.append([" " + w for w in text.split(" ")] if text else [])
        self.learn(list({w for words in split for w in words if w not in self.known}))
        return [[i for w in words for i in self.known[w]] for words in split]

    def decode(self, ids: Sequence[int]) -> str:
        """Text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's model of a file; it lives as long as the worker process."""
    return PieceModel(path)


def _encoded(batches: Iterable[pa.RecordBatch], path: str, digest: bool) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1).to_pylist()):
            ids = model.encode(texts)
            keys = batch.column(0).slice(at, len(texts))
            at += len(texts)
            if not digest:
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])
                continue
            decoded = [model.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays([
                keys, pa.array(map(len, ids), pa.int64()),
                pa.array([zlib.crc32(np.array(i, "<u4")) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded]),
                pa.array([d == t for d, t in zip(decoded, texts)])],
                names=["doc_id", "n_tokens", "ids_crc32", "decoded_sha256", "round_trip"])


def encode_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str | None = None,
                  digest: bool = False) -> DataFrame:
    """``doc_id, ids``: the SentencePiece ids of every whole text, without control ids.

    A NULL or empty text has no ids; repeated rows are encoded each; other
    columns of ``docs`` are not read.  With ``digest`` the ids are replaced
    by their number and CRC-32, the SHA-256 of the text decoded from them,
    and whether that equals the original (a text with the model's own space
    mark U+2581 decodes to a space).
    """
    schema = ("doc_id long, n_tokens long, ids_crc32 long, decoded_sha256 string, round_trip boolean" if digest
              else "doc_id long, ids array<int>")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_encoded, path=model or tokenizer_path("piece_bpe_32k.model"), digest=digest), schema)


def _decoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)
    for batch in batches:
        texts = [model.decode(ids or ()) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; NULL ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decoded, path=model or tokenizer_path("piece_bpe_32k.model")), "doc_id long, text string")
