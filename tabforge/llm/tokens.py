"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

# With more words than this (about 100 MB) a worker forgets the last third: the first ones are mostly the common ones.
KNOWN_WORDS = 300_000
# Texts are handled in slices of about this many characters.
SLICE_CHARS = 2_000_000
# New words are encoded in texts of this many.
JOINED_WORDS = 500
# White space, a space, then more white space or the end: there a space does
# not simply open the next word.
_IRREGULAR_SPACE = re.compile(r"\s (?:\s|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[start:start + length]`` for every pair."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def slices(texts: Sequence[str | None], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive groups of whole texts of about ``size`` characters; None becomes empty."""
    group: list[str] = []
    total = 0
    for text in texts:
        group.append(text or "")
        total += len(text or "")
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


class _Words(dict):
    """Numbers words as they are first seen and lists the new ones with their prefix."""

    def __init__(self, owner: ByteBpeEncoder, prefix: str):
        super().__init__()
        self.owner, self.prefix = owner, prefix

    def __missing__(self, word: str) -> int:
        number = self[word] = self.owner.count
        self.owner.count += 1
        self.owner.new.append(self.prefix + word)
        return number


class ByteBpeEncoder:
    """Encodes texts with a byte-level BPE file, exactly as the tokenizers library does.

    The split pattern of these vocabularies lets a space only open a token,
    so a text is the concatenation of its space-led words, and each distinct
    word is encoded once.  Texts with irregular white space or a literal
    special token are encoded whole.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size()
        # These vocabularies write a leading space as the letter G with a dot.
        self.opens_word = np.array([self.tokenizer.id_to_token(i).startswith("Ġ") for i in range(self.vocabulary)])
        self.known_words = known_words
        self._forget()

    def _shrink(self) -> None:
        """Keep the first words only."""
        kept = self.known_words * 2 // 3
        first, spaced = self.first, self.spaced
        ids = ragged(self.ids, self.starts[:kept], self.lengths[:kept])
        lengths = self.lengths[:kept].copy()
        self._forget()
        for words, old in ((self.first, first), (self.spaced, spaced)):
            words.update((w, n) for w, n in old.items() if n < kept)
        self.count, self.ids, self.lengths = len(lengths), ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def _forget(self) -> None:
        self.count, self.new = 0, []
        self.first, self.spaced = _Words(self, ""), _Words(self, " ")
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the new words: ordinary ones many to a text, since each starts with its own space."""
        if not self.new:
            return
        # Ordinary: one space, then something that neither starts nor ends with white space.
        alone = np.array([len(w) < 2 or w[0] != " " or w.strip() != w[1:] for w in self.new])
        lengths = np.zeros(len(self.new), np.int64)
        joined = np.flatnonzero(~alone)
        texts = ["".join([self.new[i] for i in joined[a:a + JOINED_WORDS]])
                 for a in range(0, len(joined), JOINED_WORDS)]
        flat = self._ids(texts)
        opens = np.flatnonzero(self.opens_word[flat])
        if len(opens) != len(joined):
            raise ValueError("this tokenizer has words that do not open with their space")
        lengths[joined] = np.diff(opens, append=len(flat))
        starts = np.zeros(len(self.new), np.int64)
        starts[joined] = opens
        single = [e.ids for e in self.tokenizer.encode_batch_fast([self.new[i] for i in np.flatnonzero(alone)],
                                                                  add_special_tokens=False)]
        lengths[alone] = [len(ids) for ids in single]
        starts[alone] = len(flat) + np.cumsum(lengths[alone]) - lengths[alone]
        flat = np.concatenate([flat, np.array([i for ids in single for i in ids], np.uint32)])
        self.starts = np.concatenate([self.starts, len(self.ids) + starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.new = []

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.empty(0, np.uint32), *found])

    def encode(self, texts: Sequence[str], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text closed by ``end``; and the length of each."""
        if self.count > self.known_words:
            self._shrink()
        words: list[int] = []
        per_text: list[int] = []
        whole: dict[int, str] = {}
        for at, text in enumerate(texts):
            if _IRREGULAR_SPACE.search(text) or any(s in text for s in self.special):
                whole[at] = text
                per_text.append(0)
            else:
                pieces = text.split(" ")
                words.append(self.first[pieces[0]])
                words.extend(map(self.spaced.__getitem__, pieces[1:]))
                per_text.append(len(pieces))
        try:
            self._learn()
        except BaseException:
            self._forget()
            raise
        number = np.array(words, np.int64)
        lengths = self.lengths[number]
        ids = ragged(self.ids, self.starts[number], lengths)
        ends = np.cumsum(per_text)
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], before[ends]]) if len(ends) else np.zeros(1, np.int64)
        close = np.array([end], np.uint32)
        out: list[np.ndarray] = []
        for at in range(len(texts)):
            if at in whole:
                out.append(self._ids([whole[at]]))
            else:
                out.append(ids[bounds[at]:bounds[at + 1]])
            out.append(close)
        sizes = np.fromiter(map(len, out), np.int64, len(out)).reshape(-1, 2).sum(1)
        return (np.concatenate(out) if out else ids), sizes


@lru_cache(maxsize=2)
def encoder(path: str, known_words: int = KNOWN_WORDS) -> ByteBpeEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker process."""
    return ByteBpeEncoder(path, known_words)


def encoded_documents(batches: Iterable[pa.RecordBatch], path: str, end: int, known_words: int = KNOWN_WORDS
                      ) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """For slices of (id, text) batches: the ids of the documents, all their tokens, and each one's length."""
    for batch in batches:
        keys = batch.column(0).to_pylist()
        at = 0
        for texts in slices(batch.column(1).to_pylist()):
            ids, sizes = encoder(path, known_words).encode(texts, end)
            yield keys[at:at + len(texts)], ids, sizes
            at += len(texts)
