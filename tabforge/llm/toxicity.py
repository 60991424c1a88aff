"""Toxicity by a subsequence string kernel and a support vector machine.

Texts are compared fragment by fragment, a fragment being a word (or
letters written one by one, as in "a b c").  The kernel counts the letter
triples that two fragments share in order, with gaps allowed and wider
triples counting less, so an insult with letters inserted or dropped stays
close to its plain form.  Landmark fragments span a Nyström feature space
in which a linear support vector machine separates the fragments.

Labels mark whole texts.  Every sentence of a clean text is clean, while a
toxic text has some toxic sentence, so training alternates between choosing
the fragment that makes each toxic text toxic and fitting the machine.  A
text is judged by its three worst fragments together (a very short one by
its worst alone), and a longer text needs worse ones, since it has more
words that look like an insult by chance.

The landmarks' weights add up to one weight for each letter triple, so a
text of any length is scored in one vectorised pass over its bytes.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound of the labelled sample that training collects, per label, and of each text in it.
SAMPLED_TEXTS = 2500
SAMPLED_CHARS = 20_000
LANDMARKS = 192
# Toxic texts are oversampled for training; clean ones weigh this much more in the probability.
CLEAN_WEIGHT = 2.0
# As many of a text's worst fragments count, but one for each five fragments of a shorter text.
WORST = 3
WORDS_PER_INSULT = 5
# Least score of a fragment, and that of a text without any.
CLEARLY_CLEAN = -1.0
# A word of clean texts may still be toxic if the share of toxic texts that have it is this many times greater.
MOSTLY_TOXIC = 10.0
DECAY = 0.6
# Second and third letter of a triple, counted from the first.
TRIPLES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
LETTERS = 27
DROPPED = 255
SLICE_BYTES = 1_000_000


def _letter_codes() -> np.ndarray:
    """Code of every UTF-8 byte: 1 to 26 for letters, 0 between words, DROPPED for the rest.

    Accented Latin letters count as their base letter and digits as the
    letters they are written for; first bytes of other characters are
    dropped and later bytes stand for some letter each.
    """
    codes = np.full(256, DROPPED, np.uint8)
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    for i in range(26):
        codes[[0x41 + i, 0x61 + i]] = i + 1
    for digit, letter in zip("013457", "oieast"):
        codes[ord(digit)] = ord(letter) - 96
    for byte in range(0x80, 0xC0):
        base = unicodedata.normalize("NFD", chr(byte + 0x40))[0].lower()
        codes[byte] = ord(base) - 96 if "a" <= base <= "z" else byte % 26 + 1
    return codes


CODES = _letter_codes()


def fragments(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of UTF-8 bytes with a 0 before and after every fragment, and each code's place in the bytes.

    ``starts`` has the place of the white space before each text; no fragment reaches from one text into the next.
    """
    codes = CODES[data]
    at = np.flatnonzero(codes != DROPPED)
    codes = codes[at]
    gap = codes == 0
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    codes, at = codes[keep], at[keep]
    # Join letters that stand alone next to each other in the same text.
    gap = codes == 0
    alone = np.zeros(len(codes), bool)
    alone[1:-1] = gap[:-2] & gap[2:] & ~gap[1:-1]
    between = np.flatnonzero(gap[1:-1] & alone[:-2] & alone[2:]) + 1
    same = np.searchsorted(starts, at[between - 1], "right") == np.searchsorted(starts, at[between + 1], "right")
    keep = np.ones(len(codes), bool)
    keep[between[same]] = False
    return codes[keep], at[keep]


def triple_sums(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every fragment: where its opening 0 is, and the decayed sum of ``weights`` over its letter triples."""
    padded = np.concatenate([codes, np.zeros(5, np.uint8)]).astype(np.int32)
    n = len(codes)
    total = np.zeros((n, *weights.shape[1:]), np.float32)
    first = padded[:n] * LETTERS * LETTERS
    inside = {2: padded[1:n + 1] != 0}
    inside[3] = inside[2] & (padded[2:n + 2] != 0)
    inside[4] = inside[3] & (padded[3:n + 3] != 0)
    for j, k in TRIPLES:
        triple = first + padded[j:n + j] * LETTERS + padded[k:n + k]
        found = weights[triple] * np.float32(DECAY ** (k - 2))
        found[~inside[k]] = 0
        total += found
    opens = np.flatnonzero(codes == 0)
    return opens, np.add.reduceat(total, opens, axis=0) if len(opens) else total[:0]


def _joined(words: list[bytes]) -> np.ndarray:
    """Codes of many fragments, one after the other."""
    return np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)


def _size(words: list[bytes]) -> np.ndarray:
    return np.sqrt(np.fromiter(map(len, words), np.float32, len(words)) + 2)


def _kernel(words: list[bytes], tables: np.ndarray) -> np.ndarray:
    """Kernel of each word with the landmarks whose triple counts are the columns of ``tables``."""
    out = [triple_sums(_joined(words[a:a + 4000]), tables)[1][:len(words[a:a + 4000])]
           for a in range(0, len(words), 4000)]
    return np.concatenate(out) / _size(words)[:, None]


def _triple_counts(words: list[bytes]) -> np.ndarray:
    """Decayed triple counts of each word, as columns."""
    table = np.zeros((LETTERS ** 3, len(words)), np.float32)
    for column, word in enumerate(words):
        padded = [0, *word, 0]
        for i in range(len(padded)):
            for j, k in TRIPLES:
                if i + k < len(padded):
                    table[(padded[i] * LETTERS + padded[i + j]) * LETTERS + padded[i + k], column] += DECAY ** (k - 2)
    return table / _size(words)


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights (the last one the offset) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        near = y * (x @ w) < 1
        a, c = x[near], cost[near]
        new = np.linalg.solve(a.T @ (a * c[:, None]) + np.diag([1.0] * (len(w) - 1) + [1e-6]), a.T @ (c * y[near]))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """One weight per letter triple, the offset, and the line that turns a text's worst fragments into a probability.

    ``growth`` says how much worse the fragments of a longer text have to be.
    """

    weights: np.ndarray
    offset: float
    slope: float
    centre: float
    growth: float = 0.0

    def worst(self, texts: pa.Array) -> np.ndarray:
        """Mean score of each text's worst fragments, and the logarithm of one more than it has fragments."""
        out = [self._worst(part) for part in _byte_slices(texts)]
        return np.concatenate(out) if out else np.empty((0, 2))

    def _worst(self, texts: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes, at = fragments(data, starts)
        opens, sums = triple_sums(codes, self.weights)
        lengths = np.diff(opens, append=len(codes)) - 1
        real = lengths > 0
        score = np.clip(sums[real] / np.sqrt(lengths[real] + 2) + self.offset, CLEARLY_CLEAN, -4 * CLEARLY_CLEAN)
        # The gap before a fragment may begin in an earlier text; its first letter can't.
        text = np.searchsorted(starts, at[opens[real] + 1], "right") - 1
        order = np.lexsort((-score, text))
        count = np.bincount(text, minlength=len(texts))
        rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        share = np.clip(count // WORDS_PER_INSULT, 1, WORST)
        top = order[rank < share[text]]
        mean = np.where(count, np.bincount(text[top], score[top], len(texts)) / share, CLEARLY_CLEAN)
        return np.stack([mean, np.log1p(count)], 1)

    def probability(self, texts: pa.Array) -> np.ndarray:
        score, size = self.worst(texts).T
        return 1 / (1 + np.exp(-self.slope * (score - self.centre - self.growth * size)))


def _byte_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    group: list[bytes] = []
    size = 0
    for text in texts.cast(pa.binary()).to_pylist():
        group.append(text or b"")
        size += len(text or b"")
        if size >= SLICE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _words(text: bytes) -> set[bytes]:
    codes, _ = fragments(np.frombuffer(b" " + text + b" ", np.uint8), np.zeros(1, int))
    return set(codes.tobytes().split(b"\0")) - {b""}


def _clean_words(toxic: list[list[bytes]], clean: list[list[bytes]]) -> set[bytes]:
    """Words of clean texts, without those that toxic texts have far more often: a few labels may be wrong."""
    in_toxic, in_clean = (Counter(w for words in texts for w in words) for texts in (toxic, clean))
    most = MOSTLY_TOXIC * (len(toxic) + 1) / (len(clean) + 1)
    return {w for w, n in in_clean.items() if in_toxic[w] + 0.5 <= most * (n + 0.5)} or set(in_clean)


def _first_guess(toxic: list[list[bytes]], clean: list[list[bytes]]) -> dict[bytes, float]:
    """Log-odds of each word's most telling run of four letters, counted over texts."""
    counts = []
    for texts in (toxic, clean):
        seen: dict[bytes, int] = {}
        for words in texts:
            for run in {(b"\0" + w + b"\0")[i:i + 4] for w in words for i in range(len(w) - 1)}:
                seen[run] = seen.get(run, 0) + 1
        counts.append(seen)
    odds = {r: np.log((n + 0.1) / (len(toxic) + 1)) - np.log((counts[1].get(r, 0) + 0.5) / (len(clean) + 1))
            for r, n in counts[0].items()}
    return {w: max([-9.0, *(odds[r] for i in range(len(w) - 1) if (r := (b"\0" + w + b"\0")[i:i + 4]))])
            for words in toxic for w in words}


def train(texts: list[str], labels: list[int], landmarks: int = LANDMARKS, rounds: int = 3,
          seed: int = 7) -> ToxicityModel:
    """Fit the model on labelled texts; without toxic or without clean texts it scores the share of toxic ones."""
    words = [sorted(_words((t or "").encode("utf-8", "surrogatepass"))) for t in texts]
    toxic = [w for w, y in zip(words, labels) if y and w]
    clean = [w for w, y in zip(words, labels) if not y and w]
    if not toxic or not clean:
        share = (sum(labels) + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 0.0, 1.0, float(np.log(1 / share - 1)))
    rng = np.random.default_rng(seed)
    known = _clean_words(toxic, clean)
    negatives = sorted(known)
    guess = _first_guess(toxic, clean)
    hard = [negatives[i] for i in rng.permutation(len(negatives))[:4000]]
    model = None
    telling: set[bytes] = set()
    for turn in range(rounds):
        witnesses: dict[bytes, int] = {}
        for ws in toxic:
            new = [w for w in ws if w not in known]
            if new:
                best = max(new, key=lambda w: (guess.get(w, -9.0), w))
                # A text may hold several insults: the first guess also names those nearly as telling.
                if turn == 0:
                    telling.update(w for w in new if guess[w] > max(guess[best] - 1, 0))
                for w in {best, *telling.intersection(new)}:
                    witnesses[w] = witnesses.get(w, 0) + 1
        positives = sorted(witnesses, key=lambda w: (-witnesses[w], w))
        if not positives:
            positives, witnesses = [b"\1"], {b"\1": 1}
        half = positives[:landmarks // 2]
        tables = _triple_counts([*half, *hard[-(landmarks - len(half)):]])
        gram = _kernel([*half, *hard[-(landmarks - len(half)):]], tables)
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3 * values.max()))) @ vectors.T
        x = _kernel([*positives, *hard], tables) @ root
        y = np.array([1.0] * len(positives) + [-1.0] * len(hard))
        cost = np.array([min(witnesses[w], 10) * 3.0 for w in positives] + [3.0] * len(hard))
        w = _machine(x, y, cost)
        model = ToxicityModel((tables @ (root @ w[:-1])).astype(np.float32), float(w[-1]), 1.0, 0.0)
        score = lambda ws: triple_sums(_joined(ws), model.weights)[1][:len(ws)] / _size(ws) + model.offset
        missed = score(negatives)
        worst = np.argsort(-missed)[:3000]
        hard = list(dict.fromkeys([*hard, *(negatives[i] for i in worst if missed[i] > -0.9)]))
        new = sorted({w for ws in toxic for w in ws} - known)
        guess = dict(zip(new, score(new))) if new else {}
    _calibrate(model, [t or "" for t in texts], np.array(labels, float))
    return model


def _calibrate(model: ToxicityModel, texts: list[str], labels: np.ndarray) -> None:
    """Logistic line through the texts' scores; a clean text counts for several, since most texts are clean."""
    x = np.column_stack([model.worst(pa.array(texts, pa.large_string())), np.ones(len(texts))])
    w = np.array([1.0, 0.0, 0.0])
    weight = np.where(labels > 0, 1.0, CLEAN_WEIGHT)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(3), x.T @ (weight * (labels - p)) - 0.02 * w)
        w = w + np.clip(step, -2, 2)
    model.slope = max(float(w[0]), 0.1)
    model.centre = float(-w[2] / model.slope)
    model.growth = float(-w[1] / model.slope)


def train_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", texts_per_label: int = SAMPLED_TEXTS) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled documents.

    Of either label at most ``texts_per_label`` documents are taken, by a
    hash of their id, and of a longer text a stretch of SAMPLED_CHARS from a
    hashed place.  Rows whose label or id is NULL are not used.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), (F.col(label_column) > 0).cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic is not null").distinct()
    rank = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(rank, "doc_id").limit(texts_per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    text = F.col(text_column)
    room = F.greatest(F.length(text) - SAMPLED_CHARS, F.lit(0)) + 1
    rows = (docs.select(F.col(id_column).alias("doc_id"),
                        F.substring(text, (F.pmod(F.xxhash64(id_column), room) + 1).cast("int"), F.lit(SAMPLED_CHARS))
                        .alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            # One text for each id, however often its row is repeated.
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas())
    rows = rows.sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(pa.array(texts, pa.large_string(), from_pandas=True)))

    return score(text)
