"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in stretches of fixed length.  One network
reads each stretch forwards, one backwards, and at every byte both states
together give the probabilities of the languages.  A document's language is
the one with the highest mean over all of its letters.  The network is
trained here, with NumPy, by backpropagation through time on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIDDEN = 12
STRETCH = 128
# Stretches that are computed together.
BATCH = 2048
# Bound of the training sample: documents in all, and characters of each.
SAMPLED_DOCS = 2000
SAMPLED_CHARS = 2000
STEPS = 400
UNKNOWN = "und"

# Bytes that belong to letters: ASCII letters and all bytes of other characters.
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)], np.float32)


class Direction:
    """One gated recurrent layer; its input weights are a table with a row per byte."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.params = {"table": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
                       "gates": rng.normal(0, 0.3, (hidden, 2 * hidden)).astype(np.float32),
                       "state": rng.normal(0, 0.3, (hidden, hidden)).astype(np.float32)}

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``data``, shaped (time, batch); ``keep`` gathers what training needs."""
        table, gates, state = self.params["table"], self.params["gates"], self.params["state"]
        h, n = np.zeros((data.shape[1], self.hidden), np.float32), self.hidden
        out = np.empty((*data.shape, n), np.float32)
        for t, now in enumerate(data):
            x = table[now]
            # The logistic function by way of tanh, which is faster.
            g = h @ gates
            g += x[:, :2 * n]
            g *= 0.5
            np.tanh(g, out=g)
            g += 1
            g *= 0.5
            update, reset = g[:, :n], g[:, n:]
            kept = reset * h
            new = kept @ state
            new += x[:, 2 * n:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((now, h, update, reset, kept, new))
            h = new + update * (h - new)
            out[t] = h
        return out

    def learn(self, kept: list, from_above: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given those of the states."""
        grads = {k: np.zeros_like(v) for k, v in self.params.items()}
        gates, state, n = self.params["gates"], self.params["state"], self.hidden
        back = np.zeros_like(from_above[0])
        for t in range(len(kept) - 1, -1, -1):
            now, h, update, reset, product, new = kept[t]
            back = back + from_above[t]
            d_new = back * (1 - update) * (1 - new * new)
            d_product = d_new @ state.T
            d_gates = np.hstack([back * (h - new) * update * (1 - update), d_product * h * reset * (1 - reset)])
            grads["state"] += product.T @ d_new
            grads["gates"] += h.T @ d_gates
            np.add.at(grads["table"], now, np.hstack([d_gates, d_new]))
            back = back * update + d_product * reset + d_gates @ gates.T
        return grads


@dataclass
class LanguageModel:
    """The trained network and the languages of its outputs."""

    languages: list[str]
    forwards: Direction
    backwards: Direction
    top: dict[str, np.ndarray]

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at every byte of ``data``, shaped (time, batch)."""
        n = self.forwards.hidden
        score = self.forwards.run(data) @ self.top["out"][:n]
        score += self.backwards.run(data[::-1])[::-1] @ self.top["out"][n:]
        score += self.top["offset"]
        np.exp(score - score.max(-1, keepdims=True), out=score)
        return score / score.sum(-1, keepdims=True)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over the letters of each text; all of each text is read."""
        sizes = np.array([len(t) for t in texts], np.int64)
        counts = -(-sizes // STRETCH)
        data = np.frombuffer(b"".join(t.ljust(int(c) * STRETCH) for t, c in zip(texts, counts)), np.uint8)
        data = data.reshape(-1, STRETCH)
        owner = np.repeat(np.arange(len(texts)), counts)
        sums = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts))
        for at in range(0, len(data), BATCH):
            part = np.ascontiguousarray(data[at:at + BATCH].T)
            weight = IS_LETTER[part]
            pooled = np.einsum("tbl,tb->bl", self.positions(part), weight)
            np.add.at(sums, owner[at:at + BATCH], pooled)
            np.add.at(letters, owner[at:at + BATCH], weight.sum(0))
        return sums / np.maximum(letters, 1)[:, None]


def train(texts: list[str], languages: list[str], hidden: int = HIDDEN, steps: int = STEPS, batch: int = 96,
          length: int = 64, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit the network: each step labels every byte of random stretches, drawn evenly over the languages."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    by_language = [b"\n".join(t.encode("utf-8", "surrogatepass") for t, l in zip(texts, languages) if l == name)
                   .ljust(length + 1) for name in names]
    pools = [np.frombuffer(p, np.uint8) for p in by_language]
    model = LanguageModel(names, Direction(rng, hidden), Direction(rng, hidden),
                          {"out": rng.normal(0, 0.3, (2 * hidden, len(names))).astype(np.float32),
                           "offset": np.zeros(len(names), np.float32)})
    groups = [model.forwards.params, model.backwards.params, model.top]
    moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
    for step in range(steps if len(names) > 1 else 0):
        label = np.arange(batch) % len(names)
        data = np.stack([pools[i][(a := rng.integers(0, len(pools[i]) - length)):a + length] for i in label], 1)
        kept_f: list = []
        kept_b: list = []
        states = np.concatenate([model.forwards.run(data, kept_f), model.backwards.run(data[::-1], kept_b)[::-1]], -1)
        score = states @ model.top["out"] + model.top["offset"]
        p = np.exp(score - score.max(-1, keepdims=True))
        p /= p.sum(-1, keepdims=True)
        p[:, np.arange(batch), label] -= 1
        p /= p.shape[0] * p.shape[1]
        above = p @ model.top["out"].T
        grads = [model.forwards.learn(kept_f, above[..., :hidden]),
                 model.backwards.learn(kept_b, above[::-1, :, hidden:]),
                 {"out": np.einsum("tbh,tbl->hl", states, p), "offset": p.sum((0, 1))}]
        size = np.sqrt(sum(float((g * g).sum()) for group in grads for g in group.values()))
        now = rate * min(1.0, 2 * (1 - step / steps)) * min(1.0, 1.0 / (size + 1e-12))
        for group, grad, moment in zip(groups, grads, moments):
            for k, g in grad.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                group[k] -= now * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-8)
    return model


def train_on_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang", sampled_docs: int = SAMPLED_DOCS) -> LanguageModel | None:
    """Fit the network on a bounded sample of documents whose language is known.

    The sample takes up to an equal share of ``sampled_docs`` for every
    language, by a hash of the id, and a stretch of SAMPLED_CHARS from a
    hashed place of each document.  Languages beyond ``sampled_docs`` in
    number would leave no share and raise an error.  Without any document
    of a known language there is no model (None).
    """
    text = F.col(text_column)
    known = docs.where(F.col(language_column).isNotNull() & text.isNotNull())
    counts = dict(map(tuple, known.groupBy(language_column).count().limit(sampled_docs + 1).collect()))
    if not counts:
        return None
    if len(counts) > sampled_docs:
        raise ValueError(f"more than {sampled_docs} languages for a sample of {sampled_docs} documents")
    share = sampled_docs // len(counts)
    # Only documents with a low hash are ranked: four times as many as are taken, so that a language never runs short.
    low = {name: min(4 * (share + 25) * 2 ** 64 // n, 2 ** 64 - 1) - 2 ** 63 for name, n in counts.items()}
    room = F.greatest(F.length(text) - SAMPLED_CHARS, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64(id_column), room) + 1).cast("int")
    order = Window.partitionBy("language").orderBy("hash", "doc_id")
    rows = (known.select(F.col(id_column).alias("doc_id"), F.col(language_column).alias("language"),
                         F.xxhash64(id_column).alias("hash"), F.substring(text, place, F.lit(SAMPLED_CHARS)).alias("text"))
            .where(F.col("hash") <= F.element_at(F.create_map(*[F.lit(x) for item in low.items() for x in item]), F.col("language")))
            .withColumn("at", F.row_number().over(order)).where(F.col("at") <= share)
            .select("doc_id", "language", "text").toPandas())
    rows = rows.sort_values(["language", "doc_id", "text"])
    return train(rows["text"].tolist(), rows["language"].tolist())


def _labels(batches: Iterable[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    languages = model.languages if model else [UNKNOWN]
    for batch in batches:
        texts = batch.column(1).to_pylist()
        shares = np.zeros((len(texts), len(languages)))
        readable = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        group: list[int] = []
        size = 0
        for i in readable:
            group.append(i)
            size += len(texts[i])
            if size > 4_000_000 or i == readable[-1]:
                shares[group] = model.documents([texts[g].encode("utf-8", "surrogatepass") for g in group])
                group, size = [], 0
        best = shares.argmax(1)
        known = np.zeros(len(texts), bool)
        known[readable] = True
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)]),
             pa.array(np.where(known, shares.max(1), 0.0).clip(0, 1))], names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
                       ) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for a text that is NULL or has no letter.

    Without a model every text is ``und``.  Repeated rows are labelled each;
    an empty table gives no rows; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_labels, model=model), "doc_id long, lang_pred string, score double")
