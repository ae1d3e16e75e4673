"""Text quality by attention-based multiple-instance learning over the passages of a document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from pitlane.llm.words import word_table

PASSAGE_BYTES = 512
#: Kinds of bytes; all other signs form one more kind, bytes of non-ASCII letters another.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r", b"\n", b".", b",;:", b"!?", b"'\"()-", b"|<>={}[]/\\_"]
_KIND = np.full(256, len(KINDS), dtype=np.uint8)
_KIND[128:] = len(KINDS) + 1
for _number, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _number
_N = len(KINDS) + 2
_PAIRS = _N * _N
FEATURES = _PAIRS + 1


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encodings of all passages of ``texts``, and each text's first passage (one entry more than texts).

    A passage is a stretch of 512 bytes, encoded by how often each kind of
    byte follows another, and by the share of words that repeat the word
    before.  An empty text has one passage without counts.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    count = -(-sizes // PASSAGE_BYTES)
    first = np.concatenate([[0], np.cumsum(count)])
    width = np.full(first[-1], PASSAGE_BYTES)
    width[first[1:] - 1] = sizes - (count - 1) * PASSAGE_BYTES
    kind = _KIND[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)].astype(np.int32)
    pair = kind * _N + np.roll(kind, -1) + np.repeat(np.arange(first[-1]) * _PAIRS, width)
    ends = np.cumsum(width) - 1  # a pair over a border belongs to no passage
    inside = np.ones(len(pair), dtype=bool)
    inside[ends] = False
    counts = np.bincount(pair[inside], minlength=first[-1] * _PAIRS).reshape(-1, _PAIRS)
    words = word_table(texts)
    at = first[words.text_of()] + words.start // PASSAGE_BYTES
    again = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.start[1:] > words.start[:-1])])[:len(at)]
    repeats = np.bincount(at[again], minlength=first[-1]) / np.maximum(np.bincount(at, minlength=first[-1]), 1)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.concatenate([shares, repeats[:, None]], axis=1)).astype(np.float32), first


@dataclass
class AttentionModel:
    """Weights of the passage encoder, of the gated attention over passages, and of the final score."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        x = np.concatenate([x, np.ones((len(x), 1), dtype=np.float32)], axis=1)
        hidden = np.tanh(x @ self.encoder)
        content, gate = np.tanh(hidden @ self.content), 1 / (1 + np.exp(-(hidden @ self.gate)))
        weight = np.exp(10 * np.tanh((content * gate) @ self.attention / 10))
        document = np.repeat(np.arange(len(first) - 1), np.diff(first))
        weight /= np.add.reduceat(weight, first[:-1])[document]
        pooled = np.add.reduceat(weight[:, None] * hidden, first[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))
        return {"x": x, "hidden": hidden, "content": content, "gate": gate, "weight": weight, "document": document, "pooled": pooled, "score": score}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality of each text, from all of its passages."""
        return self._forward(*passages(texts))["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        f = self._forward(x, first)
        error = ((f["score"] - y) / len(y)).astype(np.float32)
        output = np.concatenate([error @ f["pooled"], [error.sum()]])
        pooled = (error[:, None] * self.output[:-1])[f["document"]]
        gain = (pooled * (f["hidden"] - f["pooled"][f["document"]])).sum(axis=1) * f["weight"]
        raw = (f["content"] * f["gate"]) @ self.attention
        gain *= 1 - np.tanh(raw / 10) ** 2
        attention = gain @ (f["content"] * f["gate"])
        both = gain[:, None] * self.attention
        content = both * f["gate"] * (1 - f["content"] ** 2)
        gate = both * f["content"] * f["gate"] * (1 - f["gate"])
        hidden = f["weight"][:, None] * pooled + content @ self.content.T + gate @ self.gate.T
        return [f["x"].T @ (hidden * (1 - f["hidden"] ** 2)), f["hidden"].T @ content, f["hidden"].T @ gate, attention, output]


def fit(x: np.ndarray, first: np.ndarray, y: np.ndarray, width: int = 24, steps: int = 150, rate: float = 0.03) -> AttentionModel:
    """Learn from documents' labels only, by Adam over all passages at once; the same input gives the same model."""
    rng = np.random.default_rng(0)

    def start(*shape):
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    weights = [start(FEATURES + 1, width) * np.float32(3), start(width, width), start(width, width), start(width), np.zeros(width + 1, dtype=np.float32)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, s in zip(weights, AttentionModel(*weights)._gradients(x, first, y), mean, square):
            g = g + 1e-5 * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return AttentionModel(*weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          max_documents: int = 4_000, max_passages: int = 32) -> AttentionModel:
    """Fit the model to at most ``max_documents`` labelled documents, drawn by a hash of their id.

    Held-out documents, null ids and null labels are never used.  Of a longer
    training document ``max_passages`` passages spread over all of it are
    used.  With no label, or a single kind of label, the model leans to that
    kind (or to 0.5).
    """
    known = (labels.where(~held_out(F.col(doc_id)) & F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).cast("long").alias("_id")).agg(F.min(label).cast("double").alias("_y"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_documents))

    @F.pandas_udf(ArrayType(FloatType()))
    def encoded(texts: pd.Series) -> pd.Series:
        def one(t):
            x = passages([t.encode()])[0]
            return x[np.unique(np.linspace(0, len(x) - 1, max_passages).astype(int))].ravel()
        return texts.map(one)

    chosen = docs.select(docs[doc_id].cast("long").alias("_id"), F.coalesce(docs[text], F.lit("")).alias("_text"))
    # The sample has at most max_documents narrow rows, so it is safe to broadcast and its encodings to collect.
    rows = chosen.join(F.broadcast(known), "_id").limit(2 * max_documents).select("_id", "_y", encoded("_text").alias("x")).toPandas().sort_values("_id", kind="stable")
    if not len(rows):
        return AttentionModel(*[np.zeros(s, dtype=np.float32) for s in ((FEATURES + 1, 1), (1, 1), (1, 1), 1, 2)])
    x = np.concatenate(rows["x"].to_list()).reshape(-1, FEATURES)
    first = np.concatenate([[0], np.cumsum([len(r) // FEATURES for r in rows["x"]])])
    return fit(x, first, rows["_y"].to_numpy())


def score(model: AttentionModel, text: Column) -> Column:
    """A document's quality from 0 to 1; null and empty texts get the score of an empty passage."""
    @F.pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        found, held, size = [], [], 0
        for t in texts:
            held.append(t.encode())
            size += len(held[-1])
            if size > 1 << 20:
                found.append(model.scores(held))
                held, size = [], 0
        if held:
            found.append(model.scores(held))
        return pd.Series(np.concatenate(found).astype(float) if found else np.zeros(0))

    return scored(F.coalesce(text, F.lit("")))


def keep_good(docs: DataFrame, model: AttentionModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    return docs.where(score(model, docs[text]) >= threshold)
