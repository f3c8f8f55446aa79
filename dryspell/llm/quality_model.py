"""Text quality by attention-based multiple-instance learning.

Labels exist for documents only, while flaws often sit in a few passages. A
document is a bag of passages of 64 words. Every passage is described by
measures of its form, encoded by a small network, and weighed by gated attention;
the weighted mean of the encodings decides on the document. The attention weights
are learned from the document labels along with everything else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.words import Words, rolling, word_slices

PASSAGE = 64
"""Words in a passage; a document's last one may be shorter."""

SAMPLE = 3000
"""Labelled documents that the model learns from, at most."""

_CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'",
    "symbol": b"#*$%&|<>@^~=+_{}[]\\/",
    "shout": b"!",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}


def _share_before(keys: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each key, whether the same key came earlier in its group."""
    order = np.lexsort((keys, group))
    same = np.zeros(len(keys), bool)
    same[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    return same


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Measures of all passages of a slice, and where each document's begin. Every document has one at least."""
    counts = words.counts()
    parts = np.maximum(-(-counts // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(parts)])
    document = np.repeat(np.arange(len(counts)), parts)
    begin = words.first[document] + (np.arange(len(document)) - first[document]) * PASSAGE
    end = np.minimum(begin + PASSAGE, words.first[document + 1])
    n = np.maximum(end - begin, 1)

    def over(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[end] - total[begin]

    chars = np.maximum(over(words.end - words.start), 1)
    edge = np.append(words.start, len(words.data))
    kind = np.zeros((len(_CLASSES), 256), bool)
    for i, members in enumerate(_CLASSES.values()):
        kind[i, list(members)] = True
    columns = []
    for row in kind:
        total = np.concatenate([[0], np.cumsum(row[words.data], dtype=np.int32)])
        columns.append(np.where(end > begin, total[edge[end]] - total[edge[begin]], 0) / chars)
    hashes, owner = words.hashes(lower=True), words.document()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    if len(hashes):
        stop = np.minimum(np.arange(len(hashes)) + 3, words.first[owner + 1])
        threes = _share_before(rolling(hashes, np.arange(len(hashes)), stop), owner)
    else:
        threes = again
    passage = np.repeat(np.arange(len(begin)), end - begin)
    columns += [over(again) / n, over(threes) / n, over(_share_before(hashes, passage)) / n, chars / n / 10, np.log1p(end - begin) / 4]
    columns.append(np.log1p(counts[document]) / 8)
    return np.stack(columns, axis=1).astype(np.float32), first


@dataclass
class Model:
    """Weights of the network, and the scale of the measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.clip((t * g) @ w["attention"], -30, 30)
        a = np.exp(e)
        a /= np.repeat(np.add.reduceat(a, first[:-1]), np.diff(first))
        z = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ w["decide"] + w["decide_0"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def step(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, s = self.weights, self.forward(x, first)
        bag = np.repeat(np.arange(len(y)), np.diff(first))
        d = (s["p"] - y) / len(y)
        dz = d[:, None] * w["decide"]
        dh = s["a"][:, None] * dz[bag]
        da = (s["h"] * dz[bag]).sum(axis=1)
        de = s["a"] * (da - np.add.reduceat(s["a"] * da, first[:-1])[bag])
        dtg = de[:, None] * w["attention"]
        dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
        dh += dt @ w["attend"].T + dg @ w["gate"].T
        du = dh * (1 - s["h"] ** 2)
        return {
            "encode": s["x"].T @ du, "encode_0": du.sum(axis=0), "attend": s["h"].T @ dt, "gate": s["h"].T @ dg,
            "attention": (s["t"] * s["g"]).T @ de, "decide": s["z"].T @ d, "decide_0": d.sum(),
        }


def fit(x: np.ndarray, first: np.ndarray, y: np.ndarray, rounds: int = 300, seed: int = 5) -> Model:
    """Train on bags of passages with labels 0 and 1. The same input gives the same model."""
    draw, hidden, inner = np.random.default_rng(seed), 24, 12
    shapes = {"encode": (x.shape[1], hidden), "encode_0": (hidden,), "attend": (hidden, inner), "gate": (hidden, inner), "attention": (inner,), "decide": (hidden,), "decide_0": ()}
    weights = {k: draw.normal(0, 0.3 if k[-1] != "0" else 0.0, shape) for k, shape in shapes.items()}
    model = Model(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    one, two = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for i in range(1, rounds + 1):
        for k, d in model.step(x, first, y).items():
            d = d + 1e-4 * weights[k]
            one[k], two[k] = 0.9 * one[k] + 0.1 * d, 0.99 * two[k] + 0.01 * d * d
            weights[k] = weights[k] - 0.02 * one[k] / (1 - 0.9**i) / (np.sqrt(two[k] / (1 - 0.99**i)) + 1e-8)
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch.column(1)):
            x, first = passages(words)
            data = pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0)[words.rows.start : words.rows.stop], data], names=["quality", "passages"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from the texts of labelled documents (``labels: doc_id, quality`` 0 or 1).

    Of more than `sample` labels, those with the smallest hashes of their ids are
    used. Without any labelled text there is no model.
    """
    chosen = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id").cast("long") == F.col("labelled")).select("labelled", "quality", "text")
    rows = texts.select(F.struct("labelled", "quality").alias("quality"), "text").mapInArrow(_measured, "quality struct<labelled: long, quality: int>, passages binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (*r.quality, bytes(r.passages)))
    width = len(_CLASSES) + 6
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, width) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in bags])])
    return fit(np.concatenate(bags), first, np.array([r.quality.quality for r in rows], float))


def _scores(model: Model | None, column: pa.Array) -> np.ndarray:
    out = np.full(len(column), 0.5)
    if model:
        for words in word_slices(column):
            out[words.rows.start : words.rows.stop] = model.forward(*passages(words))["p"]
    return out


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score`` of every row's whole text; a null text is scored as an empty one, all as 0.5 without a model."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: Model | None, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, with all their columns."""
    at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(at)) >= least))

    return docs.mapInArrow(good, docs.schema)
