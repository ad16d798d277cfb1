"""Text quality: a convolutional network over raw bytes.

A text's UTF-8 bytes are covered by overlapping chunks.  Learned filters slide
over each chunk in steps of four bytes, each keeps its strongest response
(max-pooling), and a small dense layer turns a chunk's responses into a logit.
The mean logit of all chunks, weighted by their bytes, gives the text's one
probability.  Text that repeats itself excites few filters, symbol noise and
shouting excite their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.common import crc_remainder, free_name, labelled_sample, prior_shift, utf8, with_columns
from skein.session import read_table

CHUNK, STEP, BLOCK = 512, 448, 4
MANY = 128


@dataclass
class ByteNet:
    """Weights: byte embedding, filters over two neighbouring blocks of four bytes, dense layer, output."""

    embed: np.ndarray
    left: np.ndarray
    right: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    shift: float = 0.0

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, where it was, and the embedded blocks."""
        n = len(chunks)
        blocks = self.embed[chunks].reshape(n * (CHUNK // BLOCK), -1)
        a, b = (blocks @ w for w in (self.left, self.right))
        seen = a.reshape(n, CHUNK // BLOCK, -1)[:, :-1] + b.reshape(n, CHUNK // BLOCK, -1)[:, 1:]
        return seen.max(1), seen, blocks

    def logits(self, chunks: np.ndarray, filled: np.ndarray) -> np.ndarray:
        top = np.maximum(self.pooled(chunks)[0] + self.bias, 0)
        hidden = np.maximum(np.column_stack([top, filled]) @ self.dense + self.dense_bias, 0)
        return hidden @ self.out + self.out_bias

    def score(self, text: memoryview) -> float:
        total, size = 0.0, 0.0
        for chunks, filled in chunked(text):
            total += float((self.logits(chunks, filled) * filled).sum())
            size += float(filled.sum())
        return float(1 / (1 + np.exp(-np.clip(total / size + self.shift, -30, 30))))


def chunked(text: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Overlapping chunks that cover the whole text (the last padded with zeros) and the filled share of each.

    An empty text is one chunk of zeros with a token weight.
    """
    raw = np.frombuffer(text, np.uint8)
    count = max(1, -(-(len(raw) - (CHUNK - STEP)) // STEP))
    for first in range(0, count, MANY):
        n = min(MANY, count - first)
        part = raw[first * STEP : (first + n - 1) * STEP + CHUNK]
        flat = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
        flat[: len(part)] = part
        chunks = np.lib.stride_tricks.as_strided(flat, (n, CHUNK), (STEP, 1))
        size = np.clip(len(part) - np.arange(n) * STEP, 1, CHUNK)
        yield chunks, (size / CHUNK).astype(np.float32)


def train(
    texts: list[str], labels: np.ndarray, share: float, filters: int = 16, width: int = 8, hidden: int = 12,
    epochs: int = 12, per_text: int = 4, seed: int = 11,
) -> ByteNet:
    """Fit the network with Adam on up to ``per_text`` evenly spread chunks of each sample text.

    ``share``: how often label 1 occurs where the model will be used.  Without
    examples of both labels the network scores every text with ``share``.
    """
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: (rng.normal(0, scale, shape)).astype(np.float32)
    net = ByteNet(
        normal(256, width, scale=0.5), normal(width * BLOCK, filters, scale=0.2), normal(width * BLOCK, filters, scale=0.2),
        np.zeros(filters, np.float32), normal(filters + 1, hidden, scale=0.2), np.zeros(hidden, np.float32),
        normal(hidden, scale=0.3), np.zeros(1, np.float32),
    )
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        net.shift = prior_shift(np.array([0, 1]), share)
        return net
    x, fill, y = [], [], []
    for text, label in zip(texts, labels):
        parts = [*chunked(memoryview(text.encode()))]
        chunks, filled = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        take = np.unique(np.linspace(0, len(chunks) - 1, per_text).astype(int))
        x.append(chunks[take])
        fill.append(filled[take])
        y.append(np.full(len(take), label, np.float32))
    x, fill, y = np.concatenate(x), np.concatenate(fill), np.concatenate(y)
    names = [f.name for f in fields(net) if f.name != "shift"]
    first, second = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        rate = 0.004 * (1 - 0.9 * epoch / epochs)
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            slopes = gradients(net, x[rows], fill[rows], y[rows])
            step += 1
            for n in names:
                first[n] += 0.1 * (slopes[n] - first[n])
                second[n] += 0.001 * (slopes[n] ** 2 - second[n])
                fixed = np.sqrt(second[n] / (1 - 0.999**step)) + 1e-7
                setattr(net, n, getattr(net, n) - rate * first[n] / (1 - 0.9**step) / fixed)
    net.shift = prior_shift(labels, share)
    return net


def gradients(net: ByteNet, chunks: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss; only the position of each strongest response passes a slope to the filters."""
    n, filters = len(chunks), net.left.shape[1]
    best, seen, blocks = net.pooled(chunks)
    where = seen.argmax(1)
    top = np.maximum(best + net.bias, 0)
    wide = np.column_stack([top, filled])
    hidden = np.maximum(wide @ net.dense + net.dense_bias, 0)
    logit = hidden @ net.out + net.out_bias
    d_logit = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / n
    d_hidden = d_logit[:, None] * net.out * (hidden > 0)
    d_top = (d_hidden @ net.dense.T)[:, :-1] * (top > 0)
    blocks = blocks.reshape(n, CHUNK // BLOCK, -1)
    rows = np.arange(n)[:, None]
    a, b = blocks[rows, where], blocks[rows, where + 1]
    d_embed = np.zeros_like(net.embed)
    for block, weights in ((where, net.left), (where + 1, net.right)):
        slope = (d_top[:, :, None] * weights.T).reshape(n * filters * BLOCK, -1)
        used = chunks.reshape(n, -1, BLOCK)[rows, block].reshape(-1)
        for k in range(slope.shape[1]):
            d_embed[:, k] += np.bincount(used, slope[:, k], 256)
    return {
        "embed": d_embed,
        "left": np.einsum("nfe,nf->ef", a, d_top),
        "right": np.einsum("nfe,nf->ef", b, d_top),
        "bias": d_top.sum(0),
        "dense": wide.T @ d_hidden,
        "dense_bias": d_hidden.sum(0),
        "out": hidden.T @ d_logit,
        "out_bias": d_logit.sum(keepdims=True),
    }


def score_texts(docs: DataFrame, net: ByteNet, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score`` as its last column: the probability of label 1 for the whole text (null: empty)."""
    sent = docs.sparkSession.sparkContext.broadcast(net)
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield with_columns(b, "", **{score: pa.array([sent.value.score(t) for t in utf8(b.column(text))], pa.float64())})

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score, T.DoubleType())]))


def fitted(docs: DataFrame, labels: DataFrame, learnable=None, per_class: int = 2000, max_chars: int = 20_000) -> ByteNet:
    """Train on up to ``per_class`` documents of each quality label of up to ``max_chars`` characters each."""
    learnable = F.lit(True) if learnable is None else learnable
    sample, share = labelled_sample(docs, labels, "quality", learnable, per_class, max_chars)
    return train(sample["text"].tolist(), sample["_label"].to_numpy(int), share)


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality with a network learnt from four of five folds of the labelled ones.

    One row per document: doc_id, held_out (its fold isn't learnt from), score
    and predicted (1 from ``threshold`` on).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fitted(docs, read_table(spark, tables_dir, "labels"), crc_remainder("doc_id", 5) != 0)
    return score_texts(docs, net).select(
        "doc_id",
        (crc_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their columns as they were."""
    score = free_name(docs.columns, "_quality_score")
    return score_texts(docs, fitted(docs, labels), score=score).where(F.col(score) >= threshold).drop(score)
