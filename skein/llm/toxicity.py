"""Toxicity: averaged subword embeddings under a linear softmax.

A text is the bag of its words' character n-grams (3 to 5 bytes, word edges
included).  A word's count weighs by its logarithm, so that one word repeated a
thousand times doesn't drown the rest.
Each n-gram has a hashed embedding; the text's vector is their average and a
two-class softmax reads it.  Embeddings and softmax are trained
jointly, so a spelling never seen before is scored by the n-grams that it
shares with known words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.common import crc_remainder, labelled_sample, prior_shift, utf8, with_columns
from skein.session import read_table

SIZES = (3, 4, 5)
BITS = 18
SLICE = 1 << 18

# A-Z fold to a-z; every other ASCII byte but letters separates words.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or 97 <= i <= 122 else 32 for i in range(256))


def subwords(text: memoryview) -> Iterator[np.ndarray]:
    """Bucket numbers of the n-grams of a text's words; a word counts once for each binary digit of its frequency."""
    counts = Counter(bytes(text).translate(FOLD).split())
    words = b" ".join([w for w, n in counts.items() for _ in range(n.bit_length())])
    raw = np.frombuffer(b" " + words + b" ", np.uint8)
    for start in range(0, len(raw) - 2, SLICE):
        x = raw[start : start + SLICE + max(SIZES) - 1].astype(np.uint32)
        gap = x == 32
        h, inner = x[:-1] * np.uint32(16777619) ^ x[1:], np.zeros(len(x) - 1, bool)
        for n in range(3, max(SIZES) + 1):
            if len(x) < n:
                break
            h = h[:-1] * np.uint32(16777619) ^ x[n - 1 :]
            inner = inner[:-1] | gap[n - 2 : -1]
            if n in SIZES:
                yield (h[:SLICE][~inner[:SLICE]] * np.uint32(2654435769)) >> np.uint32(32 - BITS)


@dataclass
class SubwordModel:
    """What scoring needs of a trained model: one number per n-gram bucket and a bias."""

    weight: np.ndarray
    bias: float

    def score(self, text: memoryview) -> float:
        total, n = 0.0, 0
        for buckets in subwords(text):
            total += float(self.weight[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -30, 30))))


def train(
    texts: list[str], labels: np.ndarray, share: float, dim: int = 2, epochs: int = 20, seed: int = 7, min_texts: int = 10, weight_rate: float = 0.5
) -> SubwordModel:
    """Fit embeddings and softmax by stochastic gradient descent with per-row step sizes.

    N-grams seen in fewer than ``min_texts`` texts are left out.

    ``share``: how often label 1 occurs where the model will be used.  Without
    examples of both labels the model returns ``share`` for every text.
    """
    shift = prior_shift(labels, share)
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(1 << BITS, np.float32), prior_shift(np.array([0, 1]), share))
    bags = []
    for t in texts:
        found = [*subwords(memoryview(t.encode()))]
        ids, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint32), return_counts=True)
        bags.append((ids, (n / max(n.sum(), 1)).astype(np.float32)))
    common = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=1 << BITS) >= min_texts
    bags = [(ids[common[ids]], part[common[ids]]) for ids, part in bags]
    rng = np.random.default_rng(seed)
    table = (rng.normal(0, 0.1, (1 << BITS, dim)) * common[:, None]).astype(np.float32)
    table_sq = np.full(1 << BITS, 1e-8, np.float32)
    soft, bias = rng.normal(0, 0.5, (2, dim)).astype(np.float32), np.zeros(2, np.float32)
    soft_sq = np.full((2, 1), 1e-8, np.float32)
    for epoch in range(epochs):
        rate = weight_rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            ids, part = bags[i]
            rows = table[ids]
            mean = part @ rows
            z = soft @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            slope = part[:, None] * (p @ soft)
            table_sq[ids] += (slope**2).mean(1)
            table[ids] = rows - rate * slope / np.sqrt(table_sq[ids])[:, None]
            turn = p[:, None] * mean
            soft_sq += (turn**2).mean(1, keepdims=True)
            soft -= 0.2 * rate * turn / np.sqrt(soft_sq)
            bias -= 0.05 * rate * p
    return SubwordModel(table @ (soft[1] - soft[0]), float(bias[1] - bias[0]) + shift)


def score_texts(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``score``, the probability of label 1 for the whole text (null: empty)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    keep = [f for f in docs.schema if f.name not in (text, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [sent.value.score(t) for t in utf8(b.column(text))]
            yield with_columns(b, text, score=pa.array(scores, pa.float64()))

    schema = docs.select(*[F.col(f"`{f.name}`") for f in keep]).schema.add("score", "double")
    return docs.select(*[F.col(f"`{f.name}`") for f in keep], F.col(f"`{text}`")).mapInArrow(score, schema)


def toxicity_scores(
    spark: SparkSession, tables_dir: str, per_class: int = 2000, max_chars: int = 20_000, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity with a model learnt from three of four folds of the labelled ones.

    One row per document: doc_id, held_out (its fold isn't learnt from), score
    and predicted (1 from ``threshold`` on).  Training reads up to
    ``per_class`` documents of each label of up to ``max_chars`` characters.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample, share = labelled_sample(
        docs, read_table(spark, tables_dir, "labels"), "toxic", crc_remainder("doc_id", 4) != 2, per_class, max_chars
    )
    model = train(sample["text"].tolist(), sample["_label"].to_numpy(int), share)
    return score_texts(docs, model).select(
        "doc_id",
        (crc_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
