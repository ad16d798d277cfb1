"""Moving cluster centres to their points, and judging clusters, from sums over the points.

Every pass over the points gives one small row per task and cluster: the number
of points nearest to the centre, their vector sum and their summed squared
distance.  These sums are enough to move a centre to its points' mean, and to
know the mean squared distance from any point to a whole cluster, which equals
the distance to the cluster's mean plus the cluster's spread.  So no pair of
points is ever compared.

Points come as (rows, column, read), see ``embeddings.vector_reader``.  Centres
are an array of at most ``embeddings.BROADCAST_MAX_VALUES`` numbers.

Texts that are passed over many times can be numbered first: with the products
of all words and centres at hand, a pass adds up a few numbers per word instead
of whole word vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators import embeddings as E
from skein.operators.embeddings import BROADCAST_MAX_VALUES, Read, add_runs, list_rows, nearest_centres
from skein.session import work_dir

# Products of words and centres that a pass over numbered texts may hold, and texts that it takes at a time.
WORD_PRODUCTS = 1 << 20
TEXT_ROWS = 1000
SUMS_SCHEMA = "at long, n long, total array<double>, cost double"


class Sums(NamedTuple):
    """Per centre: the number of points nearest to it, their vector sum and their summed squared distance."""

    n: np.ndarray
    total: np.ndarray
    cost: np.ndarray


def sums_batch(n: np.ndarray, total: np.ndarray, cost: np.ndarray) -> pa.RecordBatch:
    """A task's sums of the centres that have points."""
    used = np.flatnonzero(n)
    return pa.RecordBatch.from_pydict({"at": used, "n": n[used], "total": list_rows(total[used]), "cost": cost[used]})


def added(parts: DataFrame, centres: np.ndarray) -> Sums:
    """The sums of all tasks."""
    sums = parts.groupBy("at").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("total")).alias("total"), F.sum("cost").alias("cost"))
    out = Sums(np.zeros(len(centres), np.int64), np.zeros_like(centres), np.zeros(len(centres)))
    for r in sums.collect():  # one row per centre
        out.n[r["at"]], out.total[r["at"]], out.cost[r["at"]] = r["n"], r["total"].toArray(), r["cost"]
    return out


def cluster_sums(rows: DataFrame, column: str, read: Read, centres: np.ndarray) -> Sums:
    """Sums over the points nearest to each centre; ties go to the first centre."""
    if centres.size > BROADCAST_MAX_VALUES:
        raise ValueError(f"{centres.size} numbers in the centres; at most {BROADCAST_MAX_VALUES} can be sent to every task")
    bc = rows.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cent = bc.value
        n, total, cost = np.zeros(len(cent), np.int64), np.zeros_like(cent), np.zeros(len(cent))
        for batch in batches:
            points = read(batch.column(0))
            best, dist2 = nearest_centres(points, cent)
            n += np.bincount(best, minlength=len(cent))
            cost += np.bincount(best, dist2, len(cent))
            order = np.argsort(best, kind="stable")
            add_runs(total, best[order], points[order])
        if n.any():
            yield sums_batch(n, total, cost)

    return added(rows.select(column).mapInArrow(run, SUMS_SCHEMA), centres)


def text_sums(texts: DataFrame, words, centres: np.ndarray) -> Sums:
    """:func:`cluster_sums` of numbered texts, see ``embeddings.numbered_texts``; ``words`` is the broadcast word table.

    A text's product with a centre is the sum of its words' products, and a
    cluster's vector sum follows from how much each word weighs in it.  Only
    texts about as near to two centres are compared by their own vectors.
    """
    bc = texts.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cent, vectors = bc.value, words.value[1]
        norms, products, k = (cent * cent).sum(axis=1), vectors @ cent.T, len(cent)
        n, weights, cost = np.zeros(k, np.int64), np.zeros(k * len(vectors)), np.zeros(k)
        for part in (batch.slice(at, TEXT_ROWS) for batch in batches for at in range(0, len(batch), TEXT_ROWS)):
            ids, scale = part.column(0).flatten().to_numpy(), part.column(1).to_numpy()
            row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column(0)).to_numpy())
            near = np.zeros((len(part), k))
            E.add_vectors(near, row, ids, products)
            dist2 = norms - 2.0 * scale[:, None] * near + (scale > 0)[:, None]
            best = dist2.argmin(axis=1)
            close = (dist2 <= dist2.min(axis=1)[:, None] + 1e-9 * (2.0 + norms.max())).sum(axis=1) > 1
            if close.any():
                points, own = np.zeros((close.sum(), cent.shape[1])), close[row]
                E.add_vectors(points, (np.cumsum(close) - 1)[row[own]], ids[own], vectors)
                best[close] = nearest_centres(E.unit_length(points), cent)[0]
            n += np.bincount(best, minlength=k)
            cost += np.bincount(best, np.maximum(0.0, dist2[np.arange(len(part)), best]), k)
            np.add.at(weights, best[row] * len(vectors) + ids, scale[row])
        if n.any():
            yield sums_batch(n, weights.reshape(k, -1) @ vectors, cost)

    return added(texts.select("words", "scale").mapInArrow(run, SUMS_SCHEMA), centres)


def moved_centres(sums: Callable[[np.ndarray], Sums], centres: np.ndarray, rounds: int, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Move centres by the sums that ``sums`` gives for them, see :func:`refit`."""
    before, now = None, centres
    for _ in range(rounds):
        n, total, _ = sums(now)
        before = n if before is None else before
        moved = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], now)
        step = np.linalg.norm(moved - now, axis=1).max()
        now = moved
        if step <= tolerance:
            break
    return now, before, sums(now).n


def refit(rows: DataFrame, column: str, read: Read, centres: np.ndarray, rounds: int = 10, tolerance: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Move given centres to their points: (new centres, points per given centre, points per new centre).

    In each round every centre moves to the mean of its points; one without
    points stays.  Ends after ``rounds`` (at least 1) or once no centre moves by
    more than ``tolerance``.  Centres keep their places in the array.
    """
    return moved_centres(partial(cluster_sums, rows, column, read), centres, rounds, tolerance)


def refit_to_texts(
    docs: DataFrame, words: DataFrame, centres: np.ndarray, rounds: int = 10, tolerance: float = 1e-4, max_products: int = WORD_PRODUCTS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`refit` to the unit vectors of documents with a token.

    The documents are stored once, numbered where the word table and the centres
    have at most ``max_products`` products, and else as tokens.
    """
    work_dir(docs.sparkSession)
    shape = E.table_shape(words)
    bc = E.word_matrix(words, shape) if shape[0] * len(centres) <= max_products else None
    if bc is None:
        return refit(*E.vector_reader(words)(docs.select("tokens").checkpoint()), centres, rounds, tolerance)
    return moved_centres(partial(text_sums, E.numbered_texts(docs, bc).checkpoint(), bc), centres, rounds, tolerance)


def silhouettes(rows: DataFrame, column: str, read: Read, centres: np.ndarray) -> DataFrame:
    """at (place of the centre), n, silhouette: the mean silhouette, by squared distance, of each cluster with points.

    A point's silhouette compares its mean distance to the rest of its cluster
    (a) with that to the nearest other cluster (b): (b - a) / max(a, b).  It is 0
    for the only point of a cluster, where there is no other cluster, and where
    both distances are 0.
    """
    n, total, cost = cluster_sums(rows, column, read, centres)
    used = np.flatnonzero(n)
    if not len(used):
        return rows.sparkSession.createDataFrame([], "at long, n long, silhouette double")
    n, means = n[used], total[used] / n[used][:, None]
    spread = np.maximum(0.0, cost[used] - n * ((means - centres[used]) ** 2).sum(axis=1))
    bc = rows.sparkSession.sparkContext.broadcast((centres[used], means, spread, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cent, mean, wide, size = bc.value
        count, score = np.zeros(len(size), np.int64), np.zeros(len(size))
        for batch in batches:
            points = read(batch.column(0))
            own, _ = nearest_centres(points, cent)
            row = np.arange(len(own))
            # Mean squared distance of each point to each cluster's points, itself included.
            far = np.stack([((points - m) ** 2).sum(axis=1) + w / s for m, w, s in zip(mean, wide, size)], axis=1)
            a = far[row, own] * size[own] / np.maximum(size[own] - 1, 1)
            far[row, own] = np.inf
            b = far.min(axis=1)
            most = np.maximum(a, b)
            fair = (size[own] > 1) & np.isfinite(b) & (most > 0)
            one = np.divide(b - a, most, out=np.zeros(len(own)), where=fair)
            count += np.bincount(own, minlength=len(size))
            score += np.bincount(own, one, len(size))
        yield pa.RecordBatch.from_pydict({"at": used, "n": count, "score": score})

    parts = rows.select(column).mapInArrow(run, "at long, n long, score double")
    return parts.groupBy("at").agg(F.sum("n").alias("n"), (F.sum("score") / F.sum("n")).alias("silhouette"))
