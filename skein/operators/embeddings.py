"""Document vectors pooled from word vectors, and nearest-centre assignment.

A document's vector is the element-wise sum of its tokens' word vectors
(unknown words add zeros), in double precision.  The sum is either divided
by the vector dimension (the literal pooling) or scaled to unit length (the
clustering features); both give the same unit vector.

Word vectors live in a table (word, vector).  When the table is small
enough (its size is checked first) it is broadcast as a matrix and every
document is pooled inside its own task with NumPy over Arrow batches: a
map-only stage, no shuffle.  A larger table is joined to the exploded
tokens instead (shuffled on the word, skew split by adaptive execution) and
summed with ``Summarizer``, which combines partial sums on the map side.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import vectors as V
from skein.session import work_dir

# Word tables up to this many numbers (words x dimension) are broadcast.
BROADCAST_MAX_VALUES = 10_000_000
# Words per block when words are compared with each other.
BLOCK_WORDS = 4096
# Distances that one step of an assignment holds in memory.
DISTANCE_CELLS = 1 << 20
# Numbers of word vectors that one step of pooling holds in memory, however long the documents are.
POOL_CELLS = 1 << 18
# Tokens that one step of pooling looks up, however many a batch of documents holds.
POOL_TOKENS = 1 << 18


def table_shape(words: DataFrame, col: str = "vector") -> tuple[int, int]:
    """(rows, dimension) of a word-vector table, in one pass."""
    row = words.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(col)).alias("d")).first()
    if not row["n"] or not row["d"]:
        raise ValueError("the table holds no vectors")
    return int(row["n"]), int(row["d"])


def vector_dim(words: DataFrame, col: str = "vector") -> int:
    """Dimension of the word vectors (all vectors share it)."""
    return table_shape(words, col)[1]


def token_rows(docs: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per token occurrence: id_cols, pos, token."""
    return docs.select(*id_cols, F.posexplode("tokens").alias("pos", "token"))


def token_vectors(docs: DataFrame, words: DataFrame, id_cols: list[str]) -> DataFrame:
    """id_cols, pos, token, known, vector (doubles; zeros for unknown words)."""
    dim = vector_dim(words)
    w = words.select(F.col("word").alias("token"), V.to_doubles("vector").alias("_v"))
    return (
        token_rows(docs, id_cols)
        .join(w, "token", "left")
        .select(
            *id_cols,
            F.col("pos").cast("int").alias("pos"),
            "token",
            F.col("_v").isNotNull().alias("known"),
            F.coalesce("_v", V.zeros(dim)).alias("vector"),
        )
    )


def word_matrix(words: DataFrame, shape: tuple[int, int], max_values: int = BROADCAST_MAX_VALUES):
    """Broadcast (words, float64 matrix) of a checked-small word table, else None."""
    n, dim = shape
    if n * dim > max_values:
        return None
    rows = words.where("word is not null").select("word", V.to_doubles("vector").alias("v")).collect()
    mat = np.array([r["v"] if r["v"] is not None and len(r["v"]) == dim else [0.0] * dim for r in rows], dtype=np.float64)
    return words.sparkSession.sparkContext.broadcast((pa.array([r["word"] for r in rows], pa.string()), mat.reshape(-1, dim)))


def add_runs(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``out`` that ``at``, in ascending order, names for it."""
    first = np.flatnonzero(np.diff(at, prepend=-1))
    if len(first):
        out[at[first]] += np.add.reduceat(rows, first)


def add_vectors(out: np.ndarray, at: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Add row ``ids[i]`` of ``vectors`` to row ``at[i]`` of ``out`` for every i; ``at`` ascends."""
    size = max(1, POOL_CELLS // vectors.shape[1])
    for i in range(0, len(ids), size):
        add_runs(out, at[i : i + size], vectors[ids[i : i + size]])


def pool_tokens(tokens: pa.ListArray, vocab: pa.Array, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the known words' vectors of each token list, and how many of its tokens are known.

    Tokens stay in Arrow memory.  A limited number is looked up at a time, and
    the vectors of only a few thousand are held at once.
    """
    flat, ends = tokens.flatten(), np.cumsum(pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False))
    sums, known, vocab = np.zeros((len(tokens), vectors.shape[1])), np.zeros(len(tokens), np.int64), vocab.cast(flat.type)
    for at in range(0, len(flat), POOL_TOKENS):
        ids = pc.index_in(flat.slice(at, POOL_TOKENS), value_set=vocab).fill_null(-1).to_numpy(zero_copy_only=False)
        row = np.searchsorted(ends, np.arange(at, at + len(ids)), side="right")
        ids, row = ids[ids >= 0], row[ids >= 0]
        add_vectors(sums, row, ids, vectors)
        known += np.bincount(row, minlength=len(tokens))
    return sums, known


def unit_length(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to unit length (zero stays zero)."""
    norms = np.sqrt((rows * rows).sum(axis=1))[:, None]
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def list_rows(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _pool_udf(bc, unit: bool):
    """Arrow UDF pooling a batch of token lists: struct(vector, n_known, n_tokens)."""

    @F.arrow_udf("struct<vector: array<double>, n_known: int, n_tokens: int>")
    def pool(tokens: pa.Array) -> pa.Array:
        sums, known = pool_tokens(tokens, *bc.value)
        columns = [list_rows(unit_length(sums) if unit else sums), pa.array(known.astype(np.int32)), pc.list_value_length(tokens)]
        return pa.StructArray.from_arrays(columns, ["vector", "n_known", "n_tokens"])

    return pool


def pooler(words: DataFrame, unit: bool = False, max_values: int = BROADCAST_MAX_VALUES) -> Callable[[DataFrame], DataFrame]:
    """Read the word table once and return a function that pools documents with it.

    Per document with at least one token it gives its columns (tokens
    included), n_tokens, n_known and ``sum`` ARRAY<DOUBLE> (or ``vector``, the
    unit-length sum, when ``unit``).  Unknown words add zeros, so a document
    whose tokens are all unknown gets a zero sum.  Documents without tokens
    give no row.  Word tables of more than ``max_values`` numbers are joined
    instead of broadcast, with the same result.
    """
    shape = table_shape(words)
    bc = word_matrix(words, shape, max_values)
    name = "vector" if unit else "sum"

    def in_place(docs: DataFrame) -> DataFrame:
        out = docs.where(F.size("tokens") > 0).withColumn("_p", _pool_udf(bc, unit)("tokens"))
        return out.select(*docs.columns, "_p.n_tokens", "_p.n_known", F.col("_p.vector").alias(name))

    def joined(docs: DataFrame) -> DataFrame:
        kept = docs.where(F.size("tokens") > 0).withColumn("_row", F.monotonically_increasing_id())
        vectors = words.select(F.col("word").alias("token"), array_to_vector(V.to_doubles("vector")).alias("_v"))
        sums = token_rows(kept, ["_row"]).join(vectors, "token").groupBy("_row").agg(
            Summarizer.sum(F.col("_v")).alias("_sum"), F.count(F.lit(1)).cast("int").alias("_known")
        )
        if unit:
            sums = Normalizer(inputCol="_sum", outputCol="_unit", p=2.0).transform(sums).drop("_sum").withColumnRenamed("_unit", "_sum")
        return kept.join(sums.withColumn("_sum", vector_to_array("_sum")), "_row", "left").select(
            *docs.columns,
            F.size("tokens").alias("n_tokens"),
            F.coalesce("_known", F.lit(0)).alias("n_known"),
            F.coalesce("_sum", V.zeros(shape[1])).alias(name),
        )

    return joined if bc is None else in_place


def summed_vectors(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Sums of the documents' word vectors in column ``sum``, see :func:`pooler`."""
    return pooler(words)(docs)


def pooled_vectors(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Unit-length pooled document vectors (zero stays zero) in column ``vector``."""
    return pooler(words, unit=True)(docs)


def numbered_texts(docs: DataFrame, bc) -> DataFrame:
    """words, scale of every document with a token, from a broadcast word table (see :func:`word_matrix`).

    ``words`` are the table rows of the known words, and ``scale`` is the factor
    that gives their vector sum unit length (0 for a zero sum).
    """

    @F.arrow_udf("struct<words: array<int>, scale: double>")
    def number(tokens: pa.Array) -> pa.Array:
        sums, known = pool_tokens(tokens, *bc.value)
        norms = np.sqrt((sums * sums).sum(axis=1))
        flat = tokens.flatten()
        ids = pc.index_in(flat, value_set=bc.value[0].cast(flat.type)).drop_null()
        words = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(known)]).astype(np.int32), ids)
        return pa.StructArray.from_arrays([words, pa.array(np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0))], ["words", "scale"])

    return docs.where(F.size("tokens") > 0).select(number("tokens").alias("_t")).select("_t.words", "_t.scale")


Read = Callable[[pa.Array], np.ndarray]


def vector_array(vectors: pa.ListArray) -> np.ndarray:
    """Lists of the same length as the rows of a float64 matrix."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return numbers.reshape(len(vectors), len(numbers) // max(1, len(vectors)))


def vector_reader(words: DataFrame, max_values: int = BROADCAST_MAX_VALUES) -> Callable[[DataFrame], tuple[DataFrame, str, Read]]:
    """Read the word table once and return a function that lets tasks read documents as unit vectors.

    For documents with at least one token it gives (rows, column, read):
    ``read`` turns a batch of ``column`` into one vector per row, so a Python
    step works on vectors that never leave it.  A word table that is too large
    to broadcast is joined first (see :func:`pooler`), with the same result.
    """
    bc = word_matrix(words, table_shape(words), max_values)
    if bc is None:
        pool = pooler(words, True, max_values)
        return lambda docs: (pool(docs), "vector", vector_array)
    return lambda docs: (docs.where(F.size("tokens") > 0), "tokens", lambda tokens: unit_length(pool_tokens(tokens, *bc.value)[0]))


def centre_matrix(centres: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(cluster numbers, float64 matrix), sorted by cluster; the table has one row per cluster of a model."""
    rows = sorted(centres.select("cluster", V.to_doubles("center").alias("center")).collect(), key=lambda r: r["cluster"])
    if not rows:
        raise ValueError("no centres")
    return np.array([r["cluster"] for r in rows], dtype=np.int32), np.array([r["center"] for r in rows], dtype=np.float64)


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and squared distance of each row's nearest centre; ties go to the first.

    Matrix products find the candidates; their distances are then computed
    exactly, so that rounding decides no tie.
    """
    norms, best, dist2 = (centres * centres).sum(axis=1), [], []
    rows = max(1, DISTANCE_CELLS // len(centres))
    for part in (x[at : at + rows] for at in range(0, len(x), rows)):
        rough = norms - 2.0 * (part @ centres.T)
        slack = 1e-9 * (1.0 + (part * part).sum(axis=1) + norms.max())
        row, near = np.nonzero(rough <= (rough.min(axis=1) + slack)[:, None])
        exact = ((centres[near] - part[row]) ** 2).sum(axis=1)
        order = np.lexsort((near, exact, row))
        first = order[np.unique(row[order], return_index=True)[1]]
        best.append(near[first])
        dist2.append(exact[first])
    return np.concatenate([np.empty(0, np.int64), *best]), np.concatenate([np.empty(0), *dist2])


def centre_finder(centres: DataFrame, max_values: int = BROADCAST_MAX_VALUES) -> Callable[[DataFrame, str, Read], DataFrame]:
    """Read the centre table once and return a function that adds cluster and dist2 of the nearest centre.

    Ties go to the lowest cluster.  A table of more than ``max_values`` numbers
    is compared block by block, and the rows are stored between the blocks.
    """
    spark = centres.sparkSession
    n, dim = table_shape(centres, "center")
    size = max(1, max_values // dim)

    def nearest_in(at: int):
        block = centres if size >= n else centres.orderBy("cluster").offset(at).limit(size)
        return spark.sparkContext.broadcast(centre_matrix(block))

    first = nearest_in(0)

    def add(rows: DataFrame, column: str, read: Read) -> DataFrame:
        names = [c for c in rows.columns if c not in ("cluster", "dist2")]
        for at in range(0, n, size):
            bc = nearest_in(at) if at else first

            @F.arrow_udf("struct<dist2: double, cluster: int>")
            def nearest(values: pa.Array) -> pa.Array:
                ids, cent = bc.value
                best, dist2 = nearest_centres(read(values), cent)
                return pa.StructArray.from_arrays([pa.array(dist2), pa.array(ids[best])], ["dist2", "cluster"])

            if at:
                work_dir(spark)
                rows = rows.checkpoint().withColumn("_next", nearest(column)).withColumn("_best", F.least("_best", "_next")).drop("_next")
            else:
                rows = rows.withColumn("_best", nearest(column))
        return rows.select(*names, "_best.cluster", "_best.dist2")

    return add


def assign_fixed(vectors: DataFrame, centres: DataFrame, vector_col: str = "vector", max_values: int = BROADCAST_MAX_VALUES) -> DataFrame:
    """Add cluster and dist2 for every row, against a fixed centre table."""
    return centre_finder(centres, max_values)(vectors, vector_col, vector_array)


def assigner(words: DataFrame, centres: DataFrame, max_values: int = BROADCAST_MAX_VALUES) -> Callable[[DataFrame], DataFrame]:
    """Read both tables once and return a function that adds cluster and dist2 to documents with a token.

    Documents are pooled and assigned in one step, so vectors stay in the task.
    """
    points, nearest = vector_reader(words, max_values), centre_finder(centres, max_values)
    return lambda docs: nearest(*points(docs)).select(*docs.columns, "cluster", "dist2")


def most_similar(words: DataFrame, k: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For every word, its k nearest other words by cosine similarity: word, rank, other, cosine.

    Words are dealt to blocks of about ``block_words``.  Each task compares
    two blocks and keeps the k best per word; the best of all blocks are then
    ranked.  No task or broadcast holds the whole vocabulary.  Ties are
    ordered by the other word in code-point order.
    """
    rows = words.select("word", V.to_doubles("vector").alias("vector"))
    blocks = max(1, math.ceil(rows.count() / block_words))
    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def best(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            others = others.sort_values("word")
            names, x, y = others["word"].to_numpy(), unit_length(np.stack(asked["vector"])), unit_length(np.stack(others["vector"]))
            for word, row, rough in zip(asked["word"], x, x @ y.T):
                rough[names == word] = -np.inf
                least = np.partition(rough, -min(k, len(names)))[-min(k, len(names))]
                near = np.flatnonzero((rough >= least - 1e-12) & np.isfinite(rough))
                cosine = (y[near] * row).sum(axis=1)
                found += [(word, names[near[i]], cosine[i]) for i in np.lexsort((near, -cosine))[:k]]
        return pd.DataFrame(found, columns=["word", "other", "cosine"])

    pairs = (
        rows.select("*", own.alias("a"), every.alias("b")).groupBy("a", "b")
        .cogroup(rows.select("*", every.alias("a"), own.alias("b")).groupBy("a", "b"))
        .applyInPandas(best, "word string, other string, cosine double")
    )
    order = Window.partitionBy("word").orderBy(F.desc("cosine"), F.asc("other"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("word", "rank", "other", "cosine")


def top_tokens_per_cluster(assigned_docs: DataFrame, k: int = 10) -> DataFrame:
    """Per (cluster, kind), the k most frequent tokens; kind is 'hashtag' or 'word'."""
    counts = (
        assigned_docs.select("cluster", F.explode("tokens").alias("token"))
        .groupBy("cluster", "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kind", F.when(F.col("token").startswith("#"), "hashtag").otherwise("word"))
    )
    w = Window.partitionBy("cluster", "kind").orderBy(F.desc("n"), F.asc("token"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "cluster", "kind", "rank", "token", "n"
    )
