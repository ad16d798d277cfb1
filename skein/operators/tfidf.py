"""Hashed term frequencies and inverse-document-frequency weights.

Terms are hashed into ``num_features`` buckets with ``HashingTF`` (MurmurHash3
x86 32-bit, seed 42, of the UTF-8 bytes, non-negative modulo the bucket
count); distinct terms that share a bucket add up.  Weights follow
``idf = ln((N + 1) / (df + 1))`` when ``df >= min_doc_freq`` and 0 otherwise,
with N counting every document, empty ones too.

Two representations are offered: ML vector columns (input of k-means) and
long "sparse rows" ``(doc, bucket, value)`` for reporting.  Long rows come
from unwrapping the vectors, so both agree by construction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions import vectors as V

NUM_FEATURES = 1 << 20


def hashing_tf(df: DataFrame, tokens_col: str = "tokens", out: str = "tf", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a sparse term-count vector column."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def idf_formula(df: Column, n_docs: Column | float, min_doc_freq: int) -> Column:
    n = n_docs if isinstance(n_docs, Column) else F.lit(float(n_docs))
    return F.when(df >= min_doc_freq, F.log((n + 1.0) / (df + 1.0))).otherwise(F.lit(0.0))


def tf_rows(df: DataFrame, id_cols: list[str], tokens_col: str = "tokens", num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse term counts: one row per (document, bucket) with tf >= 1.

    Documents without tokens give no rows.
    """
    tf = hashing_tf(df.select(*id_cols, tokens_col), tokens_col, "_tf", num_features)
    return tf.select(*id_cols, F.explode(V.entries("_tf")).alias("_e")).select(
        *id_cols, F.col("_e.i").alias("bucket"), F.col("_e.v").cast("long").alias("tf")
    )


def token_buckets(df: DataFrame, token_col: str = "token", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the bucket number of a single-token column."""
    one = df.withColumn("_one", F.array(F.col(token_col)))
    out = hashing_tf(one, "_one", "_h", num_features)
    return out.withColumn("bucket", F.unwrap_udt("_h").indices[0]).drop("_one", "_h")


def document_frequency(rows: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Documents per bucket from sparse rows (one row per document and bucket)."""
    keys = (group_cols or []) + ["bucket"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("df"))


def idf_table(doc_freq: DataFrame, n_docs: Column | float, min_doc_freq: int) -> DataFrame:
    """bucket, df, idf from a document-frequency table."""
    return doc_freq.withColumn("idf", idf_formula(F.col("df"), n_docs, min_doc_freq))


def with_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach idf to sparse rows (0 for buckets that ``weights`` lacks)."""
    return rows.join(weights.select("bucket", "idf"), "bucket", "left").withColumn("idf", F.coalesce("idf", F.lit(0.0)))


def tfidf_pipeline(tokens_col: str = "tokens", min_doc_freq: int = 10, num_features: int = NUM_FEATURES, normalize: bool = True) -> Pipeline:
    """HashingTF -> IDF -> (Normalizer): columns tf, tfidf and, if normalising, features."""
    stages = [
        HashingTF(inputCol=tokens_col, outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq),
    ]
    if normalize:
        stages.append(Normalizer(inputCol="tfidf", outputCol="features", p=2.0))
    return Pipeline(stages=stages)


def fit_tfidf(docs: DataFrame, tokens_col: str = "tokens", min_doc_freq: int = 10, num_features: int = NUM_FEATURES, normalize: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Fit the weights on ``docs`` and return the model and the featurised rows."""
    model = tfidf_pipeline(tokens_col, min_doc_freq, num_features, normalize).fit(docs)
    return model, model.transform(docs)


def bucket_weights(doc_freq: DataFrame, n_docs: Column | float, min_doc_freq: int, path: str, group: list[str] | None = None) -> DataFrame:
    """Write the buckets of positive weight to the new folder ``path``: group..., bucket, pos, idf.

    ``pos`` numbers a group's buckets from 0.  A bucket without weight carries
    no distance, so vectors and centres need only these positions.
    """
    group = group or []
    place = Window.partitionBy(*group).orderBy("bucket")
    idf_table(doc_freq, n_docs, min_doc_freq).where(F.col("idf") > 0.0).select(
        *group, "bucket", (F.row_number().over(place) - 1).alias("pos"), "idf"
    ).write.parquet(path)
    return doc_freq.sparkSession.read.parquet(path)


def vector_width(weights: DataFrame) -> int:
    """Numbers in a vector over the weighted buckets (one when no bucket has a weight)."""
    return weights.select(F.coalesce(F.max("pos"), F.lit(0))).first()[0] + 1


def fit_cluster_features(docs: DataFrame, path: str, tokens_col: str = "tokens", min_doc_freq: int = 10,
                         num_features: int = NUM_FEATURES, normalize: bool = True,
                         group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit the weights on ``docs`` and return (rows with ``kfeatures``, weights), both written below ``path``.

    With ``group``, each group of documents gets weights of its own in the
    same few passes, and the rows are stored by group.
    """
    group = group or []
    docs = _numbered(docs, path + "/docs")
    sizes = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("n_docs"))
    doc_freq = document_frequency(tf_rows(docs, ["_row", *group], tokens_col, num_features), group)
    doc_freq = doc_freq.join(sizes, group) if group else doc_freq.withColumn("n_docs", F.lit(sizes.first()[0]))
    weights = bucket_weights(doc_freq, F.col("n_docs"), min_doc_freq, path + "/weights", group)
    return _cluster_features(docs, weights, path + "/features", tokens_col, num_features, normalize, group), weights


def cluster_features(docs: DataFrame, weights: DataFrame, path: str, tokens_col: str = "tokens",
                     num_features: int = NUM_FEATURES, normalize: bool = True) -> DataFrame:
    """Add ``kfeatures`` by weights that were fitted before."""
    return _cluster_features(_numbered(docs, path + "/docs"), weights, path + "/features", tokens_col, num_features, normalize, [])


def _numbered(docs: DataFrame, path: str) -> DataFrame:
    """Store the documents with a row number, which keeps repeated rows apart."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)


def _cluster_features(docs: DataFrame, weights: DataFrame, path: str, tokens_col: str, num_features: int,
                      normalize: bool, group: list[str]) -> DataFrame:
    weighted = tf_rows(docs, ["_row", *group], tokens_col, num_features).join(weights, [*group, "bucket"])
    entries = weighted.groupBy("_row").agg(V.sorted_entries("pos", F.col("tf") * F.col("idf")).alias("_entries"))
    values = V.unit_entries("_entries") if normalize else F.col("_entries")
    rows = docs.join(entries, "_row", "left").withColumn("kfeatures", V.stored_vector(values, vector_width(weights)))
    return V.write_vectors(rows.drop("_row", "_entries"), ["kfeatures"], path, group)


def vector_rows(df: DataFrame, id_cols: list[str], vector_col: str, value_name: str = "value") -> DataFrame:
    """One row per stored entry of a vector column: id_cols, bucket, value."""
    return df.select(*id_cols, F.explode(V.entries(vector_col)).alias("_e")).select(
        *id_cols, F.col("_e.i").alias("bucket"), F.col("_e.v").alias(value_name)
    )
