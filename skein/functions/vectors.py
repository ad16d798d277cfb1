"""Column expressions over ML vectors and numeric arrays.

ML vectors are opened with ``unwrap_udt`` into their stored struct
(type, size, indices, values), so all vector arithmetic stays in Spark SQL
expressions instead of Python.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skein.functions.text import col


def entries(vector: str | Column) -> Column:
    """Non-stored-zero entries of an ML vector as array<struct<i:int, v:double>>.

    Sparse vectors give their stored (index, value) pairs; dense vectors give
    every position.
    """
    u = F.unwrap_udt(col(vector))
    sparse = F.transform(
        F.arrays_zip(u.indices, u.values),
        lambda e: F.struct(e.getField("indices").alias("i"), e.getField("values").alias("v")),
    )
    dense = F.transform(u.values, lambda v, i: F.struct(i.alias("i"), v.alias("v")))
    return F.when(u.type == 0, sparse).otherwise(dense)


def vector_values(vector: str | Column) -> Column:
    """Stored values of an ML vector (all values for a dense vector)."""
    return F.unwrap_udt(col(vector)).values


def sq_norm_values(values: str | Column) -> Column:
    """Sum of squares of a numeric array."""
    return F.aggregate(col(values), F.lit(0.0), lambda acc, x: acc + x * x)


def sq_norm(vector: str | Column) -> Column:
    """Squared Euclidean norm of an ML vector."""
    return sq_norm_values(vector_values(vector))


def to_doubles(arr: str | Column) -> Column:
    return col(arr).cast("array<double>")



def zeros(n: int) -> Column:
    return F.array_repeat(F.lit(0.0), n)


def sorted_entries(pos: str, value: Column) -> Column:
    """Aggregate (position, value) rows into one array in order of position."""
    return F.sort_array(F.collect_list(F.struct(F.col(pos).cast("int").alias("i"), value.cast("double").alias("v"))))


def unit_entries(entries: str | Column) -> Column:
    """Scale the values of :func:`sorted_entries` to unit length."""
    norm = F.sqrt(sq_norm_values(col(entries).getField("v")))
    return F.transform(col(entries), lambda e: F.struct(e.getField("i").alias("i"), (e.getField("v") / norm).alias("v")))


def stored_vector(entries: str | Column, size: int) -> Column:
    """The struct that a sparse ML vector is stored as (null entries: the zero vector)."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.coalesce(col(entries).getField("i"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(col(entries).getField("v"), F.array().cast("array<double>")).alias("values"),
    )


def write_vectors(df: DataFrame, vectors: list[str], path: str, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read its :func:`stored_vector` columns back as ML vectors.

    Spark SQL has no expression that makes an ML vector; reading one from
    Parquet needs no Python.
    """
    df.write.partitionBy(*(by or [])).parquet(path)
    kinds = StructType([StructField(f.name, VectorUDT() if f.name in vectors else f.dataType) for f in df.schema])
    return df.sparkSession.read.schema(kinds).parquet(path)
