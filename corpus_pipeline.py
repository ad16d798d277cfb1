"""Prepare a document table for training: filter by quality, remove repeats and benchmark text, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.line_dedup import without_repeated_lines
from skein.llm.packing import default_tokenizer, packed_documents
from skein.llm.phrase_index import uncontaminated
from skein.llm.quality import good_documents
from skein.llm.simhash import one_of_each_group
from skein.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from the labelled ones among ``docs``."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    out = without_repeated_lines(docs)
    return out.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).drop("lines_removed")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle=4, bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens; one row per piece."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
