"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last returns their packed token pieces.
Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import drop_leaks
from farebox.llm.line_spread import remove_boilerplate
from farebox.llm.ngram_join import keep_one_per_group
from farebox.llm.packing import VOCABULARY, pack_documents
from farebox.llm.quality import filter_documents
from farebox.llm.storage import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return filter_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts; all documents stay."""
    cleaned = remove_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(*(f"`{c}`" for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its 5-word shingles."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
