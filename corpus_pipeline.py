"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.decontaminate import find_benchmark_passages, is_contaminated
from shiftboard.llm.near_duplicates import group_near_duplicates
from shiftboard.llm.packing import pack_documents
from shiftboard.llm.quality import drop_rejected
from shiftboard.llm.secrets import mask_secrets
from shiftboard.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_rejected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def _with_row_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Store the documents with a key of their own for each row, as doc_id may be null or repeated; also its name."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    folder = fresh_dir(spark, "rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/keyed")
    return spark.read.parquet(f"{folder}/keyed"), key


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates; its doc_id may be null or repeated."""
    keyed, key = _with_row_key(spark, docs)
    classes = group_near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias(key))
    return keyed.join(first, key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which one word in twenty or more repeats a benchmark passage.

    Each row is judged by its own text; its doc_id may be null or repeated.
    """
    keyed, key = _with_row_key(spark, docs)
    found = find_benchmark_passages(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(found.where(is_contaminated()).select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
