"""From raw documents to tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.llm import bpe, decontamination, near_dedup, quality, suffix_dedup
from surgecast.session import new_run_dir
from surgecast.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or noisy."""
    return quality.drop_poor(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def trim_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier document, or the same one before, has."""
    trimmed = suffix_dedup.trim_repeated_strings(docs)
    if "n_chars" in docs.columns:
        trimmed = trimmed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return trimmed


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they stand for, by the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    merges = bpe.Merges.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_texts(docs, merges, slice_chars=1_000_000, known_words=200_000)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", trim_repeated_strings),
    ("decontamination", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``data_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
