"""The corpus operators applied to whole tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.llm import (archives, bpe, decontamination, exact_dedup, near_dedup, passage_dedup, quality, sharding,
                            suffix_dedup, url_filter)
from surgecast.session import new_run_dir
from surgecast.sources.tables import read_table

URL_RULES = (
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)
SHARD_BYTES = 32 << 20


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL under the host rules and the list of contested URLs."""
    pages = read_table(spark, data_dir, "pages")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), url_filter.contested_urls(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, ["doc_id", "text"], "text", SHARD_BYTES).drop("text")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``vocabulary`` is a ``.tiktoken`` rank file, by default the multilingual one in the
    folder that TOKENIZER_DIR names.
    """
    merges = bpe.Merges.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), merges)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the share repeated."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.drop("row_key")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = suffix_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for all its exact copies."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and report each record as read back from them."""
    folder = new_run_dir(spark, "page-archives")
    archives.write_packages(read_table(spark, data_dir, "pages"), f"{folder}/packages").write.parquet(f"{folder}/written")
    records = archives.read_packages(spark.read.parquet(f"{folder}/written"), f"{folder}/packages")
    size = F.octet_length("payload").cast("long")
    records = records.select("page_id", size.alias("bytes"), "digest", "record_type", "refers_to")
    records.write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    # A revisit has no payload of its own; its size is that of the response.
    referred = (records.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct()
                .join(records, "page_id").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("full")).distinct())
    return records.join(referred, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "full").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")
