"""Batch ingestion jobs: the four typed feeds and the raw JSON message topic.

Each job judges every distinct row once, then writes valid rows, dead letters
and per-source metrics. Every output is written even when empty, with its schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators import ingest as I
from surgecast.operators import messages as M
from surgecast.plans.inputs import load_feeds
from surgecast.schemas import FEEDS
from surgecast.session import join_path, new_run_dir, prepare
from surgecast.sources.sinks import write_csv, write_parquet
from surgecast.sources.tables import read_table


def judged_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    feeds = load_feeds(spark, data_dir).by_source()
    return {f.source: I.judge_feed(feeds[f.source], f) for f in FEEDS}


def _metrics(judged: dict[str, DataFrame]) -> DataFrame:
    parts = [I.metrics_from_judged(judged[f.source], f.source) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _dead_letters(judged: dict[str, DataFrame]) -> DataFrame:
    parts = [I.dead_letters(judged[f.source], f) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def ingest_feeds(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Deduplicate and validate the four feeds; write valid rows, dead letters and metrics.

    The judged rows of each feed are persisted because three outputs read them.
    Returns the written paths.
    """
    judged = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in judged_feeds(spark, data_dir).items()}
    paths = {}
    try:
        # The four feeds are independent jobs; submitting them together keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
            written = pool.map(lambda f: (f.table, write_parquet(I.valid_rows(judged[f.source], f),
                                                                 join_path(out_dir, "valid", f.table))), FEEDS)
            paths.update(dict(written))
        paths["dead_letters"] = write_parquet(_dead_letters(judged), join_path(out_dir, "dead_letters"))
        metrics = _metrics(judged).withColumn("processed_at", F.current_timestamp())
        paths["metrics"] = write_parquet(metrics.coalesce(1), join_path(out_dir, "ingestion_metrics"))
        write_csv(spark.read.parquet(paths["metrics"]), join_path(out_dir, "ingestion_metrics_csv"))
    finally:
        for df in judged.values():
            df.unpersist()
    return paths


def feed_ingestion_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch feed ingestion and return the written per-feed metrics."""
    out_dir = out_dir or new_run_dir(spark, "feed_ingestion")
    paths = ingest_feeds(spark, data_dir, out_dir)
    return spark.read.parquet(paths["metrics"]).drop("processed_at")


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected distinct rows of all four feeds, padded to one schema, with error and source."""
    return _dead_letters(judged_feeds(spark, data_dir))


def ingestion_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows over rows received, summed across the four feeds."""
    return I.overall_completeness(_metrics(judged_feeds(spark, data_dir)))


def feed_latency_report(spark: SparkSession, data_dir: str, late_hours: int = 6) -> DataFrame:
    """Per feed: how late valid events arrive after their event time.

    Late rows land in cells whose windows were already aggregated (and in streams past
    a watermark), so this report sizes the watermark delay and the backfill a
    deployment needs. Counted over distinct valid rows with a receive time.
    """
    feeds = load_feeds(spark, data_dir).by_source()
    parts = [I.arrival_latency(I.valid_distinct(feeds[f.source], f), f.source, late_hours) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "feed_messages")


def event_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every distinct raw message, keyed by its smallest msg_id."""
    return M.event_verdicts(_messages(spark, data_dir))


def ingest_messages(spark: SparkSession, messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate raw messages; write typed valid rows per feed, rejects and metrics."""
    judged = M.judge_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for f in FEEDS:
            paths[f.table] = write_parquet(M.typed_rows(judged, f.source), join_path(out_dir, "valid", f.table))
        paths["rejects"] = write_parquet(M.message_rejects(judged), join_path(out_dir, "rejects"))
        metrics = M.message_metrics(judged).withColumn("processed_at", F.current_timestamp())
        paths["metrics"] = write_parquet(metrics.coalesce(1), join_path(out_dir, "message_metrics"))
    finally:
        judged.unpersist()
    return paths


def message_ingestion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the raw-message ingestion and return the written per-source metrics."""
    out_dir = out_dir or new_run_dir(spark, "message_ingestion")
    paths = ingest_messages(spark, _messages(spark, data_dir), out_dir)
    return spark.read.parquet(paths["metrics"]).drop("processed_at")
