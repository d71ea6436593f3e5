"""Streaming 6-hour EMS cell aggregates.

``stream_cell_counts`` -- exact: repeats are recognised over the whole stream by a
first-seen grouping of the full row (partially aggregated before its shuffle), no
row is dropped for lateness, and every micro-batch writes additive per-cell sums of
its newly seen rows into a folder keyed by batch id; the current value of a cell
combines all partial sums. The result after all input equals the batch aggregation.

``watermarked_cell_counts`` -- bounded state: an event-time watermark lets Spark
drop repeat and aggregation state for old windows, finalise each window once the
watermark passes it (append mode, Parquet sink with exactly-once file commits),
and drop rows that arrive later than the watermark delay. Dropped rows are
reported by Spark in the query progress (``numRowsDroppedByWatermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators.ingest import all_present
from surgecast.schemas import EMS_RUNS, FEED_BY_SOURCE
from surgecast.session import join_path
from surgecast.streaming.feeds import _read_or_empty
from surgecast.streaming import firstseen as FS
from surgecast.streaming.sources import batch_path, read_stream

CELL_SCHEMA = ("zip_code string, window_start timestamp, ems_dispatch_count bigint, ems_naloxone_rate double, "
               "ems_fatal_count bigint, ems_avg_response_time double")
PARTIAL_SCHEMA = ("zip_code string, window_start timestamp, n bigint, naloxone bigint, fatal bigint, "
                  "response_sum decimal(38,18), response_n bigint, batch_id int")
# Response times are summed as decimals, which add exactly in any order, so the mean
# does not depend on how rows were split into micro-batches.
_EXACT = "decimal(38,18)"


def _partials(valid: DataFrame, width_hours: int) -> DataFrame:
    """Additive per-cell sums of valid distinct events."""
    return valid.groupBy("zip_code", F.window("timestamp", f"{width_hours} hours").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("naloxone_administered").cast("int")).cast("bigint").alias("naloxone"),
        F.count_if(F.col("outcome") == "fatal").cast("bigint").alias("fatal"),
        F.sum(F.col("response_time_min").cast(_EXACT)).alias("response_sum"),
        F.count("response_time_min").alias("response_n"))


def _finish(partials: DataFrame) -> DataFrame:
    """Combine additive partials into the cell aggregates."""
    agg = partials.groupBy("zip_code", "window_start").agg(
        F.sum("n").alias("n"), F.sum("naloxone").alias("naloxone"), F.sum("fatal").alias("fatal"),
        F.sum("response_sum").alias("response_sum"), F.sum("response_n").alias("response_n"))
    return agg.select(
        "zip_code", "window_start", F.col("n").cast("bigint").alias("ems_dispatch_count"),
        (F.col("naloxone").cast("double") / F.col("n")).alias("ems_naloxone_rate"),
        F.col("fatal").cast("bigint").alias("ems_fatal_count"),
        F.when(F.col("response_n") > 0, F.col("response_sum").cast("double") / F.col("response_n"))
        .alias("ems_avg_response_time"))


def batch_cell_counts(ems: DataFrame, width_hours: int = 6) -> DataFrame:
    """The same aggregation over a static table (for comparison and backfills)."""
    contract = FEED_BY_SOURCE["EMS"]
    valid = ems.select(*contract.columns).where(all_present(contract.required)).dropDuplicates()
    return _finish(_partials(valid, width_hours))


def run_cell_count_stream(spark: SparkSession, ems_path: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, width_hours: int = 6,
                          available_now: bool = True):
    """Valid EMS rows -> first-seen grouping over the full row -> per-batch partial sums
    of the rows seen for the first time, written into folders keyed by batch id."""
    contract = FEED_BY_SOURCE["EMS"]
    stream = read_stream(spark, ems_path, EMS_RUNS, max_files_per_trigger)
    valid = stream.select(*contract.columns).where(all_present(contract.required))
    grouped = FS.first_seen(valid, contract.columns)
    root = join_path(out_dir, "cell_partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            FS.check_batch_time(batch, join_path(out_dir, "batch_ts"), batch_id)
            _partials(FS.new_keys(batch), width_hours).write.mode("overwrite").parquet(batch_path(root, batch_id))
        finally:
            batch.unpersist()

    writer = (grouped.writeStream.foreachBatch(write).outputMode("update")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cell aggregates over everything the stream has processed so far."""
    partials = _read_or_empty(spark, join_path(out_dir, "cell_partials"), PARTIAL_SCHEMA)
    return _finish(partials)


def run_watermarked_stream(spark: SparkSession, ems_path: str, out_path: str, checkpoint: str,
                           delay: str = "2 days", max_files_per_trigger: int | None = None,
                           width_hours: int = 6, available_now: bool = True):
    contract = FEED_BY_SOURCE["EMS"]
    stream = read_stream(spark, ems_path, EMS_RUNS, max_files_per_trigger).where(F.col("timestamp").isNotNull())
    valid = (stream.withWatermark("timestamp", delay)
             .select(*contract.columns).where(all_present(contract.required)).dropDuplicates())
    counts = (valid.groupBy("zip_code", F.window("timestamp", f"{width_hours} hours").alias("w"))
              .agg(F.count(F.lit(1)).alias("ems_dispatch_count"),
                   F.count_if(F.col("outcome") == "fatal").cast("bigint").alias("ems_fatal_count"))
              .select("zip_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ems_dispatch_count", "ems_fatal_count"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
