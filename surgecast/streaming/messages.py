"""Restartable streaming validation of the raw JSON message topic.

Messages are grouped by (source, payload) in a first-seen streaming aggregation
(see ``firstseen``) whose checkpointed state has no time limit, so a redelivery is
recognised however late it arrives; copies are combined before the shuffle. Each
micro-batch judges the messages it sees for the first time and writes typed
valid rows per feed, rejects and verdict counts into folders keyed by batch id.
A row is written once. Where copies come in later micro-batches, the smallest msg_id and
earliest receive time are stored beside the rows, and ``stored_rows`` and
``stored_rejects`` put them in place.
A second query keeps running totals of messages received per source.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators import messages as M
from surgecast.schemas import FEED_BY_SOURCE, FEED_MESSAGES, FEEDS
from surgecast.session import join_path
from surgecast.streaming.feeds import _read_or_empty
from surgecast.streaming import firstseen as FS
from surgecast.streaming.sources import batch_path, read_stream

REJECT_SCHEMA = "msg_id bigint, payload string, received_at timestamp, _error string, _source string"


MESSAGE = "_message"  # names a distinct message in the stored rows


def _judge(new_messages: DataFrame) -> DataFrame:
    return (new_messages.withColumn(M.VARIANT, F.try_parse_json("payload"))
            .withColumn("verdict", M.verdict()).drop(M.VARIANT))


def _write_outputs(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            FS.check_batch_time(grouped, join_path(out_dir, "batch_ts"), batch_id)
            rows = grouped.withColumn(MESSAGE, F.md5(F.to_json(F.struct("source", "payload"))))
            (rows.where(F.col(FS.FIRST) < F.col(FS.LAST)).select(MESSAGE, "msg_id", "received_at")
             .write.mode("overwrite").parquet(batch_path(join_path(out_dir, "later_copies"), batch_id)))
            judged = _judge(FS.new_keys(rows)).persist(StorageLevel.MEMORY_AND_DISK)
            for f in FEEDS:
                M.typed_rows(judged, f.source, MESSAGE).write.mode("overwrite").parquet(
                    batch_path(join_path(out_dir, "valid", f.table), batch_id))
            M.message_rejects(judged, MESSAGE).write.mode("overwrite").parquet(
                batch_path(join_path(out_dir, "rejects"), batch_id))
            (judged.groupBy("source").agg(F.count_if(F.col("verdict") == "OK").alias("valid"),
                                          F.count_if(F.col("verdict") != "OK").alias("dead_letter"))
             .write.mode("overwrite").parquet(batch_path(join_path(out_dir, "verdict_counts"), batch_id)))
            judged.unpersist()
        finally:
            grouped.unpersist()
    return write


def _write_arrival_totals(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(join_path(out_dir, "arrivals"), batch_id))
    return write


def run_message_stream(spark: SparkSession, messages_path: str, out_dir: str, checkpoint_root: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the first-seen query and the running arrival counts."""
    stream = read_stream(spark, messages_path, FEED_MESSAGES, max_files_per_trigger)
    grouped = FS.first_seen(stream, ["source", "payload"], F.min("msg_id").alias("msg_id"),
                            F.min("received_at").alias("received_at"))
    arrivals = stream.groupBy("source").agg(F.count(F.lit(1)).alias("received"))
    handles = []
    for name, df, fn, mode in (("dedup", grouped, _write_outputs(out_dir), "update"),
                               ("arrivals", arrivals, _write_arrival_totals(out_dir), "complete")):
        writer = (df.writeStream.foreachBatch(fn).outputMode(mode)
                  .option("checkpointLocation", join_path(checkpoint_root, name)))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        handles.append(writer.start())
    return handles


def _with_later_copies(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """The rows with the least msg_id and receive time of all copies so far."""
    copies = (_read_or_empty(spark, join_path(out_dir, "later_copies"), f"{MESSAGE} string, msg_id bigint, received_at timestamp")
               .groupBy(MESSAGE).agg(F.min("msg_id").alias("_least_msg_id"), F.min("received_at").alias("_least_received_at")))
    joined = rows.join(copies, MESSAGE, "left")
    least = {c: F.least(c, f"_least_{c}") for c in ("msg_id", "received_at") if c in rows.columns}
    return joined.withColumns(least).select(*[c for c in rows.columns if c != MESSAGE])


def stored_rows(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """The typed valid rows of one feed so far, equal to those of the batch job."""
    feed = FEED_BY_SOURCE[source]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed.schema.fields)
    rows = _read_or_empty(spark, join_path(out_dir, "valid", feed.table), f"{fields}, {MESSAGE} string")
    return _with_later_copies(spark, rows, out_dir)


def stored_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected messages so far, equal to those of the batch job."""
    rows = _read_or_empty(spark, join_path(out_dir, "rejects"), f"{REJECT_SCHEMA}, {MESSAGE} string")
    return _with_later_copies(spark, rows, out_dir)


def message_stream_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-source metrics (null source is its own group) over everything processed so far."""
    arrivals = _read_or_empty(spark, join_path(out_dir, "arrivals"), "source string, received bigint, batch_id int",
                              keep_batch_id=True)
    counts = _read_or_empty(spark, join_path(out_dir, "verdict_counts"),
                            "source string, valid bigint, dead_letter bigint")
    latest = arrivals.select(F.max("batch_id")).scalar()
    received = arrivals.where(F.col("batch_id") == latest).select("source", F.col("received").alias("total_received"))
    judged = counts.groupBy("source").agg(F.sum("valid").alias("valid"), F.sum("dead_letter").alias("dead_letter"))
    m = received.join(judged, received["source"].eqNullSafe(judged["source"]), "left").select(
        received["source"], "total_received", "valid", "dead_letter")
    total = F.col("total_received").cast("bigint")
    v = F.coalesce(F.col("valid"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("dead_letter"), F.lit(0)).cast("bigint")
    return m.select("source", total.alias("total_received"), v.alias("valid"), d.alias("dead_letter"),
                    (total - v - d).alias("duplicates"),
                    (v / F.greatest(total, F.lit(1))).cast("double").alias("completeness"))


