"""EMS calls matched with ED visits while both stream in, without remembering events for ever.

Micro-batches come in order of ``received_at``, and events received more than 14 days late are
ignored. So once rows of some moment have been received, all events over 14 days older are
there, and calls whose six hours ended before that are settled: their result is stored, and
neither they nor their visits are read again. Calls after that are matched when results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgecast.operators.ingest import SOURCE
from surgecast.operators.timeline import HOUR_US
from surgecast.plans.responses import CONFIRMATION_HOURS, confirmed_calls
from surgecast.session import join_path
from surgecast.streaming.events import run_event_stream
from surgecast.streaming.feeds import _read_or_empty
from surgecast.streaming.sources import batch_path

LATEST_DAYS = 14
DAY_US = 24 * HOUR_US
CALL_COLUMNS = ("zip_code", "at", "event_type", "outcome")
EVENTS = f"zip_code string, at long, event_type string, outcome string, {SOURCE} string, batch_id int"
SETTLED = "zip_code string, at long, event_type string, outcome string, ed_visits bigint, minutes_to_ed double"


def in_time(events: DataFrame) -> DataFrame:
    """Events that were received at most 14 days after they happened."""
    return events.where(F.col("received_at") <= F.col("timestamp") + F.expr(f"INTERVAL {LATEST_DAYS} DAYS"))


def _matched(events: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Results of the calls from ``start`` to before ``end``; files with other times only are skipped."""
    events = events.where(F.col("at") >= start)
    calls = events.where(F.col(SOURCE) == "EMS")
    if end is not None:
        events = events.where(F.col("at") <= end + CONFIRMATION_HOURS * HOUR_US)
        calls = calls.where(F.col("at") < end)
    return confirmed_calls(calls.select(*CALL_COLUMNS), events.where(F.col(SOURCE) == "ED").select("zip_code", "at"))


def _settled_until(spark: SparkSession, run_dir: str, before: int | None = None) -> int:
    """All calls before this moment are settled, in microseconds."""
    marks = _read_or_empty(spark, join_path(run_dir, "settled_until"), "until long, batch_id int", keep_batch_id=True)
    if before is not None:
        marks = marks.where(F.col("batch_id") < before)
    until = marks.agg(F.max("until")).first()[0]
    return -(2**60) if until is None else until


def current_confirmations(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every EMS call so far with the ED visits that confirm it."""
    settled = _read_or_empty(spark, join_path(run_dir, "settled"), SETTLED)
    events = spark.read.schema(EVENTS).parquet(join_path(run_dir, "events"))
    found = settled.unionByName(_matched(events, _settled_until(spark, run_dir)))
    return found.select("zip_code", F.timestamp_micros("at").alias("timestamp"), "event_type", "outcome", "ed_visits",
                        "minutes_to_ed")


def run_confirmation_stream(spark: SparkSession, feed_paths: dict[str, str], zips: DataFrame, run_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start, or resume, the stream that settles calls below ``run_dir``."""
    events_path = join_path(run_dir, "events")

    def update(events: DataFrame, batch_id: int) -> None:
        kept = in_time(events).join(zips.select("zip_code").distinct(), "zip_code", "left_semi")
        (kept.select("zip_code", F.unix_micros("timestamp").alias("at"), "event_type", "outcome", SOURCE)
         .repartitionByRange("at").write.mode("overwrite").parquet(batch_path(events_path, batch_id)))
        start, received = _settled_until(spark, run_dir, batch_id), events.agg(F.max(F.unix_micros("received_at"))).first()[0]
        end = start
        if received is not None:  # whole days at a time, so that few micro-batches settle anything
            end = max(start, (received - LATEST_DAYS * DAY_US - CONFIRMATION_HOURS * HOUR_US) // DAY_US * DAY_US)
        if end > start:
            known = spark.read.schema(EVENTS).parquet(events_path).where(F.col("batch_id") <= batch_id)
            _matched(known, start, end).write.mode("overwrite").parquet(batch_path(join_path(run_dir, "settled"), batch_id))
        (spark.createDataFrame([(end,)], "until long").write.mode("overwrite")
         .parquet(batch_path(join_path(run_dir, "settled_until"), batch_id)))

    return run_event_stream(spark, feed_paths, ("EMS", "ED"), update, run_dir, max_files_per_trigger, available_now,
                            forget_after="1 hour")
