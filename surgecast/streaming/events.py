"""Valid events of several feeds as one stream, each distinct event passed on once."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgecast.operators.ingest import SOURCE, all_present
from surgecast.schemas import FEED_BY_SOURCE
from surgecast.session import join_path
from surgecast.streaming import firstseen
from surgecast.streaming.sources import read_stream


def run_event_stream(spark: SparkSession, feed_paths: dict[str, str], sources: tuple[str, ...],
                     handle: Callable[[DataFrame, int], None], run_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True, forget_after: str | None = None) -> StreamingQuery:
    """Start, or resume, a stream that hands each micro-batch's new valid events to ``handle``.

    Repeats are recognised over the whole stream, however late they come. Where micro-batches
    come in order of ``received_at``, ``forget_after`` bounds what must be remembered: a repeat
    has the ``received_at`` of its original, so rows received that long ago can't come again. ``handle`` gets the
    feeds' columns side by side, with the feed's name in ``_source``, and the number of the
    micro-batch. It must give the same result when a micro-batch is run again.
    """
    parts = []
    for source in sources:
        feed = FEED_BY_SOURCE[source]
        rows = read_stream(spark, feed_paths[feed.table], feed.schema, max_files_per_trigger)
        parts.append(rows.where(all_present(feed.required)).withColumn(SOURCE, F.lit(source)))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    if forget_after:
        events = events.withWatermark("received_at", forget_after)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            firstseen.check_batch_time(batch, join_path(run_dir, "batch_ts"), batch_id)
            handle(firstseen.new_keys(batch).select(*events.columns), batch_id)
        finally:
            batch.unpersist()

    writer = (firstseen.first_seen(events, events.columns).writeStream.foreachBatch(write).outputMode("update")
              .option("checkpointLocation", join_path(run_dir, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
