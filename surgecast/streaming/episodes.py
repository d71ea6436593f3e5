"""Episodes of overdose deaths kept up to date while events stream in.

New deaths can only change episodes that lie within the gap of them. Those are merged with the
new deaths, and the stored episodes are corrected: a late death may extend one or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgecast.operators.episodes import EPISODE_SCHEMA, deaths, merge_episodes
from surgecast.session import join_path
from surgecast.streaming.corrections import current_results, write_corrections
from surgecast.streaming.events import run_event_stream

KEYS = ["zip_code", "first_death"]


def current_episodes(spark: SparkSession, run_dir: str) -> DataFrame:
    """The episodes over all events processed so far."""
    return current_results(spark, join_path(run_dir, "episodes"), EPISODE_SCHEMA, KEYS)


def run_episode_stream(spark: SparkSession, feed_paths: dict[str, str], zips: DataFrame, run_dir: str,
                       gap_hours: float = 12, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start, or resume, the stream that keeps the episodes below ``run_dir`` up to date."""
    gap, path = F.make_dt_interval(hours=F.lit(0), secs=F.lit(gap_hours * 3600)), join_path(run_dir, "episodes")

    def update(events: DataFrame, batch_id: int) -> None:
        new = deaths(events.join(zips.select("zip_code").distinct(), "zip_code", "left_semi"))
        span = new.groupBy("zip_code").agg(F.min("first_death").alias("from"), F.max("last_death").alias("to"))
        near = (F.col("last_death") + gap >= F.col("from")) & (F.col("first_death") <= F.col("to") + gap)
        old = current_results(spark, path, EPISODE_SCHEMA, KEYS, before=batch_id)
        old = old.join(span, "zip_code").where(near).drop("from", "to")
        write_corrections(old, merge_episodes(old.unionByName(new), gap), KEYS, path, batch_id)

    return run_event_stream(spark, feed_paths, ("EMS", "ED"), update, run_dir, max_files_per_trigger, available_now)
