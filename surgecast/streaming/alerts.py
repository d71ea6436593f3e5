"""Surge alerts kept up to date while events stream in.

Each micro-batch adds the signal of its new events to the stored cells. An event changes its
own window and the baselines of the next 28, so alerts are worked out again for that range of
the zips that have new events, from the stored cells around it. Late events may thereby add,
change or withdraw alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgecast.functions.columns import window_start
from surgecast.operators import alerts as A
from surgecast.operators.ingest import SOURCE
from surgecast.session import join_path
from surgecast.streaming.corrections import current_results, write_corrections
from surgecast.streaming.events import run_event_stream
from surgecast.streaming.sources import batch_path

ALERT_SCHEMA = "zip_code string, window_start timestamp, signal double, baseline double, sd double"
KEYS = ["zip_code", "window_start"]


def current_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The alerts over all events processed so far."""
    return current_results(spark, join_path(run_dir, "alerts"), ALERT_SCHEMA, KEYS)


def _update_alerts(zips: DataFrame, run_dir: str, k: float):
    cells_path, first_path = join_path(run_dir, "cells"), join_path(run_dir, "first_window")
    spark, reach = zips.sparkSession, F.expr(f"INTERVAL {A.FRAME_WINDOWS * A.WIDTH_HOURS} HOURS")

    def update(events: DataFrame, batch_id: int) -> None:
        first = events.agg(F.min(window_start("timestamp", A.WIDTH_HOURS)).alias("first_window"))
        first.write.mode("overwrite").parquet(batch_path(first_path, batch_id))
        monitored = events.join(zips.select("zip_code").distinct(), "zip_code", "left_semi")
        A.signal_cells(monitored, SOURCE).write.mode("overwrite").parquet(batch_path(cells_path, batch_id))

        known = spark.read.parquet(first_path).where(F.col("batch_id") <= batch_id)
        starts = known.agg(F.min("first_window").alias("now"),
                           F.min(F.when(F.col("batch_id") < batch_id, F.col("first_window"))).alias("before")).first()
        if starts.now is None:
            return
        cells = spark.read.parquet(cells_path).where(F.col("batch_id") <= batch_id)
        touched = (cells.where(F.col("batch_id") == batch_id).groupBy("zip_code")
                   .agg(F.min("window_start").alias("from"), F.max("window_start").alias("to")))
        if starts.before is not None and starts.now < starts.before:
            # More windows now precede the old first ones, in every zip.
            old = F.lit(starts.before)
            touched = (touched.unionByName(cells.select("zip_code", old.alias("from"), old.alias("to")).distinct())
                       .groupBy("zip_code").agg(F.min("from").alias("from"), F.max("to").alias("to")))
        earliest = touched.agg(F.min("from")).first()[0]
        if earliest is None:
            write_corrections(*[spark.createDataFrame([], ALERT_SCHEMA)] * 2, KEYS, join_path(run_dir, "alerts"), batch_id)
            return
        near = F.col("window_start").between(F.col("from") - reach, F.col("to") + reach)
        around = (cells.where(F.col("window_start") >= F.lit(earliest) - reach).groupBy(*KEYS)
                  .agg(F.sum("doubled_signal").alias("doubled_signal")).join(touched, "zip_code").where(near))
        changing = F.col("window_start").between(F.col("from"), F.col("to") + reach)

        def in_range(alerts: DataFrame) -> DataFrame:
            return alerts.join(touched, "zip_code").where(changing).drop("from", "to")

        old = current_results(spark, join_path(run_dir, "alerts"), ALERT_SCHEMA, KEYS, before=batch_id)
        new = A.surge_alerts(around.drop("from", "to"), F.lit(starts.now), k)
        write_corrections(in_range(old), in_range(new), KEYS, join_path(run_dir, "alerts"), batch_id)

    return update


def run_alert_stream(spark: SparkSession, feed_paths: dict[str, str], zips: DataFrame, run_dir: str, k: float = 3.0,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start, or resume, the stream that keeps the alerts below ``run_dir`` up to date."""
    return run_event_stream(spark, feed_paths, ("EMS", "ED"), _update_alerts(zips, run_dir, k), run_dir,
                            max_files_per_trigger, available_now)
