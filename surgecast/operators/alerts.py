"""Surge alerts: cells whose overdose signal lies far above the zip's own recent level.

The signal is EMS calls plus half of the ED visits; it is kept doubled, as a whole number, so
that sums don't depend on their order. Only cells with events can raise an alert, so windows
without events are never made: they count as 0 in frames that range over window numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import window_start

FRAME_WINDOWS = 28
WARMUP_WINDOWS = 4
MIN_SD = 0.1
MIN_SIGNAL = 0.5
WIDTH_HOURS = 6
STEP_US = WIDTH_HOURS * 3_600_000_000
SIGNAL_WEIGHTS = {"EMS": 2, "ED": 1}  # doubled


def signal_cells(events: DataFrame, source_col: str) -> DataFrame:
    """Valid distinct events of both feeds -> ``doubled_signal`` of every zip and window with events."""
    weight = F.when(F.col(source_col) == "EMS", SIGNAL_WEIGHTS["EMS"]).otherwise(SIGNAL_WEIGHTS["ED"])
    return (events.groupBy("zip_code", window_start("timestamp", WIDTH_HOURS).alias("window_start"))
            .agg(F.sum(weight).alias("doubled_signal")))


def surge_alerts(cells: DataFrame, first_window: Column, k: float = 3.0) -> DataFrame:
    """Cells whose signal exceeds ``baseline + k * sd`` and 0.5.

    ``baseline`` and ``sd`` are the mean and sample standard deviation (0.1 at least) of the up
    to 28 windows before the cell's own, counted from ``first_window``. A zip's first four
    windows raise no alert.
    """
    number = ((F.unix_micros("window_start") - F.unix_micros(first_window)) / STEP_US).cast("long")
    before = Window.partitionBy("zip_code").orderBy("number").rangeBetween(-FRAME_WINDOWS, -1)
    x = F.col("doubled_signal")
    sums = cells.withColumn("number", number).withColumns({
        "s1": F.coalesce(F.sum(x).over(before), F.lit(0)), "s2": F.coalesce(F.sum(x * x).over(before), F.lit(0)),
        "n": F.least("number", F.lit(FRAME_WINDOWS))}).where(F.col("number") >= WARMUP_WINDOWS)
    variance = F.try_divide(F.col("n") * F.col("s2") - F.col("s1") * F.col("s1"), 4 * F.col("n") * (F.col("n") - 1))
    measured = sums.select("zip_code", "window_start", (x / 2).alias("signal"),
                           F.try_divide("s1", 2 * F.col("n")).alias("baseline"),
                           F.greatest(F.sqrt(variance), F.lit(MIN_SD)).alias("sd"))
    return measured.where(F.col("signal") > F.greatest(F.col("baseline") + k * F.col("sd"), F.lit(MIN_SIGNAL)))
