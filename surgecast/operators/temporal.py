"""Per-zip temporal features over the dense grid: trailing means, lags, velocity, z-score,
calendar and cyclical encodings.

All frames count rows, which measure time because the grid is dense. Trailing
means are differences of running sums (``sum`` over an unbounded-preceding frame
plus ``lag``), which Spark evaluates in O(1) per row instead of re-aggregating a
112-row frame for every row; for integer counts the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import hour_of_day, weekday_monday0

# Signals that get temporal features, with their output prefixes.
TEMPORAL_SIGNALS = (
    ("ems_dispatch_count", "ems_dispatch"),
    ("ed_admission_count", "ed_admission"),
    ("naloxone_units_total", "naloxone_units"),
    ("dea_seizure_count", "dea_seizure"),
)
LONG_FRAME = 112  # 4 weeks of 6-hour windows
SHORT_FRAME = 28  # 1 week of 6-hour windows
LAGS = (1, 4)


def zip_window(zip_col: str = "zip_code", time_col: str = "window_start"):
    return Window.partitionBy(zip_col).orderBy(time_col)


def _running(w) -> object:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_sum(x: str, rows: int, cum_col: str, w) -> Column:
    """Sum of the current row and ``rows - 1`` before it, from a running-sum column."""
    return F.col(cum_col) - F.coalesce(F.lag(cum_col, rows).over(w), F.lit(0))


def temporal_features(cells: DataFrame, signals=TEMPORAL_SIGNALS, long_frame: int = LONG_FRAME,
                      short_frame: int = SHORT_FRAME, lags=LAGS) -> DataFrame:
    """Adds ``<p>_rolling_4w``, ``<p>_rolling_1w``, ``<p>_lag_1``, ``<p>_lag_4`` and ``<p>_velocity``.

    Near a zip's start the means cover the windows that exist; lags default to 0.
    """
    w = zip_window()
    running = {f"_cum_{p}": F.sum(F.col(s)).over(_running(w)) for s, p in signals}
    running["_rn"] = F.row_number().over(w)
    df = cells.withColumns(running)
    out = {}
    for s, p in signals:
        cum = f"_cum_{p}"
        long_n = F.least(F.col("_rn"), F.lit(long_frame))
        short_n = F.least(F.col("_rn"), F.lit(short_frame))
        long_sum = trailing_sum(s, long_frame, cum, w)
        short_sum = trailing_sum(s, short_frame, cum, w)
        out[f"{p}_rolling_4w"] = long_sum.cast("double") / long_n.cast("double")
        out[f"{p}_rolling_1w"] = short_sum.cast("double") / short_n.cast("double")
        # Velocity as one exact ratio, so mathematically equal velocities compare equal.
        out[f"{p}_velocity"] = ((short_sum * long_n - long_sum * short_n).cast("double")
                                / (short_n * long_n).cast("double"))
        for lag in lags:
            out[f"{p}_lag_{lag}"] = F.lag(F.col(s), lag, 0).over(w)
    df = df.withColumns(out)
    return df.drop(*running.keys())


def temporal_feature_columns(signals=TEMPORAL_SIGNALS, lags=LAGS) -> list[str]:
    cols = []
    for _, p in signals:
        cols += [f"{p}_rolling_4w", f"{p}_rolling_1w"] + [f"{p}_lag_{lag}" for lag in lags] + [f"{p}_velocity"]
    return cols


def velocity_zscore(df: DataFrame, velocity_col: str = "naloxone_units_velocity",
                    out_col: str = "naloxone_velocity_zscore", causal: bool = False) -> DataFrame:
    """Standardise a velocity against the zip's whole history (or only the past when ``causal``).

    ``(v - mean) / (sample std + 1e-8)``; null when the zip has a single window.
    The whole-partition frame is computed once per zip, not per row.
    """
    if causal:
        w = _running(zip_window())
    else:
        w = Window.partitionBy("zip_code")
    v = F.col(velocity_col)
    return df.withColumn(out_col, (v - F.avg(v).over(w)) / (F.stddev_samp(v).over(w) + F.lit(1e-8)))


def calendar_features(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """hour_of_day, day_of_week (Monday = 0), is_weekend, is_night (20:00-05:59) and month, in UTC."""
    hour = hour_of_day(time_col)
    dow = weekday_monday0(time_col)
    return df.withColumns({
        "hour_of_day": hour,
        "day_of_week": dow,
        "is_weekend": (dow >= 5).cast("int"),
        "is_night": ((hour >= 20) | (hour < 6)).cast("int"),
        "month": F.month(time_col).cast("int"),
    })



def cyclical_time_features(df: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Sine and cosine of hour of day (period 24) and weekday (period 7, Monday = 0)."""
    h = hour_of_day(time_col)
    d = weekday_monday0(time_col)
    two_pi = 2 * math.pi
    return df.withColumns({
        "hour_sin": F.sin(F.lit(two_pi) * h / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(two_pi) * h / F.lit(24.0)),
        "dow_sin": F.sin(F.lit(two_pi) * d / F.lit(7.0)),
        "dow_cos": F.cos(F.lit(two_pi) * d / F.lit(7.0)),
    })
