"""Surge labels: an adaptive per-zip baseline and a horizon sum compared against it.

The overdose signal s = EMS dispatches + 0.5 x ED admissions is a multiple of 0.5,
so every sum is carried as an exact integer in half units (2s). Means and
variances are built from exact integer sums with one final division, so the
strict comparison against the threshold does not depend on summation order.

Two horizon modes:

* ``lookback`` -- the sum of rows max(1, t-h+2) .. t+1 of the zip (one row
  ahead, the current row and h-2 behind; it mostly looks back);
* ``forward`` -- the sum of the next h rows t+1 .. t+h, null when fewer remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.operators.temporal import zip_window

HORIZONS = ((4, "target_24h"), (8, "target_48h"), (12, "target_72h"))
BASELINE_FRAME = 28
WARMUP_ROWS = 4
MIN_STD = 0.1
MIN_THRESHOLD = 0.5
STD_FACTOR = 0.5


@dataclass(frozen=True)
class GlobalSignalStats:
    """Count and exact sums of 2s and (2s)^2 over every grid cell."""

    n: int
    s1: int
    s2: int

    @property
    def mean(self) -> float | None:
        return None if self.n == 0 else self.s1 / (2 * self.n)

    @property
    def var(self) -> float | None:
        if self.n < 2:
            return None
        return (self.n * self.s2 - self.s1 * self.s1) / (4 * self.n * (self.n - 1))


def half_signal(ems_col: str = "ems_dispatch_count", ed_col: str = "ed_admission_count"):
    """2 x (EMS + 0.5 x ED) as an exact integer."""
    return (F.lit(2) * F.col(ems_col) + F.col(ed_col)).cast("bigint")


def global_signal_stats(cells: DataFrame) -> GlobalSignalStats:
    x = half_signal()
    row = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("s1"), F.sum(x * x).alias("s2")).first()
    return GlobalSignalStats(int(row["n"]), int(row["s1"] or 0), int(row["s2"] or 0))


def surge_labels(cells: DataFrame, mode: str = "lookback", horizons=HORIZONS,
                 stats: GlobalSignalStats | None = None, causal: bool = False) -> DataFrame:
    """Adds one 0/1 target per horizon to a dense, zero-filled cell grid.

    ``causal`` replaces the warm-up fallback (statistics of the whole grid, which
    include future cells) with the zip's own rows so far.
    """
    if mode not in ("lookback", "forward"):
        raise ValueError("mode must be 'lookback' or 'forward'")
    stats = stats or global_signal_stats(cells)
    w = zip_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = cells.withColumn("_x", half_signal()).withColumns({
        "_c1": F.sum(F.col("_x")).over(running),
        "_c2": F.sum(F.col("_x") * F.col("_x")).over(running),
        "_rn": F.row_number().over(w),
        "_x0": F.first(F.col("_x")).over(running),
    })
    k = F.least(F.col("_rn"), F.lit(BASELINE_FRAME)).cast("bigint")
    sum1 = F.col("_c1") - F.coalesce(F.lag("_c1", BASELINE_FRAME).over(w), F.lit(0))
    sum2 = F.col("_c2") - F.coalesce(F.lag("_c2", BASELINE_FRAME).over(w), F.lit(0))
    local_mean = F.try_divide(sum1.cast("double"), (F.lit(2) * k).cast("double"))
    local_var = F.try_divide((k * sum2 - sum1 * sum1).cast("double"),
                             (F.lit(4) * k * (k - F.lit(1))).cast("double"))
    warm = F.col("_rn") >= WARMUP_ROWS
    if causal:
        fallback_mean, fallback_var = local_mean, local_var
    else:
        fallback_mean = F.lit(stats.mean).cast("double")
        fallback_var = F.lit(stats.var).cast("double")
    df = df.withColumns({
        "_mean": F.when(warm, local_mean).otherwise(fallback_mean),
        "_var": F.when(warm, local_var).otherwise(fallback_var),
        "_d": F.col("_c1") - F.col("_x0"),
    })
    sd = F.greatest(F.coalesce(F.sqrt(F.col("_var")), F.lit(MIN_STD)), F.lit(MIN_STD))
    df = df.withColumn("_sd", sd)
    targets = {}
    for h, name in horizons:
        if mode == "lookback":
            upper = F.coalesce(F.lead("_d", 1).over(w), F.col("_d"))
            lower = F.coalesce(F.lag("_d", h - 1).over(w), F.lit(0))
            total2 = upper - lower
        else:
            total2 = F.lead("_c1", h).over(w) - F.col("_c1")
        threshold = F.greatest(
            F.col("_mean") * F.lit(float(h)) + F.col("_sd") * F.lit(STD_FACTOR) * F.lit(math.sqrt(h)),
            F.lit(MIN_THRESHOLD))
        total = total2 / F.lit(2.0)
        targets[name] = F.when(total.isNotNull(), (total > threshold).cast("int"))
    return df.withColumns(targets).drop("_x", "_c1", "_c2", "_rn", "_x0", "_mean", "_var", "_d", "_sd")


def label_columns(horizons=HORIZONS) -> list[str]:
    return [name for _, name in horizons]
