"""Forward-looking models, with few and shallow trees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from surgecast.plans import surveillance
HOURS = {"24h": 24, "48h": 48, "72h": 72}


def test_features_do_not_use_later_windows(spark, small_dir):
    parts = surveillance.grid_parts(spark, small_dir)
    early = F.col("window_start") < F.lit("2023-02-10").cast("timestamp")
    names = ["naloxone_velocity_zscore", "naloxone_units_rolling_4w", "ems_dispatch_velocity", "neighbor_ems_avg"]
    whole = surveillance.feature_matrix(parts, "forward", [], causal=True).where(early)
    cut = surveillance.feature_matrix(parts, "forward", [], parts.cells.where(early), causal=True)
    whole, cut = ({(r.zip_code, r.window_start): tuple(r[n] for n in names) for r in df.select("zip_code", "window_start", *names).collect()}
                  for df in (whole, cut))
    assert whole.keys() == cut.keys() and len(cut) > 1000
    assert all(cut[k] == pytest.approx(whole[k]) for k in cut)
