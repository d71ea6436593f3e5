"""Randomised checks of the window operators against straightforward Python loops."""

import datetime as dt
import math
import random

import pytest

from surgecast.operators import labels as L
from surgecast.operators import temporal as TF

UTC = dt.timezone.utc


def _cells(spark, series):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for z, (ems, ed) in series.items():
        for i, (a, b) in enumerate(zip(ems, ed)):
            rows.append((z, start + dt.timedelta(hours=6 * i), a, b))
    return spark.createDataFrame(rows, "zip_code string, window_start timestamp, ems_dispatch_count bigint, "
                                       "ed_admission_count bigint")


def _random_series(rnd, n_zips, n_windows):
    return {f"z{k}": ([rnd.choice([0, 0, 0, 1, 2, 5]) for _ in range(n_windows)],
                      [rnd.choice([0, 0, 1, 3]) for _ in range(n_windows)]) for k in range(n_zips)}


@pytest.mark.parametrize("seed", [5, 6])
def test_trailing_means_lags_and_velocity(spark, seed):
    rnd = random.Random(seed)
    series = _random_series(rnd, 3, 40)
    out = TF.temporal_features(_cells(spark, series), signals=[("ems_dispatch_count", "e")], long_frame=9,
                               short_frame=3)
    got = {(r.zip_code, r.window_start): r for r in out.collect()}
    start = dt.datetime(2024, 1, 1)
    for z, (ems, _) in series.items():
        for t in range(len(ems)):
            r = got[(z, start + dt.timedelta(hours=6 * t))]
            long_w = ems[max(0, t - 8): t + 1]
            short_w = ems[max(0, t - 2): t + 1]
            assert r.e_rolling_4w == pytest.approx(sum(long_w) / len(long_w))
            assert r.e_rolling_1w == pytest.approx(sum(short_w) / len(short_w))
            assert r.e_velocity == pytest.approx(sum(short_w) / len(short_w) - sum(long_w) / len(long_w))
            assert r.e_lag_1 == (ems[t - 1] if t >= 1 else 0)
            assert r.e_lag_4 == (ems[t - 4] if t >= 4 else 0)


def _python_labels(series, mode, h):
    allx = [a + 0.5 * b for ems, ed in series.values() for a, b in zip(ems, ed)]
    n = len(allx)
    g_mean = sum(allx) / n
    g_var = (n * sum(x * x for x in allx) - sum(allx) ** 2) / (n * (n - 1))
    out = {}
    for z, (ems, ed) in series.items():
        s = [a + 0.5 * b for a, b in zip(ems, ed)]
        for t in range(len(s)):
            if t >= 3:
                frame = s[max(0, t - 27): t + 1]
                k = len(frame)
                mean = sum(frame) / k
                var = (k * sum(x * x for x in frame) - sum(frame) ** 2) / (k * (k - 1))
            else:
                mean, var = g_mean, g_var
            sd = max(math.sqrt(max(var, 0.0)), 0.1)
            if mode == "lookback":
                total = sum(s[i] for i in range(max(1, t - h + 2), min(t + 1, len(s) - 1) + 1))
            else:
                total = sum(s[t + 1: t + h + 1]) if t + h < len(s) else None
            thr = max(mean * h + sd * 0.5 * math.sqrt(h), 0.5)
            out[(z, t)] = None if total is None else int(total > thr)
    return out


@pytest.mark.parametrize("mode", ["lookback", "forward"])
def test_surge_labels_against_loops(spark, mode):
    rnd = random.Random(9)
    series = _random_series(rnd, 3, 35)
    out = L.surge_labels(_cells(spark, series), mode=mode, horizons=((4, "t4"), (8, "t8"))).collect()
    start = dt.datetime(2024, 1, 1)
    for h, col in ((4, "t4"), (8, "t8")):
        expected = _python_labels(series, mode, h)
        for r in out:
            t = int((r.window_start - start).total_seconds() // 21600)
            assert getattr(r, col) == expected[(r.zip_code, t)], (mode, h, r.zip_code, t)
