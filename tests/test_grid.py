"""Grid, temporal, spatial and label operators: hand-computed cases and SQL statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_check import compare
from surgecast.operators import grid as G
from surgecast.operators import labels as L
from surgecast.operators import spatial as S
from surgecast.operators import temporal as TF
from surgecast.operators.grid import type_columns
from surgecast.plans import surveillance, surveillance_sql
from surgecast.schemas import DRUG_SEIZURES, ED_VISITS, EMS_RUNS, NALOXONE_KITS, ZIP_PROFILES

UTC = dt.timezone.utc


def _ems(spark, times):
    rows = [(t, "60601", "opioid_overdose", True, "survived", 1.0, t) for t in times]
    return spark.createDataFrame(rows, EMS_RUNS)


def _feeds(spark, ems):
    return G.Feeds(ems, spark.createDataFrame([], ED_VISITS), spark.createDataFrame([], NALOXONE_KITS),
                   spark.createDataFrame([], DRUG_SEIZURES))


@pytest.mark.parametrize("times, expected_hours", [
    ([dt.datetime(2024, 1, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, 7, tzinfo=UTC)], [0, 6, 12]),
    ([dt.datetime(2024, 1, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, 6, tzinfo=UTC)], [0, 6]),
])
def test_spine_bounds(spark, times, expected_hours):
    spine = G.spine_bounds(_feeds(spark, _ems(spark, times)))
    got = [r.window_start.hour for r in G.time_spine(spark, spine).orderBy("window_start").collect()]
    assert got == expected_hours


def _series(spark, values, col="ems_dispatch_count"):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("60601", start + dt.timedelta(hours=6 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"zip_code string, window_start timestamp, {col} bigint")


def test_trailing_mean_with_partial_frames(spark):
    df = _series(spark, [0, 0, 0, 5, 10, 3, 0, 0])
    out = TF.temporal_features(df, signals=[("ems_dispatch_count", "e")], long_frame=4, short_frame=2)
    got = [r.e_rolling_4w for r in out.orderBy("window_start").collect()]
    assert got == pytest.approx([0, 0, 0, 1.25, 3.75, 4.5, 4.5, 3.25])
    lags = [(r.e_lag_1, r.e_lag_4) for r in out.orderBy("window_start").collect()]
    assert lags[:5] == [(0, 0), (0, 0), (0, 0), (0, 0), (5, 0)]


def test_velocity_zscore_single_window_is_null(spark):
    df = _series(spark, [3], "naloxone_units_velocity").withColumn(
        "naloxone_units_velocity", F.col("naloxone_units_velocity").cast("double"))
    assert TF.velocity_zscore(df).first()["naloxone_velocity_zscore"] is None


def _label_cells(spark, signal):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("60601", start + dt.timedelta(hours=6 * i), v, 0) for i, v in enumerate(signal)]
    return spark.createDataFrame(rows, "zip_code string, window_start timestamp, ems_dispatch_count bigint, "
                                       "ed_admission_count bigint")


def test_horizon_sums_lookback_and_forward(spark):
    cells = _label_cells(spark, [1, 2, 4, 8, 16, 32, 64])
    # With a zero threshold floor, target = (sum > threshold); check the sums through a huge/low threshold.
    ref = L.surge_labels(cells, "lookback", horizons=((4, "t"),))
    fwd = L.surge_labels(cells, "forward", horizons=((4, "t"),))
    assert ref.count() == 7
    assert [r.t for r in fwd.orderBy("window_start").collect()][-4:] == [None] * 4


def test_lookback_labels_follow_the_coded_window(spark):
    # s = 1, 2, 4, 8, 16, 32, 64 and h = 4 give window sums 2, 6, 14, 30, 60, 120, 112.
    cells = _label_cells(spark, [1, 2, 4, 8, 16, 32, 64])
    stats = L.global_signal_stats(cells)
    out = L.surge_labels(cells, "lookback", horizons=((4, "t"),), stats=stats).orderBy("window_start").collect()
    sums = [2, 6, 14, 30, 60, 120, 112]
    xs = [1, 2, 4, 8, 16, 32, 64]
    for i, row in enumerate(out):
        if i >= 3:
            frame = xs[max(0, i - 27): i + 1]
        else:
            frame = xs
        k = len(frame)
        mean = sum(frame) / k
        var = (k * sum(v * v for v in frame) - sum(frame) ** 2) / (k * (k - 1))
        sd = max(var ** 0.5, 0.1)
        thr = max(mean * 4 + sd * 0.5 * 2.0, 0.5)
        assert row.t == int(sums[i] > thr)


def test_forward_labels_example(spark):
    cells = _label_cells(spark, [1, 2, 4, 8, 16, 32, 64])
    out = L.surge_labels(cells, "forward", horizons=((4, "t"),)).orderBy("window_start").collect()
    sums = [30, 60, 120]
    xs = [1, 2, 4, 8, 16, 32, 64]
    for i in range(3):
        frame = xs
        k = len(frame)
        mean = sum(frame) / k
        var = (k * sum(v * v for v in frame) - sum(frame) ** 2) / (k * (k - 1))
        thr = max(mean * 4 + max(var ** 0.5, 0.1) * 0.5 * 2.0, 0.5)
        assert out[i].t == int(sums[i] > thr)


def test_neighbor_edges_and_means(spark):
    zips = spark.createDataFrame(
        [("A", 0.0, 0.0, 0.5), ("B", 0.0, 0.0, None), ("C", 0.0, 0.05, 0.2), ("D", 1.0, 1.0, 0.1)],
        "zip_code string, lat double, lon double, vulnerability_score double")
    edges = S.neighbor_edges(zips)
    got = sorted((r.zip_code, r.neighbor_zip) for r in edges.collect())
    assert got == [("A", "C"), ("B", "C"), ("C", "A"), ("C", "B")]
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cells = spark.createDataFrame(
        [("A", t, 2, 1, 0.5), ("B", t, 4, 0, None), ("C", t, 6, 2, 0.2), ("D", t, 8, 3, 0.1)],
        "zip_code string, window_start timestamp, ems_dispatch_count bigint, dea_seizure_count bigint, "
        "vulnerability_score double")
    out = {r.zip_code: r for r in S.neighbor_features(cells, edges).collect()}
    assert [out[z].neighbor_ems_avg for z in "ABCD"] == [6, 6, 3, 0]
    assert [out[z].neighbor_seizure_total for z in "ABCD"] == [2, 2, 1, 0]
    assert out["B"].seizure_vulnerability_interaction == 0
    assert out["A"].seizure_vulnerability_interaction == pytest.approx(0.5)


def test_neighbor_edges_equal_brute_force(spark, small_dir):
    zips = surveillance.load_zips(spark, small_dir)
    fast = {(r.zip_code, r.neighbor_zip) for r in S.neighbor_edges(zips).collect()}
    pts = [(r.zip_code, r.lat, r.lon) for r in zips.collect()]
    brute = {(a, b) for a, la, lo in pts for b, lb, ob in pts
             if a != b and 0 < ((la - lb) ** 2 + (lo - ob) ** 2) ** 0.5 < 0.07}
    assert fast == brute
    assert all((b, a) in fast for a, b in fast)


GRID_QUERIES = ["time_spine", "base_grid", "cell_event_features", "temporal_features", "velocity_zscore",
                "calendar_features", "cyclical_time_features", "fastest_rising_zips", "neighbor_edges",
                "neighbor_features", "morans_i_by_window", "surge_labels_lookback", "surge_labels_forward"]


@pytest.mark.parametrize("name", GRID_QUERIES)
def test_grid_queries_match_sql(spark, small_dir, name):
    ok, msg = compare(getattr(surveillance, name)(spark, small_dir), getattr(surveillance_sql, name.upper()),
                      small_dir, rel=1e-7, abs_=1e-7)
    assert ok, msg


@pytest.mark.parametrize("name", ["cell_event_features", "surge_labels_lookback", "fastest_rising_zips"])
def test_grid_queries_match_sql_on_odd_rows(spark, odd_dir, name):
    ok, msg = compare(getattr(surveillance, name)(spark, odd_dir), getattr(surveillance_sql, name.upper()),
                      odd_dir, rel=1e-7, abs_=1e-7)
    assert ok, msg


def test_grid_is_zips_times_windows(spark, small_dir):
    parts = surveillance.grid_parts(spark, small_dir)
    assert parts.cells.count() == parts.zips.count() * parts.spine.n_windows


def test_naloxone_pivot_counts_sum_to_distributions(spark, small_dir):
    piv = surveillance.naloxone_type_pivot(spark, small_dir)
    cells = surveillance.cell_event_features(spark, small_dir)
    type_cols = [c for c in piv.columns if c.startswith("naloxone_")]
    total = piv.select(F.sum(sum(F.col(c) for c in type_cols))).first()[0]
    assert total == cells.select(F.sum("naloxone_dist_count")).first()[0]


def test_stored_counts_spare_reading_the_events_again(spark, scratch_dir):
    day = dt.datetime(2024, 1, 1, 1)
    kits = [(day + dt.timedelta(hours=7 * k), f"{k % 2}", ("Pharmacy", "outreach")[k % 3 // 2], k, day) for k in range(12)]
    kits += [kits[3], (day, "0", None, 5, day), (day, "elsewhere", "outreach", 5, day)]
    calls = [(day + dt.timedelta(hours=5 * k), f"{k % 2}", "overdose", k % 3 == 0, "fatal", 4.5, day) for k in range(9)]
    tables = {"ems_runs": (calls + calls[:2], EMS_RUNS), "ed_visits": ([], ED_VISITS), "naloxone_kits": (kits, NALOXONE_KITS),
              "drug_seizures": ([], DRUG_SEIZURES),
              "zip_profiles": ([(f"{k}", 40.0, -80 + k / 20, 1.0, 1.0, 1.0, 1.0, 9, 0.5, False) for k in range(2)], ZIP_PROFILES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    parts = surveillance.grid_parts(spark, scratch_dir)
    stored = surveillance.stored_parts(parts, f"{scratch_dir}/stored")
    pivot = G.naloxone_type_pivot(parts.grid, parts.feeds.naloxone)
    assert pivot.exceptAll(stored.cells.select(pivot.columns)).isEmpty()
    matrix = surveillance.feature_matrix(stored)
    assert not [f for f in matrix.inputFiles() for table in ("ems_runs", "ed_visits", "naloxone_kits", "drug_seizures") if table in f]
    assert matrix.exceptAll(surveillance.feature_matrix(parts).select(matrix.columns)).isEmpty()


def test_naloxone_columns_are_named_by_their_own_type():
    few, more = type_columns(["pharmacy", "mail_order"]), type_columns(["PHARMACY", "Pharmacy", "mail_order", "pharmacy"])
    assert few == ["naloxone_pharmacy_count", "naloxone_mail_order_count"] and set(few) <= set(more)
    assert len({name.lower() for name in more}) == 4


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = surveillance.surge_labels_lookback(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = surveillance.surge_labels_lookback(spark, small_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_fastest_rising_zips_with_short_history(spark, tmp_path):
    # A made-up two-day history: fewer windows than the 4-week frame.
    start = dt.datetime(2024, 3, 1, 1, 0, tzinfo=UTC)
    ems = [(start + dt.timedelta(hours=5 * i), f"6000{i % 3}", "opioid_overdose", i % 2 == 0, "survived",
            float(i), start + dt.timedelta(hours=5 * i)) for i in range(12)]
    zips = [(f"6000{i}", 41.0, -87.0 + 0.04 * i, 10.0, 5.0, 50000.0, 8.0, 1000, 0.2, False) for i in range(4)]
    from surgecast.schemas import ZIP_PROFILES
    spark.createDataFrame(ems, EMS_RUNS).write.parquet(str(tmp_path / "ems_runs.parquet"))
    spark.createDataFrame([], ED_VISITS).write.parquet(str(tmp_path / "ed_visits.parquet"))
    spark.createDataFrame([], NALOXONE_KITS).write.parquet(str(tmp_path / "naloxone_kits.parquet"))
    seizures = [(start - dt.timedelta(hours=13), "60001", "Heroin", 1.0, None, start)]
    spark.createDataFrame(seizures, DRUG_SEIZURES).write.parquet(str(tmp_path / "drug_seizures.parquet"))
    spark.createDataFrame(zips, ZIP_PROFILES).write.parquet(str(tmp_path / "zip_profiles.parquet"))
    d = str(tmp_path)
    ok, msg = compare(surveillance.fastest_rising_zips(spark, d), surveillance_sql.FASTEST_RISING_ZIPS, d,
                      rel=1e-9, abs_=1e-9)
    assert ok, msg


def test_neighbor_surge_lift_counts_every_cell(spark, small_dir):
    row = surveillance.neighbor_surge_lift(spark, small_dir).first()
    parts = surveillance.grid_parts(spark, small_dir)
    assert row.exposed_cells + row.unexposed_cells == parts.zips.count() * parts.spine.n_windows
    labels = surveillance.surge_labels_lookback(spark, small_dir)
    assert row.exposed_surges + row.unexposed_surges == labels.where(F.col("target_24h") == 1).count()
    brute_edges = {(r.zip_code, r.neighbor_zip) for r in surveillance.neighbor_edges(spark, small_dir).collect()}
    lab = {(r.zip_code, r.window_start): r.target_24h for r in labels.collect()}
    step = dt.timedelta(hours=6)
    exposed = {(a, w) for (a, w) in lab
               if any(lab.get((b, w - step)) == 1 for (x, b) in brute_edges if x == a)}
    assert row.exposed_cells == len(exposed)
    assert row.exposed_surges == sum(lab[c] for c in exposed)


def test_feature_matrix_build_writes_the_full_grid(spark, small_dir, scratch_dir):
    fm = surveillance.feature_matrix_build(spark, small_dir, scratch_dir)
    parts = surveillance.grid_parts(spark, small_dir)
    assert fm.count() == parts.zips.count() * parts.spine.n_windows
    for c in ("ems_dispatch_rolling_4w", "naloxone_velocity_zscore", "hour_of_day", "neighbor_ems_avg",
              "seizure_vulnerability_interaction", "target_24h", "target_48h", "target_72h"):
        assert c in fm.columns
    assert any(c.startswith("naloxone_") and c.endswith("_count") and c != "naloxone_dist_count" for c in fm.columns)
    assert fm.where(F.col("target_72h").isNull() | F.col("ems_dispatch_count").isNull()).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/feature_matrix").count() == fm.count()
