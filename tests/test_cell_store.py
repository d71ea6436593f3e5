"""Late events added to stored features, against a full rebuild. All events are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from surgecast.operators import grid as G
from surgecast.plans import cell_store, surveillance
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.schemas import DRUG_SEIZURES, ED_VISITS, EMS_RUNS, NALOXONE_KITS, ZIP_PROFILES

UTC = dt.timezone.utc


def same_cells(got, expected):
    got, expected = ({(r.zip_code, r.window_start): tuple(r)[2:] for r in df.select(*G.CELL, *G.EVENT_FEATURE_COLUMNS).collect()}
                     for df in (got, expected))
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def feeds_of(spark, ems):
    return G.Feeds(spark.createDataFrame(ems, EMS_RUNS), spark.createDataFrame([], ED_VISITS),
                   spark.createDataFrame([], NALOXONE_KITS), spark.createDataFrame([], DRUG_SEIZURES))


def ems(month, day, zip_code="60001", minutes=5.0):
    t = dt.datetime(2024, month, day, 7, tzinfo=UTC)
    return (t, zip_code, "opioid_overdose", True, "fatal", minutes, t)


def files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(store, "cells")) for f in names if f.endswith(".parquet")}


def test_only_touched_months_are_written(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    zips = spark.createDataFrame([(z, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, True) for z in ("60001", "60002")], ZIP_PROFILES)
    parts = [[ems(2, 3), ems(3, 9), ems(5, 20, "60002")], [ems(3, 9, minutes=9.0), ems(3, 9, minutes=9.0), ems(4, 1, "99999")],
             [ems(1, 30), ems(6, 2)], []]
    cell_store.build_store(spark, zips, feeds_of(spark, parts[0]), store)
    before, changes = files(store), []
    times = {f: os.stat(f).st_mtime_ns for f in before}
    for part in parts[1:]:
        changes.append(cell_store.refresh_store(spark, zips, feeds_of(spark, part), store).collect())
    assert {f: os.stat(f).st_mtime_ns for f in before} == times
    written = {tuple(f.split("/")[-3:-1]) for f in files(store) - before}
    assert written == {("version=1", "month=2024-03"), *[("version=2", f"month=2024-0{m}") for m in (1, 2, 5, 6)]}
    assert [tuple(r)[2:5] for r in changes[0]] == [(1, 1, 2)]
    assert sorted(tuple(r)[2:5] for r in changes[1]) == [(1, 0, 1), (1, 0, 1)] and changes[2] == []
    feeds = feeds_of(spark, [r for part in parts for r in part])
    whole = G.cell_event_features(G.base_grid(zips, G.spine_bounds(feeds)), G.sparse_cell_features(feeds))
    same_cells(cell_store.stored_features(spark, store), whole)


def test_first_rows_may_come_with_a_refresh(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    zips = spark.createDataFrame([("60001", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, True)], ZIP_PROFILES)
    cell_store.build_store(spark, zips, feeds_of(spark, []), store)
    assert cell_store.stored_features(spark, store).count() == 0
    assert [tuple(r)[2:5] for r in cell_store.refresh_store(spark, zips, feeds_of(spark, [ems(1, 1)]), store).collect()] == [(1, 0, 1)]
    assert cell_store.stored_features(spark, store).count() == 2


def test_refreshed_tables_equal_a_rebuild(spark, small_dir, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    changes = cell_store.late_data_refresh(spark, small_dir, store=store)
    rebuilt = surveillance.cell_event_features(spark, small_dir)
    same_cells(cell_store.stored_features(spark, store), rebuilt)
    rows = changes.join(rebuilt, list(G.CELL)).where(
        "ems_after = ems_dispatch_count AND ed_after = ed_admission_count AND naloxone_after = naloxone_units_total "
        "AND dea_after = dea_seizure_count AND ems_before <= ems_after AND new_events > 0")
    assert rows.count() == changes.count() > 0
    late = load_feeds(spark, small_dir).ems.where(F.col("received_at") >= F.lit(cell_store.CUTOFF)).dropna(
        subset=["timestamp", "zip_code", "event_type", "naloxone_administered", "outcome"]).distinct()
    late = late.join(load_zips(spark, small_dir), "zip_code", "left_semi").count()
    assert changes.select(F.sum(F.col("ems_after") - F.col("ems_before"))).first()[0] == late
