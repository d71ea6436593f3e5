"""Outbreaks against a search over all pairs of cells. All cells are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from surgecast.operators.outbreaks import outbreaks
from surgecast.operators.spatial import neighbor_edges
from surgecast.plans import surveillance

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
STEP = dt.timedelta(hours=6)


def by_search(cells, edges):
    """``cells`` maps (window number, zip) to the signal."""
    left, found = set(cells), set()
    while left:
        group, open_cells = set(), [min(left)]
        while open_cells:
            w, z = open_cells.pop()
            group.add((w, z))
            left.discard((w, z))
            open_cells += [(v, y) for v, y in left if abs(v - w) <= 1 and (y == z or (z, y) in edges)]
            left -= set(open_cells)
        windows = Counter(w for w, _ in group)
        found.add((*min(group), max(windows), len({z for _, z in group}), len(group), max(windows.values()),
                   sum(cells[c] for c in group)))
    return found


def found_by_job(spark, cells, edges):
    table = spark.createDataFrame([(z, T0 + w * STEP, s) for (w, z), s in cells.items()],
                                  "zip_code string, window_start timestamp, signal double")
    links = spark.createDataFrame([(*e, 0.04) for e in edges], "zip_code string, neighbor_zip string, distance double")
    return {((r.first_window.astimezone(dt.timezone.utc) - T0) // STEP, r.first_zip,
             (r.last_window.astimezone(dt.timezone.utc) - T0) // STEP, r.zips, r.cells, r.peak_zips, r.signal)
            for r in outbreaks(table, links).collect()}


def test_outbreaks_equal_search(spark):
    rng = random.Random(6)
    zips = [f"6{k:04}" for k in range(30)]
    edges = {e for a, b in zip(zips, zips[1:]) if a[-1] != "9" for e in ((a, b), (b, a))}
    cells = {(rng.randrange(60), rng.choice(zips)): rng.randrange(1, 9) / 2 for _ in range(420)}
    got = found_by_job(spark, cells, edges)
    assert got == by_search(cells, edges) and len(got) > 20


def test_long_chain_is_one_outbreak(spark):
    cells = {(w, "60001"): 1.0 for w in range(300)} | {(400, "60001"): 2.5}
    assert found_by_job(spark, cells, set()) == {(0, "60001", 299, 1, 300, 1, 300.0), (400, "60001", 400, 1, 1, 1, 2.5)}


def test_no_cells(spark):
    assert found_by_job(spark, {}, set()) == set()


def test_outbreaks_of_tables(spark, small_dir):
    alerts = surveillance.surge_alerts(spark, small_dir).collect()
    edges = {(r.zip_code, r.neighbor_zip) for r in neighbor_edges(spark.read.parquet(f"{small_dir}/zip_profiles.parquet")).collect()}
    cells = {(r.window_start, r.zip_code): r.signal for r in alerts}
    number = {(w.astimezone(dt.timezone.utc) - T0) // STEP: w for w, _ in cells}
    expected = by_search({((w.astimezone(dt.timezone.utc) - T0) // STEP, z): s for (w, z), s in cells.items()}, edges)
    got = {tuple(r) for r in surveillance.surge_clusters(spark, small_dir).collect()}
    assert got == {(number[a], z, number[b], *rest) for a, z, b, *rest in expected}
