"""Events of different feeds against loops over all pairs, on tables that include a busy zip and ties."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgecast.operators import timeline
from surgecast.plans import responses, surveillance
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.schemas import FEED_BY_SOURCE

HOUR = 3_600_000_000


def valid(spark, folder, source):
    """Valid distinct rows in monitored zips, with ``at`` in microseconds."""
    feed = FEED_BY_SOURCE[source]
    rows = load_feeds(spark, folder).by_source()[source].dropna(subset=list(feed.required)).distinct()
    rows = rows.join(load_zips(spark, folder), "zip_code", "left_semi").withColumn("at", F.unix_micros("timestamp"))
    return rows.drop("timestamp", "received_at").toPandas()


def pearson(x, y):
    x, y = np.array(x, float), np.array(y, float)
    kept = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[kept] - x[kept].mean() if kept.any() else x, y[kept] - y[kept].mean() if kept.any() else y
    return None if kept.sum() < 2 or not x.any() or not y.any() else pytest.approx(x @ y / np.sqrt((x @ x) * (y @ y)), abs=1e-9)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_before_across_slices(spark):
    rng = np.random.default_rng(1)
    points = sorted({(str(z), int(t)) for z, t in zip(rng.integers(0, 3, 300), rng.integers(-400, 400, 300), strict=True) if z})
    probes = [(str(z), int(t), k) for k, (z, t) in enumerate(zip(rng.integers(0, 4, 300), rng.integers(-900, 900, 300), strict=True))]
    got = timeline.happened_before(
        spark.createDataFrame(probes, "zip_code string, at long, n_probe long"),
        spark.createDataFrame([(z, t, 1 + t % 3, 7 * t) for z, t in points], "zip_code string, at long, n long, value long"),
        slice_us=50).collect()
    assert len(got) == len(probes)
    for r in got:
        before = [t for z, t in points if z == r.zip_code and t < r.at]
        last = max(before, default=None)
        assert (r.n_before, r.last_at, r.last_value) == (sum(1 + t % 3 for t in before), last, last and 7 * last)


def test_events_are_worked_out_once_and_totals_need_no_sorting(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    probes = spark.range(40).selectExpr("'a' AS zip_code", "id AS at").mapInArrow(counted, "zip_code string, at long")
    points = spark.range(40).selectExpr("'a' AS zip_code", "id AS at", "1L AS n", "id AS value")
    got = timeline.happened_before(probes, points, slice_us=10)
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.agg(F.sum("n_before")).first()[0] == 40 * 39 / 2 and seen.value == 40


def test_last_naloxone_before_each_visit(spark, folder):
    supplies = valid(spark, folder, "NALOXONE").query("units_distributed > 0").groupby(["zip_code", "at"]).units_distributed.sum()
    expected = []
    for v in valid(spark, folder, "ED").itertuples():
        before = supplies[v.zip_code][lambda s, at=v.at: s.index < at] if v.zip_code in supplies.index else []
        last = (None, None, None)
        if len(before):
            last = (int(before.index[-1]), int(before.iloc[-1]), (v.at - int(before.index[-1])) / HOUR)
        expected.append((v.zip_code, v.at, v.icd10_code, v.disposition, *last))
    got = responses.naloxone_before_ed_visit(spark, folder).withColumns(
        {c: F.unix_micros(c) for c in ("timestamp", "last_distribution")})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_load_of_each_call(spark, folder):
    calls = valid(spark, folder, "EMS")
    got = {r.zip_code: r for r in responses.ems_load_effects(spark, folder).collect()}
    assert len(got) == load_zips(spark, folder).count()
    for zip_code, r in got.items():
        mine = calls[calls.zip_code == zip_code].sort_values("at")
        at = mine["at"].to_numpy()
        load = np.searchsorted(at, at) - np.searchsorted(at, at - 24 * HOUR)
        assert r.calls == len(mine)
        if len(mine):
            assert (r.mean_load, r.max_load) == (pytest.approx(load.mean()), load.max())
            assert r.busiest_at.timestamp() * 1e6 == at[load.argmax()]
            assert r.response_correlation == pearson(load, mine.response_time_min)
            assert r.fatal_correlation == pearson(load, mine.outcome == "fatal")


def test_leads_of_signals(spark, folder):
    cells = surveillance.cell_event_features(spark, folder).select(
        "zip_code", "window_start", *responses.SIGNALS, responses.OUTCOME).toPandas().sort_values(["zip_code", "window_start"])
    hour = cells.window_start.dt.hour
    for c in (*responses.SIGNALS, responses.OUTCOME):
        cells[c] = cells[c] - cells.groupby(["zip_code", hour])[c].transform("mean")
    got = {(r.signal, r.lag_hours): r for r in responses.signal_lead_times(spark, folder).collect()}
    assert len(got) == 39
    for (signal, lag), r in got.items():
        later = cells.groupby("zip_code")[responses.OUTCOME].shift(-lag // 6)
        assert r.pairs == later.notna().sum()
        assert r.correlation == pearson(cells[signal], later)
        others = [(-o.correlation, o.lag_hours) for o in got.values() if o.signal == signal and o.correlation is not None]
        assert r.best == (r.correlation is not None and (-r.correlation, lag) == min(others))


def test_vulnerability_and_rate(spark, folder):
    zips = load_zips(spark, folder).where("population > 0").toPandas()
    rate = 1000 * zips.zip_code.map(valid(spark, folder, "EMS").zip_code.value_counts()).fillna(0) / zips.population
    got = {r.factor: r for r in responses.vulnerability_overdose_correlation(spark, folder).collect()}
    assert len(got) == 5
    for factor, r in got.items():
        kept = zips[factor].notna()
        x, y = zips[factor][kept], rate[kept]
        assert (r.zips, r.pearson, r.spearman) == (kept.sum(), pearson(x, y), pearson(x.rank(), y.rank()))


def test_visits_after_calls(spark, folder):
    calls, visits = (valid(spark, folder, s)[["zip_code", "at"]] for s in ("EMS", "ED"))
    if not len(calls) or not len(visits):
        pytest.skip("no events")
    calls["n"] = range(len(calls))
    by_zip = {z: np.sort(g["at"].to_numpy()) for z, g in visits.groupby("zip_code")}
    got = {r.n: r for r in responses.confirmed_calls(spark.createDataFrame(calls), spark.createDataFrame(visits)).collect()}
    assert len(got) == len(calls)
    for c in calls.itertuples():
        at = by_zip.get(c.zip_code, np.empty(0))
        inside = at[(at >= c.at) & (at <= c.at + 6 * HOUR)]
        expected = (len(inside), pytest.approx((inside[0] - c.at) / 6e7) if len(inside) else None)
        assert (got[c.n].ed_visits, got[c.n].minutes_to_ed) == expected


def test_calls_and_visits_are_shuffled_together_once(spark):
    events = spark.range(100).selectExpr("string(id % 3) AS zip_code", f"id * {HOUR} AS at")
    found = responses.confirmed_calls(events, events, hours=30)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # Each hour's visit is in one of three zips; a call sees its own and those every three hours after it.
    assert {r["at"] // HOUR: (r.ed_visits, r.minutes_to_ed) for r in found.collect()} == {
        k: (len(range(k, min(k + 30, 99) + 1, 3)), 0) for k in range(100)}
