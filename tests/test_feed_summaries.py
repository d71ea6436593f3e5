"""Combined daily summaries against exact counts and ranks."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgecast.plans import feed_summaries
from surgecast.plans.inputs import load_feeds
from surgecast.schemas import EMS_RUNS, FEED_BY_SOURCE


def check(row, rows, value):
    assert row.rows == len(rows)
    n_distinct = len(rows.astype(str).drop_duplicates())
    assert abs(row.distinct_events - n_distinct) <= max(1, 0.05 * n_distinct)
    values = np.sort(rows[value].dropna().to_numpy(float))
    for got, share in ((row.median, 0.5), (row.p95, 0.95)):
        if not len(values):
            assert got is None
            continue
        first, last = np.searchsorted(values, got) + 1, np.searchsorted(values, got, side="right")
        assert last >= first  # one of the values
        assert first - 0.01 * len(values) - 1 <= share * len(values) <= last + 0.01 * len(values) + 1


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_months_and_other_periods(spark, data_root, scratch_dir, name):
    folder, path = os.path.join(data_root, name), os.path.join(scratch_dir, "summaries")
    months = feed_summaries.feed_summary_store(spark, folder, path).collect()
    spring = feed_summaries.combined(spark.read.parquet(path), "source", first_day=dt.date(2023, 3, 5), last_day=dt.date(2023, 6, 1))
    spring = {r.source: r for r in spring.collect()}
    seen = 0
    for source, value in feed_summaries.VALUES.items():
        rows = load_feeds(spark, folder).by_source()[source].dropna(subset=list(FEED_BY_SOURCE[source].required))
        rows = rows.withColumn("day", F.to_date("timestamp")).toPandas()
        month = rows.day.map(lambda d: d.replace(day=1))
        for r in months:
            if r.source == source:
                check(r, rows[month == r.month], value)
                seen += 1
        assert {r.month for r in months if r.source == source} == set(month)
        inside = rows[(rows.day >= dt.date(2023, 3, 5)) & (rows.day <= dt.date(2023, 6, 1))]
        if len(inside):
            check(spring[source], inside, value)
    assert seen == len(months)


def test_no_values_and_no_rows(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t, "60001", "x", True, "fatal", v, t) for v in (None, float("nan"))] + [(t, None, "x", True, "fatal", 1.0, t)]
    required = FEED_BY_SOURCE["EMS"].required
    days = feed_summaries.summarise_days(spark.createDataFrame(rows, EMS_RUNS), "EMS", required)
    assert [tuple(r) for r in feed_summaries.combined(days, "source").collect()] == [("EMS", 2, 2, None, None)]
    none = feed_summaries.summarise_days(spark.createDataFrame([], EMS_RUNS), "EMS", required)
    assert feed_summaries.combined(none, "source").count() == 0
