"""Counts of late and misplaced events against plain Python, on clean and on odd tables."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from surgecast.plans import acquisition, late_and_lost
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.schemas import FEEDS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def valid(spark, folder, feed):
    return load_feeds(spark, folder).by_source()[feed.source].dropna(subset=list(feed.required)).distinct()


def test_nowcast(spark, folder):
    as_of = dt.date(2024, 6, 18)
    got = {(r.source, r.day): r for r in late_and_lost.overdose_nowcast(spark, folder, as_of).collect()}
    assert len(got) == 28
    for feed in FEEDS[:2]:
        rows = [(r.t / 86_400_000_000, r.r / 86_400_000_000) for r in valid(spark, folder, feed).select(
            F.unix_micros("timestamp").alias("t"), F.unix_micros("received_at").alias("r")).collect()]
        end = (as_of - dt.date(1970, 1, 1)).days
        learned = [(t, r) for t, r in rows if end - 104 <= t // 1 <= end - 15 and r < end]
        for age in range(1, 15):
            row = got[feed.source, as_of - dt.timedelta(days=age)]
            day = [r for t, r in rows if t // 1 == end - age]
            share = sum(r < t // 1 + age for t, r in learned) / len(learned) if learned else None
            reported = sum(r < end for r in day)
            assert (row.reported, row.final_count, row.expected_share) == (reported, len(day), share if share is None else pytest.approx(share))
            assert row.estimate == (pytest.approx(reported / share) if share else None)


def test_misplaced_events(spark, folder, scratch_dir):
    got = {(r.source, r.status): (r.events, r.share)
           for r in late_and_lost.unplaced_event_repair(spark, folder, scratch_dir).collect()}
    monitored = {r.zip_code for r in load_zips(spark, folder).collect()}
    census = {r.zip_code for r in acquisition.census(spark, folder).collect()}
    expected = {}
    for feed in FEEDS:
        zips = [r.zip_code for r in valid(spark, folder, feed).collect()]
        placed = []
        for z in zips:
            clean = z.strip(" \t\n")
            clean = clean[:5] if re.fullmatch("[0-9]{5}-[0-9]{4}", clean) else clean
            status = "exact" if z in monitored else "repaired" if clean in monitored else "unmonitored" if clean in census else "unknown"
            n, _ = expected.get((feed.source, status), (0, 0))
            expected[feed.source, status] = n + 1, pytest.approx((n + 1) / len(zips))
            placed += [z if status == "exact" else clean] * (status in ("exact", "repaired"))
        written = spark.read.parquet(os.path.join(scratch_dir, "placed", feed.table))
        assert written.columns == feed.columns
        assert sorted(r.zip_code for r in written.collect()) == sorted(placed)
    assert got == expected


def test_zip_spellings(spark):
    zips = [" 60012", "60012-3456\n", "\t60012 ", "60012-345", "60012-3456-1", "", " ", "60012\r", "a60012-3456"]
    df = spark.createDataFrame([(z,) for z in zips], "z string").select(late_and_lost.clean_zip(F.col("z")).alias("z"))
    assert [r.z for r in df.collect()] == ["60012", "60012", "60012", "60012-345", "60012-3456-1", "", "", "60012\r", "a60012-3456"]
