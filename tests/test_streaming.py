"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os

import pytest

from surgecast.plans import ingestion
from surgecast.schemas import DRUG_SEIZURES, ED_VISITS, EMS_RUNS, FEED_MESSAGES, FEEDS, NALOXONE_KITS
from surgecast.streaming import cells as C
from surgecast.streaming import messages as MS

T0 = dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone.utc)


def _ems_rows(start, n):
    rows = []
    for i in range(start, start + n):
        t = T0 + dt.timedelta(hours=i)
        rows.append((t, f"6000{i % 3}", "opioid_overdose", i % 2 == 0, "fatal" if i % 5 == 0 else "survived",
                     float(i), t))
    return rows


def _write_parts(spark, folder, parts, schema):
    """Append each part as its own file, as a feed would land."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _feed_dir(spark, root, ems_parts):
    paths = {}
    for f, schema in zip(FEEDS, (EMS_RUNS, ED_VISITS, NALOXONE_KITS, DRUG_SEIZURES)):
        folder = os.path.join(root, f.table + ".parquet")
        parts = ems_parts if f.source == "EMS" else [[]]
        _write_parts(spark, folder, parts, schema)
        paths[f.table] = folder
    return paths


def test_cell_count_stream_equals_batch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ems.parquet")
    parts = [_ems_rows(0, 30), _ems_rows(20, 30), _ems_rows(5, 5)]
    _write_parts(spark, folder, parts, EMS_RUNS)
    out = os.path.join(scratch_dir, "out")
    C.run_cell_count_stream(spark, folder, out, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1) \
        .awaitTermination()
    streamed = C.current_cells(spark, out)
    batch = C.batch_cell_counts(spark.read.parquet(folder))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_message_stream_equals_batch_across_restart(spark, scratch_dir):
    payload = '{{"timestamp": "2024-01-01T0{h}:00:00", "zip_code": "1", "icd10_code": "F11.20", "disposition": "x"}}'
    later = T0 + dt.timedelta(hours=9)
    rows = [(i + 50, "ED", payload.format(h=i % 5), later) for i in range(10)] + [(201, None, "{}", later), (9, "EMS", "{", T0)]
    again = [(i, "ED", payload.format(h=i % 7), T0) for i in range(10)] + [(200, None, "{}", T0), (300, "EMS", "{", later)]
    folder, out = os.path.join(scratch_dir, "feed_messages.parquet"), os.path.join(scratch_dir, "out")
    for part in (rows, again, again[:3]):  # stopped and resumed; the earliest copies come second
        _write_parts(spark, folder, [part], FEED_MESSAGES)
        for h in MS.run_message_stream(spark, folder, out, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1):
            h.awaitTermination()
    stream = sorted(MS.message_stream_metrics(spark, out).collect(), key=lambda r: str(r.source))
    batch = sorted(ingestion.message_ingestion(spark, scratch_dir, os.path.join(scratch_dir, "b")).collect(),
                   key=lambda r: str(r.source))
    assert stream == batch
    for streamed, path, n in ((MS.stored_rows(spark, out, "ED"), "valid/ed_visits", 7), (MS.stored_rejects(spark, out), "rejects", 2)):
        stored = spark.read.parquet(os.path.join(scratch_dir, "b", path))
        assert streamed.columns == stored.columns and streamed.count() == n
        assert sorted(map(str, streamed.collect())) == sorted(map(str, stored.collect()))
