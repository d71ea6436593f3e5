"""Feed and message ingestion: repeats, required fields, types, dead letters, metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_check import compare
from surgecast.operators import ingest as I
from surgecast.operators import messages as M
from surgecast.plans import ingestion, ingestion_sql
from surgecast.schemas import EMS_RUNS, FEED_BY_SOURCE, FEED_MESSAGES

T0 = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)


def test_repeats_are_judged_once(spark):
    good = (T0, "60601", "opioid_overdose", True, "survived", 5.0, T0)
    bad = (T0, None, "opioid_overdose", True, "survived", None, T0)
    df = spark.createDataFrame([good, good, bad, bad], EMS_RUNS)
    judged = I.judge_feed(df, FEED_BY_SOURCE["EMS"])
    m = I.metrics_from_judged(judged, "EMS").first()
    assert (m.total_received, m.valid, m.dead_letter, m.duplicates) == (4, 1, 1, 2)
    assert m.completeness == pytest.approx(0.25)
    dead = I.dead_letters(judged, FEED_BY_SOURCE["EMS"]).collect()
    assert len(dead) == 1 and dead[0]["_error"] == "Missing required field: zip_code" and dead[0]["_source"] == "EMS"


def test_first_missing_field_in_contract_order(spark):
    row = (T0, "60601", None, None, None, None, T0)
    df = spark.createDataFrame([row], EMS_RUNS)
    judged = I.judge_feed(df, FEED_BY_SOURCE["EMS"]).first()
    assert judged["_error"] == "Missing required field: event_type"


def test_empty_text_passes(spark):
    row = (T0, "", "", False, "", None, T0)
    judged = I.judge_feed(spark.createDataFrame([row], EMS_RUNS), FEED_BY_SOURCE["EMS"]).first()
    assert judged["_error"] is None


def _verdicts(spark, rows):
    df = spark.createDataFrame([(i, s, p, T0) for i, (s, p) in enumerate(rows)], FEED_MESSAGES)
    return {r["msg_id"]: r["verdict"] for r in M.event_verdicts(df).collect()}


def test_message_type_checks(spark):
    base = '"timestamp": "2024-01-01T00:00:00", "zip_code": "60601", "distribution_type": "pharmacy"'
    rows = [
        ("NALOXONE", "{" + base + ', "units_distributed": 2}'),
        ("NALOXONE", "{" + base + ', "units_distributed": 2.5}'),
        ("NALOXONE", "{" + base + ', "units_distributed": "2"}'),
        ("NALOXONE", "{" + base + ', "units_distributed": null}'),
        ("NALOXONE", "{" + base + ', "units_distributed": 5.0}'),
        ("NALOXONE", "{" + base + ', "units_distributed": 1e3}'),
        ("NALOXONE", "{" + base + "}"),
    ]
    v = _verdicts(spark, rows)
    assert v == {
        0: "OK",
        1: "Type mismatch for units_distributed",
        2: "Type mismatch for units_distributed",
        3: "Missing required field: units_distributed",
        4: "Type mismatch for units_distributed",
        5: "Type mismatch for units_distributed",
        6: "Missing required field: units_distributed",
    }


def test_message_sources_and_booleans(spark):
    ems = '"timestamp": "2024-01-01T00:00:00", "zip_code": "60601", "event_type": "x", "outcome": "fatal"'
    rows = [
        ("EMS", "{" + ems + ', "naloxone_administered": true}'),
        ("EMS", "{" + ems + ', "naloxone_administered": 1}'),
        ("EMS", "{" + ems + ', "naloxone_administered": "true"}'),
        ("UNKNOWN", "{}"),
        (None, "{}"),
        ("ems", "{" + ems + ', "naloxone_administered": true}'),
        ("DEA", '{"timestamp": "t", "zip_code": "1", "drug_type": "Heroin", "quantity_grams": true}'),
        ("DEA", '{"timestamp": "t", "zip_code": "1", "drug_type": "Heroin", "quantity_grams": 3}'),
        ("ED", "not json at all"),
    ]
    v = _verdicts(spark, rows)
    assert v[0] == "OK"
    assert v[1] == v[2] == "Type mismatch for naloxone_administered"
    assert v[3] == "Unknown source: UNKNOWN"
    assert v[4] == "Unknown source: null"
    assert v[5] == "Unknown source: ems"
    assert v[6] == "Type mismatch for quantity_grams"
    assert v[7] == "OK"
    assert v[8] == "Missing required field: timestamp"


def test_redeliveries_count_as_duplicates(spark):
    payload = '{"timestamp": "2024-01-01T00:00:00", "zip_code": "1", "icd10_code": "F11.20", "disposition": "x"}'
    df = spark.createDataFrame([(1, "ED", payload, T0), (2, "ED", payload, T0), (3, None, "{}", T0)], FEED_MESSAGES)
    judged = M.judge_messages(df)
    rows = {r["source"]: r for r in M.message_metrics(judged).collect()}
    assert (rows["ED"].total_received, rows["ED"].valid, rows["ED"].duplicates) == (2, 1, 1)
    assert rows[None].dead_letter == 1
    typed = M.typed_rows(judged, "ED").first()
    assert typed["timestamp"] == dt.datetime(2024, 1, 1, 0, 0) and typed["icd10_code"] == "F11.20"


@pytest.mark.parametrize("name", ["feed_ingestion_batch", "dead_letter_table", "ingestion_completeness",
                                  "event_verdicts", "message_ingestion"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingestion_matches_sql(spark, small_dir, odd_dir, name, which):
    d = small_dir if which == "small" else odd_dir
    ok, msg = compare(getattr(ingestion, name)(spark, d), getattr(ingestion_sql, name.upper()), d)
    assert ok, msg


def test_batch_outputs_written_with_schema(spark, small_dir, scratch_dir):
    paths = ingestion.ingest_feeds(spark, small_dir, scratch_dir)
    for key in ("ems_runs", "ed_visits", "naloxone_kits", "drug_seizures", "dead_letters", "metrics"):
        df = spark.read.parquet(paths[key])
        assert len(df.columns) > 0
    metrics = spark.read.parquet(paths["metrics"])
    assert "processed_at" in metrics.columns
    bad = metrics.where(F.col("total_received") != F.col("valid") + F.col("dead_letter") + F.col("duplicates"))
    assert bad.count() == 0


def test_feed_latency_report(spark):
    from surgecast.plans.ingestion import I as ingest_ops  # the operators module used by the plan
    t = T0
    rows = [(t, "1", "x", True, "fatal", None, t + dt.timedelta(minutes=5)),
            (t, "2", "x", True, "fatal", None, t + dt.timedelta(hours=7)),
            (t, "3", "x", True, "fatal", None, t + dt.timedelta(days=3)),
            (t, "4", "x", True, "fatal", None, t - dt.timedelta(minutes=3))]
    valid = ingest_ops.valid_distinct(spark.createDataFrame(rows, EMS_RUNS), FEED_BY_SOURCE["EMS"])
    r = ingest_ops.arrival_latency(valid, "EMS").first()
    assert (r.rows, r.late, r.very_late, r.early) == (4, 2, 1, 1)
