"""DuckDB statements that state what the ingestion queries return, used to test them."""

_FEEDS = (
    ("EMS", "ems_runs", ("timestamp", "zip_code", "event_type", "naloxone_administered", "outcome")),
    ("ED", "ed_visits", ("timestamp", "zip_code", "icd10_code", "disposition")),
    ("NALOXONE", "naloxone_kits", ("timestamp", "zip_code", "distribution_type", "units_distributed")),
    ("DEA", "drug_seizures", ("timestamp", "zip_code", "drug_type", "quantity_grams")),
)


def _error(required) -> str:
    whens = " ".join(f"WHEN \"{f}\" IS NULL THEN 'Missing required field: {f}'" for f in required)
    return f"CASE {whens} END"


def _judged(table: str, required) -> str:
    return f"(SELECT *, {_error(required)} AS _error FROM (SELECT *, count(*) AS _copies FROM {table} GROUP BY ALL))"


def _metrics_select(source: str, table: str, required) -> str:
    return (f"SELECT '{source}' AS source, coalesce(sum(_copies), 0)::BIGINT AS total_received, "
            f"count(*) FILTER (WHERE _error IS NULL)::BIGINT AS valid, "
            f"count(*) FILTER (WHERE _error IS NOT NULL)::BIGINT AS dead_letter, "
            f"(coalesce(sum(_copies), 0) - count(*))::BIGINT AS duplicates, "
            f"(count(*) FILTER (WHERE _error IS NULL))::DOUBLE / greatest(coalesce(sum(_copies), 0), 1) AS completeness "
            f"FROM {_judged(table, required)}")


FEED_INGESTION_BATCH = "\nUNION ALL\n".join(_metrics_select(*f) for f in _FEEDS)

INGESTION_COMPLETENESS = f"""
SELECT sum(valid)::BIGINT AS total_valid, sum(total_received)::BIGINT AS total_received,
  sum(valid)::DOUBLE / greatest(sum(total_received), 1) AS completeness
FROM ({FEED_INGESTION_BATCH})"""

_DEAD_COLUMNS = (
    ("timestamp", "TIMESTAMPTZ"), ("zip_code", "VARCHAR"), ("event_type", "VARCHAR"),
    ("naloxone_administered", "BOOLEAN"), ("outcome", "VARCHAR"), ("response_time_min", "DOUBLE"),
    ("icd10_code", "VARCHAR"), ("disposition", "VARCHAR"), ("length_of_stay_hours", "DOUBLE"),
    ("distribution_type", "VARCHAR"), ("units_distributed", "BIGINT"), ("drug_type", "VARCHAR"),
    ("quantity_grams", "DOUBLE"), ("estimated_street_value", "DOUBLE"), ("received_at", "TIMESTAMPTZ"),
)
_FEED_COLUMNS = {
    "ems_runs": {"timestamp", "zip_code", "event_type", "naloxone_administered", "outcome", "response_time_min",
                 "received_at"},
    "ed_visits": {"timestamp", "zip_code", "icd10_code", "disposition", "length_of_stay_hours", "received_at"},
    "naloxone_kits": {"timestamp", "zip_code", "distribution_type", "units_distributed", "received_at"},
    "drug_seizures": {"timestamp", "zip_code", "drug_type", "quantity_grams", "estimated_street_value",
                      "received_at"},
}


def _dead_select(source: str, table: str, required) -> str:
    cols = ", ".join(f'"{c}"' if c in _FEED_COLUMNS[table] else f'NULL::{t} AS "{c}"' for c, t in _DEAD_COLUMNS)
    return f"SELECT {cols}, _error, '{source}' AS _source FROM {_judged(table, required)} WHERE _error IS NOT NULL"


DEAD_LETTER_TABLE = "\nUNION ALL\n".join(_dead_select(*f) for f in _FEEDS)

_REQUIRED = {s: r for s, _, r in _FEEDS}


def _verdict_sql() -> str:
    branches = []
    for source, _, required in _FEEDS:
        checks = [f"WHEN json_extract(payload, '$.{f}') IS NULL OR json_type(json_extract(payload, '$.{f}')) = 'NULL' "
                  f"THEN 'Missing required field: {f}'" for f in required]
        if "naloxone_administered" in required:
            checks.append("WHEN json_type(json_extract(payload, '$.naloxone_administered')) <> 'BOOLEAN' "
                          "THEN 'Type mismatch for naloxone_administered'")
        if "units_distributed" in required:
            checks.append("WHEN json_type(json_extract(payload, '$.units_distributed')) NOT IN ('BIGINT', 'UBIGINT') "
                          "THEN 'Type mismatch for units_distributed'")
        if "quantity_grams" in required:
            checks.append("WHEN json_type(json_extract(payload, '$.quantity_grams')) NOT IN ('BIGINT', 'UBIGINT', "
                          "'DOUBLE') THEN 'Type mismatch for quantity_grams'")
        branches.append(f"WHEN source = '{source}' THEN CASE {' '.join(checks)} ELSE 'OK' END")
    return ("CASE WHEN source IS NULL OR source NOT IN ('EMS', 'ED', 'NALOXONE', 'DEA') "
            "THEN 'Unknown source: ' || coalesce(source, 'null') " + " ".join(branches) + " END")


_DISTINCT_MESSAGES = ("(SELECT source, payload, min(msg_id) AS msg_id, count(*) AS _copies "
                      "FROM feed_messages GROUP BY source, payload)")

EVENT_VERDICTS = f"SELECT msg_id, source, {_verdict_sql()} AS verdict FROM {_DISTINCT_MESSAGES}"

MESSAGE_INGESTION = f"""
SELECT source, sum(_copies)::BIGINT AS total_received,
  count(*) FILTER (WHERE verdict = 'OK')::BIGINT AS valid,
  count(*) FILTER (WHERE verdict <> 'OK')::BIGINT AS dead_letter,
  (sum(_copies) - count(*))::BIGINT AS duplicates,
  (count(*) FILTER (WHERE verdict = 'OK'))::DOUBLE / greatest(sum(_copies), 1) AS completeness
FROM (SELECT *, {_verdict_sql()} AS verdict FROM {_DISTINCT_MESSAGES})
GROUP BY source"""

STREAM_CELL_COUNTS = """
SELECT zip_code, to_timestamp(((epoch_us("timestamp") // 21600000000) * 21600000000) / 1000000) AS window_start,
  count(*)::BIGINT AS ems_dispatch_count, avg(CAST(naloxone_administered AS INTEGER)) AS ems_naloxone_rate,
  count(*) FILTER (WHERE outcome = 'fatal')::BIGINT AS ems_fatal_count,
  avg(response_time_min) AS ems_avg_response_time
FROM (SELECT DISTINCT * FROM ems_runs WHERE "timestamp" IS NOT NULL AND zip_code IS NOT NULL
      AND event_type IS NOT NULL AND naloxone_administered IS NOT NULL AND outcome IS NOT NULL)
GROUP BY ALL"""
