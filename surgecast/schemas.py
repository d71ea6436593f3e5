"""Declared schemas of the input tables and the feed contracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def schema_of(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (types as in ``_TYPES``)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_schema = schema_of


EMS_RUNS = _schema(
    "timestamp timestamp, zip_code string, event_type string, naloxone_administered boolean, "
    "outcome string, response_time_min double, received_at timestamp"
)
ED_VISITS = _schema(
    "timestamp timestamp, zip_code string, icd10_code string, disposition string, "
    "length_of_stay_hours double, received_at timestamp"
)
NALOXONE_KITS = _schema(
    "timestamp timestamp, zip_code string, distribution_type string, units_distributed bigint, "
    "received_at timestamp"
)
DRUG_SEIZURES = _schema(
    "timestamp timestamp, zip_code string, drug_type string, quantity_grams double, "
    "estimated_street_value double, received_at timestamp"
)
FEED_MESSAGES = _schema("msg_id bigint, source string, payload string, received_at timestamp")
ZIP_PROFILES = _schema(
    "zip_code string, lat double, lon double, poverty_rate double, unemployment_rate double, "
    "median_income double, uninsured_pct double, population bigint, vulnerability_score double, "
    "is_hotspot boolean"
)
ACS_PAYLOADS = _schema("payload_id bigint, batch int, fetched_at timestamp, body string")
MORTALITY_MONTHLY = _schema(
    "state string, state_name string, year string, month string, period string, indicator string, "
    "data_value string, percent_complete string, predicted_value string, footnote string"
)
STATE_POPULATIONS = _schema("state_abbr string, population bigint")
ANNUAL_PAYLOADS = _schema("payload_id bigint, fetched_at timestamp, body string")

TABLE_SCHEMAS = {
    "ems_runs": EMS_RUNS,
    "ed_visits": ED_VISITS,
    "naloxone_kits": NALOXONE_KITS,
    "drug_seizures": DRUG_SEIZURES,
    "feed_messages": FEED_MESSAGES,
    "zip_profiles": ZIP_PROFILES,
    "acs_payloads": ACS_PAYLOADS,
    "mortality_monthly": MORTALITY_MONTHLY,
    "state_populations": STATE_POPULATIONS,
    "annual_payloads": ANNUAL_PAYLOADS,
}


@dataclass(frozen=True)
class FeedContract:
    """What a feed must carry: its source tag, table, and required fields in check order."""

    source: str
    table: str
    schema: T.StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Required fields per feed, in the order they are checked.
FEEDS = (
    FeedContract("EMS", "ems_runs", EMS_RUNS,
                 ("timestamp", "zip_code", "event_type", "naloxone_administered", "outcome")),
    FeedContract("ED", "ed_visits", ED_VISITS,
                 ("timestamp", "zip_code", "icd10_code", "disposition")),
    FeedContract("NALOXONE", "naloxone_kits", NALOXONE_KITS,
                 ("timestamp", "zip_code", "distribution_type", "units_distributed")),
    FeedContract("DEA", "drug_seizures", DRUG_SEIZURES,
                 ("timestamp", "zip_code", "drug_type", "quantity_grams")),
)
FEED_BY_SOURCE = {f.source: f for f in FEEDS}

# Columns of the one dead-letter table: the union of the four feeds by name.
DEAD_LETTER_COLUMNS = (
    "timestamp", "zip_code", "event_type", "naloxone_administered", "outcome", "response_time_min",
    "icd10_code", "disposition", "length_of_stay_hours", "distribution_type", "units_distributed",
    "drug_type", "quantity_grams", "estimated_street_value", "received_at",
)

# Static zip attributes copied onto every grid cell.
ZIP_ATTRIBUTES = (
    "lat", "lon", "poverty_rate", "unemployment_rate", "median_income", "uninsured_pct",
    "population", "vulnerability_score", "is_hotspot",
)
