"""Validation of the raw JSON message topic (one topic for all four feeds).

Each distinct (source, payload) pair is judged once. Checks, first failure wins:

1. the source must be exactly EMS, ED, NALOXONE or DEA;
2. the feed's required fields must be present and not JSON null, in order;
3. naloxone_administered must be a JSON boolean, units_distributed a JSON integer
   (no fraction or exponent) and quantity_grams a JSON number.

Payloads are parsed once into a VARIANT; JSON types come from
``schema_of_variant`` and integer-ness also from the number's own text, so a
``5.0`` is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.schemas import FEED_BY_SOURCE, FEEDS

KNOWN_SOURCES = tuple(f.source for f in FEEDS)
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Fields whose JSON type is checked, per field name: the kind of JSON value required.
TYPED_FIELDS = {"naloxone_administered": "boolean", "units_distributed": "integer", "quantity_grams": "number"}

VARIANT = "_v"


def _field(name: str) -> Column:
    return F.variant_get(F.col(VARIANT), f"$.{name}", "variant")


def _json_type(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def is_missing(name: str) -> Column:
    """Absent from the object, or JSON null."""
    v = _field(name)
    return v.isNull() | F.is_variant_null(v)


def has_json_kind(name: str, kind: str) -> Column:
    t = _json_type(name)
    if kind == "boolean":
        return t == "BOOLEAN"
    is_int_type = t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    if kind == "integer":
        raw = F.get_json_object(F.col("payload"), f"$.{name}")
        return is_int_type & ~raw.rlike("[.eE]")
    if kind == "number":
        return is_int_type | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    raise ValueError(kind)


def verdict(source_col: str = "source") -> Column:
    """The verdict text of one message (needs the parsed payload in ``_v``)."""
    src = F.col(source_col)
    branches = []
    for feed in FEEDS:
        checks = [F.when(is_missing(f), F.lit(f"Missing required field: {f}")) for f in feed.required]
        checks += [F.when(~has_json_kind(f, TYPED_FIELDS[f]), F.lit(f"Type mismatch for {f}"))
                   for f in feed.required if f in TYPED_FIELDS]
        branches.append((feed.source, F.coalesce(*checks, F.lit("OK"))))
    expr = None
    for source, check in branches:
        expr = F.when(src == source, check) if expr is None else expr.when(src == source, check)
    unknown = F.concat(F.lit("Unknown source: "), F.coalesce(src, F.lit("null")))
    return F.when(src.isNull() | ~src.isin(*KNOWN_SOURCES), unknown).otherwise(expr)


def judge_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (source, payload): smallest msg_id, copies, first arrival, verdict."""
    distinct = messages.groupBy("source", "payload").agg(
        F.min("msg_id").alias("msg_id"),
        F.count(F.lit(1)).alias("_copies"),
        F.min("received_at").alias("received_at"),
    )
    return (distinct.withColumn(VARIANT, F.try_parse_json("payload"))
            .withColumn("verdict", verdict())
            .drop(VARIANT))


def event_verdicts(messages: DataFrame) -> DataFrame:
    return judge_messages(messages).select("msg_id", "source", "verdict")


def message_metrics(judged: DataFrame) -> DataFrame:
    """Per source value as given (null is its own group)."""
    agg = judged.groupBy("source").agg(
        F.sum("_copies").cast("bigint").alias("total_received"),
        F.count_if(F.col("verdict") == "OK").cast("bigint").alias("valid"),
        F.count_if(F.col("verdict") != "OK").cast("bigint").alias("dead_letter"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    return agg.select(
        "source", "total_received", "valid", "dead_letter",
        (F.col("total_received") - F.col("_distinct")).alias("duplicates"),
        (F.col("valid") / F.greatest(F.col("total_received"), F.lit(1))).cast("double").alias("completeness"),
    )


def typed_rows(judged: DataFrame, source: str, *keep: str) -> DataFrame:
    """Valid messages of one feed as typed rows with the feed's schema, and the columns to ``keep``.

    ``timestamp`` is ISO text without a zone, read in the session time zone (UTC).
    Optional fields that do not convert become null.
    """
    contract = FEED_BY_SOURCE[source]
    v = F.try_parse_json("payload")
    cols = []
    for field in contract.schema.fields:
        name, dtype = field.name, field.dataType
        if name == "received_at":
            cols.append(F.col("received_at"))
        elif isinstance(dtype, T.TimestampType):
            text = F.try_variant_get(v, f"$.{name}", "string")
            cols.append(F.try_to_timestamp(text).alias(name))
        else:
            cols.append(F.try_variant_get(v, f"$.{name}", dtype.simpleString()).alias(name))
    return judged.where((F.col("source") == source) & (F.col("verdict") == "OK")).select(*cols, *keep)


def message_rejects(judged: DataFrame, *keep: str) -> DataFrame:
    return judged.where(F.col("verdict") != "OK").select(
        "msg_id", "payload", "received_at", F.col("verdict").alias("_error"), F.col("source").alias("_source"), *keep)
