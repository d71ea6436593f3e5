"""Feed ingestion: repeat detection, required-field validation, dead letters, metrics.

Order matters: repeats are removed first, then each distinct row is judged once.
A repeated bad row is therefore one dead letter plus duplicates.

Repeat detection is a group-by over every column, so Spark pre-aggregates copies
on the map side before the shuffle: a single row copied millions of times
shrinks to one row per input partition before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.schemas import DEAD_LETTER_COLUMNS, FEEDS, FeedContract, schema_of

COPIES = "_copies"
ERROR = "_error"
SOURCE = "_source"

METRICS_SCHEMA = schema_of(
    "source string, total_received bigint, valid bigint, dead_letter bigint, duplicates bigint, "
    "completeness double"
)


def missing_field_error(required: tuple[str, ...]) -> Column:
    """'Missing required field: <f>' for the first null required field, else null."""
    return F.coalesce(*[
        F.when(F.col(f).isNull(), F.lit(f"Missing required field: {f}")) for f in required
    ])


def all_present(required: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in required])


def judge_feed(df: DataFrame, contract: FeedContract) -> DataFrame:
    """One row per distinct feed row with its number of copies and its error (null if valid)."""
    cols = contract.columns
    return (
        df.select(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(COPIES))
        .withColumn(ERROR, missing_field_error(contract.required))
    )


def valid_distinct(df: DataFrame, contract: FeedContract) -> DataFrame:
    """Distinct rows with every required field present (the filter runs before the shuffle)."""
    return df.select(*contract.columns).where(all_present(contract.required)).dropDuplicates()


def valid_rows(judged: DataFrame, contract: FeedContract) -> DataFrame:
    return judged.where(F.col(ERROR).isNull()).select(*contract.columns)


def dead_letters(judged: DataFrame, contract: FeedContract) -> DataFrame:
    """Invalid distinct rows padded to the shared dead-letter columns, with error and source."""
    present = set(contract.columns)
    dtypes = {}
    for feed in FEEDS:
        for field in feed.schema.fields:
            dtypes.setdefault(field.name, field.dataType)
    cols = [
        F.col(c) if c in present else F.lit(None).cast(dtypes[c]).alias(c) for c in DEAD_LETTER_COLUMNS
    ]
    return judged.where(F.col(ERROR).isNotNull()).select(
        *cols, F.col(ERROR), F.lit(contract.source).alias(SOURCE)
    )


def dead_letter_schema() -> T.StructType:
    dtypes = {}
    for feed in FEEDS:
        for field in feed.schema.fields:
            dtypes.setdefault(field.name, field.dataType)
    fields = [T.StructField(c, dtypes[c], True) for c in DEAD_LETTER_COLUMNS]
    fields += [T.StructField(ERROR, T.StringType(), True), T.StructField(SOURCE, T.StringType(), True)]
    return T.StructType(fields)


def metrics_from_judged(judged: DataFrame, source: str | Column, group_cols: list[str] | None = None) -> DataFrame:
    """Ingestion metrics from judged rows (distinct rows with copies and error).

    total_received = all copies; valid / dead_letter = distinct rows by verdict;
    duplicates = total_received - distinct; completeness = valid / max(total, 1).
    """
    group_cols = group_cols or []
    agg = judged.groupBy(*group_cols).agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("total_received"),
        F.count_if(F.col(ERROR).isNull()).cast("bigint").alias("valid"),
        F.count_if(F.col(ERROR).isNotNull()).cast("bigint").alias("dead_letter"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    src = F.col(group_cols[0]) if group_cols else (source if isinstance(source, Column) else F.lit(source))
    return agg.select(
        src.cast("string").alias("source"),
        "total_received",
        "valid",
        "dead_letter",
        (F.col("total_received") - F.col("_distinct")).alias("duplicates"),
        (F.col("valid") / F.greatest(F.col("total_received"), F.lit(1))).cast("double").alias("completeness"),
    )


def overall_completeness(metrics: DataFrame) -> DataFrame:
    """Valid rows over rows received, summed across feeds."""
    return metrics.agg(
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("total_valid"),
        F.coalesce(F.sum("total_received"), F.lit(0)).cast("bigint").alias("total_received"),
    ).withColumn(
        "completeness",
        (F.col("total_valid") / F.greatest(F.col("total_received"), F.lit(1))).cast("double"),
    )


def arrival_latency(valid: DataFrame, source: str, late_hours: int = 6) -> DataFrame:
    """Arrival delay of valid distinct rows of one feed (received_at minus event time).

    One row: rows, late (more than ``late_hours`` after the event), very late (more than
    48 hours), early (received before the event, i.e. clock skew), and approximate
    median and 95th percentile delays in minutes.
    """
    delay_min = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(60_000_000.0)
    d = valid.select(delay_min.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95], 10000)
    return d.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("delay") > late_hours * 60).cast("bigint").alias("late"),
        F.count_if(F.col("delay") > 48 * 60).cast("bigint").alias("very_late"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("early"),
        q.alias("_q"),
    ).select("source", "rows", "late", "very_late", "early",
             F.col("_q")[0].alias("median_delay_min"), F.col("_q")[1].alias("p95_delay_min"))
