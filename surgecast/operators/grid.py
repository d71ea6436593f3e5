"""The zip-code by time-window grid: time spine, dense base grid, per-cell event features.

Events are aggregated to cells while still sparse (one partially aggregated
shuffle for all four feeds), and only then joined onto the dense grid. The grid
is generated per zip with ``explode(sequence(...))`` rather than a cross join,
and both the grid and the cell aggregates are hash-partitioned by ``zip_code``
so the join and every later per-zip window share one partitioning.
"""

from __future__ import annotations

import hashlib
import re

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import window_start
from surgecast.operators.ingest import all_present, valid_distinct
from surgecast.schemas import FEED_BY_SOURCE, ZIP_ATTRIBUTES
from surgecast.session import shuffle_partitions

CELL = ("zip_code", "window_start")

# ICD-10 codes counted as fentanyl-related ED visits.
FENTANYL_ICD10_CODES = ("T40.4X1A", "T40.3X1A")
# Seizure drug_type pattern counted as fentanyl seizures (case-sensitive).
FENTANYL_DRUG_PATTERN = "Fentanyl|Carfentanil"

EVENT_FEATURE_COLUMNS = (
    "ems_dispatch_count", "ems_naloxone_rate", "ems_fatal_count", "ems_avg_response_time",
    "ed_admission_count", "ed_expired_count", "ed_avg_los", "ed_fentanyl_count",
    "naloxone_dist_count", "naloxone_units_total",
    "dea_seizure_count", "dea_total_grams", "dea_street_value", "dea_fentanyl_seizures",
)


@dataclass(frozen=True)
class Feeds:
    """The four raw event feeds."""

    ems: DataFrame
    ed: DataFrame
    naloxone: DataFrame
    dea: DataFrame

    def by_source(self) -> dict[str, DataFrame]:
        return {"EMS": self.ems, "ED": self.ed, "NALOXONE": self.naloxone, "DEA": self.dea}


@dataclass(frozen=True)
class Spine:
    """Bounds of the time spine, in microseconds since the epoch (start and end inclusive).

    ``latest_us`` is the time of the latest valid event, where it is known.
    """

    start_us: int
    end_us: int
    width_hours: int
    latest_us: int | None = None

    @property
    def step_us(self) -> int:
        return self.width_hours * 3_600_000_000

    @property
    def n_windows(self) -> int:
        if self.start_us is None:
            return 0
        return (self.end_us - self.start_us) // self.step_us + 1



def spine_bounds(feeds: Feeds, width_hours: int = 6) -> Spine:
    """Floor of the earliest and ceiling of the latest valid event time.

    One global min/max aggregate; only two scalars reach the driver.
    """
    step = width_hours * 3_600_000_000
    parts = []
    for source, df in feeds.by_source().items():
        contract = FEED_BY_SOURCE[source]
        parts.append(df.where(all_present(contract.required)).select(F.unix_micros("timestamp").alias("t")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    row = union.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if row["lo"] is None:
        return Spine(None, None, width_hours)
    lo, hi = int(row["lo"]), int(row["hi"])
    start = (lo // step) * step
    end = -((-hi) // step) * step
    return Spine(start, end, width_hours, hi)


def time_spine(spark: SparkSession, spine: Spine) -> DataFrame:
    """One row per window from the spine's start to end inclusive, generated in parallel."""
    width = F.expr(f"INTERVAL {spine.width_hours} HOURS")
    ids = spark.range(0, spine.n_windows)
    start = F.timestamp_micros(F.lit(spine.start_us or 0) + F.col("id") * F.lit(spine.step_us))
    return ids.select(start.alias("window_start")).withColumn("window_end", F.col("window_start") + width)


def _window_seq(spine: Spine):
    micros = F.sequence(F.lit(spine.start_us), F.lit(spine.end_us), F.lit(spine.step_us))
    return F.explode(micros)


def base_grid(zips: DataFrame, spine: Spine, num_partitions: int | None = None) -> DataFrame:
    """Every zip times every window, with the zip's static attributes.

    Zips are hash-partitioned by ``zip_code`` first (a small shuffle); the
    windows are generated inside each partition, so the dense grid never moves.
    """
    if spine.n_windows == 0:
        return zips.limit(0).select(
            "zip_code", F.lit(None).cast("timestamp").alias("window_start"),
            F.lit(None).cast("timestamp").alias("window_end"), *ZIP_ATTRIBUTES)
    n = num_partitions or shuffle_partitions(zips.sparkSession)
    width = F.expr(f"INTERVAL {spine.width_hours} HOURS")
    parted = zips.select("zip_code", *ZIP_ATTRIBUTES).repartition(n, "zip_code")
    exploded = parted.select("zip_code", _window_seq(spine).alias("_us"), *ZIP_ATTRIBUTES)
    start = F.timestamp_micros(F.col("_us"))
    return exploded.select("zip_code", start.alias("window_start"), (start + width).alias("window_end"),
                           *ZIP_ATTRIBUTES)


def event_contributions(feeds: Feeds, width_hours: int) -> DataFrame:
    """Distinct valid events of all feeds projected onto shared contribution columns."""
    one = F.lit(1)
    ws = window_start("timestamp", width_hours).alias("window_start")
    ems = valid_distinct(feeds.ems, FEED_BY_SOURCE["EMS"]).select(
        "zip_code", ws,
        one.alias("ems_event"),
        F.col("naloxone_administered").cast("int").alias("ems_naloxone"),
        (F.col("outcome") == "fatal").cast("int").alias("ems_fatal"),
        F.col("response_time_min").alias("ems_response"),
    )
    ed = valid_distinct(feeds.ed, FEED_BY_SOURCE["ED"]).select(
        "zip_code", ws,
        one.alias("ed_event"),
        (F.col("disposition") == "expired").cast("int").alias("ed_expired"),
        F.col("length_of_stay_hours").alias("ed_los"),
        F.col("icd10_code").isin(*FENTANYL_ICD10_CODES).cast("int").alias("ed_fentanyl"),
    )
    nal = valid_distinct(feeds.naloxone, FEED_BY_SOURCE["NALOXONE"]).select(
        "zip_code", ws,
        one.alias("nal_event"),
        F.col("units_distributed").alias("nal_units"),
        F.col("distribution_type").alias("nal_type"),
    )
    dea = valid_distinct(feeds.dea, FEED_BY_SOURCE["DEA"]).select(
        "zip_code", ws,
        one.alias("dea_event"),
        F.col("quantity_grams").alias("dea_grams"),
        F.col("estimated_street_value").alias("dea_value"),
        F.col("drug_type").rlike(FENTANYL_DRUG_PATTERN).cast("int").alias("dea_fentanyl"),
    )
    out = ems
    for part in (ed, nal, dea):
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def sparse_cell_features(feeds: Feeds, width_hours: int = 6, types: list[str] | None = None) -> DataFrame:
    """Per-cell aggregates for cells holding at least one valid event (any zip).

    With ``types``, naloxone distributions are also counted by type, in the columns that
    ``naloxone_type_pivot`` has.

    One group-by over the union of the four feeds; partial aggregation runs
    before the shuffle, so a hot zip or window is combined map-side.
    Null aggregates (e.g. a mean over no rows) stay null here.
    """
    types = types or []
    by_type = [F.count_if(F.col("nal_type") == t).alias(c) for t, c in zip(types, type_columns(types), strict=True)]
    c = event_contributions(feeds, width_hours)
    return c.groupBy(*CELL).agg(
        F.count("ems_event").alias("ems_dispatch_count"),
        F.avg("ems_naloxone").alias("ems_naloxone_rate"),
        F.sum("ems_fatal").cast("bigint").alias("ems_fatal_count"),
        F.avg("ems_response").alias("ems_avg_response_time"),
        F.count("ed_event").alias("ed_admission_count"),
        F.sum("ed_expired").cast("bigint").alias("ed_expired_count"),
        F.avg("ed_los").alias("ed_avg_los"),
        F.sum("ed_fentanyl").cast("bigint").alias("ed_fentanyl_count"),
        F.count("nal_event").alias("naloxone_dist_count"),
        F.sum("nal_units").cast("bigint").alias("naloxone_units_total"),
        F.count("dea_event").alias("dea_seizure_count"),
        F.sum("dea_grams").alias("dea_total_grams"),
        F.sum("dea_value").alias("dea_street_value"),
        F.sum("dea_fentanyl").cast("bigint").alias("dea_fentanyl_seizures"),
        *by_type,
    )


def zero_fill(df: DataFrame, columns=EVENT_FEATURE_COLUMNS) -> DataFrame:
    """Every null feature becomes 0 (counts stay bigint, means double)."""
    fills = {}
    for c in columns:
        fills[c] = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
    return df.withColumns(fills)


def cell_event_features(grid: DataFrame, sparse: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Left join sparse cell aggregates onto the dense grid and zero-fill.

    The sparse side is repartitioned by ``zip_code`` to match the grid, so the
    join adds no shuffle of the dense grid. Events in zips outside the grid drop out.
    """
    n = num_partitions or shuffle_partitions(grid.sparkSession)
    sparse = sparse.repartition(n, "zip_code")
    joined = grid.join(sparse, list(CELL), "left")
    return zero_fill(joined, [c for c in sparse.columns if c not in CELL])


def distribution_types(naloxone: DataFrame) -> list[str]:
    """The types that valid rows have (a small driver-side list). Repeated rows add none, so they may stay."""
    valid = naloxone.where(all_present(FEED_BY_SOURCE["NALOXONE"].required))
    return sorted(r[0] for r in valid.select("distribution_type").distinct().collect())


def naloxone_type_pivot(grid: DataFrame, naloxone: DataFrame, types: list[str] | None = None,
                        width_hours: int = 6) -> DataFrame:
    """One ``naloxone_<type>_count`` column per distribution type, 0 where absent.

    The pivot domain is the list of distinct types (a small driver-side list)
    unless given. Counts use distinct valid rows, like the other cell features.
    """
    rows = valid_distinct(naloxone, FEED_BY_SOURCE["NALOXONE"]).select(
        "zip_code", window_start("timestamp", width_hours).alias("window_start"), "distribution_type")
    if types is None:
        types = distribution_types(naloxone)
    names = type_columns(types)
    counts = rows.groupBy(*CELL).pivot("distribution_type", types).count()
    renamed = counts.toDF(*CELL, *names)
    n = shuffle_partitions(grid.sparkSession)
    joined = grid.select(*CELL).join(renamed.repartition(n, "zip_code"), list(CELL), "left")
    return joined.select(*CELL, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def type_columns(types: list[str]) -> list[str]:
    """``naloxone_<type>_count`` per type, a name that depends on the type's own text only.

    Column names ignore case and take few characters. A type that is not plain lower case
    therefore carries a digest of its text, as in ``naloxone_pharmacy_1a2b3c4d_count``.
    """
    names = []
    for t in types:
        plain = re.sub("[^a-z0-9]", "_", t.lower())
        digest = "" if t == plain else "_" + hashlib.md5(t.encode()).hexdigest()[:8]
        names.append(f"naloxone_{plain}{digest}_count")
    return names
