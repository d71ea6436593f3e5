"""Per-cell event sums that add up across batches of events, and the features they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.operators.grid import CELL, EVENT_FEATURE_COLUMNS, Feeds, event_contributions

COUNTS = ("ems_event", "ems_response", "ed_event", "ed_los", "nal_event", "dea_event")
SUMS = ("ems_naloxone", "ems_fatal", "ems_response", "ed_expired", "ed_los", "ed_fentanyl", "nal_units", "dea_grams",
        "dea_value", "dea_fentanyl")
SUM_COLUMNS = tuple([f"{c}_n" for c in COUNTS] + [f"{c}_sum" for c in SUMS])
DOUBLES = ("ems_response_sum", "ed_los_sum", "dea_grams_sum", "dea_value_sum")  # the others are long


def cell_sums(feeds: Feeds, width_hours: int = 6) -> DataFrame:
    """Counts and sums over the valid distinct events of each cell that has any."""
    counts = [F.count(c).alias(f"{c}_n") for c in COUNTS]
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(sum_type(f"{c}_sum")).alias(f"{c}_sum") for c in SUMS]
    return event_contributions(feeds, width_hours).groupBy(*CELL).agg(*counts, *sums)


def sum_type(column: str) -> str:
    return "double" if column in DOUBLES else "bigint"


def no_events(cells: DataFrame) -> DataFrame:
    """The cells with all sums 0."""
    return cells.select(*CELL, *[F.lit(0).cast(sum_type(c)).alias(c) for c in SUM_COLUMNS])


def add_up(sums: DataFrame, *by: str) -> DataFrame:
    """One row for each cell from several with partial sums."""
    return sums.groupBy(*CELL, *by).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def _mean(total: str, count: str) -> Column:
    return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col(count)), F.lit(0.0))


def features_of(sums: DataFrame) -> DataFrame:
    """The event features of each cell, as ``cell_event_features`` gives them."""
    features = {
        "ems_dispatch_count": F.col("ems_event_n"), "ems_naloxone_rate": _mean("ems_naloxone_sum", "ems_event_n"),
        "ems_fatal_count": F.col("ems_fatal_sum"), "ems_avg_response_time": _mean("ems_response_sum", "ems_response_n"),
        "ed_admission_count": F.col("ed_event_n"), "ed_expired_count": F.col("ed_expired_sum"),
        "ed_avg_los": _mean("ed_los_sum", "ed_los_n"), "ed_fentanyl_count": F.col("ed_fentanyl_sum"),
        "naloxone_dist_count": F.col("nal_event_n"), "naloxone_units_total": F.col("nal_units_sum"),
        "dea_seizure_count": F.col("dea_event_n"), "dea_total_grams": F.col("dea_grams_sum"),
        "dea_street_value": F.col("dea_value_sum"), "dea_fentanyl_seizures": F.col("dea_fentanyl_sum"),
    }
    return sums.select(*CELL, *[features[c].alias(c) for c in EVENT_FEATURE_COLUMNS])
