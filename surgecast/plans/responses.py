"""How feeds follow one another in a zip: supplies before visits, visits after calls, calls that pile up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import correlation
from surgecast.operators import grid as G
from surgecast.operators.ingest import valid_distinct
from surgecast.operators.temporal import zip_window
from surgecast.operators.timeline import HOUR_US, SLICE_US, happened_before
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.plans.surveillance import grid_parts
from surgecast.schemas import FEED_BY_SOURCE

CONFIRMATION_HOURS = 6
LOAD_HOURS = 24
SIGNALS = ("ems_dispatch_count", "naloxone_units_total", "dea_seizure_count")
OUTCOME = "ed_admission_count"


def _monitored_events(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Valid distinct events of a feed in monitored zips, with ``at`` in microseconds."""
    events = valid_distinct(load_feeds(spark, data_dir).by_source()[source], FEED_BY_SOURCE[source])
    return (events.join(load_zips(spark, data_dir).select("zip_code").distinct(), "zip_code", "left_semi")
            .withColumn("at", F.unix_micros("timestamp")))


def naloxone_before_ed_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ED visit the last naloxone distribution in its zip before it; corrections don't count."""
    visits = _monitored_events(spark, data_dir, "ED").select("zip_code", "at", "timestamp", "icd10_code", "disposition")
    supplies = (_monitored_events(spark, data_dir, "NALOXONE").where("units_distributed > 0")
                .groupBy("zip_code", "at").agg(F.count("*").alias("n"), F.sum("units_distributed").alias("value")))
    return happened_before(visits, supplies).select(
        "zip_code", "timestamp", "icd10_code", "disposition", F.timestamp_micros("last_at").alias("last_distribution"),
        F.col("last_value").alias("units"), ((F.col("at") - F.col("last_at")) / HOUR_US).alias("hours_since"))


def ems_load_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitored zip: how many calls precede each call within 24 hours, and what that goes with."""
    calls = _monitored_events(spark, data_dir, "EMS").select("zip_code", "at", "timestamp", "response_time_min", "outcome")
    moments = calls.groupBy("zip_code", "at").agg(F.count("*").alias("n"), F.lit(None).cast("long").alias("value"))
    # The load at a moment: calls before it, less those before the same time a day earlier.
    bounds = F.inline(F.array(F.struct(F.col("at"), F.lit(1).alias("sign")),
                              F.struct((F.col("at") - LOAD_HOURS * HOUR_US).alias("at"), F.lit(-1).alias("sign"))))
    probes = moments.select("zip_code", F.col("at").alias("moment"), bounds)
    loads = (happened_before(probes, moments).groupBy("zip_code", F.col("moment").alias("at"))
             .agg(F.sum(F.col("sign") * F.col("n_before")).alias("load")))
    found = calls.join(loads, ["zip_code", "at"]).groupBy("zip_code").agg(
        F.count("*").alias("calls"), F.avg("load").alias("mean_load"), F.max("load").alias("max_load"),
        F.max_by("timestamp", F.struct("load", -F.col("at"))).alias("busiest_at"),
        correlation("load", "response_time_min").alias("response_correlation"),
        correlation("load", (F.col("outcome") == "fatal").cast("int")).alias("fatal_correlation"))
    zips = load_zips(spark, data_dir).select("zip_code")
    return zips.join(found, "zip_code", "left").withColumn("calls", F.coalesce("calls", F.lit(0)))


def confirmed_calls(calls: DataFrame, visits: DataFrame, hours: int = CONFIRMATION_HOURS) -> DataFrame:
    """Calls with ``ed_visits``, the visits in their zip from then to ``hours`` later, and ``minutes_to_ed``.

    Both have ``zip_code`` and ``at`` in microseconds; both ends of the range count.
    """
    reach = hours * HOUR_US
    columns = calls.columns
    slice_ = F.floor(F.col("at") / SLICE_US)
    # Visits also go to earlier slices with calls that they can confirm, so a slice needs no other one.
    reached = F.explode(F.sequence(F.floor((F.col("at") - reach) / SLICE_US), slice_)).alias("slice")
    rows = calls.select("zip_code", "at", slice_.alias("slice"), F.struct(*columns).alias("call")).unionByName(
        visits.select("zip_code", "at", reached, F.col("at").alias("visit_at")), True)
    one_slice = Window.partitionBy("zip_code", "slice")
    # All frames start at an end of the slice, as such frames grow and are never added up again.
    onward, backward = one_slice.orderBy("at"), one_slice.orderBy(F.desc("at"))
    until = F.count("visit_at").over(onward.rangeBetween(Window.unboundedPreceding, reach))
    before = F.count("visit_at").over(onward.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("visit_at").over(backward.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumns({"ed_visits": until - before, "first": first}).where("call IS NOT NULL")
    near = F.when(F.col("first") <= F.col("at") + reach, F.col("first"))
    return found.select("call.*", "ed_visits", ((near - F.col("at")) / 60_000_000).alias("minutes_to_ed"))


def signal_lead_times(spark: SparkSession, data_dir: str, lags: int = 12) -> DataFrame:
    """Correlation of each signal with the ED visits 0 to ``lags`` windows later, daily rhythm removed.

    All lags come from one pass over the grid: it is partitioned by zip once, and later
    outcomes are read from the same sorted rows.
    """
    cells = grid_parts(spark, data_dir).cells.select(*G.CELL, *SIGNALS, OUTCOME)
    same_hour = Window.partitionBy("zip_code", F.hour("window_start"))
    cells = cells.select(*G.CELL, *[(F.col(c) - F.avg(c).over(same_hour)).alias(c) for c in (*SIGNALS, OUTCOME)])
    later = {f"later_{k}": F.lead(OUTCOME, k).over(zip_window()) for k in range(lags + 1)}
    sums = cells.withColumns(later).agg(
        *[F.count(f"later_{k}").alias(f"pairs_{k}") for k in range(lags + 1)],
        *[correlation(s, f"later_{k}").alias(f"{s}_{k}") for s in SIGNALS for k in range(lags + 1)])
    rows = F.inline(F.array(*[F.struct(F.lit(s).alias("signal"), F.lit(6 * k).alias("lag_hours"),
                                       F.col(f"pairs_{k}").alias("pairs"), F.col(f"{s}_{k}").alias("correlation"))
                              for s in SIGNALS for k in range(lags + 1)]))
    place = F.row_number().over(Window.partitionBy("signal").orderBy(F.desc_nulls_last("correlation"), "lag_hours"))
    return sums.select(rows).withColumn("best", (place == 1) & F.col("correlation").isNotNull())


def vulnerability_overdose_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five measures of vulnerability go with EMS calls per 1,000 residents across monitored zips."""
    factors = ("vulnerability_score", "poverty_rate", "unemployment_rate", "uninsured_pct", "median_income")
    zips = load_zips(spark, data_dir).where("population > 0")
    calls = _monitored_events(spark, data_dir, "EMS").groupBy("zip_code").agg(F.count("*").alias("calls"))
    rates = zips.join(calls, "zip_code", "left").withColumn(
        "rate", 1000 * F.coalesce("calls", F.lit(0)) / F.col("population"))
    pairs = rates.select(F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value"),
                                                     F.col("rate")) for f in factors])))
    pairs = pairs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    for c in ("value", "rate"):
        # Equal values share the mean of their places, found from counts of each value.
        upto = Window.partitionBy("factor").orderBy(c)
        counts = pairs.groupBy("factor", c).agg(F.count("*").alias("n"))
        ranks = counts.select("factor", c, (F.sum("n").over(upto) - (F.col("n") - 1) / 2).alias(f"{c}_rank"))
        pairs = pairs.join(ranks, ["factor", c])
    found = pairs.groupBy("factor").agg(F.count("*").alias("zips"), correlation("value", "rate").alias("pearson"),
                                        correlation("value_rank", "rate_rank").alias("spearman"))
    every = reduce(DataFrame.unionAll, [spark.range(1).select(F.lit(f).alias("factor")) for f in factors])
    return every.join(found, "factor", "left").withColumn("zips", F.coalesce("zips", F.lit(0)))
