"""Events that the grid doesn't show: those not reported yet, and those whose zip matches no monitored one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators import community as CO
from surgecast.operators.ingest import valid_distinct
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.schemas import FEED_BY_SOURCE, FEEDS
from surgecast.session import join_path, new_run_dir
from surgecast.sources.sinks import write_parquet
from surgecast.sources.tables import read_table

RECENT_DAYS = 14
LEARNING_DAYS = 90


def overdose_nowcast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 6, 18)) -> DataFrame:
    """Estimate the final event counts of the 14 days before ``as_of`` (00:00 UTC) from what is known by then.

    Days from 15 to 104 days back show what share of a day's events is known after 1 to 14
    days. ``final_count`` also holds rows received later, to judge the estimate.
    """
    midnight = F.lit(as_of).cast("timestamp")
    feeds = load_feeds(spark, data_dir).by_source()
    oldest = RECENT_DAYS + LEARNING_DAYS
    range_ = (F.col("timestamp") < midnight) & (F.col("timestamp") >= midnight - F.expr(f"INTERVAL {oldest} DAYS"))
    day = F.to_date("timestamp")
    # Whole days from the start of the event's day to its arrival.
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(day.cast("timestamp"))) / 86_400_000_000)
    events = reduce(DataFrame.unionAll, [
        valid_distinct(feeds[s].where(range_), FEED_BY_SOURCE[s]).select(
            F.lit(s).alias("source"), F.date_diff(F.lit(as_of), day).alias("age"), delay.alias("delay"),
            (F.col("received_at") < midnight).alias("known")) for s in ("EMS", "ED")])
    ages = range(1, RECENT_DAYS + 1)
    learned = events.where((F.col("age") > RECENT_DAYS) & F.col("known")).groupBy("source").agg(
        F.array(*[F.count_if(F.col("delay") < a) / F.count("*") for a in ages]).alias("shares"))
    recent = events.where(F.col("age") <= RECENT_DAYS).groupBy("source", "age").agg(
        F.count_if("known").alias("reported"), F.count("*").alias("final_count"))
    days = spark.createDataFrame([(s, as_of - dt.timedelta(days=a), a) for s in ("EMS", "ED") for a in ages],
                                 "source string, day date, age int")
    share = F.get("shares", F.col("age") - 1)
    out = days.join(recent, ["source", "age"], "left").join(learned, "source", "left").withColumns(
        {"reported": F.coalesce("reported", F.lit(0)), "final_count": F.coalesce("final_count", F.lit(0)),
         "expected_share": share})
    return out.select("source", "day", "reported", "expected_share",
                      F.try_divide("reported", "expected_share").alias("estimate"), "final_count")


def clean_zip(zip_code: Column) -> Column:
    """The zip without white space around it, and without the four digits of a ZIP+4."""
    bare = F.regexp_replace(zip_code, r"^[ \t\n]+|[ \t\n]+\z", "")
    return F.when(bare.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.left(bare, F.lit(5))).otherwise(bare)


def unplaced_event_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place events whose zip is a monitored one written differently, and count the others by cause.

    Writes each feed's placed events below ``out_dir``. Returns the valid events of each feed
    by status: ``exact``, ``repaired``, ``unmonitored`` (a census zip) or ``unknown``.
    """
    out_dir = out_dir or new_run_dir(spark, "placed_events")
    monitored = load_zips(spark, data_dir).select(F.col("zip_code").alias("clean"), F.lit(True).alias("is_monitored")).distinct()
    exact = monitored.select(F.col("clean").alias("zip_code"), F.lit(True).alias("is_exact"))
    census = CO.census_table(read_table(spark, data_dir, "acs_payloads")).select(
        F.col("zip_code").alias("clean"), F.lit(True).alias("in_census")).distinct().checkpoint()  # read for each feed
    status = (F.when(F.col("is_exact"), "exact").when(F.col("is_monitored"), "repaired")
              .when(F.col("in_census"), "unmonitored").otherwise("unknown"))
    feeds, counts = load_feeds(spark, data_dir).by_source(), []
    for feed in FEEDS:
        events = valid_distinct(feeds[feed.source], feed).withColumn("clean", clean_zip(F.col("zip_code")))
        judged = (events.join(exact, "zip_code", "left").join(monitored, "clean", "left").join(census, "clean", "left")
                  .withColumn("status", status).select(*feed.columns, "clean", "status"))
        path = write_parquet(judged, join_path(out_dir, "judged", feed.table))
        judged = spark.read.parquet(path)
        placed = judged.where(F.col("status").isin("exact", "repaired"))
        zip_code = F.when(F.col("status") == "exact", F.col("zip_code")).otherwise(F.col("clean"))
        write_parquet(placed.withColumn("zip_code", zip_code).select(*feed.columns), join_path(out_dir, "placed", feed.table))
        total = judged.select(F.count("*")).scalar()
        counts.append(judged.groupBy(F.lit(feed.source).alias("source"), "status").agg(F.count("*").alias("events"))
                      .withColumn("share", F.col("events") / total))
    return reduce(DataFrame.unionAll, counts)
