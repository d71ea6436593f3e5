"""Small stored summaries of the feeds, one for each feed and day, that can be combined for any period.

A summary holds the number of rows, a sketch of which rows there are and one of a typical value.
Both sketches can be merged without growing, so a month or a year is answered from the
summaries alone, within the same error as a day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators.ingest import all_present
from surgecast.plans.inputs import load_feeds
from surgecast.schemas import FEEDS
from surgecast.session import new_run_dir

# The value described for each feed.
VALUES = {"EMS": "response_time_min", "ED": "length_of_stay_hours", "NALOXONE": "units_distributed", "DEA": "quantity_grams"}
DISTINCT_BITS = 14  # 16 KB a summary at most, counts off by 0.8 % in one of three cases
QUANTILE_SIZE = 1000  # about 25 KB a summary at most, ranks off by less than 0.5 %


def summarise_days(feed: DataFrame, source: str, required: tuple[str, ...]) -> DataFrame:
    """One summary for each day (UTC) with rows that have all required fields.

    Null and NaN values are left out of the quantiles.
    """
    # Hashes skip nulls, so whether a field is null enters by itself.
    row = F.xxhash64(*feed.columns, *[F.col(c).isNull() for c in feed.columns])
    value = F.col(VALUES[source]).cast("double")
    return (feed.where(all_present(required)).groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("rows"), F.hll_sketch_agg(row, F.lit(DISTINCT_BITS)).alias("distinct"),
                 F.kll_sketch_agg_double(F.when(~F.isnan(value), value), F.lit(QUANTILE_SIZE)).alias("values"))
            .select(F.lit(source).alias("source"), "*"))


def store_summaries(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the summaries of all feeds as one table."""
    feeds = load_feeds(spark, data_dir).by_source()
    reduce(DataFrame.unionByName, [summarise_days(feeds[f.source], f.source, f.required) for f in FEEDS]).write.parquet(path)


def combined(summaries: DataFrame, *by: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Rows, distinct rows, median and 95th percentile of each group of summaries within a range of days."""
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    merged = summaries.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_events"),
        F.kll_merge_agg_double("values").alias("values"))
    some = F.kll_sketch_get_n_double("values") > 0
    return merged.select(*by, "rows", "distinct_events",
                         F.when(some, F.kll_sketch_get_quantile_double("values", F.lit(0.5))).alias("median"),
                         F.when(some, F.kll_sketch_get_quantile_double("values", F.lit(0.95))).alias("p95"))


def feed_summary_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the daily summaries, and combine them for each feed and month."""
    path = path or new_run_dir(spark, "feed_summaries")
    store_summaries(spark, data_dir, path)
    by_month = spark.read.parquet(path).withColumn("month", F.trunc("day", "month"))
    return combined(by_month, "source", "month")
