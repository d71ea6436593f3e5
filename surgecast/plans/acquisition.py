"""Acquisition jobs: clean the monthly, census and annual sources and write their tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators import annual as AN
from surgecast.operators import community as CO
from surgecast.operators import mortality as MO
from surgecast.session import join_path, new_run_dir, prepare
from surgecast.sources.sinks import write_parquet
from surgecast.sources.tables import read_table

log = logging.getLogger(__name__)


def cleaned_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return MO.clean_monthly(read_table(spark, data_dir, "mortality_monthly"))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return CO.census_table(read_table(spark, data_dir, "acs_payloads"))


def annual(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return AN.annual_with_fallback(read_table(spark, data_dir, "annual_payloads"),
                                   lambda: cleaned_monthly(spark, data_dir))


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


def mortality_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned monthly table (replacing the previous one) and return it."""
    out_dir = out_dir or new_run_dir(spark, "acquisition")
    return _write_and_read(spark, cleaned_monthly(spark, data_dir), join_path(out_dir, "monthly_mortality"))


def census_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-zip census table (replacing the previous one) and return it."""
    out_dir = out_dir or new_run_dir(spark, "acquisition")
    return _write_and_read(spark, census(spark, data_dir), join_path(out_dir, "census"))


def annual_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the annual table in its single schema and return it."""
    out_dir = out_dir or new_run_dir(spark, "acquisition")
    return _write_and_read(spark, annual(spark, data_dir), join_path(out_dir, "annual_mortality"))


def acquire_all_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the three acquisition jobs; a failing source does not stop the others.

    Reports the rows written per source (0 and FAILED on failure) and a total.
    """
    out_dir = out_dir or new_run_dir(spark, "acquisition")
    jobs = (("monthly_mortality", mortality_ingest), ("census", census_ingest), ("annual_mortality", annual_ingest))
    report = []
    for source, job in jobs:
        try:
            rows = job(spark, data_dir, out_dir).count()
        except Exception:
            log.exception("acquisition of %s failed", source)
            rows = 0
        report.append((source, rows, "OK" if rows > 0 else "FAILED"))
    total = sum(r[1] for r in report)
    report.append(("total", total, "OK" if total > 0 else "FAILED"))
    return spark.createDataFrame(report, "source string, rows bigint, status string")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and coverage of the cleaned monthly, census and annual tables."""
    monthly = cleaned_monthly(spark, data_dir).agg(
        F.lit("monthly").alias("dataset"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_abbr").alias("distinct_states"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.lit(None).cast("double").alias("min_score"), F.lit(None).cast("double").alias("max_score"))
    cen = census(spark, data_dir).agg(
        F.lit("census").alias("dataset"), F.count(F.lit(1)).alias("rows"),
        F.lit(None).cast("bigint").alias("distinct_states"),
        F.lit(None).cast("int").alias("min_year"), F.lit(None).cast("int").alias("max_year"),
        F.min("vulnerability_score").alias("min_score"), F.max("vulnerability_score").alias("max_score"))
    ann = annual(spark, data_dir).agg(
        F.lit("annual").alias("dataset"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_name").alias("distinct_states"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.lit(None).cast("double").alias("min_score"), F.lit(None).cast("double").alias("max_score"))
    out = monthly.unionByName(cen).unionByName(ann)
    return out.select("dataset", F.col("rows").cast("bigint"), F.col("distinct_states").cast("bigint"),
                      F.col("min_year").cast("int"), F.col("max_year").cast("int"), "min_score", "max_score")
