"""Loading the input tables used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgecast.operators.grid import Feeds
from surgecast.session import prepare
from surgecast.sources.tables import read_table


def load_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    prepare(spark)
    return Feeds(
        ems=read_table(spark, data_dir, "ems_runs"),
        ed=read_table(spark, data_dir, "ed_visits"),
        naloxone=read_table(spark, data_dir, "naloxone_kits"),
        dea=read_table(spark, data_dir, "drug_seizures"),
    )


def load_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "zip_profiles")
