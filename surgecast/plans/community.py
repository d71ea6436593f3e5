"""Community-vulnerability queries over the census table built from census payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgecast.operators import community as CO
from surgecast.operators.sampling import seeded_sample
from surgecast.plans.acquisition import census


def vulnerability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip count, mean poverty, median income and share of high-score zips."""
    return CO.vulnerability_summary(census(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Vulnerability score distribution in equal-width bins."""
    return CO.score_histogram(census(spark, data_dir), bins)


def most_vulnerable_zips(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k zips with the highest vulnerability scores."""
    return CO.most_vulnerable(census(spark, data_dir), k)


def vulnerable_zip_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Seeded sample of n zips having both a poverty and an unemployment rate."""
    c = census(spark, data_dir)
    eligible = c.where(c["poverty_rate"].isNotNull() & c["unemployment_rate"].isNotNull())
    sample = seeded_sample(eligible, ["zip_code"], n, seed)
    return sample.select("zip_code", "poverty_rate", "unemployment_rate", "vulnerability_score")


def zip_lookup(spark: SparkSession, data_dir: str, text: str = " 60007 ") -> DataFrame:
    """One zip's census profile from text typed by a user."""
    return CO.zip_lookup(census(spark, data_dir), text)


def zip_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, resource flag, percentile and median comparison for every zip."""
    return CO.zip_risk_profile(census(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the score and of median income."""
    return CO.approx_score_quantiles(census(spark, data_dir))
