"""Public-statistics queries: monthly mortality views, census vulnerability views.

The cleaning steps run inside each query's plan, so every query reads the raw
tables and its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgecast.operators import mortality as MO
from surgecast.session import prepare
from surgecast.sources.tables import read_table


def cleaned_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return MO.clean_monthly(read_table(spark, data_dir, "mortality_monthly"))


def _populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_populations")


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National trailing-12-month overdose deaths over time."""
    return MO.national_trend(cleaned_monthly(spark, data_dir))


def national_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month with the most national trailing-12-month deaths."""
    return MO.national_peak(cleaned_monthly(spark, data_dir))


def national_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest national deaths against the previous calendar year's last month."""
    return MO.national_headline(cleaned_monthly(spark, data_dir), "previous_year_end")


def national_headline_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest national deaths against the same month one year earlier."""
    return MO.national_headline(cleaned_monthly(spark, data_dir), "same_month")


def state_rates_per_100k(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """December deaths per 100,000 residents by state."""
    return MO.state_rates_per_100k(cleaned_monthly(spark, data_dir), _populations(spark, data_dir), year)


def top_states_by_rate(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 15) -> DataFrame:
    """The k states with the highest death rate per 100,000."""
    return MO.top_states_by_rate(cleaned_monthly(spark, data_dir), _populations(spark, data_dir), year, k)


def state_ranking(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """States ranked by December trailing-12-month deaths."""
    return MO.state_ranking(cleaned_monthly(spark, data_dir), year)


def state_drug_matrix(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """December deaths by drug for the ten states with the most deaths."""
    return MO.state_drug_matrix(cleaned_monthly(spark, data_dir), year)


def state_trends(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    """Trailing-12-month deaths over time for selected states."""
    return MO.state_trends(cleaned_monthly(spark, data_dir), states)


def state_yoy_change(spark: SparkSession, data_dir: str, states: list[str] | None = None,
                     year: int | None = None) -> DataFrame:
    """December-to-December change for selected states."""
    return MO.state_yoy_change(cleaned_monthly(spark, data_dir), states, year)


def state_and_year_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable state names (ascending) and years (descending)."""
    return MO.state_and_year_lists(cleaned_monthly(spark, data_dir))


def drug_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """National trailing-12-month deaths for six drug categories."""
    return MO.drug_trends(cleaned_monthly(spark, data_dir))


def drug_toll_yoy(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """National December deaths by drug with the change from the previous December."""
    return MO.drug_toll_yoy(cleaned_monthly(spark, data_dir), year)


def drug_pair_series(spark: SparkSession, data_dir: str, a: str = MO.SYNTHETIC_OPIOIDS,
                     b: str = MO.HEROIN) -> DataFrame:
    """Two national drug series side by side."""
    return MO.drug_pair_series(cleaned_monthly(spark, data_dir), a, b)


def annual_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual deaths per jurisdiction from December trailing-12-month totals."""
    return MO.annual_snapshot(cleaned_monthly(spark, data_dir))


def national_fall_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the latest national deaths sit below the peak."""
    return MO.national_fall_from_peak(cleaned_monthly(spark, data_dir))


def drug_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first month synthetic-opioid deaths exceeded heroin deaths."""
    return MO.drug_crossover(cleaned_monthly(spark, data_dir))


def top10_state_share(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Share of state deaths in the ten states with the most deaths."""
    return MO.top10_state_share(cleaned_monthly(spark, data_dir), year)


def state_rates_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100,000 residents by state for every December."""
    return MO.state_rates_trend(cleaned_monthly(spark, data_dir), _populations(spark, data_dir))


def leading_drug_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drug involved in most deaths by state and year, in plain words, and when it changed."""
    return MO.leading_drug_by_state(cleaned_monthly(spark, data_dir))
