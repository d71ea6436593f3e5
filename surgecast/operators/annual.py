"""Annual mortality: state-year deaths and crude rates from XML answers, with a fallback
to the December trailing-12-month totals of the monthly table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import plain_integer, plain_number
from surgecast.operators.mortality import PERIOD_12M, TOTAL
from surgecast.sources.payloads import xml_rows

ANNUAL_COLUMNS = ("state_abbr", "state_name", "year", "deaths", "crude_rate", "origin")


def _attr(cells, i: int, name: str):
    return F.coalesce(F.col("cells")[i][name], F.lit(""))


def annual_from_xml(payloads: DataFrame) -> DataFrame:
    """One row per ``<r>`` with at least four cells: state (l of cell 1), year (l of cell 2),
    deaths (v of cell 3), crude rate (v of cell 4). Bad numbers become null; the row stays."""
    rows = xml_rows(payloads).where(F.size("cells") >= 4)
    return rows.select(
        F.lit(None).cast("string").alias("state_abbr"),
        _attr("cells", 0, "_l").alias("state_name"),
        plain_integer(_attr("cells", 1, "_l")).try_cast("int").alias("year"),
        plain_number(_attr("cells", 2, "_v")).alias("deaths"),
        plain_number(_attr("cells", 3, "_v")).alias("crude_rate"),
        F.lit("annual").alias("origin"))


def annual_from_monthly(clean: DataFrame) -> DataFrame:
    """December rows of the total indicator and 12-month period, nation and NYC included."""
    return (clean.where((F.col("month") == "December") & (F.col("indicator") == TOTAL)
                        & (F.col("period") == PERIOD_12M))
            .select("state_abbr", "state_name", "year", F.col("death_count").alias("deaths"),
                    F.lit(None).cast("double").alias("crude_rate"), F.lit("monthly").alias("origin")))


def annual_with_fallback(payloads: DataFrame, monthly: Callable[[], DataFrame]) -> DataFrame:
    """XML rows if any body yields one, else those of the cleaned monthly table -- one schema either way.

    ``monthly`` is called only if needed, so a missing monthly table doesn't stop this source.
    """
    rows = annual_from_xml(payloads)
    return (annual_from_monthly(monthly()) if rows.isEmpty() else rows).select(*ANNUAL_COLUMNS)
