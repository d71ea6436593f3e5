"""Episodes: events of a zip that follow one another within a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.operators.ingest import SOURCE

EPISODE_SCHEMA = "zip_code string, first_death timestamp, last_death timestamp, ems_deaths bigint, ed_deaths bigint"


def deaths(events: DataFrame) -> DataFrame:
    """Each moment with deaths in a zip, as an episode of its own."""
    is_ems = F.col(SOURCE) == "EMS"
    fatal = F.when(is_ems, F.col("outcome") == "fatal").otherwise(F.col("disposition") == "expired")
    return events.where(fatal).groupBy("zip_code", F.col("timestamp").alias("first_death")).agg(
        F.first("timestamp").alias("last_death"), F.count_if(is_ems).alias("ems_deaths"),
        F.count_if(~is_ems).alias("ed_deaths"))


def merge_episodes(episodes: DataFrame, gap: Column) -> DataFrame:
    """Join episodes of a zip with at most ``gap`` between them, over any number of steps.

    An episode may cover others, and several may begin at once.
    """
    in_order = Window.partitionBy("zip_code").orderBy("first_death", "last_death")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first_death") > F.max("last_death").over(earlier) + gap, F.lit(True))
    numbered = episodes.withColumn("opens", opens).withColumn(
        "number", F.count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("zip_code", "number").agg(
        F.min("first_death").alias("first_death"), F.max("last_death").alias("last_death"),
        F.sum("ems_deaths").alias("ems_deaths"), F.sum("ed_deaths").alias("ed_deaths")).drop("number")
