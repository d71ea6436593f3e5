"""What had happened in a zip before a given moment: how many events, and the latest one.

Zips differ in size by orders of magnitude, so a zip's events are not sorted as one group. They
are cut into slices of time that are sorted by themselves; each slice starts from what the
slices before it add up to. No pair of events is ever formed. Events are read twice, for the
slices' totals and in order, and are therefore stored in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.session import new_run_dir
from surgecast.sources.sinks import write_parquet

HOUR_US = 3_600_000_000
SLICE_US = 24 * HOUR_US


def happened_before(probes: DataFrame, points: DataFrame, key: str = "zip_code", slice_us: int = SLICE_US) -> DataFrame:
    """Add ``n_before``, ``last_at`` and ``last_value`` to each probe.

    ``points`` have the key, ``at`` (a long), ``n`` events there and a ``value``, at most one
    row for each key and ``at``. Probes have the key, ``at`` and any other columns, and see the
    points strictly before their own ``at``. Without any, they get 0 and two nulls.
    """
    kept = [c for c in probes.columns if c not in (key, "at")]
    slice_ = F.floor(F.col("at") / slice_us).alias("slice")
    rows = probes.select(key, "at", slice_, F.struct(F.lit(True).alias("is_probe"), *kept).alias("probe"))
    rows = rows.unionByName(points.select(key, "at", slice_, "n", F.struct("at", "value").alias("point")), True)
    spark = probes.sparkSession
    rows = spark.read.parquet(write_parquet(rows, new_run_dir(spark, "timeline")))

    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # Aggregates of plain numbers need no sorted input, unlike the largest struct.
    totals = rows.groupBy(key, "slice").agg(F.sum("n").alias("n"), F.max("point.at").alias("at"),
                                            F.max_by("point.value", "point.at").alias("value"))
    slices = totals.withColumn("point", F.when(F.col("at").isNotNull(), F.struct("at", "value")))
    carried = slices.select(key, "slice", F.sum("n").over(earlier).alias("carried_n"),
                            F.max("point").over(earlier).alias("carried_point"))
    # Probes come first among rows of the same moment, as nulls do, so they don't see its points.
    within = Window.partitionBy(key, "slice").orderBy("at", "point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumns({"seen_n": F.sum("n").over(within), "seen_point": F.max("point").over(within)})
    last = F.coalesce("seen_point", "carried_point")
    count = F.coalesce("carried_n", F.lit(0)) + F.coalesce("seen_n", F.lit(0))
    return (seen.where("probe IS NOT NULL").join(carried, [key, "slice"])
            .select(key, "at", *[f"probe.{c}" for c in kept], count.alias("n_before"), last["at"].alias("last_at"),
                    last["value"].alias("last_value")))
