"""A stored table of event features that takes in late events without being rebuilt.

The table holds sums that add up, for every monitored zip and window, in one folder for each
month. A refresh reads and writes only the months that new events or new windows fall into. It
writes them as a new version and leaves the old files alone, so readers are never disturbed,
and a refresh that breaks off changes nothing: a version counts once it is listed.

    <store>/cells/version=<n>/month=<yyyy-MM>/   the cells
    <store>/versions/version=<n>/                the months in it, and the range of windows
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.operators import cell_sums as CS
from surgecast.operators import grid as G
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.session import join_path, new_run_dir

CUTOFF = "2024-06-18 00:00:00"
STORED = ", ".join(["zip_code string, window_start timestamp", *[f"{c} {CS.sum_type(c)}" for c in CS.SUM_COLUMNS],
                    "version int, month string"])


def _versions(spark: SparkSession, store: str, upto: int | None = None) -> list:
    """The latest version of each month, with the range of windows known then; one row a month."""
    listed = spark.read.parquet(join_path(store, "versions"))
    if upto is not None:
        listed = listed.where(F.col("version") <= upto)
    return listed.groupBy("month").agg(F.max_by(F.struct("version", "start_us", "end_us"), "version").alias("v")).select(
        "month", "v.*").collect()


def stored_sums(spark: SparkSession, store: str, months: list[str] | None = None, upto: int | None = None) -> DataFrame:
    """The sums of all cells, or of some months, as of the latest version or of version ``upto``."""
    current = [r for r in _versions(spark, store, upto) if r.month and (months is None or r.month in months)]
    wanted = [(F.col("version") == r.version) & (F.col("month") == r.month) for r in current]
    cells = spark.read.schema(STORED).parquet(join_path(store, "cells"))
    return cells.where(reduce(lambda a, b: a | b, wanted, F.lit(False))).select(*G.CELL, *CS.SUM_COLUMNS)


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """The event features of every monitored zip and window."""
    return CS.features_of(stored_sums(spark, store))


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("window_start", "yyyy-MM"))


def _write(sums: DataFrame, months: list[str], spine: G.Spine, store: str, version: int) -> None:
    spark = sums.sparkSession
    (_month(sums).repartitionByRange("month", "zip_code").write.mode("overwrite").partitionBy("month")
     .parquet(join_path(store, f"cells/version={version}")))
    rows = [(m, spine.start_us, spine.end_us) for m in months or [None]]
    (spark.createDataFrame(rows, "month string, start_us long, end_us long").coalesce(1).write.mode("overwrite")
     .parquet(join_path(store, f"versions/version={version}")))


def _months(df: DataFrame) -> list[str]:
    """The months of the cells, a list that only grows with the calendar."""
    return sorted(r.month for r in _month(df).select("month").distinct().collect())


def build_store(spark: SparkSession, zips: DataFrame, feeds: G.Feeds, store: str) -> None:
    """Write the first version of the table, for a new folder ``store``."""
    spine = G.spine_bounds(feeds)
    sums = CS.cell_sums(feeds)
    cells = G.base_grid(zips, spine).select(*G.CELL)
    monitored = sums.join(zips.select("zip_code"), "zip_code", "left_semi")
    _write(CS.add_up(CS.no_events(cells).unionByName(monitored)), _months(G.time_spine(spark, spine)), spine, store, 0)


def _added_windows(old: G.Spine, new: G.Spine) -> tuple[G.Spine, list[G.Spine]]:
    """The range of windows after new events, and the parts of it that weren't there before."""
    if not new.n_windows:
        return old, []
    if not old.n_windows:
        return new, [new]
    whole = replace(old, start_us=min(old.start_us, new.start_us), end_us=max(old.end_us, new.end_us))
    parts = [replace(old, start_us=whole.start_us, end_us=old.start_us - old.step_us),
             replace(old, start_us=old.end_us + old.step_us, end_us=whole.end_us)]
    return whole, [p for p in parts if p.n_windows > 0]


def refresh_store(spark: SparkSession, zips: DataFrame, new_rows: G.Feeds, store: str) -> DataFrame:
    """Add newly received rows, however old their events, and return what changed.

    No row may have been added before. Zips must be those that the store was built with.
    Returns the cells with new events, their number, and the main features before and after.
    """
    listed = _versions(spark, store)
    version = max(r.version for r in listed)
    latest = next(r for r in listed if r.version == version)
    spine, added = _added_windows(G.Spine(latest.start_us, latest.end_us, 6), G.spine_bounds(new_rows))
    # Read three times below, and far smaller than the events.
    new = CS.cell_sums(new_rows).join(zips.select("zip_code"), "zip_code", "left_semi").checkpoint()
    changes = reduce(DataFrame.unionByName, [CS.no_events(G.base_grid(zips, part)) for part in added], new)
    months = sorted({m for part in added for m in _months(G.time_spine(spark, part))} | set(_months(new)))
    _write(CS.add_up(stored_sums(spark, store, months).unionByName(changes)), months, spine, store, version + 1)

    counts = {"ems": "ems_event_n", "ed": "ed_event_n", "naloxone": "nal_units_sum", "dea": "dea_event_n"}
    events = sum((F.col(f"{c}_event_n") for c in ("ems", "ed", "nal", "dea")), F.lit(0))
    out = new.select(*G.CELL, events.cast("long").alias("new_events"))
    for when, upto in (("before", version), ("after", version + 1)):
        state = stored_sums(spark, store, months, upto)
        out = out.join(state.select(*G.CELL, *[F.col(c).alias(f"{name}_{when}") for name, c in counts.items()]),
                       list(G.CELL), "left")
    return out.select(*G.CELL, "new_events", *[F.coalesce(f"{name}_{when}", F.lit(0)).cast("long").alias(f"{name}_{when}")
                                               for name in counts for when in ("before", "after")])


def late_data_refresh(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, store: str | None = None) -> DataFrame:
    """Store the features of all rows received before ``cutoff`` (UTC), then add the later rows."""
    store = store or new_run_dir(spark, "cell_store")
    zips, feeds = load_zips(spark, data_dir), load_feeds(spark, data_dir)
    old = F.coalesce(F.col("received_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    build_store(spark, zips, _where(feeds, old), store)
    return refresh_store(spark, zips, _where(feeds, ~old), store)


def _where(feeds: G.Feeds, condition) -> G.Feeds:
    return G.Feeds(*[df.where(condition) for df in (feeds.ems, feeds.ed, feeds.naloxone, feeds.dea)])
