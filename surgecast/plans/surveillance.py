"""Grid, temporal, spatial and label queries over the event feeds and zip profiles.

The shared plan: valid distinct events -> sparse cell aggregates -> dense grid
(zips x 6-hour windows, hash-partitioned by zip) -> per-zip windows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import window_start
from surgecast.operators import alerts as A
from surgecast.operators import grid as G
from surgecast.operators import labels as L
from surgecast.operators import outbreaks as OB
from surgecast.operators import spatial as S
from surgecast.operators import temporal as TF
from surgecast.operators.ingest import all_present, valid_distinct
from surgecast.plans.inputs import load_feeds, load_zips
from surgecast.schemas import FEED_BY_SOURCE
from surgecast.sources.sinks import write_parquet
from surgecast.session import join_path, new_run_dir, shuffle_partitions

WIDTH_HOURS = 6


def _no_rows(df: DataFrame) -> DataFrame:
    return df.limit(0)


@dataclass
class GridParts:
    """The pieces of the fused grid, all lazy. ``typed`` tells that the cells count naloxone by type too."""

    zips: DataFrame
    feeds: G.Feeds
    spine: G.Spine
    grid: DataFrame
    sparse: DataFrame
    cells: DataFrame
    typed: bool = False


def grid_parts(spark: SparkSession, data_dir: str, width_hours: int = WIDTH_HOURS) -> GridParts:
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    spine = G.spine_bounds(feeds, width_hours)
    grid = G.base_grid(zips, spine)
    sparse = G.sparse_cell_features(feeds, width_hours)
    cells = G.cell_event_features(grid, sparse)
    return GridParts(zips, feeds, spine, grid, sparse, cells)


def stored_parts(parts: GridParts, folder: str) -> GridParts:
    """The same pieces with the events counted once, and their counts and the cells stored under ``folder``.

    The feature matrix reads both several times. Repeats among the events are then removed only once.
    """
    spark = parts.zips.sparkSession
    counted = G.sparse_cell_features(parts.feeds, WIDTH_HOURS, G.distribution_types(parts.feeds.naloxone))
    sparse = spark.read.parquet(write_parquet(counted, join_path(folder, "events_by_cell")))
    cells = write_parquet(G.cell_event_features(parts.grid, sparse), join_path(folder, "cells"))
    return replace(parts, sparse=sparse, cells=spark.read.parquet(cells), typed=True)


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 6-hour window from the first to the last valid event of the four feeds."""
    feeds = load_feeds(spark, data_dir)
    return G.time_spine(spark, G.spine_bounds(feeds, WIDTH_HOURS))


def base_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitored zip times every window, with the zip's static attributes."""
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    return G.base_grid(zips, G.spine_bounds(feeds, WIDTH_HOURS))


def cell_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell event counts, rates, sums and means on the dense grid, zero-filled."""
    parts = grid_parts(spark, data_dir)
    return parts.cells.select(*G.CELL, *G.EVENT_FEATURE_COLUMNS)


def naloxone_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naloxone distributions per cell and distribution type, one column per type."""
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    grid = G.base_grid(zips, G.spine_bounds(feeds, WIDTH_HOURS))
    return G.naloxone_type_pivot(grid, feeds.naloxone, width_hours=WIDTH_HOURS)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means, lags and velocity per zip for the four signals."""
    parts = grid_parts(spark, data_dir)
    return TF.temporal_features(parts.cells).select(*G.CELL, *TF.temporal_feature_columns())


def velocity_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naloxone distribution velocity standardised against the zip's whole history."""
    parts = grid_parts(spark, data_dir)
    signals = [("naloxone_units_total", "naloxone_units")]
    df = TF.temporal_features(parts.cells.select(*G.CELL, "naloxone_units_total"), signals=signals)
    return TF.velocity_zscore(df).select(*G.CELL, "naloxone_units_velocity", "naloxone_velocity_zscore")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, weekend, night and month of every grid cell's window."""
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    grid = G.base_grid(zips, G.spine_bounds(feeds, WIDTH_HOURS)).select(*G.CELL)
    return TF.calendar_features(grid)


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of hour of day and weekday per spine window."""
    spine = time_spine(spark, data_dir)
    return TF.cyclical_time_features(spine.select("window_start"))


def fastest_rising_zips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k monitored zips by EMS dispatch velocity in the latest window with EMS events.

    Only the trailing 4 weeks before that window can affect its features, so the
    feeds are filtered to that range before anything is shuffled (the filter
    reaches the Parquet scan) and the grid is built over those windows only.
    """
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    schema = ("rank int, zip_code string, window_start timestamp, ems_dispatch_velocity double, "
              "ems_dispatch_count bigint, ems_dispatch_rolling_1w double, ems_dispatch_rolling_4w double")
    ems_contract = FEED_BY_SOURCE["EMS"]
    latest_row = (feeds.ems.where(all_present(ems_contract.required))
                  .join(zips.select("zip_code"), "zip_code", "left_semi")
                  .agg(F.max(F.unix_micros(window_start("timestamp", WIDTH_HOURS))).alias("w")).first())
    if latest_row["w"] is None:
        return spark.createDataFrame([], schema)
    latest = int(latest_row["w"])
    step = WIDTH_HOURS * 3_600_000_000
    lo = latest - (TF.LONG_FRAME - 1) * step
    # The grid starts at the first valid event of any feed. Only when no event precedes
    # the trailing frame does that start matter; the probe is a filtered scan (row
    # groups outside the range are skipped) that stops at the first match.
    before = [df.where(all_present(FEED_BY_SOURCE[src].required)
                       & (F.col("timestamp") < F.timestamp_micros(F.lit(lo + step)))).select("timestamp").limit(1)
              for src, df in feeds.by_source().items()]
    if all(len(b.take(1)) == 0 for b in before):
        lo = G.spine_bounds(feeds, WIDTH_HOURS).start_us
    sub = G.Spine(lo, latest, WIDTH_HOURS)
    lo_ts = F.timestamp_micros(F.lit(lo))
    hi_ts = F.timestamp_micros(F.lit(latest + step))
    recent = feeds.ems.where((F.col("timestamp") >= lo_ts) & (F.col("timestamp") < hi_ts))
    sparse = G.sparse_cell_features(
        G.Feeds(recent, _no_rows(feeds.ed), _no_rows(feeds.naloxone), _no_rows(feeds.dea)), WIDTH_HOURS)
    cells = G.cell_event_features(G.base_grid(zips, sub), sparse)
    feats = TF.temporal_features(cells.select(*G.CELL, "ems_dispatch_count"),
                                 signals=[("ems_dispatch_count", "ems_dispatch")])
    top = (feats.where(F.col("window_start") == F.timestamp_micros(F.lit(latest)))
           .orderBy(F.desc("ems_dispatch_velocity"), F.asc("zip_code")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("ems_dispatch_velocity"), F.asc("zip_code")))
    return top.select(rank.alias("rank"), "zip_code", "window_start", "ems_dispatch_velocity",
                      "ems_dispatch_count", "ems_dispatch_rolling_1w", "ems_dispatch_rolling_4w")


def neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of monitored zips within 0.07 degrees, co-located pairs excluded."""
    return S.neighbor_edges(load_zips(spark, data_dir))


def neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour EMS mean, neighbour seizure total and seizure x vulnerability per cell."""
    parts = grid_parts(spark, data_dir)
    edges = S.neighbor_edges(parts.zips)
    out = S.neighbor_features(parts.cells, edges, parts.sparse)
    return out.select(*G.CELL, "neighbor_ems_avg", "neighbor_seizure_total", "seizure_vulnerability_interaction")


def morans_i_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moran's I of EMS dispatch counts across monitored zips, per spine window."""
    feeds = load_feeds(spark, data_dir)
    zips = load_zips(spark, data_dir)
    spine = G.spine_bounds(feeds, WIDTH_HOURS)
    windows = G.time_spine(spark, spine)
    sparse = G.sparse_cell_features(
        G.Feeds(feeds.ems, _no_rows(feeds.ed), _no_rows(feeds.naloxone), _no_rows(feeds.dea)), WIDTH_HOURS)
    monitored = sparse.join(zips.select("zip_code"), "zip_code", "left_semi")
    edges = S.neighbor_edges(zips)
    return S.morans_i_by_window(windows, monitored, zips, edges)


def _labels(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    parts = grid_parts(spark, data_dir)
    # Two jobs read the cells (grid-wide statistics, then the labels): materialise them
    # once in the checkpoint folder instead of deduplicating the feeds twice.
    cells = parts.cells.select(*G.CELL, "ems_dispatch_count", "ed_admission_count").checkpoint()
    return L.surge_labels(cells, mode=mode).select(*G.CELL, *L.label_columns())


def surge_labels_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """24/48/72-hour surge labels with the mostly backward-looking horizon sum."""
    return _labels(spark, data_dir, "lookback")


def surge_labels_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """24/48/72-hour surge labels from the windows strictly after the current one."""
    return _labels(spark, data_dir, "forward")


def feature_matrix(parts: GridParts, label_mode: str = "lookback", naloxone_types: list[str] | None = None,
                   cells: DataFrame | None = None, causal: bool = False) -> DataFrame:
    """The full feature grid: base, event, per-type, temporal, z-score, calendar, spatial, labels.

    With ``causal``, no feature of a cell uses windows after its own.
    """
    spark = parts.zips.sparkSession
    df = cells = cells if cells is not None else parts.cells
    if not parts.typed:
        pivot = G.naloxone_type_pivot(parts.grid, parts.feeds.naloxone, types=naloxone_types, width_hours=WIDTH_HOURS)
        df = cells.join(pivot.repartition(shuffle_partitions(spark), "zip_code"), list(G.CELL), "left")
    df = TF.temporal_features(df)
    df = TF.velocity_zscore(df, causal=causal)
    df = TF.calendar_features(df)
    df = S.neighbor_features(df, S.neighbor_edges(parts.zips), parts.sparse)
    return L.surge_labels(df, mode=label_mode, stats=L.global_signal_stats(cells))


def feature_matrix_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         label_mode: str = "lookback") -> DataFrame:
    """Fuse feeds and zips into the labelled feature grid and write it.

    The zero-filled cell grid is written once and read back, cutting the lineage
    before the window, neighbour and label stages reuse it. Returns the written
    feature table.
    """
    out_dir = out_dir or new_run_dir(spark, "feature_matrix")
    matrix = feature_matrix(stored_parts(grid_parts(spark, data_dir), out_dir), label_mode=label_mode)
    path = write_parquet(matrix, join_path(out_dir, "feature_matrix"))
    return spark.read.parquet(path)


def surge_alerts(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """All surge alerts of monitored zips, worked out in one run over the stored events."""
    feeds = load_feeds(spark, data_dir).by_source()
    events = [valid_distinct(feeds[s], FEED_BY_SOURCE[s]).select("zip_code", "timestamp", F.lit(s).alias("source"))
              for s in A.SIGNAL_WEIGHTS]
    cells = A.signal_cells(events[0].unionAll(events[1]), "source").checkpoint()
    first = cells.agg(F.min("window_start")).first()[0]
    monitored = cells.join(load_zips(spark, data_dir).select("zip_code"), "zip_code", "left_semi")
    return A.surge_alerts(monitored, F.lit(first).cast("timestamp"), k)


def surge_clusters(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Outbreaks: surge alerts that touch in space and time, with where each began, how far it spread and how long it lasted."""
    return OB.outbreaks(surge_alerts(spark, data_dir, k), neighbor_edges(spark, data_dir))


def neighbor_surge_lift(spark: SparkSession, data_dir: str, label: str = "target_24h") -> DataFrame:
    """Does a surge spread? Share of cells that surge when a neighbour surged in the
    previous window, against the share when none did, and their ratio (lift).

    Only surging cells travel across the edges (shifted one window later), so the
    work follows the number of surges, not the grid.
    """
    parts = grid_parts(spark, data_dir)
    cells = parts.cells.select(*G.CELL, "ems_dispatch_count", "ed_admission_count").checkpoint()
    labelled = L.surge_labels(cells, mode="lookback").select(*G.CELL, F.col(label).alias("y"))
    step = F.expr(f"INTERVAL {WIDTH_HOURS} HOURS")
    surging = labelled.where(F.col("y") == 1).select(F.col("zip_code").alias("neighbor_zip"),
                                                     (F.col("window_start") + step).alias("window_start"))
    edges = S.neighbor_edges(parts.zips).select("zip_code", "neighbor_zip")
    exposed = edges.join(surging, "neighbor_zip").select(*G.CELL).distinct().withColumn("_exposed", F.lit(True))
    joined = labelled.join(exposed, list(G.CELL), "left")
    flag = F.coalesce(F.col("_exposed"), F.lit(False))
    agg = joined.agg(
        F.count_if(flag).alias("exposed_cells"),
        F.count_if(flag & (F.col("y") == 1)).alias("exposed_surges"),
        F.count_if(~flag).alias("unexposed_cells"),
        F.count_if(~flag & (F.col("y") == 1)).alias("unexposed_surges"))
    p_exp = F.try_divide(F.col("exposed_surges").cast("double"), F.col("exposed_cells").cast("double"))
    p_unexp = F.try_divide(F.col("unexposed_surges").cast("double"), F.col("unexposed_cells").cast("double"))
    return agg.select(
        F.col("exposed_cells").cast("bigint"), F.col("exposed_surges").cast("bigint"),
        F.col("unexposed_cells").cast("bigint"), F.col("unexposed_surges").cast("bigint"),
        p_exp.alias("surge_rate_after_neighbor_surge"), p_unexp.alias("surge_rate_otherwise"),
        F.try_divide(p_exp, p_unexp).alias("lift"))
