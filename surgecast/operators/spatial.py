"""Spatial operators: radius neighbours, neighbour aggregates, and Moran's I.

The radius join is bucketed: every point is assigned to a square cell of the
radius' size and matched only against the 3 x 3 block of cells around it, an
equi-join on cell ids followed by the exact distance filter. Co-located zips are
first collapsed to one point, so a crowd of zips on one point does not produce
candidate pairs (they are never neighbours: the distance must be above 0).

Neighbour aggregates move only non-zero cells across edges; empty cells add 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.session import shuffle_partitions

NEIGHBOR_RADIUS = 0.07  # degrees, treated as planar
NOVEL_FEATURES = ("seizure_vulnerability_interaction", "neighbor_seizure_total", "neighbor_ems_avg")


def neighbor_edges(zips: DataFrame, radius: float = NEIGHBOR_RADIUS) -> DataFrame:
    """Ordered pairs (zip_code, neighbor_zip, distance) with 0 < distance < radius."""
    pts = (zips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .select("lat", "lon").distinct()
           .withColumns({"bx": F.floor(F.col("lat") / F.lit(radius)),
                         "by": F.floor(F.col("lon") / F.lit(radius))}))
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = (pts.select(F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "bx", "by",
                        F.explode(block).alias("o"))
             .select("lat_a", "lon_a", (F.col("bx") + F.col("o.dx")).alias("bx"),
                     (F.col("by") + F.col("o.dy")).alias("by")))
    build = pts.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "bx", "by")
    dist = F.sqrt((F.col("lat_a") - F.col("lat_b")) ** 2 + (F.col("lon_a") - F.col("lon_b")) ** 2)
    pairs = (probe.join(build, ["bx", "by"])
             .select("lat_a", "lon_a", "lat_b", "lon_b", dist.alias("distance"))
             .where((F.col("distance") > 0) & (F.col("distance") < radius)))
    a = zips.select(F.col("zip_code"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = zips.select(F.col("zip_code").alias("neighbor_zip"), F.col("lat").alias("lat_b"),
                    F.col("lon").alias("lon_b"))
    return (pairs.join(a, ["lat_a", "lon_a"]).join(b, ["lat_b", "lon_b"])
            .select("zip_code", "neighbor_zip", "distance"))


def neighbor_sums(cells: DataFrame, edges: DataFrame, value_cols: list[str]) -> DataFrame:
    """For each (zip, window): the sum of each value over the zip's neighbours in that window.

    Only cells with a non-zero value are sent across edges; absent results mean 0.
    """
    nonzero = cells.where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in value_cols]))
    moved = nonzero.select(F.col("zip_code").alias("neighbor_zip"), "window_start", *value_cols)
    return (edges.select("zip_code", "neighbor_zip").join(moved, "neighbor_zip")
            .groupBy("zip_code", "window_start")
            .agg(*[F.sum(c).alias(f"_nbr_{c}") for c in value_cols]))


def neighbor_features(cells: DataFrame, edges: DataFrame, sparse: DataFrame | None = None) -> DataFrame:
    """Adds neighbor_ems_avg, neighbor_seizure_total and seizure_vulnerability_interaction.

    neighbor_ems_avg divides by the zip's neighbour count, so a neighbour without
    events counts as 0; a zip without neighbours gets 0. ``sparse`` (per-cell
    aggregates of cells with events, before densifying) is the cheaper source of
    neighbour counts when given; edges only name monitored zips, so other zips drop out.
    """
    n = shuffle_partitions(cells.sparkSession)
    source = sparse if sparse is not None else cells
    sums = neighbor_sums(source, edges, ["ems_dispatch_count", "dea_seizure_count"]).repartition(n, "zip_code")
    degree = edges.groupBy("zip_code").agg(F.count(F.lit(1)).alias("_degree"))
    out = cells.join(sums, ["zip_code", "window_start"], "left").join(degree, "zip_code", "left")
    ems_sum = F.coalesce(F.col("_nbr_ems_dispatch_count"), F.lit(0))
    return out.withColumns({
        "neighbor_ems_avg": F.when(F.col("_degree") > 0, ems_sum / F.col("_degree")).otherwise(F.lit(0.0)),
        "neighbor_seizure_total": F.coalesce(F.col("_nbr_dea_seizure_count"), F.lit(0)).cast("bigint"),
        "seizure_vulnerability_interaction":
            F.col("dea_seizure_count") * F.coalesce(F.col("vulnerability_score"), F.lit(0.0)),
    }).drop("_nbr_ems_dispatch_count", "_nbr_dea_seizure_count", "_degree")


def morans_i_by_window(windows: DataFrame, sparse_counts: DataFrame, zips: DataFrame,
                       edges: DataFrame, value_col: str = "ems_dispatch_count") -> DataFrame:
    """Moran's I of a per-zip count in every window, with binary neighbour weights.

    With S = sum x, Q = sum x^2, D = sum deg_i x_i and P = sum over edges x_i x_j per
    window, N zips and W ordered pairs:
    I = (N^2 P - 2 N S D + W S^2) / (W (N Q - S^2)).
    Only non-zero cells are aggregated, so the dense grid is never materialised; N and W
    are scalar subqueries, so the whole computation is one plan.
    ``sparse_counts`` holds (zip_code, window_start, value) for monitored zips.
    """
    n_zips = zips.select(F.count(F.lit(1)).cast("double")).scalar()
    n_pairs = edges.select(F.count(F.lit(1)).cast("double")).scalar()
    x = sparse_counts.where(F.col(value_col) != 0).select("zip_code", "window_start", F.col(value_col).alias("x"))
    degree = edges.groupBy("zip_code").agg(F.count(F.lit(1)).alias("deg"))
    nbr = neighbor_sums(x, edges, ["x"])
    per_window = (x.join(degree, "zip_code", "left")
                  .join(nbr, ["zip_code", "window_start"], "left")
                  .groupBy("window_start")
                  .agg(F.sum("x").alias("S"), F.sum(F.col("x") * F.col("x")).alias("Q"),
                       F.sum(F.col("x") * F.coalesce(F.col("deg"), F.lit(0))).alias("D"),
                       F.sum(F.col("x") * F.coalesce(F.col("_nbr_x"), F.lit(0))).alias("P")))
    joined = windows.select("window_start").join(per_window, "window_start", "left")
    s, q, d, p = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("S", "Q", "D", "P"))
    nn, ww = n_zips, n_pairs
    num = nn * nn * p - F.lit(2.0) * nn * s * d + ww * s * s
    den = ww * (nn * q - s * s)
    valid = (ww > 0) & (den != 0)
    return joined.select("window_start", F.when(valid, num / den).alias("morans_i"))
