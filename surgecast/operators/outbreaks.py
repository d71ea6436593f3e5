"""Outbreaks: surging cells that touch in space and time, joined through chains of any length.

A cell is the struct of its window and zip, in this order. The smallest cell of an outbreak
therefore names the outbreak's first window and the smallest zip in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.operators.alerts import WIDTH_HOURS


def cell(zip_code: Column, window_start: Column) -> Column:
    return F.struct(window_start.alias("window_start"), zip_code.alias("zip_code"))


def touching_cells(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Links (u, v), v < u, between cells of the same or neighbouring zips in the same or consecutive windows."""
    keys = cells.select("zip_code", "window_start")
    near = edges.select("zip_code", "neighbor_zip").unionByName(
        keys.select("zip_code", F.col("zip_code").alias("neighbor_zip")).distinct())
    earlier = F.col("window_start") - F.expr(f"INTERVAL {WIDTH_HOURS} HOURS")
    reached = (keys.join(near, "zip_code")
               .select(cell(F.col("zip_code"), F.col("window_start")).alias("u"), F.col("neighbor_zip").alias("zip_code"),
                       F.explode(F.array("window_start", earlier)).alias("window_start")))
    links = reached.join(keys, ["zip_code", "window_start"]).select("u", cell(F.col("zip_code"), F.col("window_start")).alias("v"))
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links connect it with, for all nodes but the roots.

    In each round every node hands its larger neighbours to the smallest one, then its smaller
    neighbours too. Components stay intact, and the rounds grow with the logarithm of their size.
    Each round is checkpointed, so lost executors cost one round at most.
    """
    links = links.checkpoint()
    while True:
        several = links.groupBy("u").agg((F.min("v") < F.max("v")).alias("several")).where("several")
        chained = links.join(links.select(F.col("u").alias("v")), "v", "left_semi")
        if several.isEmpty() and chained.isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        least = (links.select(F.col("v").alias("u"), "v").unionByName(links)  # a node itself, or a smaller neighbour
                 .groupBy("u").agg(F.min("v").alias("least")))
        larger = (links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        links = (larger.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.select("u", F.col("least").alias("v"))).distinct().checkpoint())


def outbreaks(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per outbreak of the surging ``cells`` (zip_code, window_start, signal), single cells included.

    ``edges`` lists neighbouring zips in both orders. Cells are expected to be unique.
    """
    cells = cells.select("zip_code", "window_start", "signal").checkpoint()
    roots = smallest_connected(touching_cells(cells, edges))
    node = cell(F.col("zip_code"), F.col("window_start"))
    placed = (cells.withColumn("node", node).join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    # By window first, so that a long outbreak isn't gathered whole to count its busiest window.
    by_window = placed.groupBy("root", "window_start").agg(F.count("*").alias("cells"), F.sum("signal").alias("signal"))
    sizes = by_window.groupBy("root").agg(F.max("window_start").alias("last_window"), F.sum("cells").alias("cells"),
                                          F.max("cells").alias("peak_zips"), F.sum("signal").alias("signal"))
    zips = placed.select("root", "zip_code").distinct().groupBy("root").agg(F.count("*").alias("zips"))
    return sizes.join(zips, "root").select(
        F.col("root.window_start").alias("first_window"), F.col("root.zip_code").alias("first_zip"),
        "last_window", "zips", "cells", "peak_zips", "signal")
