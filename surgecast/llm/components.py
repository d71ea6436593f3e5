"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.session import new_run_dir

TASK_LINKS = 1_000_000  # links that one task contracts at a time, about 100 MB


def smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one reachable over the links (a, b)."""
    root = np.arange(nodes)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _contracted(links: DataFrame) -> DataFrame:
    """Each task's links (u, v), of binary nodes, replaced by one from each node to the smallest that they reach."""
    def stars(u: pa.Array, v: pa.Array) -> pa.RecordBatch:
        ends = pa.concat_arrays([u, v]).dictionary_encode()
        order = pc.sort_indices(ends.dictionary)
        rank = np.argsort(order.to_numpy())
        a, b = np.split(rank[ends.indices.to_numpy()], 2)
        root = smallest_reachable(a, b, len(rank))
        nodes = np.flatnonzero(root != np.arange(len(root)))
        names = ends.dictionary.take(order)
        return pa.RecordBatch.from_arrays([names.take(pa.array(nodes)), names.take(pa.array(root[nodes]))], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= 2 * TASK_LINKS:
                yield stars(*(pa.concat_arrays([x.column(k) for x in held]) for k in (0, 1)))
                held, rows = [], 0
        if held:
            yield stars(*(pa.concat_arrays([x.column(k) for x in held]) for k in (0, 1)))

    return links.mapInArrow(run, "u binary, v binary")


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link to another.

    Nodes are binary. Each round, every task first contracts a bounded share of the links
    by itself. Unless all nodes then link to their root only, the shares are joined: every
    node links its larger neighbours to its smallest one, then itself and its smaller
    neighbours to the smallest. Each step keeps components intact, and the rounds grow with
    the logarithm of the component's size. A node's neighbours are never gathered in one
    place; each round is written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(links.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v"), "0")
    step = 0
    while True:
        step += 1
        tasks = edges.count() // TASK_LINKS + 1
        edges = stored(_contracted(edges.coalesce(tasks)), f"{step}-contracted")
        if tasks == 1 or _are_stars(edges):
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), str(step))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one root or is one."""
    ends = (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root"))))
    return ends.groupBy("node").agg((F.min("root") < F.max("root")).alias("several")).where("several").isEmpty()
