"""Sharding by extendible hashing.

A directory indexed by the first bits of a row's hash says which shard the row belongs
to. A bucket over the byte limit splits on its next bit, and only it; the others keep
their shorter prefix. No sort is needed, and rows that arrive later only split the
buckets that they overfill.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 60  # of the 64-bit hash, so that no prefix is negative


def _drop_bits(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, (F.lit(bits) if isinstance(bits, int) else bits).cast("int"))


def directory(sizes: DataFrame, max_bytes: int, known_bits: int, bits: int) -> DataFrame:
    """The directory for rows (_hash, _bytes), indexed by ``bits`` bits.

    Returns ``_cell`` and ``_depth``: how many of the bits the cell's shard uses, the
    fewest with which it fits, or null if even all of them leave too much. Shards use at
    least ``known_bits``.
    """
    cells = sizes.groupBy(_drop_bits(F.col("_hash"), HASH_BITS - bits).alias("_cell")).agg(F.sum("_bytes").alias("_b"))
    buckets = (cells.withColumn("_depth", F.explode(F.sequence(F.lit(known_bits), F.lit(bits))))
               .withColumn("_prefix", _drop_bits(F.col("_cell"), F.lit(bits) - F.col("_depth"))))
    fitting = (buckets.groupBy("_depth", "_prefix").agg(F.sum("_b").alias("_sum"))
               .where(F.col("_sum") <= max_bytes).select("_depth", "_prefix"))
    found = buckets.join(fitting, ["_depth", "_prefix"]).groupBy("_cell").agg(F.min("_depth").alias("_depth"))
    return cells.select("_cell").join(found, "_cell", "left")


def assign_shards(df: DataFrame, key_cols: Sequence[str], size_col: str, max_bytes: int) -> DataFrame:
    """Add ``shard`` (the hash prefix in binary digits), ``shard_depth`` (its length) and ``n_bytes``.

    ``n_bytes`` is the UTF-8 size of ``size_col``, 0 for a null. The shards hold at most
    ``max_bytes`` each. Rows that agree in all ``key_cols`` (nulls agree too) can't be told
    apart by a hash and stay together, so only a shard of one such key can be larger.
    Input columns with the names of the new ones are replaced. An empty table gives no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = F.coalesce(F.octet_length(F.col(size_col)), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - HASH_BITS)
    rows = df.withColumns({"_bytes": size, "_hash": key}).drop("shard", "shard_depth", "n_bytes")
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    # Eight cells for each shard expected: a shard then rarely needs more bits than these.
    step = min(HASH_BITS, 3 + max(0, math.ceil(math.log2(max(total, 1) / max_bytes))))
    done, known, bits = [], 0, step
    while True:
        cells = directory(rows.select("_hash", "_bytes"), max_bytes, known, bits)
        placed = (rows.withColumn("_cell", _drop_bits(F.col("_hash"), HASH_BITS - bits)).join(cells, "_cell"))
        over = cells.where("_depth IS NULL")
        last = bits == HASH_BITS or over.isEmpty()
        if last:
            placed = placed.withColumn("_depth", F.coalesce("_depth", F.lit(HASH_BITS)))
        done.append(placed.where("_depth IS NOT NULL").drop("_cell"))
        if last:
            break
        rows = placed.where("_depth IS NULL").drop("_cell", "_depth")
        known, bits = bits, HASH_BITS  # few buckets get here, so one more look at all their bits is cheap
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    prefix = F.lpad(F.bin(_drop_bits(F.col("_hash"), F.lit(HASH_BITS) - F.col("_depth"))), HASH_BITS, "0")
    return (out.withColumns({"shard": F.substr(prefix, F.lit(HASH_BITS + 1) - F.col("_depth"), F.col("_depth")),
                             "shard_depth": F.col("_depth"), "n_bytes": F.col("_bytes")})
            .drop("_hash", "_bytes", "_depth"))


def write_shards(sharded: DataFrame, path: str) -> str:
    """Write a folder of Parquet files for each shard, ``shard=<prefix>``; a hot shard is written by several tasks."""
    sharded.write.partitionBy("shard").parquet(path)
    return path
