"""Stored results that later input can correct or withdraw.

Each micro-batch adds a folder with what it changed: new values of a key, or a note that the
key no longer has a result. The current result is the latest entry of each key. Nothing is
rewritten, and a micro-batch that runs again replaces its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.streaming.feeds import _read_or_empty
from surgecast.streaming.sources import batch_path

WITHDRAWN = "_withdrawn"


def current_results(spark: SparkSession, path: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest values of each key, those of micro-batches from ``before`` on left out."""
    entries = _read_or_empty(spark, path, f"{schema}, {WITHDRAWN} boolean, batch_id int", keep_batch_id=True)
    if before is not None:
        entries = entries.where(F.col("batch_id") < before)
    values = [c for c in entries.columns if c not in (*keys, "batch_id")]
    latest = entries.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    columns = [c for c in entries.columns if c not in (WITHDRAWN, "batch_id")]
    return latest.where(~F.col(f"latest.{WITHDRAWN}")).select(*[c if c in keys else f"latest.{c}" for c in columns])


def write_corrections(old: DataFrame, new: DataFrame, keys: list[str], path: str, batch_id: int) -> None:
    """Store what differs between two results over the same range of keys; keys are never null."""
    values = [c for c in new.columns if c not in keys]
    old = old.select(*keys, F.struct(*values).alias("old"))
    new = new.select(*keys, F.struct(*values).alias("new"))
    changed = old.join(new, keys, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    (changed.select(*keys, *[f"new.{c}" for c in values], F.col("new").isNull().alias(WITHDRAWN))
     .write.mode("overwrite").parquet(batch_path(path, batch_id)))
