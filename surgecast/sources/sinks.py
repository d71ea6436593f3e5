"""Writers for the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; an empty frame still writes its schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header (small report tables)."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as JSON lines; nested structs and maps are kept."""
    df.write.mode("overwrite").json(path)
    return path
