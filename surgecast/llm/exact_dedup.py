"""Exact duplicates by sorting normalised contents.

Texts are range-partitioned by their first characters and hash, with splitters that Spark
samples, and sorted on disk where memory doesn't suffice. Equal texts then lie side by
side, and neighbours are compared in full. The hash orders texts that begin alike, so
splitters stay small and a common beginning doesn't end up in one task.

A text that would fill a large part of a task's range by itself is cut into pieces by id.
There are few such texts, so the sums of their pieces are joined back by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.llm.common import NO_ID, ordered_id
from surgecast.session import new_run_dir, shuffle_partitions

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD_CHARS = 32
SAMPLE_ROWS = 200_000  # read to find frequent texts; they only decide how the work is dealt out


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; a null is an empty text."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _frequent(rows: DataFrame, pieces: int) -> DataFrame:
    """Hashes of the texts that hold over half of a ``1 / pieces`` share of all rows: fewer than 2 * pieces."""
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    least = max(2.0, total * share / (2 * pieces))
    sample = rows.sample(share, seed=7) if share < 1 else rows
    return (sample.select(F.xxhash64(without_white_space(F.col("text"))).alias("hash")).groupBy("hash").count()
            .where(F.col("count") > least).select("hash", F.lit(True).alias("frequent")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical but for ASCII white space.

    Returns per row the id, ``keep_id`` (the document of the group with the most
    characters, white space included, then the smallest id), ``group_size``, ``kept``
    (whether the two ids agree) and ``text_sha256`` (of the text without white space). Null
    texts count as empty, and all empty texts are one group. A null id counts as larger than
    all others; ``keep_id`` is null only if the longest copies all lack an id. Repeated rows
    count one by one and share their result.
    """
    spark = docs.sparkSession
    pieces = shuffle_partitions(spark)
    rows = docs.select(ordered_id(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent = _frequent(rows.select("text"), pieces)
    content = rows.select("id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                          without_white_space(F.col("text")).alias("content"))
    content = content.withColumns({"head": F.left("content", F.lit(HEAD_CHARS)), "hash": F.xxhash64("content")})
    piece = F.when(F.col("frequent"), F.pmod(F.xxhash64("id", "chars"), F.lit(pieces)))
    dealt = (content.join(F.broadcast(frequent), "hash", "left").withColumn("piece", piece).drop("frequent")
             .repartitionByRange("head", "hash", "piece"))

    equal = Window.partitionBy("head", "hash", "piece", "content")
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), "id"))
    folder = new_run_dir(spark, "exact-duplicates")
    (dealt.withColumns({"best": best.over(equal), "copies": F.count("*").over(equal)})
     .select("id", "piece", "best", "copies", F.sha2("content", 256).alias("digest")).write.parquet(f"{folder}/grouped"))
    grouped = spark.read.parquet(f"{folder}/grouped")

    parts = grouped.where("piece IS NOT NULL").groupBy("digest", "piece").agg(
        F.first("best").alias("best"), F.first("copies").alias("copies"))
    whole = parts.groupBy("digest").agg(F.min("best").alias("all_best"), F.sum("copies").alias("all_copies"))
    grouped = grouped.join(F.broadcast(whole), "digest", "left")
    keep = F.coalesce("all_best", "best")["id"]
    return grouped.select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), F.nullif(keep, F.lit(NO_ID)).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"), (F.col("id") == keep).alias("kept"),
        F.col("digest").alias("text_sha256"))
