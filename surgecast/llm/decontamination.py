"""Benchmark decontamination with spaced seeds.

A seed hashes the words at the selected positions of a fixed mask and ignores the others,
so a passage still yields common seeds after some of its words were replaced. Documents'
seeds that may occur in the benchmark are joined with the benchmark's; seeds on one
diagonal (same distance between the position in the document and in the item) then show
how much of the item the document repeats there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.common import free_name, hash_words, mix, plain_words

# Six selected positions each; a replaced word leaves some seeds around it intact.
MASKS = ("111111", "11011011", "1100101011")
FILTER_WORDS_LOG2 = 20  # the seed filter that tasks receive: 2**20 words of 64 bits, 8 MB


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed at each start that has room for the mask."""
    n = max(0, len(words) - len(mask) + 1)
    h = np.full(n, len(mask) * 131 + int(mask, 2), np.uint64)
    for k, selected in enumerate(mask):
        if selected == "1":
            h = h * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(h)


def _filter_bits(seed: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    bits = np.zeros(len(seed), np.uint64)
    for k in range(4):
        bits |= one << (seed >> np.uint64(6 * k) & np.uint64(63))
    return bits


def _seed_table(df: DataFrame, masks: Sequence[str], listed=None) -> DataFrame:
    """Rows (key, n_words, mask, at, seed) of (key, text); with ``listed``, only seeds that pass that filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if listed is None else listed.value
        for batch in batches:
            keys, parts = batch.column(0).to_pylist(), []
            for key, text in zip(keys, batch.column(1), strict=True):
                words = hash_words(plain_words(text.as_py()))
                for m, mask in enumerate(masks):
                    found = seeds(words, mask)
                    at = np.arange(len(found))
                    if known is not None:
                        at = np.flatnonzero(known[found >> np.uint64(64 - FILTER_WORDS_LOG2)])
                        bits = _filter_bits(found[at])
                        at = at[known[found[at] >> np.uint64(64 - FILTER_WORDS_LOG2)] & bits == bits]
                    if len(at):
                        parts.append((np.full(len(at), key), np.full(len(at), len(words)), np.full(len(at), m), at,
                                      found[at].view(np.int64)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)],
                                                 ["key", "n_words", "mask", "at", "seed"])

    return df.mapInArrow(run, "key long, n_words long, mask long, at long, seed long")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       item_col: str = "item_id", item_text_col: str = "text", min_overlap: float = 0.4,
                       masks: Sequence[str] = MASKS) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    Returns the document's id, ``row_key`` (``document_key`` of the row), the item's id,
    ``n_words`` of the item and ``overlap``: the share of them that agreeing seeds cover
    on the best diagonal, at least ``min_overlap``. Case and ASCII punctuation don't
    matter. An item with fewer words than the shortest mask is no evidence and matches
    nothing, and neither do null or empty texts. Repeated rows and items count once; rows
    and items without an id are compared like others. Ids and texts of the benchmark are
    expected to be far smaller than the documents, but only the fixed-size filter of their
    seeds is sent to every task.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("_text")).distinct()
    items = items.withColumn("key", F.xxhash64("_item", "_text"))
    item_seeds = _seed_table(items.select("key", "_text"), masks)
    word = F.shiftrightunsigned("seed", 64 - FILTER_WORDS_LOG2)
    bits = F.lit(0).cast("long")
    for k in range(4):
        bit = F.shiftrightunsigned("seed", 6 * k).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    rows = item_seeds.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits")).toPandas()
    known = np.zeros(1 << FILTER_WORDS_LOG2, np.uint64)
    known[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    keyed = docs.select(document_key(id_col, text_col).alias("key"), text_col)
    hits = (_seed_table(keyed, masks, spark.sparkContext.broadcast(known)).select("key", "at", "seed")
            .join(item_seeds.select("seed", "mask", F.col("key").alias("item"), F.col("at").alias("item_at"),
                                    F.col("n_words")), "seed")
            .select("key", "item", "n_words", "mask", "item_at", (F.col("at") - F.col("item_at")).alias("diagonal"))
            .distinct())
    offsets = F.array(*[F.array(*[F.lit(k) for k, c in enumerate(mask) if c == "1"]) for mask in masks])
    words = F.transform(F.get(offsets, F.col("mask").cast("int")), lambda k: F.col("item_at") + k)
    covered = (hits.select("key", "item", "n_words", "diagonal", F.explode(words).alias("word"))
               .distinct().groupBy("key", "item", "diagonal", "n_words").count()
               .groupBy("key", "item", "n_words").agg(F.max(F.col("count") / F.col("n_words")).alias("overlap"))
               .where(F.col("overlap") >= min_overlap))
    ids = docs.select(document_key(id_col, text_col).alias("key"), F.col(id_col)).distinct()
    return (covered.join(ids, "key").join(items.select(F.col("key").alias("item"), F.col("_item").alias(item_col)), "item")
            .select(id_col, F.col("key").alias("row_key"), item_col, "n_words", "overlap"))


def document_key(id_col: str = "doc_id", text_col: str = "text"):
    """A hash that names a row by id and text, also where the id is null or repeated."""
    return F.xxhash64(id_col, text_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that repeat no benchmark item; takes the settings of ``find_contamination``."""
    id_col, text_col = settings.get("id_col", "doc_id"), settings.get("text_col", "text")
    key = free_name(docs, "_key")
    found = find_contamination(docs, benchmark, **settings).select(F.col("row_key").alias(key)).distinct()
    return docs.join(found, document_key(id_col, text_col) == F.col(key), "left_anti")
