"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows without an id order after every row that has one.
NO_ID = 2**63 - 1


def ordered_id(column: str) -> Column:
    """The id as a long that can be compared: a null id counts as the largest."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, fn: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row per input row: ``fn`` gets the row's values and returns the output values.

    Values cross in Arrow batches, and only one batch is held at a time.
    """
    fields = [part.split() for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [fn(*values) for values in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, _ARROW[kind]) for values, (_, kind) in zip(columns, fields, strict=True)],
                [name for name, _ in fields])

    return df.mapInArrow(run, schema)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary()}


# ASCII punctuation reads as white space where words are compared loosely.
_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8").translate(_PLAIN).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
