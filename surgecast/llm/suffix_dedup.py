"""Remove strings of bytes that occur before, found with suffix arrays.

Equal strings start neighbouring suffixes of a sorted suffix array, and the common
prefixes of neighbours tell how long they are. Each shard holds the pieces of text that
have an anchor in common with another piece, so that all places of a string meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.common import free_name, map_rows
from surgecast.llm.repeats import Windows, covered_units, find_repeats
from surgecast.llm.suffix_array import permuted_prefixes, suffix_array


def equal_strings(contents: list[bytes], counts: np.ndarray, size: int) -> np.ndarray:
    """A label for each start of a string of ``size`` bytes in the pieces, equal for equal strings."""
    lengths = counts + size  # each piece and a separator that occurs in no text
    text = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int16) + 1
    text[np.cumsum(lengths) - 1] = 0
    starts = np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    order = suffix_array(text)
    order = order[is_start[order]]
    label = np.empty(len(text), np.int64)
    label[order] = np.cumsum(permuted_prefixes(text, order, size)[order] < size) - 1
    return label[starts]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            size: int = 100) -> DataFrame:
    """Remove every byte in a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document.
    Strings are judged on the input, and never cross documents. Returns per row the id,
    ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` (unbroken runs removed) and
    ``kept``, the bytes left. A null text is empty. A null id counts as larger than all
    others. Rows with the same id remove nothing from each other, so repeated rows stay equal.
    """
    windows = Windows(size, max(1, size // 3), words=False)
    ranges = find_repeats(docs, windows, partial(equal_strings, size=size), id_col, text_col, same_doc=True)

    def cut(doc_id, text, found):
        data = (text or "").encode("utf-8")
        if not found:
            return doc_id, len(data), 0, 0, data
        gone = covered_units(found, size, len(data))
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()

    rows = docs.select(id_col, text_col, F.xxhash64(id_col, text_col).alias("key")).join(ranges, "key", "left")
    return map_rows(rows.select(id_col, text_col, "ranges"), cut,
                    f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary")


def trim_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 100) -> DataFrame:
    """The rows with all their columns, and texts without what ``remove_repeated_strings`` removes.

    Characters that a cut has split are left out. Texts of which no word is left go, as do
    null and empty ones.
    """
    windows = Windows(size, max(1, size // 3), words=False)
    ranges = find_repeats(docs, windows, partial(equal_strings, size=size), id_col, text_col, same_doc=True)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column(place), batch.column(batch.num_columns - 1), strict=True):
                data = (text.as_py() or "").encode("utf-8")
                if found.is_valid:
                    gone = covered_units(found.as_py(), size, len(data))
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                texts.append(data.decode("utf-8", "ignore"))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield (pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])
                   .filter(pa.array([bool(t.strip()) for t in texts], pa.bool_())))

    key, found = free_name(docs, "_key"), free_name(docs, "_ranges")
    rows = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(
        ranges.withColumnsRenamed({"key": key, "ranges": found}), key, "left")
    return rows.select(*docs.columns, found).mapInArrow(run, docs.schema)
