"""Remove passages of words that an earlier document has already.

A count-min sketch of the windows' anchors overestimates how often each occurs, so it can
rule windows out but loses none; only the windows left are grouped exactly, by their
hashes under one anchor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.common import map_rows
from surgecast.llm.repeats import Windows, covered_units, find_repeats


def equal_hashes(contents: list[bytes], counts: np.ndarray) -> np.ndarray:
    """A label for each window of pieces that are given as one 64-bit hash per window."""
    return np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True)[1]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = 50) -> DataFrame:
    """Remove every word in a window of ``window_words`` that also starts in a document with a smaller id.

    Windows are judged on the input. Returns per row the id, ``n_words``, ``n_removed``
    and ``kept``, the words left joined by one space. A null or empty text has no words. A
    null id counts as larger than all others. Rows with the same id never remove words
    from each other, so repeated rows stay equal.
    """
    windows = Windows(window_words, max(1, window_words // 3), words=True)
    ranges = find_repeats(docs, windows, equal_hashes, id_col, text_col, same_doc=False)

    def cut(doc_id, text, found):
        words = (text or "").encode("utf-8").split()
        if not found:
            return doc_id, len(words), 0, b" ".join(words).decode("utf-8")
        gone = covered_units(found, window_words, len(words))
        kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        return doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")

    rows = docs.select(id_col, text_col, F.xxhash64(id_col, text_col).alias("key")).join(ranges, "key", "left")
    return map_rows(rows.select(id_col, text_col, "ranges"), cut,
                    f"{id_col} long, n_words long, n_removed long, kept string")
