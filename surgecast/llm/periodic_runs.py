"""Periodic runs: stretches of a text in which the same words come round again and again.

A square is a sequence of words that follows itself at once. Each completed block of a power
of two words gets a catcher, which compares the words appended after it with the block. Any
square of period q holds such a block of at least (q + 2) / 4 words in its first half, so the
catcher of a block of s words watches the distances from 2s - 1 to 4s - 2 only, and a text of n
words needs O(n log n) comparisons. Where the block comes again, the match is extended to both
sides; matches of the same distance that touch are one run.

All catchers of a level advance together, one appended word at a time, in array operations
over many texts. Texts never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surgecast.llm.common import hash_words, mix

SLICE_WORDS = 1 << 17  # short texts are searched together up to this many words
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _matches(level: np.ndarray, size: int, cells: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) wherever a block's words come again at a distance that its catcher watches."""
    last = len(level) - 1
    blocks = np.arange(0, last + 1, size)
    starts, distances = [], []
    rows = max(1, cells // (2 * size))
    for k in range(0, len(blocks), rows):
        part = blocks[k:k + rows]
        part = part[part + 2 * size - 1 <= last]
        if not len(part):
            break
        # One row a block, one column for each word appended while its catcher watches.
        words = np.lib.stride_tricks.sliding_window_view(
            np.append(level[part[0] + 2 * size - 1:part[-1] + 4 * size - 1], np.zeros(2 * size, np.uint64)), 2 * size)
        row, column = np.nonzero(words[part - part[0]] == level[part][:, None])
        distance = column + 2 * size - 1
        inside = part[row] + distance <= last
        starts.append(part[row][inside])
        distances.append(distance[inside])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *distances])


def find_runs(words: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run of at least two periods.

    ``words`` holds a 64-bit hash for each word. ``longest`` is the length of the longest text
    in it, if texts are separated by unique values. Runs are sorted by start, then period.
    """
    levels = [words]  # levels[k][i] stands for the 2**k words from i on
    found = []
    while True:
        size = 1 << (len(levels) - 1)
        if 2 * (2 * size - 1) > (longest or len(words)) or 2 * size - 1 >= len(levels[-1]):
            break
        block, distance = _matches(levels[-1], size)
        # Neighbouring blocks that match at the same distance are one stretch.
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        new = np.append(True, (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + size))[:len(block)]
        first = np.flatnonzero(new)
        start, period = block[first], distance[first]
        end = block[np.append(first[1:], len(block))[:len(first)] - 1] + size
        # Beyond its ends, a stretch goes on for less than a block: try halves, quarters, ...
        for k in range(len(levels) - 2, -1, -1):
            step, level = 1 << k, levels[k]
            at = start - step
            safe = np.maximum(at, 0)
            start = np.where((at >= 0) & (level[safe] == level[safe + period]), at, start)
            safe = np.minimum(end, len(level) - 1 - period)
            end = np.where((end + period < len(level)) & (level[safe] == level[safe + period]), end + step, end)
        square = end - start >= period
        found.append(np.stack([start, end - start + period, period])[:, square])
        if len(levels[-1]) <= size:
            break
        levels.append(mix(levels[-1][:-size] * _ODD + mix(levels[-1][size:])))
    start, length, period = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    # A run found with several periods has the smallest; the others are multiples of it.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _slices(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows by length, in groups of about SLICE_WORDS words, so that texts of like length share a search."""
    order = np.argsort(sizes, kind="stable")
    group = np.cumsum(sizes[order] + 1) // SLICE_WORDS
    yield from np.split(order, np.flatnonzero(np.diff(group)) + 1)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Runs of at least ``min_words`` words and two periods, and the text with each run cut to one period.

    Returns per row the id, ``runs`` (start, length and smallest period in words, from 0, by
    start and period) and ``collapsed`` (words outside runs and the first period of each run,
    joined by one space). Words are separated by ASCII white space and compared by 64-bit
    hashes, in their given case. Runs can overlap; a word goes if any run repeats it. Null and
    empty texts have no runs and an empty text. Each row is judged by itself, so repeated rows
    and null ids do no harm.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8").split() for t in batch.column(1).to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            runs: list[list[dict]] = [[] for _ in texts]
            for rows in _slices(sizes):
                if not len(rows) or sizes[rows[-1]] < min_words:
                    continue
                # A word of its own after each text keeps matches within the text.
                begins = np.append(0, np.cumsum(sizes[rows] + 1))
                words = np.concatenate([np.append(hash_words(texts[r]), np.uint64(0)) for r in rows])
                words[begins[1:] - 1] = mix(np.arange(1, len(rows) + 1, dtype=np.uint64))
                start, length, period = find_runs(words, int(sizes[rows[-1]]))
                long = length >= min_words
                start, length, period = start[long], length[long], period[long]
                owner = np.searchsorted(begins, start, side="right") - 1
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                kept = np.cumsum(gone) == 0
                for o, s, n, p in zip(owner.tolist(), (start - begins[owner]).tolist(), length.tolist(), period.tolist(),
                                      strict=True):
                    runs[rows[o]].append({"start": s, "length": n, "period": p})
                for o in np.unique(owner).tolist():
                    stays = np.flatnonzero(kept[begins[o]:begins[o + 1] - 1]).tolist()
                    texts[rows[o]] = [texts[rows[o]][k] for k in stays]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(runs, _RUNS),
                 pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                [id_col, "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"{id_col} long, runs array<struct<start long, length long, period long>>, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
