"""A count-min sketch of 64-bit keys, filled by all tasks and merged by the cluster."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.common import mix

BLOCK_LOG2 = 16
ROWS = 2
MAX_WIDTH_LOG2 = 29  # the merged sketch then takes 128 MB: the most that is ever sent to a task


def width_log2(keys: float) -> int:
    """Cells for each row of the sketch, about four to eight for each key, within the limit."""
    return min(MAX_WIDTH_LOG2, max(BLOCK_LOG2, math.ceil(math.log2(max(keys, 1) * 4))))


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x632BE59BD9B4E019 * row & (2**64 - 1))) >> np.uint64(64 - width)).astype(np.int64)


def partial_sketch(keys: np.ndarray, width: int) -> Iterator[tuple[int, bytes]]:
    """The cells that ``keys`` count in, by block; a cell that counts more is listed twice, which is enough."""
    for row in range(ROWS):
        cells = np.sort(_cells(keys, row, width))
        third = np.append([False, False], cells[2:] == cells[:-2])[:len(cells)]
        cells = cells[~third]
        blocks = cells >> BLOCK_LOG2
        cuts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        low = (cells & ((1 << BLOCK_LOG2) - 1)).astype("<u2")
        for part, block in zip(np.split(low, cuts), blocks[np.append(0, cuts)].tolist() if len(cells) else [],
                               strict=False):
            yield row << 32 | block, part.tobytes()


class FrequentKeys:
    """The merged sketch, as one bit for each cell that counted enough keys."""

    def __init__(self, width: int, blocks: Iterable[tuple[int, bytes]]):
        self.width = width
        self._bits = np.zeros((ROWS, 1 << width - BLOCK_LOG2, 1 << BLOCK_LOG2 - 3), np.uint8)
        for block, bits in blocks:
            self._bits[block >> 32, block & 0xFFFFFFFF] = np.frombuffer(bits, np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """True for every key added often enough, and for few others."""
        found = np.ones(len(keys), bool)
        for row in range(ROWS):
            cells = _cells(keys, row, self.width)
            found &= (self._bits[row].reshape(-1)[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def merge_sketches(parts: DataFrame, width: int, least: int = 2) -> FrequentKeys:
    """Merge rows (block, cells) of all tasks, for keys added ``least`` times, one or two.

    Counts only add up, so no such key is lost.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[int, list[bytes]] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cells.setdefault(block, []).append(part)
        for block, found in cells.items():
            counts = np.bincount(np.frombuffer(b"".join(found), "<u2"), minlength=1 << BLOCK_LOG2)
            if counts.max() >= least:
                bits = np.packbits(counts >= least, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([bits], pa.binary())],
                                                 ["block", "bits"])

    merged = parts.repartition(F.col("block")).mapInArrow(merge, "block long, bits binary").toArrow()
    return FrequentKeys(width, zip(merged["block"].to_pylist(), merged["bits"].to_pylist(), strict=True))


def sketch_keys(keys: DataFrame, width: int, least: int = 2) -> FrequentKeys:
    """Count a frame's only column, a long or an array of longs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten() if pa.types.is_list(column.type) else column
            parts = list(partial_sketch(np.array(values.to_numpy(zero_copy_only=False)).view(np.uint64), width))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in parts], pa.int64()),
                                              pa.array([c for _, c in parts], pa.binary())], ["block", "cells"])

    return merge_sketches(keys.mapInArrow(run, "block long, cells binary"), width, least)
