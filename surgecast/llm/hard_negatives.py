"""Hard negatives: for each anchor and each of its positives, the closest rows of other labels.

All rows are searched for partners of the anchors by a threshold join on inner products.
For a threshold, the trailing dimensions of a vector whose norm can't reach it by itself stay
out of the inverted index. Partial scores are summed up over the indexed dimensions, and a pair
is dropped as soon as its partial score and the norms of the rest can't reach the threshold.
Thresholds start high and are lowered for those anchors only whose windows aren't full yet;
later rows must then beat the last place of a full window. Results are exact.

Anchors are broadcast in blocks of bounded size, and every task searches a share of the rows
for all anchors of a block, keeping the best few of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ANCHORS = 1 << 16  # broadcast at a time: 32 MB at 64 dimensions
GROUP_ANCHORS = 512  # compared at a time with one batch of rows
TASK_PAIRS = 1 << 32  # pairs of an anchor and a row that one task looks at
STRIP = 8  # dimensions that are indexed or left out together
FIRST_SHARES = (0.6, 0.3, 0.1)  # first thresholds, as shares of the highest possible score
LOWEST = -(2**62)


def _norms_after(vectors: np.ndarray) -> np.ndarray:
    """Column k: the norm of each vector's dimensions from strip k on."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], STRIP), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


def join_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs whose inner product is at least the anchor's entry in ``least``."""
    anchor_norms, row_norms = _norms_after(anchors), _norms_after(rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.nan_to_num((least / anchor_norms[:, 0]), nan=-np.inf).min()
    # Strips of each row that the index holds; the norm of the others is below what any anchor needs.
    indexed = (row_norms[:, :-1] * (1 + 1e-9) >= reach).sum(axis=1) if reach > 0 else np.full(len(rows), row_norms.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    indexed = indexed[order]
    postings = np.searchsorted(-indexed, -np.arange(indexed.max(initial=0)), side="left")  # rows that have strip k
    order = order[:postings[0] if len(postings) else 0]
    partial = np.zeros((len(anchors), len(order)), anchors.dtype)
    for k, count in enumerate(postings):
        dims = slice(k * STRIP, (k + 1) * STRIP)
        partial[:, :count] += anchors[:, dims] @ rows[order[:count], dims].T
    indexed = indexed[:len(order)]
    rest = anchor_norms[:, indexed] * row_norms[order, indexed]
    a, r = np.nonzero(partial + rest * (1 + 1e-9) + 1e-6 >= least[:, None])
    score = partial[a, r]
    for k in range(indexed.min(initial=row_norms.shape[1]), row_norms.shape[1] - 1):
        open_ = np.flatnonzero(indexed[r] <= k)
        dims = slice(k * STRIP, (k + 1) * STRIP)
        score[open_] += (anchors[a[open_], dims] * rows[order[r[open_]], dims]).sum(axis=1)
    reached = score >= least[a]
    return a[reached], order[r[reached]], score[reached].astype(np.int64)


@dataclass
class Windows:
    """Score ranges to fill with the ``size`` best rows each; anchor ``k`` has the windows with ``owner`` k."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    size: int
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Search:
    """The best rows so far of each window."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.window = np.empty(0, np.int64)
        self.score = np.empty(0, np.int64)
        self.id = np.empty(0, np.int64)
        self.last = windows.low.copy()  # the least score that can still enter a window
        self.full = np.zeros(len(windows.owner), bool)

    def _best(self, window: np.ndarray, score: np.ndarray, id_: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((id_, -score, window))
        window, score, id_ = window[order], score[order], id_[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        return window[place < self.windows.size], score[place < self.windows.size], id_[place < self.windows.size]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search one batch of rows for all anchors."""
        w = self.windows
        highest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
        for begin in range(0, len(w.ids), GROUP_ANCHORS):
            left = np.arange(begin, min(begin + GROUP_ANCHORS, len(w.ids)))
            for share in (*FIRST_SHARES, None):
                mine = np.flatnonzero(np.isin(w.owner, left))
                needed = np.full(len(w.ids), 2**62)
                np.minimum.at(needed, w.owner[mine], self.last[mine])
                left = left[needed[left] < 2**62]
                least = needed[left].astype(np.float64)
                if share is not None:
                    norms = np.sqrt((w.vectors[left].astype(np.float64) ** 2).sum(axis=1))
                    least = np.maximum(least, np.floor(share * norms * highest))
                a, r, score = join_above(w.vectors[left], vectors, least)
                fits = ((labels[r] == w.labels[left[a]]) == w.same_label) & (ids[r] != w.ids[left[a]])
                a, r, score = left[a[fits]], r[fits], score[fits]
                # Each pair may enter every window of its anchor.
                first, count = np.searchsorted(w.owner, a, side="left"), np.bincount(w.owner, minlength=len(w.ids))[a]
                pair = np.repeat(np.arange(len(a)), count)
                window = first[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                inside = (score[pair] >= self.last[window]) & (score[pair] <= w.high[window])
                pair, window = pair[inside], window[inside]
                held = np.isin(self.window, mine)
                best = self._best(np.append(self.window[held], window), np.append(self.score[held], score[pair]),
                                  np.append(self.id[held], ids[r[pair]]))
                # Done are anchors that were searched down to what their windows need, or whose windows
                # are filled above the threshold.
                above = np.bincount(best[0][best[1] >= _of(least, left, w.owner[best[0]])], minlength=len(w.owner))
                short = np.zeros(len(w.ids), bool)
                np.logical_or.at(short, w.owner[mine], above[mine] < w.size)
                done = ~short[left] | (least <= needed[left])
                ready = np.isin(w.owner, left[done])
                keep, new = ~ready[self.window], ready[best[0]]
                self.window, self.score, self.id = (np.append(old[keep], found[new]) for old, found in
                                                    zip((self.window, self.score, self.id), best, strict=True))
                counts = np.bincount(best[0][new], minlength=len(w.owner))
                lasts = np.full(len(w.owner), 2**62)
                np.minimum.at(lasts, best[0][new], best[1][new])
                filled = ready & (counts == w.size)
                self.last[filled] = lasts[filled]
                left = left[~done]
                if not len(left):
                    break


def _of(values: np.ndarray, keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; ``keys`` are sorted and hold them all."""
    return values[np.searchsorted(keys, wanted)]


def _percent(score: np.ndarray, pct: int) -> np.ndarray:
    """``pct * score / 100`` rounded down, also where the product doesn't fit a long."""
    return score // 100 * pct + score % 100 * pct // 100


def _matrix(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, cut or filled with zeros to ``dims``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims))
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out[row[column < dims], column[column < dims]] = values[column < dims]
    return out


def _searched(rows: DataFrame, tasks: int, windows: Windows, scale: int) -> DataFrame:
    """The best rows of each window within each task: window, id, score."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, dims = _Search(shared.value), shared.value.vectors.shape[1]
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(2), dims, scale).astype(shared.value.vectors.dtype)
                search.add(batch.column(0).to_numpy(), batch.column(1).to_numpy(), vectors)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search.window, search.id, search.score)],
                                         ["window", "id", "score"])

    return rows.coalesce(tasks).mapInArrow(run, "window long, id long, score long")


def _ranked(found: DataFrame, size: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, least_pct: int = 30,
                        most_pct: int = 90, scale: int = 256) -> DataFrame:
    """The closest rows of other labels for each anchor and positive, none of them too close.

    Components are multiplied by ``scale`` and rounded down, so that scores are whole numbers.
    An anchor's positives are the ``positives`` rows of its label with the highest inner
    product. Its hard negatives for a positive are the ``negatives`` rows of other labels with
    the highest score from ``least_pct`` to ``most_pct`` percent of the positive's. Ties go to
    the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, label or vector, and those
    with a null or non-finite component, take no part. Repeated rows count one by one, but
    an id is one anchor only and never its own partner. Shorter vectors count as filled with
    zeros. Scores must fit a long.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
               F.col(vector_col).cast("array<double>").alias("vector")]
    anchors = usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    usable = usable.select(*columns)
    n_rows, n_anchors = usable.count(), anchors.count()
    blocks = n_anchors // BLOCK_ANCHORS + 1
    tasks = n_rows * min(n_anchors, BLOCK_ANCHORS) // TASK_PAIRS + 1

    mined = []
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).select("id", "row.*").orderBy("id").toArrow()
        if not len(block):
            continue
        block = block.combine_chunks()
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        vector = block["vector"].combine_chunks()
        vectors = _matrix(vector, int(np.diff(vector.offsets.to_numpy()).max()), scale)
        # Sums of doubles are exact up to 2**53; larger scores need slower whole numbers.
        if (np.abs(vectors).max(initial=0) + 1) ** 2 * max(vectors.shape[1], 1) >= 2**46:
            vectors = vectors.astype(np.int64)
        every = np.arange(len(ids))
        closest = Windows(ids, labels, vectors, True, positives, every, np.full(len(ids), LOWEST), np.full(len(ids), 2**62))
        found = _ranked(_searched(usable, tasks, closest, scale), positives).orderBy("window", "rank").toArrow()
        owner, other, score = (found[c].to_numpy() for c in ("window", "id", "score"))
        windows = Windows(ids, labels, vectors, False, negatives, owner, -_percent(-score, least_pct),
                          _percent(score, most_pct))
        mined.append(_named(_ranked(_searched(usable, tasks, windows, scale), negatives), ids[owner], other, score))
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, mined) if mined else spark.createDataFrame([], schema)


def _named(ranked: DataFrame, anchors: np.ndarray, positives: np.ndarray, scores: np.ndarray) -> DataFrame:
    """Replace window numbers by the anchor, positive and positive's score that they stand for."""
    names = pa.table({"window": pa.array(np.arange(len(anchors))), "anchor_id": anchors, "positive_id": positives,
                      "positive_score": scores})
    names = ranked.sparkSession.createDataFrame(names)
    return ranked.join(F.broadcast(names), "window").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
