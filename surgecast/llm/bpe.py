"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Encoding one word at a time looks for its best merge again and again. Here, the distinct
words of a slice of the corpus lie in one array, and an inverted index tells for each
merge rank the positions of its token pairs. Each merge is applied to all its positions
in rank order; only pairs with a touched neighbour are looked up again. Words met before
are taken from a table. Texts never leave their task, so there is no shuffle, and the
work grows with the text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How the vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Merges:
    """A byte-level vocabulary given as token -> rank, as in a ``.tiktoken`` file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._keys = np.array(sorted(pairs) or [-1], np.int64)
        self._ranks = np.array([pairs.get(k, -1) for k in self._keys.tolist()], np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    @classmethod
    def load(cls, path: str) -> Merges:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        ends = np.cumsum([len(w) for w in words])
        # Position n stands for "nothing there"; ids are -1 there and where a token was merged away.
        n = int(ends[-1])
        ids = np.append(self._bytes[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[ends > 0] - 1] = n
        starts = np.append(0, ends[:-1])
        before[starts[starts < n]] = n
        after[n] = before[n] = n

        positions: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(at: np.ndarray) -> None:
            at = at[after[at] != n]
            ranks = self._rank_of(ids[at], ids[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, group in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts), strict=True):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(queue, rank)
                positions[rank].append(group)

        add(np.arange(n))
        while queue:
            rank = heapq.heappop(queue)
            groups = positions.pop(rank)
            at = np.unique(np.concatenate(groups)) if len(groups) > 1 else np.sort(groups[0])
            at = at[(ids[at] >= 0) & (after[at] != n)]
            at = at[self._rank_of(ids[at], ids[after[at]]) == rank]  # a neighbour may have changed since
            if not len(at):
                continue
            # Where pairs overlap ("aaa"), the first, third, ... of them merge.
            index = np.arange(len(at))
            chained = np.append(False, after[at[:-1]] == at[1:])
            at = at[(index - np.maximum.accumulate(np.where(chained, 0, index))) % 2 == 0]
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            left = before[at]
            add(np.unique(np.append(at, left[left != n])))
        kept = ids[:n] >= 0
        stops = np.append(0, np.cumsum(kept))[ends] * 4
        blob = ids[:n][kept].astype("<u4").tobytes()
        return [blob[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The text bytes of ids as ``encode_words`` gives them."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(texts: list[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` characters each; a longer text has its own."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield start, k
            start, size = k, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def encode_texts(docs: DataFrame, merges: Merges, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, slice_chars: int = 6_000_000, known_words: int = 400_000) -> DataFrame:
    """Encode whole texts, and turn the ids into text again.

    Returns a row per input row: the id, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` (the bytes that the ids stand for). A null or empty text has no tokens. ``slice_chars`` is the text encoded at once and ``known_words``
    the size of the table of encoded words; both bound a task's memory only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, split, known = shared.value, regex.compile(pattern).findall, {}
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in _slices(texts, slice_chars):
                parts = [split(t) if t else [] for t in texts[a:b]]
                if len(known) > known_words:
                    known = {}
                new = list({w for words in parts for w in words if w not in known})
                known.update(zip(new, merges.encode_words([w.encode("utf-8") for w in new]), strict=True))
                ids = [b"".join(map(known.__getitem__, words)) for words in parts]
                del parts
                yield pa.RecordBatch.from_pydict({
                    id_col: doc_ids[a:b].cast(pa.int64()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()), "decoded": pa.array([merges.decode(x) for x in ids], pa.binary())})

    return docs.select(id_col, text_col).mapInArrow(
        run, f"{id_col} long, n_tokens long, ids binary, decoded binary")
