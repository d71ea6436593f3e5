"""Quality rules for documents: counts that expose short, repetitive or symbol-ridden text,
and bands of zstandard compression ratios.

Text that repeats itself compresses far better than prose of its length, and noise such
as encoded data compresses worse. Symbols strewn among the words add length but say little:
without them, such text compresses to a larger share of its length. Short texts compress less
than long ones, so the limits depend on the length. All is measured in letters, as UTF-8
spends one byte on a Latin letter and two or three on others.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from surgecast.llm.common import map_rows

SYMBOLS = re.compile(r"[#*$%&|<>]")
MARKS = (string.punctuation + " ").encode()
FIRST_WIDE = 0x2E80  # ideographs and syllables lie from here on; each says about as much as two letters


@dataclass(frozen=True)
class CompressionBands:
    """Limits for compressed bytes / letters, by number of letters.

    ``whole`` lists (letters, least, most, least density) for whole documents; between two
    lengths the limits are interpolated. The density is the ratio of the text, its words
    joined by one space, over that of the same text without ASCII punctuation and blanks. ``chunk_least`` and ``chunk_most`` hold for chunks of
    ``chunk_bytes``; a document fails if more than half of its full chunks lie outside.
    Documents shorter than the first length have no limits: their ratio says little.

    The lower limits lie between filled-in templates, log lines and shuffled word lists
    (0.35 at 600 letters, 0.24 at 2,000, 0.22 from 8,000 on) and the most uniform real
    prose, such as licenses and manuals (0.46 at 1,000, 0.34 at 4,000, 0.30 at 70,000).
    Such prose has a density of 0.90 at 500 letters and 0.91 to 1.01 from 1,000 on; with a
    symbol between any two words it has 0.76 to 0.84.
    """

    whole: tuple[tuple[int, float, float, float], ...] = (
        (300, 0.42, 0.90, 0.80), (600, 0.38, 0.85, 0.86), (1000, 0.33, 0.80, 0.88), (2000, 0.27, 0.75, 0.88),
        (4000, 0.25, 0.72, 0.88), (8000, 0.24, 0.70, 0.88), (16000, 0.23, 0.68, 0.87), (64000, 0.22, 0.66, 0.86))
    chunk_bytes: int = 2048
    chunk_least: float = 0.26
    chunk_most: float = 0.75
    level: int = 3

    def limits(self, n_letters: float) -> list[float]:
        """Least and most ratio, and least density, for a text of that length."""
        lengths, *limits = zip(*self.whole, strict=True)
        if n_letters < lengths[0]:
            return [0.0, float("inf"), 0.0]
        return [float(np.interp(np.log(n_letters), np.log(lengths), values)) for values in limits]


def letter_bytes(text: str) -> tuple[bytes, int]:
    """The text with one byte for each letter, and its length in letters.

    A text of more than 256 different characters stays in UTF-8.
    """
    if text.isascii():
        return text.encode("ascii"), len(text)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters, coded = np.unique(points, return_inverse=True)
    data = coded.astype(np.uint8).tobytes() if len(letters) <= 256 else text.encode("utf-8")
    return data, len(points) + int(np.count_nonzero(points >= FIRST_WIDE))


def density(words: list[bytes], compress: Callable[[bytes], bytes]) -> float:
    """Compressed size per letter of the words, over that of their letters and digits alone."""
    joined = b" ".join(words)
    sizes = [letter_bytes(data.decode("utf-8")) for data in (joined, joined.translate(None, MARKS))]
    (marked, n_marked), (plain, n_plain) = [(len(compress(data)), letters) for data, letters in sizes]
    return marked * n_plain / (n_marked * plain) if n_plain else 0.0


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found more than once in the text."""
    grams = list(zip(*(words[k:] for k in range(width)), strict=False))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    again = np.fromiter((counts[g] > 1 for g in grams), bool, len(grams))
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class QualityRules:
    """Limits for a document: fewest words, largest share of repeated words, and compression bands."""

    min_words: int = 50
    max_repeat_pct: int = 50
    bands: CompressionBands = CompressionBands()

    def judge(self, text: str | None) -> tuple:
        """The values that ``score_quality`` returns after the id."""
        text, bands = text or "", self.bands
        data = text.encode("utf-8")
        words = data.split()  # bytes split at the six ASCII white-space characters only
        repeats = repeated_words(words)
        base_failed = len(words) < self.min_words or 100 * repeats > self.max_repeat_pct * len(words)
        compress = zstandard.ZstdCompressor(level=bands.level).compress
        ratio = len(compress(data)) / len(data) if data else None
        full = range(0, len(data) - bands.chunk_bytes + 1, bands.chunk_bytes)
        odd = 0
        for k in full:
            chunk, letters = letter_bytes(data[k:k + bands.chunk_bytes].decode("utf-8", "ignore"))
            odd += not bands.chunk_least <= len(compress(chunk)) / letters <= bands.chunk_most
        whole, letters = letter_bytes(text)
        least, most, least_density = bands.limits(letters)
        kept = (not base_failed and least * letters <= len(compress(whole)) <= most * letters and 2 * odd <= len(full)
                and density(words, compress) >= least_density)
        return (len(words), len(b"".join(words).decode("utf-8")), len(SYMBOLS.findall(text)), repeated_lines(text),
                repeats, ratio, odd, len(full), base_failed, kept)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, compression ratios and a verdict for each document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``ratio`` (compressed / UTF-8 bytes of the whole text),
    ``odd_chunks`` and ``n_chunks`` (full chunks outside the limits, and all),
    ``base_failed`` (too few words, or too many of them in repeated windows) and ``kept``,
    which also needs compression within the bands. A null or empty text has counts of zero, no
    ratio, and is not kept. Repeated rows and null ids give a row each.
    """
    return map_rows(docs.select(id_col, text_col), lambda doc_id, text: (doc_id, *rules.judge(text)),
                    f"{id_col} long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, ratio double, odd_chunks long, n_chunks long, "
                    "base_failed boolean, kept boolean")


def drop_poor(docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows, with all their columns, whose text passes the rules."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([rules.judge(t.as_py())[-1] for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
