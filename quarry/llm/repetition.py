"""Quality rules on repetition inside a document, from a suffix array over its words.

Suffixes are ordered by prefix doubling for a batch of documents at a time. Words whose next eight words
occur again give the base count; the longest common prefixes of neighbouring suffixes give the maximal
repeated passages, whose united spans and greatest length are limited.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 8  # words in the shortest passage that counts as repeated
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 20, 30  # base rule: fewest words, most repeated words in percent
_WORD = re.compile("[^\t-\r ]+")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def repeated_passages(words: np.ndarray, doc: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``window`` words (a power of two) occur again in their document, and the
    length of the longest passage starting there that does. ``words`` are codes, ``doc`` is ascending."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rank = _heads(doc.astype(np.int64) * (int(words.max()) + 1) + words)
    after = lambda rank, at: np.where(at < n, rank[np.minimum(at, n - 1)], -1)
    levels, k, tied = [], 1, np.arange(n)
    while len(tied):
        # Suffixes of another document never compare equal, as ranks start from the document.
        following = after(rank, tied + k)
        following[doc[np.minimum(tied + k, n - 1)] != doc[tied]] = -1
        order = np.lexsort((following, rank[tied]))
        tied, following, group = tied[order], following[order], rank[tied][order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_head = new_group | np.r_[True, following[1:] != following[:-1]]
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        head = np.maximum.accumulate(np.where(new_head, place, 0))
        rank = rank.copy()
        rank[tied] = group + head - first
        k *= 2
        alone = new_head & np.r_[new_head[1:], True]
        tied = tied[~alone]
        if k >= window:
            levels.append((k, rank))
        if k == window:
            repeated = np.sort(tied)
    if k < window or not len(repeated):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffixes = repeated[np.argsort(rank[repeated])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for k, level in reversed(levels):
        while True:  # the greatest level may fit more than once
            x, y = after(level, a + common), after(level, b + common)
            same = (x == y) & (x >= 0)
            common += k * same
            if not same.any() or k != levels[-1][0]:
                break
    # Below the window, single words decide; they fit window - 1 times at most.
    codes = doc.astype(np.int64) * (int(words.max()) + 1) + words
    live = common >= window
    for _ in range(window - 1):
        x, y = after(codes, a + common), after(codes, b + common)
        live &= (x == y) & (x >= 0)
        common += live
    length = np.zeros(n, np.int64)
    np.maximum.at(length, a, common)
    np.maximum.at(length, b, common)
    return repeated, length[repeated]


def _heads(keys: np.ndarray) -> np.ndarray:
    """Each key's place in sorted order, equal keys sharing the first."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], np.arange(len(keys)), 0))
    return rank


def _measure(texts: list[str]) -> list[np.ndarray]:
    words = [_WORD.findall(t) for t in texts]
    sizes = np.array([len(w) for w in words])
    flat = [w for ws in words for w in ws]
    codes = pa.array(flat, pa.string()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    at, length = repeated_passages(codes, doc)
    cover = np.zeros(len(flat) + 1, np.int64)  # spans never leave their document
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    repeated = np.bincount(doc, np.cumsum(cover)[:-1] > 0, len(texts)).astype(np.int64)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc[at], length)
    lines = []
    for text in texts:
        own = [x for x in text.split("\n") if _WORD.search(x)]
        lines.append(len(own) - len(set(own)))
    chars = [sum(map(len, w)) for w in words]
    symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
    return [sizes, np.array(chars), np.array(symbols), np.array(lines), repeated, longest]


def judge_repetition(docs: DataFrame, max_fraction: float = 0.3, max_longest: int = 100) -> DataFrame:
    """Every column of ``docs`` but those named here, then the counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of them in repeated eight-word windows. Others are kept
    if repeated passages cover at most ``max_fraction`` of the words and none is longer than
    ``max_longest`` words. NULL and empty texts have no words and fail. Rows come back as they came.
    """
    added = [*_COUNTS, "base_failed", "kept"]
    held = docs.drop(*added)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = _measure([t or "" for t in part.column("text").to_pylist()])
                yield pa.record_batch([*part.columns, *(pa.array(c, pa.int64()) for c in counts)], [*part.schema.names, *_COUNTS])

    measured = held.mapInArrow(measure, StructType([*held.schema.fields, *(StructField(c, LongType()) for c in _COUNTS)]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    within = (F.col("n_repeat_words") <= max_fraction * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)
