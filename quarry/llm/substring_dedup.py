"""Removal of byte passages that occur earlier in the corpus, exact to the byte.

Every ``length``-byte passage is filed under its smallest inner hash. Neighbouring passages with the same
smallest hash form a cell, about one for every 20 bytes, so the corpus is compared cell by cell rather than
suffix by suffix: equal cells are repeated as a whole, and only where different cells share a smallest hash,
at the edges of repeated stretches, are single passages compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_folder

LENGTH = 100
_INNER = 64  # bytes under an inner hash; a power of two
_SPAN = 64  # most passages in a cell
_BYTES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
_ODD = np.random.default_rng(1).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _join(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """Hash of two neighbouring hashes; the order of a and b matters."""
    x = (a * _ODD[step]) ^ (b + _ODD[step + 1])
    x ^= x >> np.uint64(32)
    x *= _ODD[step + 2]
    return x ^ (x >> np.uint64(29))


def _extreme(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or greatest value of each full window."""
    size, best = 1, values
    while 2 * size <= window:
        best = pick(best[:-size], best[size:])
        size *= 2
    return pick(best[: len(values) - window + 1], best[window - size :])


def passage_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the passage at each start, and all inner hashes; ``data`` holds at least one passage."""
    h, size, kept = _BYTES[np.frombuffer(data, np.uint8)], 1, {}
    while size < 64:
        h = _join(h[:-size], h[size:], size.bit_length())
        size *= 2
        kept[size] = h
    starts = len(data) - LENGTH + 1
    whole = _join(_join(kept[64][:starts], kept[32][64 : 64 + starts], 8), kept[4][96 : 96 + starts], 9)
    return whole, kept[_INNER]


def find_cells(data: bytes) -> tuple[np.ndarray, ...]:
    """``least, cell, first, last, loops``: smallest inner hash, content hash and range of starts of each
    cell, and whether a passage may occur twice within it."""
    whole, inner = passage_hashes(data)
    window = LENGTH - _INNER + 1
    least = _extreme(inner, window, np.minimum)
    place = np.arange(len(least))
    new = np.r_[True, least[1:] != least[:-1]]
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % _SPAN == 0
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(least)] - 1
    # A passage that starts twice in a cell brings the smallest hash along, a short way on.
    edge = np.zeros(window - 1, np.uint64)
    at = np.flatnonzero(inner == _extreme(np.r_[edge, least, edge], window, np.maximum))
    near = (inner[at[1:]] == inner[at[:-1]]) & (np.diff(at) < _SPAN + window)
    marks = np.zeros(len(first) + 1, np.int64)
    np.add.at(marks, np.searchsorted(first, np.maximum(at[:-1][near] - window + 1, 0), "right") - 1, 1)
    np.add.at(marks, np.searchsorted(first, at[:-1][near], "right"), -1)
    cell = _join(whole[first], whole[last] + (last - first).astype(np.uint64), 10)
    return least[first], cell, first, last, np.cumsum(marks)[:-1] > 0


_DOC = ["doc", "mark"]


def _by_document(ranges: DataFrame) -> DataFrame:
    """The ranges of starts of each document; their number is bounded by its length."""
    return ranges.groupBy(*_DOC).agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc, mark, first, last``: ranges of starts of ``LENGTH``-byte passages that occur earlier.

    ``docs`` has ``doc``, ``mark`` (a hash of the text) and ``text`` without NULLs.
    """
    spark = docs.sparkSession

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text in zip(*(batch.column(c) for c in ("doc", "mark", "text"))):
                data = text.as_py().encode()
                if len(data) >= LENGTH:
                    least, cell, first, last, loops = find_cells(data)
                    same = lambda x: pa.array([x.as_py()] * len(first), pa.int64())
                    columns = [same(doc), same(mark), pa.array(least.view(np.int64)), pa.array(cell.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(loops)]
                    yield pa.record_batch(columns, ["doc", "mark", "least", "cell", "first", "last", "loops"])

    found = docs.mapInArrow(cells, "doc bigint, mark bigint, least bigint, cell bigint, first int, last int, loops boolean")
    alike, equal = Window.partitionBy("least"), Window.partitionBy("least", "cell")
    place = F.struct("doc", "mark", "first")
    folder = scratch_folder(spark, "passages")
    found.select(
        *_DOC, "first", "last", (place != F.min(place).over(equal)).alias("later"),
        (F.col("loops") | (F.min("cell").over(alike) != F.max("cell").over(alike))).alias("mixed"),
    ).where("later or mixed").write.parquet(folder)
    cells_found = spark.read.parquet(folder)
    whole = cells_found.where("later").select(*_DOC, "first", "last")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text, ranges in zip(*(batch.column(c) for c in ("doc", "mark", "text", "ranges"))):
                hashes, _ = passage_hashes(text.as_py().encode())
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges.as_py()])
                same = lambda x: pa.array([x.as_py()] * len(at), pa.int64())
                yield pa.record_batch([same(doc), same(mark), pa.array(hashes[at].view(np.int64)), pa.array(at.astype(np.int32))], ["doc", "mark", "hash", "first"])

    # A later copy of a cell has its first copy to stand for it.
    mixed = _by_document(cells_found.where("mixed and not later")).alias("r")
    texts = docs.alias("d").join(mixed, F.expr("d.doc <=> r.doc and d.mark = r.mark")).select("d.doc", "d.mark", "text", "ranges")
    single = texts.mapInArrow(passages, "doc bigint, mark bigint, hash bigint, first int").withColumn("later", place != F.min(place).over(Window.partitionBy("hash")))
    return whole.union(single.where("later").select(*_DOC, "first", F.col("first").alias("last")))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the bytes outside all passages that start earlier, in a document of smaller id or further
    up in the same one. NULL texts are empty, NULL ids come first, and rows of equal id and text are one
    document that comes back as often as it came.
    """
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = _by_document(repeated_passages(keyed)).alias("r")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(*(batch.column(c) for c in ("doc", "text", "ranges"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                cover = np.zeros(len(data) + 1, np.int32)
                for span in ranges.as_py() or ():
                    cover[span["first"]] += 1
                    cover[span["last"] + LENGTH] -= 1
                gone = np.cumsum(cover)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((doc.as_py(), len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    held = keyed.alias("d").join(ranges, F.expr("d.doc <=> r.doc and d.mark = r.mark"), "left").select("d.doc", "text", "ranges")
    return held.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
