"""Token ids in binary blocks with Elias-Fano encoded document boundaries.

Documents are range-partitioned by id, encoded, and written as blocks: one concatenated id array and the
document ends as an Elias-Fano sequence (about two bits a document plus the low bits of each end). The
sequence's select structure returns any document's offset without a 64-bit offset table. Blocks are rows
of a Parquet folder, so that Spark's committer makes the write safe against lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.vocabulary import load_tokenizer, read_spec, word_ids

BLOCK_TOKENS = 1 << 20
_SAMPLE = 64  # a stored bit position for every so many documents
_BLOCK = "shard int, block int, n_tokens bigint, width int, doc_ids array<bigint>, tokens binary, ends binary"


class EliasFano:
    """A non-decreasing sequence of integers: low bits packed, high bits as unary gaps."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        values = values.astype(np.int64)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(bits, bitorder="little"), ones[::_SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sampled position on."""
        at, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        while left:  # the next set bits lie within a few bytes unless a gap is long
            start = at + 1
            bits = np.unpackbits(self.high[start // 8 : start // 8 + 64], bitorder="little")[start % 8 :]
            ones = np.flatnonzero(bits)[:left]
            at = start + int(ones[-1]) if len(ones) == left else start + len(bits) - 1
            left -= len(ones)
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :][: self.low_bits]
        return ((at - i) << self.low_bits) | int((bits.astype(np.int64) << np.arange(self.low_bits)).sum())

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high)], "<u4")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = map(int, np.frombuffer(data, "<u4", 4))
        cut = 16 + low + high
        return cls(n, low_bits, np.frombuffer(data, np.uint8, low, 16), np.frombuffer(data, np.uint8, high, 16 + low), np.frombuffer(data[cut:], "<u4"))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into ``folder`` in ascending id order, ``end_id`` after each document.

    For tokenizers whose words do not depend on the white space around them. NULL texts are empty, NULL
    ids come first, and rows with equal ids follow each other in a fixed order. A document longer than
    ``block_tokens`` gets a block of its own.
    """
    spark = docs.sparkSession
    spec = read_spec(tokenizer_file)
    width = 2 if max(end_id + 1, load_tokenizer(spec).get_vocab_size(True)) <= 1 << 16 else 4
    shared = spark.sparkContext.broadcast(spec)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value, width)
        end = end_id.to_bytes(width, "little")
        shard, block, ids, parts, ends, held = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                tokens = b"".join(map(known.__getitem__, (text.as_py() or "").encode().split())) + end
                if held and held + len(tokens) // width > block_tokens:
                    yield _block(shard, block, width, ids, parts, ends)
                    block, ids, parts, ends, held = block + 1, [], [], [], 0
                held += len(tokens) // width
                ids.append(doc.as_py())
                parts.append(tokens)
                ends.append(held)
        if ids:
            yield _block(shard, block, width, ids, parts, ends)

    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    rows.repartitionByRange(slices, *order).sortWithinPartitions(*order).mapInArrow(blocks, _BLOCK).write.parquet(folder)


def _block(shard: int, block: int, width: int, ids: list, parts: list[bytes], ends: list[int]) -> pa.RecordBatch:
    row = {"shard": shard, "block": block, "n_tokens": ends[-1], "width": width, "doc_ids": ids, "tokens": b"".join(parts), "ends": EliasFano.encode(np.array(ends)).to_bytes()}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document of a folder that ``write_tokens`` made.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` covers the ids as little-endian
    unsigned 32-bit integers. An empty folder gives no rows.
    """
    files = spark.read.schema(_BLOCK).parquet(folder)
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per shard, and per block of a shard: their number is bounded by partitions and partition size.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = files.select("shard", "block", "n_tokens").join(F.broadcast(shards), "shard").select(
        "shard", "block", (F.col("shard_start") + before(Window.partitionBy("shard").orderBy("block"))).alias("block_start"))
    return files.join(F.broadcast(starts), ["shard", "block"]).select("block_start", "width", "doc_ids", "tokens", "ends").mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            start, width, doc_ids, tokens, ends = (batch.column(c)[i].as_py() for c in range(5))
            ids = np.frombuffer(tokens, f"<u{width}").astype("<u4")
            bounds = EliasFano.from_bytes(ends)
            cuts = np.array([0, *map(bounds.select, range(bounds.n))])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(start + cuts[:-1]), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
