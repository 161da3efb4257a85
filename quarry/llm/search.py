"""Ranked lexical search of a query set over all documents, without random access to their scores.

Each task holds a block of documents as one posting list per query term, ordered by impact (what the term
adds to a document's score). Lists are read from the top, all to the same depth. A document that was seen
has a lower bound, the impacts read so far, and an upper bound, which adds the last impact read of every
list that it has not turned up in. Reading goes on until no open interval can change the best documents,
their order or their scores. The best of all blocks are then merged: what is among the best of the corpus
is among the best of its block.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_folder

TOP = 10
BLOCK_TERMS = 200_000  # terms of the queries that are searched for at once
_BLOCK_POSTINGS = 2_000_000  # postings that a task ranks at once; about 150 MB
_DEPTH = 256  # postings read from each list at first; four times as many each time after
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_RESULT = "item_id bigint, rank int, doc_id bigint, score bigint"


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return _TERM.findall((text or "").encode().lower())


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.
    Scores above 0 count, ties go to the smaller ``doc_id`` (NULL first). NULL texts have no terms, and a
    query without terms that occur has no rows. Equal rows are documents, or queries, of their own.

    Queries are worked off in blocks of ``BLOCK_TERMS`` terms, each against all documents.
    """
    found, block, held = [], [], 0
    for row in queries.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        terms = sorted(set(split_terms(row["text"])))
        if block and held + len(terms) > BLOCK_TERMS:
            found.append(_search(docs, block, top))
            block, held = [], 0
        block.append((row["item_id"], terms))
        held += len(terms)
    found.append(_search(docs, block, top))
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    spark = docs.sparkSession
    codes = {term: code for code, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    shared = spark.sparkContext.broadcast(codes)
    folder = scratch_folder(spark, "terms")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _count_terms(shared), "doc_id bigint, n bigint, codes binary, times binary").write.parquet(folder)
    counted = spark.read.parquet(folder)

    # Statistics of the whole corpus; one row for each query term at most.
    texts, length = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = counted.select("codes").mapInArrow(_count_holders, "code int, docs bigint").groupBy("code").agg(F.sum("docs").alias("docs"))
    weights = np.zeros(len(codes), np.int64)
    for row in holders.toLocalIterator():
        weights[row["code"]] = math.floor(1000 * math.log((2 * texts + 2) / (2 * row["docs"] + 1)))

    plan = spark.sparkContext.broadcast((weights, [(item, np.array([codes[t] for t in terms], np.int64)) for item, terms in queries]))
    best = counted.where("length(codes) > 0").mapInArrow(
        _rank_blocks(plan, texts, length, top), "query int, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _count_terms(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, sizes, found, times = batch.slice(start, 1000), [], [], []
                for text in part.column("text"):
                    terms = split_terms(text.as_py())
                    counts = Counter(terms)
                    held = sorted((codes[t], counts[t]) for t in counts.keys() & codes.keys())
                    sizes.append(len(terms))
                    found.append(np.array([c for c, _ in held], "<u4").tobytes())
                    times.append(np.array([n for _, n in held], "<u4").tobytes())
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n", "codes", "times"])

    return count


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("codes").to_pylist()), "<u4"), minlength=len(seen))
        found[: len(seen)] += seen
        seen = found
    code = np.flatnonzero(seen)
    yield pa.record_batch([pa.array(code.astype(np.int32)), pa.array(seen[code].astype(np.int64))], ["code", "docs"])


def _rank_blocks(plan, texts: int, length: int, top: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                block.append(part)
                held += sum(map(len, part.column("codes").to_pylist())) // 4
                if held >= _BLOCK_POSTINGS:
                    yield best_of_block(block)
                    block, held = [], 0
        if block:
            yield best_of_block(block)

    def best_of_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        weights, queries = plan.value
        rows = pa.Table.from_batches(block).sort_by([("doc_id", "ascending")])  # ties are settled by place
        ids, sizes = rows["doc_id"].to_pylist(), rows["n"].to_pylist()
        lists = ImpactLists(sizes, rows["codes"].to_pylist(), rows["times"].to_pylist(), weights, texts, length)
        found = [(q, item, ids[doc], score) for q, (item, terms) in enumerate(queries) for doc, score in lists.best(terms, top)]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, types)], ["query", "item_id", "doc_id", "score"])

    return rank


class ImpactLists:
    """The documents of a block by term, greatest impact first."""

    def __init__(self, sizes: list[int], codes: list[bytes], times: list[bytes], weights: np.ndarray, texts: int, length: int):
        code = np.frombuffer(b"".join(codes), "<u4").astype(np.int64)
        often = np.frombuffer(b"".join(times), "<u4").astype(np.int64)
        doc = np.repeat(np.arange(len(sizes)), [len(c) // 4 for c in codes])
        damping = np.array([10 + 90 * n * texts // length for n in sizes], np.int64)
        impact = weights[code] * (1_000_000_000 * often // (1000 * often + 8 * damping[doc]))
        order = np.lexsort((-impact, code))
        self.size, self.doc, self.impact = len(sizes), doc[order], impact[order]
        self.starts = np.searchsorted(code[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, top: int) -> list[tuple[int, int]]:
        """The ``top`` documents with the greatest scores above 0, ties by place, from sorted reads alone."""
        spans = [(a, b) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if a < b]
        lower, done, depth = np.zeros(self.size, np.int64), 0, _DEPTH
        while True:
            for a, b in spans:
                read = slice(min(a + done, b), min(a + depth, b))
                lower[self.doc[read]] += self.impact[read]
            # What a list that is not at its end may still add to documents it has not shown.
            still = [(a, self.impact[a + depth - 1]) for a, b in spans if a + depth < b]
            unseen = sum(last for _, last in still)
            room = np.full(self.size, unseen)
            for a, last in still:
                room[self.doc[a : a + depth]] -= last
            least = max(int(np.partition(lower, -top)[-top]) if self.size > top else 0, 1)
            rivals = np.flatnonzero(lower + room >= least)
            if not room[rivals].any():
                break
            done, depth = depth, 4 * depth
        ranked = rivals[np.lexsort((rivals, -lower[rivals]))][:top]
        return [(int(doc), int(lower[doc])) for doc in ranked]
