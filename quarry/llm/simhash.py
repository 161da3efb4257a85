"""Near-duplicate detection on 64-bit SimHash fingerprints by the generalised pigeonhole principle.

Fingerprints within ``distance`` bits agree, up to a small error, on at least one of a few groups of bits.
Correlated bits share a group; a dynamic program gives each group its own error from the number of
candidates to expect, so that the same code probes few keys on a small corpus and long, selective keys on
a large one. Candidates are verified by their exact bit distance, and links are closed transitively.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import scratch_folder

BITS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 (seed 42) of all word shingles; 0 for a text without words.

    A-Z count as lower case, words are separated by ASCII white space, and a text of fewer words than a
    shingle is one shingle. The result is the signed value of the unsigned fingerprint.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprint(docs: DataFrame, shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (NULL as empty) as a bigint column."""
    held = docs.drop(name)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py() or "", shingle) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return held.mapInArrow(compute, f"{schema}, `{name}` bigint")


def _bit_products(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, for all i and j."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            total[:BITS] += (bits.T @ bits).astype(np.int64)
            total[BITS, 0] += len(values)
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "n"])

    cells = dict(map(tuple, prints.select("fingerprint").mapInArrow(products, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect()))
    total = np.array([cells.get(i, 0) for i in range((BITS + 1) * BITS)]).reshape(BITS + 1, BITS)
    return int(total[BITS, 0]), total[:BITS]


def _group_bits(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Groups of about equal size, each grown from one bit by those that correlate most with it."""
    left, found = list(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), groups)):
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(left, group)].sum(axis=1)))))
        found.append(sorted(group))
    return found


def plan_probes(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with the number of differing bits to probe, at the least expected cost.

    If every group differed by more than its error, the distance would exceed the sum of errors plus
    the number of groups, less one; so errors plus one must sum to ``distance + 1``.
    """
    n = max(n, 1)
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(2, distance + 2) if distance else [1]:
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in _group_bits(correlation, count):
            # Chance that two fingerprints differ in exactly 0, 1, ... bits of the group.
            differ = np.array([1.0] + [0.0] * distance)
            for bit in group:
                apart = 2 * share[bit] * (1 - share[bit])
                differ = differ * (1 - apart) + np.r_[0, differ[:-1]] * apart
            keys = np.cumsum([len(list(combinations(group, e))) for e in range(distance + 1)])
            costs = {0: 0.0} | {e + 1: n * float(keys[e]) + n * n * float(differ[: e + 1].sum()) for e in range(distance + 1)}
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, plan) in plans.items():
                for spent, more in costs.items():
                    total = used + spent
                    if total <= distance + 1 and cost + more < step.get(total, (np.inf,))[0]:
                        step[total] = cost + more, plan + ([(group, spent - 1)] if spent else [])
            plans = step
        best = min(best, plans[distance + 1], key=lambda p: p[0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``a, b`` for all pairs of distinct ``fingerprint`` values at most ``distance`` bits apart.

    Copies are folded into one fingerprint before, so a fingerprint's links are bounded by its
    neighbouring bit patterns.
    """
    plan = plan_probes(*_bit_products(prints), distance)
    masks = [(i, _signed(group)) for i, (group, _) in enumerate(plan)]
    flips = [(i, mask, _signed(flip)) for (i, mask), (group, error) in zip(masks, plan) for e in range(error + 1) for flip in combinations(group, e)]
    table = lambda rows, names: F.explode(F.array(*(F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in zip(row, names))) for row in rows)))
    index = prints.select(F.col("fingerprint").alias("b"), table(masks, ("part", "mask")).alias("k")).select("b", "k.part", F.expr("b & k.mask").alias("key"))
    probes = prints.select(F.col("fingerprint").alias("a"), table(flips, ("part", "mask", "flip")).alias("k")).select("a", "k.part", F.expr("(a & k.mask) ^ k.flip").alias("key"))
    near = F.expr(f"p.part = i.part and p.key = i.key and a < b and bit_count(a ^ b) <= {distance}")
    return probes.alias("p").join(index.alias("i"), near).select("a", "b").distinct()


def group_fingerprints(marked: DataFrame, distance: int = 3) -> DataFrame:
    """``fingerprint, component`` for each distinct value: the smallest fingerprint that it reaches."""
    folder = scratch_folder(marked.sparkSession, "fingerprints")
    marked.select("fingerprint").distinct().write.parquet(folder)
    prints = marked.sparkSession.read.parquet(folder)
    groups = connected_components(link_fingerprints(prints, distance))
    return prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable over links of at most ``distance`` bits. Texts without
    words have fingerprint 0 and are linked like others. A component of NULL ids only has a NULL id.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "simhash")
    add_fingerprint(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), shingle).drop("text").write.parquet(folder)
    marked = spark.read.parquet(folder)
    groups = group_fingerprints(marked, distance)
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    ids = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id (NULL last)."""
    marked = add_fingerprint(docs.select("doc_id", "text"), shingle).withColumn("_mark", F.xxhash64("text"))
    folder = scratch_folder(docs.sparkSession, "simhash")
    marked.select("doc_id", "fingerprint", "_mark").write.parquet(folder)
    keys = docs.sparkSession.read.parquet(folder)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "_mark")).alias("first")
    folded = keys.groupBy("fingerprint").agg(first).join(group_fingerprints(keys, distance), "fingerprint")
    kept = folded.groupBy("component").agg(F.min("first").alias("k")).select(F.col("k.doc_id").alias("_id"), F.col("k._mark").alias("_text"))
    same = docs.alias("d").join(kept.alias("k"), F.expr("d.doc_id <=> k._id and xxhash64(d.text) = k._text"))
    rows = same.select(F.struct(*(F.col(f"d.`{c}`") for c in docs.columns)).alias("row"), "k._id", "k._text")
    return rows.dropDuplicates(["_id", "_text"]).select("row.*")
