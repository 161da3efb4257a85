"""Benchmark decontamination: test items found inside long documents by MinHash containment.

Items are partitioned by size. Each size class keeps the smallest shingle hashes of an item, a few more than
a document at the threshold may lack, so that every contaminated document holds at least one of them; a
document's own length does not matter, as it would for signatures compared as a whole. Hashes that many items
share come last, so a common opening does not bring every item to every document. Each document that holds a
kept hash is a candidate for that item alone, and is verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_folder


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, size: int, make) -> Column:
    """Distinct shingles; fewer words than ``size`` are one shingle, no words are none."""
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: make(*(F.get(words, i + k) for k in range(size)))))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _leaks(docs: DataFrame, items: DataFrame, threshold: float, size: int) -> DataFrame:
    """``doc_id, mark, item_id, containment`` for each text, told apart by its hash ``mark``, and item that it holds."""
    spark = docs.sparkSession
    listed = items.select("item_id", F.xxhash64("text").alias("item_mark"), _words(F.col("text")).alias("words"))
    full = listed.select("item_id", "item_mark", _shingles(F.col("words"), size, _join_words).alias("shingles")).where("size(shingles) > 0").distinct()
    folder = scratch_folder(spark, "benchmark-shingles")
    full.select("item_id", "item_mark", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")).write.parquet(folder)
    shingles = spark.read.parquet(folder)
    # A size class holds items of 2**c to 2**(c+1) - 1 shingles.
    upper = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    kept = (F.ceil((1 - threshold) * upper) + 1).cast("int")
    hashes = listed.select("item_id", "item_mark", F.explode(_shingles(F.col("words"), size, F.xxhash64)).alias("hash")).distinct()
    held_by = hashes.groupBy("hash").agg(F.count("*").alias("items"))
    ranked = hashes.join(held_by, "hash").groupBy("item_id", "item_mark").agg(F.array_sort(F.collect_list(F.struct("items", "hash"))).alias("ranked"))
    folder = scratch_folder(spark, "benchmark-sketch")
    ranked.withColumn("n", F.size("ranked")).select("item_id", "item_mark", F.explode(F.slice("ranked.hash", 1, kept)).alias("hash")).write.parquet(folder)
    sketch = spark.read.parquet(folder)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    probes = keyed.select("doc_id", "mark", _words(F.col("text")).alias("words")).select("doc_id", "mark", F.explode(_shingles(F.col("words"), size, F.xxhash64)).alias("hash"))
    folder = scratch_folder(spark, "contamination-candidates")
    probes.join(sketch, "hash").select("doc_id", "mark", "item_id", "item_mark").distinct().write.parquet(folder)
    candidates = spark.read.parquet(folder)
    suspects = keyed.alias("d").join(candidates.alias("c"), F.expr("d.doc_id <=> c.doc_id and d.mark = c.mark"), "left_semi")
    held = suspects.select("doc_id", "mark", _words(F.col("text")).alias("words")).select("doc_id", "mark", F.explode(_shingles(F.col("words"), size, _join_words)).alias("shingle"))
    wanted = candidates.alias("c").join(shingles.alias("s"), F.expr("c.item_id <=> s.item_id and c.item_mark = s.item_mark")).select("c.*", "n", "shingle")
    matched = wanted.alias("w").join(held.distinct().alias("h"), F.expr("w.doc_id <=> h.doc_id and w.mark = h.mark and w.shingle = h.shingle")).groupBy(
        "w.doc_id", "w.mark", "w.item_id", "w.item_mark", "w.n").agg(F.count("*").alias("found"))
    share = F.col("found") / F.col("n")
    return matched.where(share >= threshold).select("doc_id", "mark", "item_id", share.alias("containment"))


def find_contamination(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``doc_id, item_id, containment``: the share of an item's distinct shingles that a document holds, for
    each pair at or over ``threshold``.

    Words are runs of letters and digits in lower case. An item of fewer than ``size`` words is found only
    in documents of the same words; NULL and empty texts match nothing. Repeated rows count once.
    """
    return _leaks(docs, items, threshold, size).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; others of the same or no id stay."""
    leaks = _leaks(docs, items, threshold, size).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    return docs.alias("d").join(leaks.alias("l"), F.expr("d.doc_id <=> l._id and xxhash64(d.text) = l._mark"), "left_anti")
