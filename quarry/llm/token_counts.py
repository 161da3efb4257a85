"""Token counts per document without materialising token ids.

Every distinct pre-token (a word with its leading space, or a run of white space) is tokenised once.
Documents then add up piece counts by pre-token frequency: frequent pre-tokens from a bounded
dictionary held by each task, all others by a join on the pre-token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import DICTIONARY_ROWS, build_table, frequent_part, load_tokenizer, read_spec, split_spaced

_PARTIAL = "doc bigint, mark bigint, n_bytes bigint, known bigint, rest array<string>"


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, dictionary: int = DICTIONARY_ROWS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id``, ``text``).

    Counts equal those of the tokenizers library for a byte-level file without begin and end tokens;
    special strings inside a text count as one token. A NULL text counts as empty. NULL and repeated
    ids are kept, and equal rows come back as often as they came.
    """
    spec = read_spec(tokenizer_file)
    specials = sorted((t.content for t in load_tokenizer(spec).get_added_tokens_decoder().values()), key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")

    def split(text: str) -> list[str]:
        return split_spaced(text) if not special.search(text) else [x for s in special.split(text) for x in split_spaced(s)]

    text = F.coalesce("text", F.lit("")).alias("text")
    table = build_table(docs.select(text), split, spec).select("piece", "n", F.size("ids").alias("pieces"))
    frequent, rare = frequent_part(table, dictionary)
    held = docs.sparkSession.sparkContext.broadcast({r["piece"]: r["pieces"] for r in frequent.select("piece", "pieces").toLocalIterator()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value.get
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, sizes, sums, rests = batch.slice(start, 1000), [], [], []
                for value in part.column("text").to_pylist():
                    pieces = split(value)
                    counts = list(map(known, pieces))
                    sizes.append(len(value.encode()))
                    sums.append(sum(filter(None, counts)) + len(special.findall(value)))
                    rests.append([p for p, n in zip(pieces, counts) if n is None])
                columns = [part.column("doc"), part.column("mark"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(rests, pa.list_(pa.string()))]
                yield pa.record_batch(columns, ["doc", "mark", "n_bytes", "known", "rest"])

    partial = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("mark"), text).mapInArrow(look_up, _PARTIAL)
    # A document's own row has no pre-token; its place-holder spreads over the join's partitions.
    own = F.coalesce("pos", F.lit(0)) == 0
    rows = partial.select("doc", "mark", "n_bytes", "known", F.posexplode_outer("rest").alias("pos", "found")).select(
        "doc", "mark", "n_bytes", F.when(own, F.col("known")).alias("known"), own.cast("int").alias("copies"),
        F.coalesce("found", F.concat(F.lit("\0"), F.pmod("mark", F.lit(65536)))).alias("piece"))
    totals = rows.join(rare.select("piece", "pieces"), "piece", "left").groupBy("doc", "mark", "n_bytes").agg(
        F.sum("copies").alias("copies"), (F.sum("known") + F.coalesce(F.sum("pieces"), F.lit(0))).alias("total"))
    counted = totals.select(F.col("doc").alias("doc_id"), "n_bytes", F.expr("total div copies").alias("n_tokens"), F.explode(F.expr("array_repeat(0, int(copies))")))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
