"""From raw documents to token ids: five stages, each over all that the one before it kept.

``run`` applies them to the ``documents`` table of a folder. Every stage's result is written to the shared
folder, so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, line_dedup, repetition, simhash
from quarry.llm.jobs import tokenizer_file
from quarry.session import scratch_folder
from quarry.sources.tables import read_table


def _bundled(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns beside ``doc_id`` and ``text`` as one, so that none is taken for an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias(""), *others).alias("others"))


def _unbundled(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select("doc_id", "text", "others.*").select(*(f"`{c}`" for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short documents, NULL and empty texts among them, and those that mostly repeat themselves."""
    return _unbundled(repetition.judge_repetition(_bundled(docs)).where("kept"), docs)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; ``n_chars``, if there, follows the text."""
    cleaned = _unbundled(line_dedup.drop_repeated_lines(_bundled(docs)), docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest id, one of equal rows."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; others of the same or no id stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table (``doc_id``, ``text`` and any others). An empty table gives no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = scratch_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
