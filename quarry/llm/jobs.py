"""The operators applied to the tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import bpe, decontamination, line_dedup, pieces, repetition, search, secrets, simhash, substring_dedup, token_counts, token_files, url_filter
from quarry.session import scratch_folder
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules and learned URL templates."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition.judge_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.report_secrets(read_table(spark, data_dir, "documents"))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets and checksums of every document, read back from binary token blocks."""
    folder = scratch_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_tokens(spark, folder)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its contained share."""
    return decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document shares with earlier ones, and a digest of the rest."""
    return substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text with a SentencePiece model."""
    return pieces.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")).drop("ids")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
