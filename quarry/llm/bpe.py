"""Byte-pair encoding and decoding of whole texts through tables of distinct words.

Texts are split at white space. The most frequent words of a sample are encoded once and shared with every
task as a table; a task adds the other words that it meets, each encoded once while it is remembered. Ids
are put back by position. Decoding looks every id up in the id-to-piece table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import count_pieces, encode_pieces, load_tokenizer, read_spec, split_words, word_ids

SAMPLE_TEXTS = 10_000  # texts whose words are counted for the shared table
SHARED_WORDS = 100_000  # rows of that table; about 10 MB


def shared_words(docs: DataFrame, spec: str, sample: int = SAMPLE_TEXTS, limit: int = SHARED_WORDS) -> dict[bytes, list[int]]:
    """The ids of the ``limit`` most frequent words of about ``sample`` texts. It saves work and changes no result."""
    texts = docs.select(F.coalesce("text", F.lit("")))
    part = texts.sample(min(1.0, sample / max(1, docs.count())), seed=1)
    frequent = count_pieces(part, split_words, least=2).orderBy(F.desc("n"), "piece").limit(limit)
    table = encode_pieces(frequent, spec).toArrow()
    return {word.encode(): ids for word, ids in zip(table["piece"].to_pylist(), table["ids"].to_pylist())}


def round_trip(docs: DataFrame, tokenizer_file: str, limit: int = SHARED_WORDS) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` for each row of ``docs`` (``doc_id``, ``text``).

    For tokenizers whose words do not depend on the white space around them. ``ids`` are little-endian
    unsigned 32-bit integers; the digests cover them and the decoded text in UTF-8. No begin or end token
    is added, and special strings inside a text become their own ids, which decode to them. NULL texts
    count as empty. Every row comes back once, rows with NULL or repeated ids too; other columns are ignored.
    """
    spec = read_spec(tokenizer_file)
    if load_tokenizer(spec).decoder is not None:
        raise ValueError("only tokenizers that decode to their pieces, separated by spaces, are supported")
    shared = docs.sparkSession.sparkContext.broadcast((spec, shared_words(docs, spec, limit=limit)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, common = shared.value
        tokenizer, known = load_tokenizer(spec), word_ids(spec, 4)
        known.add(common)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(True))], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column("text"):
                    packed = b"".join(map(known.__getitem__, (text.as_py() or "").encode().split()))
                    ids = np.frombuffer(packed, "<u4")
                    decoded = " ".join(pieces[ids].tolist())
                    rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), packed))
                types = [pa.int64(), pa.string(), pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)
