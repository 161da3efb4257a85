"""Distinct pieces of text with their corpus frequency, tokenised once each.

Word-like pieces follow Zipf's law: a small dictionary covers most of a corpus, and the long rest is
too large to broadcast. ``build_table`` counts every distinct piece over the whole corpus and tokenises
it once; ``frequent_part`` picks the dictionary that every task holds (bounded by ``limit`` rows), and
all rarer pieces stay in the table, for a shuffle join in which no key can be hot.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.session import scratch_folder

DICTIONARY_ROWS = 400_000  # about 60 MB in a Python worker
_CACHE_WORDS = 600_000  # words whose ids a Python worker remembers at most; about 200 MB
_FLUSH_ROWS = 400_000  # distinct pieces a task counts before it hands them on

# White space as the tokenizers' patterns see it, which is not quite Python's \s.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORD = re.compile("[^\t-\r ]+")


def read_spec(path: str) -> str:
    """The tokenizer file's JSON text; its size is that of a vocabulary, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str) -> list[str]:
    """Runs of characters other than ASCII white space."""
    return _WORD.findall(text)


def split_spaced(text: str) -> list[str]:
    """Words with the space before them, and runs of other white space; joined, they are the text."""
    return _SPACED.findall(text)


def count_pieces(texts: DataFrame, split: Callable[[str], list[str]], least: int = 1) -> DataFrame:
    """``piece`` and its count ``n`` over a frame with the single string column of texts.

    With ``least`` over 1, a task leaves out what it saw less often, which is enough to find frequent pieces.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py() or ""))
                if len(seen) >= _FLUSH_ROWS:
                    yield _counted(seen, least)
                    seen.clear()
        yield _counted(seen, least)

    return texts.mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str], least: int) -> pa.RecordBatch:
    if least > 1:
        seen = Counter({piece: n for piece, n in seen.items() if n >= least})
    return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])


def encode_pieces(counts: DataFrame, spec: str) -> DataFrame:
    """``piece, n, ids`` for the rows of ``counts``."""
    shared = counts.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                found = tokenizer.encode_batch_fast(part.column("piece").to_pylist(), add_special_tokens=False)
                ids = pa.array([e.ids for e in found], pa.list_(pa.int32()))
                yield pa.record_batch([part.column("piece"), part.column("n"), ids], ["piece", "n", "ids"])

    return counts.mapInArrow(encode, "piece string, n bigint, ids array<int>")


def build_table(texts: DataFrame, split: Callable[[str], list[str]], spec: str) -> DataFrame:
    """``piece, n, ids``: every distinct piece of the corpus, tokenised once, stored in the shared folder."""
    path = scratch_folder(texts.sparkSession, "pieces")
    encode_pieces(count_pieces(texts, split), spec).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def frequent_part(table: DataFrame, limit: int = DICTIONARY_ROWS) -> tuple[DataFrame, DataFrame]:
    """The pieces above a frequency that at most ``limit`` of them reach, and all others."""
    sizes = table.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("least"))
    least, held = None, 0
    for row in sorted(sizes.collect(), reverse=True):  # one row for each quarter of a doubling
        held += row["rows"]
        if held > limit:
            break
        least = row["least"]
    if least is None:
        return table.limit(0), table
    return table.where(F.col("n") >= least), table.where(F.col("n") < least)


class WordIds(dict):
    """Packed ids of words (UTF-8, without white space), each found when it is first asked for.

    For tokenizers whose words do not depend on the white space around them. At most ``_CACHE_WORDS`` words are
    remembered. Words in Latin letters are cut into the tokenizer's own pieces, which are shared by many
    words, so that only new pieces are merged.
    """

    def __init__(self, spec: str, width: int):
        self.tokenizer, self.kind = load_tokenizer(spec), {2: "H", 4: "I"}[width]
        self.pieces: dict[str, bytes] = {}
        self.pattern = _piece_pattern(json.loads(spec))
        # Merges work on visible characters that stand for the bytes of a piece.
        show = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.visible = {c: show(chr(c))[0][0] for c in range(0x80, 0x300)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHE_WORDS:
            self.clear()
            self.pieces.clear()
        text = word.decode()
        low = text.lower()
        if self.pattern and text.isprintable() and (text.isascii() or max(low) < "\u0300") and "<|" not in text:
            packed = b"".join(map(self._piece, [low] if low.isalpha() else self.pattern.findall(low)))
        else:
            packed = array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = packed
        return packed

    def add(self, words: dict[bytes, list[int]]) -> None:
        """Take over words whose ids are known."""
        self.update((word, array(self.kind, ids).tobytes()) for word, ids in words.items() if word not in self)

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            shown = piece if piece.isascii() else piece.translate(self.visible)
            self.pieces[piece] = array(self.kind, [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        return self.pieces[piece]


def _piece_pattern(spec: dict) -> regex.Pattern | None:
    """The pattern of a tokenizer's pieces, if it lower-cases words and only then splits them by one."""
    steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in splits] != ["Split", "ByteLevel"] or splits[1]["use_regex"]:
        return None
    if splits[0]["behavior"] != "Removed" or not splits[0]["invert"] or any(not t["content"].startswith("<|") for t in spec["added_tokens"]):
        return None
    return regex.compile(splits[0]["pattern"]["Regex"])


@functools.lru_cache(maxsize=1)  # kept between the tasks of a worker process
def word_ids(spec: str, width: int) -> WordIds:
    return WordIds(spec, width)
