"""Encoding and decoding of whole texts with a SentencePiece BPE model through a prefix table.

Byte-pair encoding has a useful property: every prefix of a text has exactly one possible last piece. An
automaton finds the pieces that end at each character, and the one that may follow the last piece of the
text before it is stored. Reading the table backwards from the end gives the ids, in time that grows
with the length of the text, without a queue of merges.

Two pieces may follow each other if no merge across their border would have come before the merges that
built them. The answer is remembered for each pair.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"  # stands for a space within pieces
_CACHE_ROWS = 800_000  # words, and pairs of pieces, that a Python worker remembers at most
_NEVER = 1 << 30
_NORMAL, _BYTE, _CONTROL, _BPE = 1, 6, 3, 2  # codes of the model file


class PieceModel:
    """The tables of one model file; ``encode`` and ``decode`` give what the sentencepiece library gives."""

    def __init__(self, serialized: bytes):
        model = model_pb2.ModelProto.FromString(serialized)
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if trainer.model_type != _BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only BPE models that leave characters and white space as they are are supported")
        if not rules.add_dummy_prefix or trainer.treat_whitespace_as_suffix or not trainer.byte_fallback:
            raise ValueError("only models with a leading space and byte fallback are supported")
        if {p.type for p in model.pieces} - {_NORMAL, 2, _CONTROL, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.end = next(i for i, p in enumerate(model.pieces) if p.piece == trainer.eos_piece)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.kind = "H" if len(model.pieces) <= 1 << 16 else "I"  # type code of packed ids

        # Merges happen in the order of their piece's score, from the left among equals.
        scores = sorted({p.score for p in model.pieces if p.type == _NORMAL}, reverse=True)
        order = {score: rank for rank, score in enumerate(scores)}
        self.rank = {i: order[model.pieces[i].score] for i in self.ids.values()}
        self.text = {i: piece for piece, i in self.ids.items()}
        self.halves = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            parts = self._merge(piece)
            if len(parts) == 1:  # others can't be built by merges and never occur
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.follows = _Follows(self)

        # A word and the spaces before it are encoded by themselves if no piece reaches across.
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            self.words = re.compile("(?s).+")
        else:
            known = set("".join(self.ids))
            breaks = "".join(c for c in "\t\n\r" if c not in known)
            self.words = re.compile(f" *[^ {breaks}]+| +" + (f"|[{breaks}]" if breaks else ""))
        self.surfaces = np.array([
            bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b""
            for p in model.pieces], object)
        self.cache = _Words(self)

    def _merge(self, piece: str) -> list[str]:
        """Merge the characters of a piece; keeps the two halves that the last merge joined."""
        parts = list(piece)
        while len(parts) > 1:
            found = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not found:
                break
            _, k = min(found)
            if len(parts) == 2 and all(p in self.ids for p in parts):
                self.halves[self.ids[piece]] = self.ids[parts[0]], self.ids[parts[1]]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def encode_word(self, word: str) -> array:
        """The ids of a text without its leading space, by the prefix table."""
        last, follows = [None] * (len(word) + 1), self.follows
        for end, (piece, size) in self.automaton.iter(word):
            before = last[end + 1 - size]
            # Before the first piece and after an unknown character, any piece may stand.
            if last[end + 1] is None and (before is None or follows[before << 32 | piece]):
                last[end + 1] = piece
        ids, at = array(self.kind), len(word)
        while at:
            piece = last[at]
            if piece is None:  # an unknown character is spelt out in bytes
                ids.extend(self.bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.text[piece])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin and end ids."""
        words = self.words.findall(" " + text.replace(SPACE, " ")) if text else []
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), self.kind)

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded ids: their pieces without the leading space."""
        return b"".join(self.surfaces[ids].tolist()).decode(errors="replace").removeprefix(" ")


class _Follows(dict):
    """Whether the second of two pieces (the low 32 bits of a key) may follow the first."""

    def __init__(self, model: PieceModel):
        self.model = model

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _CACHE_ROWS:
            self.clear()
        ids, text, rank, halves = self.model.ids, self.model.text, self.model.rank, self.model.halves
        left, right, built = pair >> 32, pair & 0xFFFFFFFF, (_NEVER, _NEVER)
        # Undo the merges on both sides of the border, latest first.
        self[pair] = True
        while True:
            across = ids.get(text[left] + text[right])
            if across is not None and rank[across] < built[0] and rank[across] <= built[1]:
                self[pair] = False
                break
            undo = [rank[x] if x in halves else -1 for x in (left, right)]
            if max(undo) < 0:
                break
            if undo[0] > undo[1]:
                left, built = halves[left][1], (undo[0], built[1])
            else:
                right, built = halves[right][0], (built[0], undo[1])
        return self[pair]


class _Words(dict):
    """Packed ids of words, found once and remembered up to a bound."""

    def __init__(self, model: PieceModel):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHE_ROWS:
            self.clear()
        self[word] = packed = self.model.encode_word(word.replace(" ", SPACE)).tobytes()
        return packed


@functools.lru_cache(maxsize=1)
def load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` for each row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are little-endian unsigned 32-bit integers with the end id after the text's own; their digest
    covers them as decimal numbers with a space between. The other digest covers the text decoded from
    the ids. A NULL text counts as empty and has the end id alone. Every row comes back once, rows with
    NULL or repeated ids too; other columns are ignored. Nothing is shuffled, and a task holds one batch
    of texts and bounded tables.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        numbers = np.array([str(i) for i in range(len(model.surfaces))], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column("text"):
                    ids = np.append(model.encode(text.as_py() or ""), model.end)
                    decimals, decoded = " ".join(numbers[ids].tolist()), model.decode(ids)
                    rows.append((len(ids), hashlib.sha256(decimals.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), ids.astype("<u4").tobytes()))
                types = [pa.int64(), pa.string(), pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)
