"""Periodic runs: stretches of words that repeat with a period, found in tiles of every scale.

Periods are taken by octave, from B up to 2 * B words. A run of such a period holds at least one multiple
of B at which both of its neighbourhoods repeat, so it is enough to look at those boundaries: the
Z-function of the text after a boundary, and that of the reversed text before it, tell how far the text
agrees with itself at each distance. Tiles reach a few octave lengths beyond their boundaries. Each is
solved by itself and gives fragments of runs; those of one document and period that touch are joined.

A long document becomes many tiles on many tasks. Documents that repeat no six words in a row, most of
them in clean text, can't hold a run and are not cut at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_folder

LEAST = 12  # words in the shortest run; it also holds its period twice
TILE = 8192  # words between the starts of neighbouring tiles, for periods under a quarter of that; 64 at least
_SMALL = 16  # periods below are compared directly
_SEED = 6  # every run repeats at least so many words in a row at the distance of its period
_WORD = re.compile("[^\t-\r ]+")
_TILE_ROW = "doc bigint, mark bigint, first int, last int, start bigint, head bigint, stop bigint, codes binary"
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repeats_words(words: list[str]) -> bool:
    """Whether any ``_SEED`` words in a row occur again."""
    return len(set(zip(*(words[i:] for i in range(_SEED))))) < len(words) - _SEED + 1


def z_function(s: list[int]) -> list[int]:
    """For each position, how many items from there on equal those from the start on."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _is_power(period: int, z: list[int]) -> bool:
    """Whether the first ``period`` items of the text with Z-function ``z`` repeat a shorter period."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if z[part] >= period - part:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def cut_tiles(codes: np.ndarray, tile: int = TILE) -> Iterator[tuple[int, int, int, int, int, np.ndarray]]:
    """``first, last, start, head, stop, codes``: octaves from ``first`` to ``last`` are looked for at the
    boundaries from ``start`` to before ``stop``, within ``codes``, which begin at word ``head``."""
    first, last, n = 1, tile // 8, len(codes)
    while first <= n // 2 or first == 1:
        step = 8 * last
        for start in range(0, n, step):
            head = max(start - 2 * last, 0)
            yield first, last, start, head, min(start + step, n), codes[head : start + step + 4 * last]
        first = last = 2 * last


def solve_tile(first: int, last: int, start: int, head: int, stop: int, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``period, start, stop``: stretches of words that equal the word one period later, for each period
    that is not a multiple of a shorter one there. A stretch may go on in the next tile."""
    if first == 1:
        for period in range(1, _SMALL):
            same = np.r_[False, codes[:-period] == codes[period:], False] if period < len(codes) else np.zeros(0, bool)
            edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
            for a, b in edges[edges[:, 1] - edges[:, 0] >= max(period, LEAST - period)].tolist():
                if not _is_power(period, z_function(codes[a : a + period].tolist())):
                    yield period, head + a, head + b
    octave = max(first, _SMALL)
    seeds = _hash_windows(codes)
    while octave <= last:
        for boundary in _boundaries(seeds, octave, start, head, stop):
            at = boundary - head
            after = codes[at : at + 4 * octave].tolist()
            before = codes[max(at - 2 * octave, 0) : at][::-1].tolist()
            right = min(2 * octave, len(after))
            forward = z_function(after)
            backward = z_function([*before, -1, *after[:right][::-1], *before])
            for period in range(octave, min(2 * octave, len(after))):
                ahead, behind = forward[period], backward[len(before) + 1 + right - period]
                if ahead + behind >= period and not _is_power(period, forward):
                    yield period, boundary - behind, boundary + ahead
        octave *= 2


def _hash_windows(codes: np.ndarray) -> np.ndarray:
    """A hash of the eight words from each position on."""
    h = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    for step, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        h = h[:-step] * np.uint64(factor) + h[step:]
    return h


def _boundaries(seeds: np.ndarray, octave: int, start: int, head: int, stop: int) -> list[int]:
    """Multiples of ``octave`` at which eight words, ahead or behind, occur again one period later.

    Half of a run's repeated part, eight words at least, lies on one side of its boundary.
    """
    at = np.arange(-(-start // octave) * octave, stop, octave)
    found = np.zeros(len(at), bool)
    later = np.arange(octave, 2 * octave)
    for shift in (0, -8):
        place = at - head + shift
        inside = np.flatnonzero((place >= 0) & (place + octave < len(seeds)))
        other = place[inside, None] + later
        equal = seeds[np.minimum(other, len(seeds) - 1)] == seeds[place[inside], None]
        found[inside] |= (equal & (other < len(seeds))).any(axis=1)
    return at[found].tolist()


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            words = [_WORD.findall(t.as_py() or "") for t in part.column("text")]
            columns = [pa.array([repeats_words(w) for w in words], pa.bool_()), pa.array([" ".join(w) for w in words], pa.string())]
            yield pa.record_batch([part.column("doc"), part.column("mark"), *columns], ["doc", "mark", "repeats", "words"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, mark, words in zip(*(batch.column(c).to_pylist() for c in ("doc", "mark", "words"))):
            codes = pa.array(words.split(" ")).dictionary_encode().indices.to_numpy()
            for *place, part in cut_tiles(codes):
                row = [doc, mark, *place, part.astype("<i4").tobytes()]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], ["doc", "mark", "first", "last", "start", "head", "stop", "codes"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, mark, *place, codes in zip(*(c.to_pylist() for c in batch.columns)):
            found = list(solve_tile(*place, np.frombuffer(codes, "<i4")))
            columns = [[doc] * len(found), [mark] * len(found), *(list(zip(*found)) or [[]] * 3)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc", "mark", "period", "start", "stop"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column("words"), batch.column("runs")):
            words = text.as_py().split(" ")
            gone = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py():
                gone[run["start"] + run["period"]] += 1
                gone[run["start"] + run["length"]] -= 1
            kept.append(" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]))
        yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])


def find_runs(texts: DataFrame) -> DataFrame:
    """``doc, mark, runs`` for each text of ``texts`` (``doc``, ``mark``, ``words`` with one space between) that has
    runs: its maximal periodic stretches by start and period, each with its smallest period."""
    tiles = texts.select("doc", "mark", "words").mapInArrow(_cut, _TILE_ROW)
    spread = tiles.repartition("doc", "mark", "first", "start")
    fragments = spread.mapInArrow(_solve, "doc bigint, mark bigint, period bigint, start bigint, stop bigint")
    # The fragments of one document and period: a few for each of its boundaries at most.
    order = Window.partitionBy("doc", "mark", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = fragments.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    numbered = opened.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc", "mark", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    run = F.struct("start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    return joined.groupBy("doc", "mark").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of at least ``LEAST`` words that repeats with a period of at most half its length and
    that no neighbouring word extends. ``collapsed`` holds the words, one space between them, without
    those that lie beyond the first period of any run. NULL and empty texts have no words. NULL and
    repeated ids are kept, equal rows come back as often as they came, and other columns are ignored.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("mark"), "text")
    split = keyed.mapInArrow(_split, "doc bigint, mark bigint, repeats boolean, words string")
    folder = scratch_folder(spark, "repeating")
    split.where("repeats").drop("repeats").write.parquet(folder)
    repeating = spark.read.parquet(folder)
    runs = find_runs(repeating)
    none = F.from_json(F.lit("[]"), _RUNS)
    held = repeating.alias("t").join(runs.alias("r"), F.expr("t.doc <=> r.doc AND t.mark = r.mark"), "left").select(
        F.col("t.doc").alias("doc_id"), "words", F.coalesce("runs", none).alias("runs"))
    collapsed = held.mapInArrow(_collapse, f"doc_id bigint, runs {_RUNS}, collapsed string")
    return split.where("NOT repeats").select(F.col("doc").alias("doc_id"), none.alias("runs"), F.col("words").alias("collapsed")).union(collapsed)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of its runs, the longest one (ties: first start, smallest period) with its
    exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("top"), lines.alias("lines"), "collapsed")
    start, length, period = -F.col("top.start"), F.col("top.length"), -F.col("top.period")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
