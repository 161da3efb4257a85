"""Periodic runs against all pairs of positions, for tiles of any size."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import periodic


def brute(words):
    """Maximal runs of at least 12 words and two periods, each with its smallest period."""
    runs, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= max(period, 12 - period):
                runs.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def invent(rng, n):
    """Invented word sequences with repeated stretches in repeated stretches."""
    words = [str(rng.randrange(rng.choice([2, 3, 50]))) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(n), rng.randint(1, n // 3)
        for i in range(start + period, min(n, start + rng.randint(1, 6) * period)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("tile", [64, 128, 1024, 8192])
def test_tiles_give_all_runs(tile):
    rng = random.Random(tile)
    for _ in range(60):
        words = invent(rng, rng.choice([12, 40, 150, 700]))
        codes = np.array([int(w) for w in words], np.int32)
        pieces = sorted({f for part in periodic.cut_tiles(codes, tile) for f in periodic.solve_tile(*part)})
        runs, last = [], None
        for period, start, stop in pieces:
            if last and last[0] == period and start <= last[2]:
                last[2] = max(last[2], stop)
            else:
                last = [period, start, stop]
                runs.append(last)
        assert sorted((a, b - a + p, p) for p, a, b in runs) == brute(words)


def test_runs_and_collapsed_text_of_every_row(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(invent(rng, rng.choice([3, 30, 300])))) for i in range(60)]
    rows += [(None, "go " * 40), (None, "go " * 40), (7, "a b c " * 9), (8, None), (9, ""), (10, " \n"), (11, " ".join(map(str, range(20_000))) + " x y" * 900)]
    want = []
    for doc, text in rows:
        words = (text or "").split()
        runs = brute(words) if len(words) < 2000 else [(20_000, 1800, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = max(((length, -start, -period) for start, length, period in runs), default=None)
        best = (-top[1], top[0], -top[2], 1000 * top[0] // -top[2]) if top else (None,) * 4
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want.append((doc, len(runs), *best, sha("".join(f"{a},{b},{p}\n" for a, b, p in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, start int, words string").repartition(4)
    assert sorted(map(tuple, periodic.report_runs(docs).collect()), key=repr) == sorted(want, key=repr)
    assert periodic.report_runs(docs.limit(0)).count() == 0
