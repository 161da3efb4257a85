"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from quarry.llm import search


def brute(docs, queries, top=10):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [split(t) for _, t in docs]
    texts, length, rows = sum(map(bool, bags)), sum(map(len, bags)), []
    for item, text in queries:
        scores = []
        for (doc, _), bag in zip(docs, bags):
            score = 0
            for term in set(split(text)) & set(bag):
                held, times = sum(term in b for b in bags), bag.count(term)
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * held + 1)))
                score += weight * ((1000000000 * times) // (1000 * times + 8 * (100 - 90 + (90 * len(bag) * texts) // length)))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        rows += [(item, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.mark.parametrize("terms", [8, 10**6])
def test_results_equal_scores_of_all_documents(spark, monkeypatch, terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", terms)
    rng = random.Random(11)
    words = ["The", "the", "of", "élan", "Über", "x1", "und", "42", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] + rng.choice(["", ",", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 400]))) for i in range(150)]
    docs += [(None, docs[3][1]), (900, docs[3][1]), (900, docs[3][1]), (901, None), (902, ""), (903, "-- \n")]
    queries = [(i, text(12)) for i in range(6)] + [(0, "the of"), (None, "w3"), (7, None), (8, "absent"), (9, "")]
    frame = lambda rows, key: spark.createDataFrame([(*r, "x", 1) for r in rows], f"{key} bigint, text string, score string, n int").repartition(3)
    got = [tuple(r) for r in search.rank_documents(frame(docs, "doc_id"), frame(queries, "item_id")).collect()]
    assert sorted(got, key=repr) == sorted(brute(docs, queries), key=repr)


@pytest.mark.parametrize("depth", [1, 3, 64])
def test_reading_stops_only_when_the_order_is_settled(monkeypatch, depth):
    monkeypatch.setattr(search, "_DEPTH", depth)
    rng = np.random.default_rng(depth)
    for _ in range(200):
        size, terms = int(rng.integers(1, 60)), 6
        held = [np.flatnonzero(rng.random(terms) < rng.choice([0.1, 0.5, 0.9])) for _ in range(size)]
        times = [rng.integers(1, 4, len(h)) for h in held]
        weights = rng.integers(0, 5, terms) * 1000
        pack = lambda arrays: [a.astype("<u4").tobytes() for a in arrays]
        lists = search.ImpactLists([20] * size, pack(held), pack(times), weights, 10, 200)
        query = np.arange(terms)[rng.random(terms) < 0.7]
        score = [sum(int(weights[t]) * (10**9 * int(n) // (1000 * int(n) + 8 * 100)) for t, n in zip(h, k) if t in query) for h, k in zip(held, times)]
        want = sorted((-s, i) for i, s in enumerate(score) if s > 0)[:5]
        assert lists.best(query, 5) == [(i, -s) for s, i in want]


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
