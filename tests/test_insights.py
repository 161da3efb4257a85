"""Product lifecycles, shared baskets and validity ranges on small rows with hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking import close_validity
from quarry.plans.warehouse.insights import product_lifecycle, products_bought_together

VERSIONS = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_start_dt date, prd_end_dt date"
LINES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"


def test_lifecycle_gives_overlapping_versions_the_same_lines(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(60))
    versions = []
    for i in range(40):
        start, end = sorted([day(), day()])
        versions.append((i, rng.choice("ABC"), "n", 1, rng.choice([start] * 5 + [None]), rng.choice([end, None])))
    maybe = lambda v: rng.choice([v, v, v, None])
    lines = [(maybe(rng.choice("ABCD")), maybe(day()), maybe(5), maybe(2)) for _ in range(600)]
    total = lambda rows, c: sum(r[c] for r in rows if r[c] is not None) if any(r[c] is not None for r in rows) else None
    figures = lambda rows: (len(rows), total(rows, 2), total(rows, 3))
    fits = lambda v, r: None not in (r[0], r[1], v[4]) and v[1] == r[0] and v[4] <= r[1] <= (v[5] or dt.date.max)
    want = [(v[1], v[0], v[4], v[5], *figures([r for r in lines if fits(v, r)])) for v in versions]
    rest = [r for r in lines if not any(fits(v, r) for v in versions)]
    want += [(k, None, None, None, *figures([r for r in rest if r[0] == k])) for k in {r[0] for r in rest}]
    got = product_lifecycle(spark.createDataFrame(versions, VERSIONS), spark.createDataFrame(lines, LINES)).drop("product_name", "cost")
    assert Counter(map(tuple, got.collect())) == Counter(want)


@pytest.mark.parametrize("block", [3, 256])
def test_large_orders_give_every_pair_once(spark, block):
    rng = random.Random(5)
    lines = [("big", f"p{i:02}") for i in range(40)] * 2 + [(f"o{rng.randrange(30)}", f"p{rng.randrange(50):02}") for _ in range(90)]
    lines += [(None, "p01"), ("o1", None)]
    orders = {}
    for order, product in lines:
        if order and product:
            orders.setdefault(order, set()).add(product)
    single = Counter(p for basket in orders.values() for p in basket)
    pairs = Counter(pair for basket in orders.values() for pair in combinations(sorted(basket), 2))
    want = {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / single[a] / single[b])) for (a, b), n in pairs.items()}
    got = products_bought_together(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"), block).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_one_key_with_very_many_versions(spark):
    versions = spark.range(40_000).select(F.lit("k").alias("key"), F.col("id"), F.date_add(F.lit(dt.date(1990, 1, 1)), (F.col("id") / 4).cast("int")).alias("start"))
    closed = close_validity(versions.union(versions.limit(1).select(F.lit(None), F.lit(-1), "start")), ["key"], "start", "end")
    assert closed.where("end = start").count() == 39_996
    assert closed.where("end IS NULL").count() == 5
