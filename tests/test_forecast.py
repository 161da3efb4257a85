"""Sales forecasts: accuracy on the past year, and no knowledge of the year they predict."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans.warehouse import jobs as W
from quarry.plans.warehouse.forecast import sales_forecast

FACT = "product_key bigint, order_date date, sales_amount int"


def test_past_year_beats_last_years_sales(spark, sf001):
    rows = W.sales_forecast(spark, sf001).collect()
    assert len(rows) == 24 * len({r["category"] for r in rows})
    assert all(r["forecast"] >= 0 and (r["actual"] is None) == (r["month"].year == 2026) for r in rows)
    fact, products, _ = W._star(spark, sf001)
    sold = fact.join(products, "product_key").where("category IS NOT NULL AND year(order_date) = 2024").groupBy(
        "category", F.month("order_date").alias("month")).agg(F.sum("sales_amount").alias("sales")).collect()
    before = {(r["category"], r["month"]): r["sales"] for r in sold}
    past = [r for r in rows if r["month"].year == 2025]
    naive = sum(abs(before.get((r["category"], r["month"].month), 0) - r["actual"]) for r in past)
    assert sum(abs(r["forecast"] - r["actual"]) for r in past) <= 0.8 * naive


def test_a_years_forecast_ignores_that_year(spark):
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "new")], "product_key bigint, category string")
    rows = [(1, dt.date(2022 + m // 12, m % 12 + 1, 5), 100 + 10 * m) for m in range(48)]
    rows += [(2, dt.date(2024, 3, 1), None), (3, dt.date(2024, 3, 1), 5), (1, None, 7), (1, dt.date(2026, 1, 1), 9), (4, dt.date(2025, 6, 1), 50)]
    run = lambda r: {(x["category"], x["month"]): (x["actual"], x["forecast"]) for x in sales_forecast(spark.createDataFrame(r, FACT), products, 2026).collect()}
    got = run(rows)
    assert {c for c, _ in got} == {"a", "b", "new"} and len(got) == 72
    # A straight line goes on as it was.
    assert got["a", dt.date(2025, 12, 1)] == (570, pytest.approx(570))
    assert got["a", dt.date(2026, 12, 1)][1] == pytest.approx(690, rel=0.01)
    assert got["b", dt.date(2025, 1, 1)] == (0, 0) and got["new", dt.date(2025, 6, 1)] == (50, 0)
    changed = run([(k, d, s * 9 if s and d and d.year == 2025 else s) for k, d, s in rows])
    assert all(changed[k][1] == v[1] for k, v in got.items() if k[1].year == 2025)
    assert sales_forecast(spark.createDataFrame([], FACT), products, 2026).count() == 0
