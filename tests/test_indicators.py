"""Paged JSON parsing and the indicator jobs on hand-written pages (made up for the tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quarry.plans.indicators import panel as P
from quarry.sources.paged_json import fetch_pages, page_records


def _pages(spark, rows):
    return spark.createDataFrame(rows, "key string, page int, status int, body string")


def test_one_element_body_has_no_records(spark):
    pages = _pages(spark, [
        ("catalog", 1, 200, json.dumps([{"page": 1, "pages": 2}, [{"id": "A", "name": "a"}, {"id": "B", "name": "b"}]])),
        ("catalog", 2, 200, json.dumps([{"page": 2, "pages": 2}])),
        ("catalog", 3, 500, None),
    ])
    got = sorted(tuple(r) for r in P.indicator_catalog(pages).collect())
    assert got == [("A", "a"), ("B", "b")]


def test_fetch_reads_page_count_and_every_page(spark):
    calls = {"k1": 3, "k2": 1}

    def fetch(key, page):
        total = calls.get(key)
        if total is None or page > total:
            return 404, None
        return 200, json.dumps([{"page": page, "pages": total}, [{"id": f"{key}-{page}", "name": "x"}]])

    keys = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "key string")
    got = fetch_pages(keys, fetch, parallelism=2, pause=0.0).collect()
    assert sorted((r["key"], r["page"], r["status"]) for r in got) == [
        ("k1", 1, 200), ("k1", 2, 200), ("k1", 3, 200), ("k2", 1, 200), ("k3", 1, 404)]
    ids = sorted(r["id"] for r in page_records(spark.createDataFrame(got), P.CATALOG_RECORD).collect())
    assert ids == ["k1-1", "k1-2", "k1-3", "k2-1"]


def test_observations_filter_years_and_join_countries(spark):
    obs = [{"country": {"id": "AA", "value": "Aland"}, "indicator": {"id": "SP.DYN.LE00.IN", "value": "Life"},
            "date": str(y), "value": float(y - 2000)} for y in (2015, 2016, 2017)]
    obs.append({"country": {"id": "ZZ", "value": "Nowhere"}, "indicator": {"id": "SP.DYN.LE00.IN", "value": "Life"},
                "date": "2017", "value": None})
    countries = [{"id": "ALA", "iso2Code": "AA", "name": "Aland", "region": {"value": "Europe"},
                  "adminregion": {"value": ""}, "incomeLevel": {"value": "High"}, "lendingType": {"value": "IBRD"},
                  "capitalCity": "M"}]
    pages = _pages(spark, [("obs", 1, 200, json.dumps([{"pages": 1}, obs])),
                           ("countries", 1, 200, json.dumps([{"pages": 1}, countries]))])
    dim = P.country_dimension(pages.where(F.col("key") == "countries"))
    assert dim.columns == ["id", "country_id", "name", "region", "incomeLevel", "lendingType"]
    out = P.indicator_observations(pages.where(F.col("key") == "obs"), dim).collect()
    assert sorted((r["year"], r["value"], r["category"]) for r in out) == [
        (2016, 16.0, "health_indicators"), (2017, 17.0, "health_indicators")]


def test_relationships_match_numpy(spark):
    import numpy as np

    rows = []
    for c in range(6):
        for y in (2016, 2017, 2018):
            a = float(c * 3 + y - 2016)
            rows.append(("health_indicators", f"C{c}", y, "A", a))
            rows.append(("health_indicators", f"C{c}", y, "B", 2 * a + (c % 2)))
            if c != 0:
                rows.append(("health_indicators", f"C{c}", y, "C", float((c * y) % 7)))
    obs = spark.createDataFrame(rows, "category string, country_value string, year int, indicator_name string, value double")
    got = {(r["indicator_a"], r["indicator_b"]): r for r in P.indicator_relationships(obs).collect()}
    a = np.array([float(c * 3 + y) for c in range(6) for y in range(3)])
    b = np.array([2 * (c * 3 + y) + (c % 2) for c in range(6) for y in range(3)], dtype=float)
    slope, intercept = np.polyfit(a, b, 1)
    ab = got[("A", "B")]
    assert ab["n"] == 18
    assert abs(ab["r"] - np.corrcoef(a, b)[0, 1]) < 1e-12
    assert abs(ab["slope"] - slope) < 1e-9 and abs(ab["intercept"] - intercept) < 1e-9
    assert got[("A", "C")]["n"] == 15
