"""Listing cleaning on hand-written listing text (made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from quarry.plans.listings import cleaning as L

RAW = "`Sub Category` string, Title string, Price string, Discount string, Rating string, Currency string"


def test_cleaning_edge_rows(spark):
    raw = spark.createDataFrame([
        ("Laptops", "Dell XPS 13", "$1,299.99", "No Discount", "Rated 4.5 of 5 from 12 reviews", "USD"),
        ("Laptops", "macbook Air", "$10.00through-$20.00", "After $30 OFF", "none", "USD"),
        ("Games", "$49.99 Switch game", "$100.00", "After $12.50 OFF", None, "USD"),
        ("Games", "Sony Pulse", "$100.00", None, "Rated 3 of 5", "USD"),
        ("Home Security Systems & Cameras", "Ring Doorbell", "$50.00", "Price valid now", "x", "USD"),
    ], RAW)
    rows = {r["title"]: r for r in L.clean_listings(raw).collect()}
    assert "Ring Doorbell" not in rows
    dell, mac, game, sony = rows["Dell XPS 13"], rows["macbook Air"], rows["$49.99 Switch game"], rows["Sony Pulse"]
    assert (dell["price"], dell["mrp"], dell["discount_given"], dell["discount_type"]) == (
        Decimal("1299.99"), Decimal("1299.99"), "No", "No Discount")
    assert (dell["average_rating"], dell["reviews_count"], dell["brandname"]) == (Decimal("4.50"), 12, "Dell")
    assert (mac["price"], mac["mrp"], mac["brandname"], mac["discount_type"]) == (
        Decimal("15.00"), Decimal("45.00"), "Apple", "Flat Discount Offers")
    assert (mac["average_rating"], mac["reviews_count"]) == (None, None)
    assert (game["mrp"], game["brandname"]) == (Decimal("1350.00"), "Nintendo")
    assert (sony["mrp"], sony["discount_given"], sony["discount_type"]) == (Decimal("127.00"), "Yes", "Special Discount")


def test_brand_summary_groups_ignoring_case(spark):
    raw = spark.createDataFrame([
        ("A", "SAMSUNG tv", "$10.00", "No Discount", "", "USD"),
        ("B", "Samsung phone", "$20.00", "No Discount", "", "USD"),
        ("B", "Bose qc", "$30.00", "No Discount", "", "USD"),
    ], RAW)
    got = {r["brandname"]: r for r in L.brand_summary(L.clean_listings(raw)).collect()}
    assert set(got) == {"SAMSUNG", "Bose"}
    s = got["SAMSUNG"]
    assert (s["listings"], s["mean_price"], s["stddev_price"], s["sub_categories"]) == (2, Decimal("15.00"), Decimal("5.00"), 2)
