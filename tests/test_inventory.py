"""Inventory jobs against SQL restatements and row-at-a-time models of the write actions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans.inventory import history as H
from quarry.plans.inventory import jobs as J
from quarry.plans.inventory import sql as SQL
from quarry.plans.inventory import writes as W
from tests.conftest import assert_same_rows, duck_query

PAIRS = [
    ("movement_value", SQL.MOVEMENT_VALUE),
    ("restock_gap", SQL.RESTOCK_GAP),
    ("inventory_kpis", SQL.INVENTORY_KPIS),
    ("stock_by_supplier", SQL.STOCK_BY_SUPPLIER),
    ("needs_reorder", SQL.NEEDS_REORDER),
    ("supplier_contacts", SQL.SUPPLIER_CONTACTS),
    ("product_history", SQL.PRODUCT_HISTORY),
    ("reorder_list", SQL.REORDER_LIST),
    ("price_percent_ranks", SQL.PRICE_PERCENT_RANKS),
    ("price_at_percent_rank", SQL.PRICE_AT_PERCENT_RANK),
    ("price_stock_moments", SQL.PRICE_STOCK_MOMENTS),
    ("category_covariance", SQL.CATEGORY_COVARIANCE),
    ("category_price_summary", SQL.CATEGORY_PRICE_SUMMARY),
    ("suppliers_per_category", SQL.SUPPLIERS_PER_CATEGORY),
    ("lookup_lists", SQL.LOOKUP_LISTS),
    ("stock_balance_check", SQL.STOCK_BALANCE_CHECK),
    ("stock_level_history", SQL.STOCK_LEVEL_HISTORY),
    ("reorder_lead_time", SQL.REORDER_LEAD_TIME),
    ("reorder_deadlines", SQL.REORDER_DEADLINES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    got = getattr(J, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_query(data_dir, sql))


def test_history_is_newest_first_per_product(spark, sf001):
    rows = J.product_history(spark, sf001).select("product_id", "record_date").collect()
    keys = [(r[0], -r[1].timestamp()) for r in rows]
    assert keys == sorted(keys)


def test_percent_rank_lookup_edge_rows(spark):
    products = spark.createDataFrame(
        [(i, p) for i, p in enumerate(["10.00", "20.00", "20.00", "30.00", "40.00"])], "product_id bigint, price string"
    ).select("product_id", F.col("price").cast("decimal(10,2)").alias("price"))
    from quarry.plans.inventory.reads import price_at_percent_rank

    got = {float(r["p"]): (None if r["price"] is None else float(r["price"])) for r in price_at_percent_rank(products).collect()}
    assert got == {0.25: 20.0, 0.5: None, 0.75: 30.0}


def _brute_constraints(tables):
    out = Counter()
    rows = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    for name, recs in rows.items():
        id_col = tables[name].columns[0]
        ids = Counter(r[id_col] for r in recs)
        for r in recs:
            rid = r[id_col]
            if rid is None or ids[rid] > 1:
                out[(name, rid, "primary_key", id_col)] += 1
            for c, v in r.items():
                if v is None and not (name == "suppliers" and c == "email"):
                    out[(name, rid, "not_null", c)] += 1
                if c in ("price", "stock_quantity", "reorder_level", "reorder_quantity", "quantity_received") and v is not None and v < 0:
                    out[(name, rid, "non_negative", c)] += 1
            if name == "reorders" and r["status"] is not None and r["status"] not in ("Ordered", "Pending", "Received"):
                out[(name, rid, "allowed", "status")] += 1
            if name == "stock_entries" and r["change_type"] is not None and r["change_type"] not in ("Sale", "Restock", "Adjustment"):
                out[(name, rid, "allowed", "change_type")] += 1
    product_ids = {r["product_id"] for r in rows["products"]}
    supplier_ids = {r["supplier_id"] for r in rows["suppliers"]}
    for child, col, keys in [("reorders", "product_id", product_ids), ("shipments", "product_id", product_ids),
                             ("stock_entries", "product_id", product_ids), ("products", "supplier_id", supplier_ids),
                             ("shipments", "supplier_id", supplier_ids)]:
        id_col = tables[child].columns[0]
        for r in rows[child]:
            if r[col] is not None and r[col] not in keys:
                out[(child, r[id_col], "foreign_key", col)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constraints_match_row_by_row_check(spark, data_root, folder):
    tables = W.read_inventory(spark, f"{data_root}/{folder}")
    got = Counter(tuple(r) for r in W.inventory_constraints(tables).collect())
    assert got == _brute_constraints(tables)


def test_constraints_flag_planted_defects(spark):
    # Small made-up tables with one defect of each kind.
    products = spark.createDataFrame(
        [(1, "a", "c", -1.0, 5, 1, 1), (1, "b", "c", 2.0, 5, 1, 9), (None, None, "c", 1.0, 1, 1, 1)],
        "product_id bigint, product_name string, category string, price double, stock_quantity bigint, "
        "reorder_level bigint, supplier_id bigint").withColumn("price", F.col("price").cast("decimal(10,2)"))
    suppliers = spark.createDataFrame([(1, "s", "c", None, "p", "a")], W.INVENTORY_SCHEMAS["suppliers"])
    reorders = spark.createDataFrame([(1, 7, 5, dt.date(2025, 1, 1), "ordered")], W.INVENTORY_SCHEMAS["reorders"])
    shipments = spark.createDataFrame([], W.INVENTORY_SCHEMAS["shipments"])
    entries = spark.createDataFrame([(1, 1, 3, "Adjustment", dt.date(2025, 1, 1)), (2, 1, 3, "sale", dt.date(2025, 1, 1))], W.INVENTORY_SCHEMAS["stock_entries"])
    tables = {"products": products, "suppliers": suppliers, "reorders": reorders, "shipments": shipments,
              "stock_entries": entries}
    got = Counter((r[0], r[2], r[3]) for r in W.inventory_constraints(tables).collect())
    assert got[("products", "primary_key", "product_id")] == 3
    assert got[("products", "non_negative", "price")] == 1
    assert got[("products", "foreign_key", "supplier_id")] == 1
    assert got[("products", "not_null", "product_name")] == 1
    assert got[("reorders", "allowed", "status")] == 1
    assert got[("reorders", "foreign_key", "product_id")] == 1
    assert got[("stock_entries", "allowed", "change_type")] == 1
    assert ("suppliers", "not_null", "email") not in got


def test_receive_reorders_matches_row_model(spark, sf0001):
    tables = W.read_inventory(spark, sf0001)
    out = tempfile.mkdtemp(prefix="quarry-receive-")
    result = W.receive_open_reorders(tables, f"{out}/run", dt.date(2026, 1, 1)).collect()
    products = {r["product_id"]: r.asDict() for r in tables["products"].collect()}
    reorders = sorted(tables["reorders"].collect(), key=lambda r: r["reorder_id"])
    next_ship = max(r["shipment_id"] for r in tables["shipments"].collect()) + 1
    next_entry = max(r["entry_id"] for r in tables["stock_entries"].collect()) + 1
    expected, stock = [], {k: v["stock_quantity"] for k, v in products.items()}
    for r in reorders:
        if r["status"] is None or r["status"].strip().upper() not in ("ORDERED", "PENDING"):
            continue
        if r["product_id"] in products:
            expected.append((r["reorder_id"], r["product_id"], r["reorder_quantity"], "received",
                             products[r["product_id"]]["supplier_id"], next_ship, next_entry))
            stock[r["product_id"]] += r["reorder_quantity"]
            next_ship += 1
            next_entry += 1
        else:
            expected.append((r["reorder_id"], r["product_id"], r["reorder_quantity"], "rejected: unknown product",
                             None, None, None))
    assert [tuple(r) for r in result] == expected
    new_stock = {r["product_id"]: r["stock_quantity"] for r in spark.read.parquet(f"{out}/run/products").collect()}
    assert new_stock == stock
    ships = spark.read.parquet(f"{out}/run/shipments")
    assert ships.count() == tables["shipments"].count() + sum(1 for e in expected if e[3] == "received")
    statuses = {r["reorder_id"]: r["status"] for r in spark.read.parquet(f"{out}/run/reorders").collect()}
    assert all(statuses[e[0]] == "Received" for e in expected if e[3] == "received")


def test_import_refuses_existing_tables(spark, sf0001):
    target = tempfile.mkdtemp(prefix="quarry-import-") + "/tables"
    log = {r["table_name"]: r["rows_loaded"] for r in J.import_inventory(spark, sf0001, target).collect()}
    assert log["products"] == spark.read.parquet(f"{sf0001}/products.parquet").count()
    with pytest.raises(Exception):
        J.import_inventory(spark, sf0001, target)
    assert spark.read.parquet(f"{target}/products").count() == log["products"]


def test_directory_lists(spark, sf0001):
    from quarry.plans.inventory.reads import inventory_directory

    tables = W.read_inventory(spark, sf0001)
    cats = [r[0] for r in inventory_directory(tables, "categories").collect()]
    assert cats == sorted(set(r["category"] for r in tables["products"].collect()))
    names = [r["product_name"] for r in inventory_directory(tables, "products").collect()]
    assert names == sorted(names)
    with pytest.raises(ValueError):
        inventory_directory(tables, "nothing")


def test_moments_worksheet_and_standard_modes(spark):
    from quarry.plans.inventory.reads import price_stock_moments

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "price double, stock_quantity double")
    ws = price_stock_moments(df).first()
    std = price_stock_moments(df, mode="standard").first()
    # Worksheet form: covariance 1.0 over n-1, then divided by population deviations (2/3 each).
    assert ws["covariance"] == 1.0 and ws["correlation"] == 1.5 and ws["slope"] == 1.0
    assert std["covariance"] == 1.0 and abs(std["correlation"] - 1.0) < 1e-12 and std["slope"] == 1.0


def test_stock_history_starts_from_the_count_and_takes_late_entries_on_their_day(spark):
    day = lambda d: dt.date(2025, 3, d)
    products = spark.createDataFrame([(1, 5), (2, 0)], "product_id bigint, reorder_level bigint")
    opening = spark.createDataFrame([(1, 10, day(2))], "product_id bigint, opening_quantity bigint, opening_date date")
    entries = [(1, -9, day(1)), (1, -4, day(5)), (1, -2, day(3)), (1, 1, day(3)), (2, -1, day(1)), (3, 5, day(1))]
    got = H.stock_level_history(products, opening, spark.createDataFrame(entries, "product_id bigint, change_quantity bigint, entry_date date"))
    assert sorted(map(tuple, got.collect())) == [(1, day(3), -1, 9, False), (1, day(5), -4, 5, True), (2, day(1), -1, -1, True)]


def test_reorders_meet_the_earliest_later_shipment(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(40))
    reorders = [(i, rng.randrange(4), day(), rng.choice(["Received", " received", "Ordered", None])) for i in range(120)]
    shipments = [(i, rng.randrange(3), rng.randrange(5), day()) for i in range(60)]
    want = Counter()
    for _, product, asked, status in reorders:
        later = [(came, i, supplier) for i, p, supplier, came in shipments if p == product and came >= asked]
        if later and (status or "").strip().lower() == "received":
            came, i, supplier = min(later)
            want[product, asked, i, supplier, came] += 1
    got = H.reorder_matches(
        spark.createDataFrame(reorders, "reorder_id bigint, product_id bigint, reorder_date date, status string"),
        spark.createDataFrame(shipments, "shipment_id bigint, product_id bigint, supplier_id bigint, shipment_date date")).collect()
    assert Counter({(r[0], r[1], r[3], r[4], r[5]): r[2] for r in got}) == want
