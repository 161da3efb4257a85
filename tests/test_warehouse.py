"""Warehouse jobs against their SQL restatements, plus hand-worked edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans.warehouse import jobs as W
from quarry.plans.warehouse import reports as R
from quarry.plans.warehouse import silver as S
from quarry.plans.warehouse import sql as SQL
from tests.conftest import assert_same_rows, duck_query

PAIRS = [
    ("silver_customers", SQL.SILVER_CUSTOMERS),
    ("silver_products", SQL.SILVER_PRODUCTS),
    ("silver_sales", SQL.SILVER_SALES),
    ("silver_demographics", SQL.SILVER_DEMOGRAPHICS),
    ("silver_locations", SQL.SILVER_LOCATIONS),
    ("silver_categories", SQL.SILVER_CATEGORIES),
    ("dim_customers", SQL.DIM_CUSTOMERS),
    ("dim_products", SQL.DIM_PRODUCTS),
    ("fact_sales", SQL.FACT_SALES),
    ("sales_by_category_country", SQL.SALES_BY_CATEGORY_COUNTRY),
    ("sales_by_customer_profile", SQL.SALES_BY_CUSTOMER_PROFILE),
    ("sales_by_product", SQL.SALES_BY_PRODUCT),
    ("monthly_category_sales", SQL.MONTHLY_CATEGORY_SALES),
    ("fact_orphans", SQL.FACT_ORPHANS),
    ("customer_join_fanout", SQL.CUSTOMER_JOIN_FANOUT),
    ("gender_source_conflicts", SQL.GENDER_SOURCE_CONFLICTS),
    ("customer_key_violations", SQL.CUSTOMER_KEY_VIOLATIONS),
    ("invalid_order_dates", SQL.INVALID_ORDER_DATES),
    ("sales_date_order_violations", SQL.SALES_DATE_ORDER_VIOLATIONS),
    ("sales_amount_violations", SQL.SALES_AMOUNT_VIOLATIONS),
    ("name_whitespace_check", SQL.NAME_WHITESPACE_CHECK),
    ("code_domains", SQL.CODE_DOMAINS),
    ("birthdate_range_violations", SQL.BIRTHDATE_RANGE_VIOLATIONS),
    ("product_cost_violations", SQL.PRODUCT_COST_VIOLATIONS),
    ("product_date_order_violations", SQL.PRODUCT_DATE_ORDER_VIOLATIONS),
    ("sales_duplicate_lines", SQL.SALES_DUPLICATE_LINES),
    ("order_product_lists", SQL.ORDER_PRODUCT_LISTS),
    ("customer_name_search", SQL.CUSTOMER_NAME_SEARCH),
    ("sales_numeric_summary", SQL.SALES_NUMERIC_SUMMARY),
    ("sales_amount_outliers", SQL.SALES_AMOUNT_OUTLIERS),
    ("sales_price_ranges", SQL.SALES_PRICE_RANGES),
    ("yearly_sales_trend", SQL.YEARLY_SALES_TREND),
    ("product_lifecycle", SQL.PRODUCT_LIFECYCLE),
    ("products_bought_together", SQL.PRODUCTS_BOUGHT_TOGETHER),
    ("customer_segments", SQL.CUSTOMER_SEGMENTS),
    ("best_selling_products", SQL.BEST_SELLING_PRODUCTS),
    ("customer_number_violations", SQL.CUSTOMER_NUMBER_VIOLATIONS),
    ("customer_360", SQL.CUSTOMER_360),
    ("customer_history", SQL.CUSTOMER_HISTORY),
    ("customer_retention", SQL.CUSTOMER_RETENTION),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    got = getattr(W, name)(spark, data_dir).collect()
    assert_same_rows(got, duck_query(data_dir, sql))


def test_int_dates_and_amount_repairs(spark):
    rows = [
        ("SO1", "P", 1, 20240229, 0, 5489, None, 2, 10),
        ("SO2", "P", 1, 20230231, 20240101, 20240101, 50, 2, None),
        ("SO3", "P", 1, None, None, None, 7, 2, None),
        ("SO4", "P", 1, 20240101, 20240101, 20240101, 50, 2, -10),
        ("SO5", "P", 1, 20240101, 20240101, 20240101, 50, 2, 0),
        ("SO6", "P", 1, 20240101, 20240101, 20240101, 50, 0, None),
    ]
    raw = spark.createDataFrame(
        rows,
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    out = {r["sls_ord_num"]: r for r in S.silver_sales(raw).collect()}
    assert out["SO1"]["sls_order_dt"] == dt.date(2024, 2, 29)
    assert out["SO1"]["sls_ship_dt"] is None and out["SO1"]["sls_due_dt"] is None
    assert out["SO2"]["sls_order_dt"] is None
    expected = {"SO1": (20, 10), "SO2": (50, 25), "SO3": (7, 3), "SO4": (20, 25), "SO5": (0, 25), "SO6": (50, None)}
    for key, (sales, price) in expected.items():
        assert (out[key]["sls_sales"], out[key]["sls_price"]) == (sales, price), key


def test_validity_end_is_day_before_next_start(spark):
    raw = spark.createDataFrame(
        [
            (1, "CP-TN-X1", "a", 1, "M ", dt.datetime(2020, 1, 1), None),
            (2, "CP-TN-X1", "a", None, "r", dt.datetime(2020, 3, 1), dt.datetime(2019, 1, 1)),
            (3, "CP-TN-X1", "a", 1, None, dt.datetime(2020, 3, 1), None),
        ],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    out = {r["prd_id"]: r for r in S.silver_products(raw).collect()}
    assert out[1]["prd_end_dt"] == dt.date(2020, 2, 29)
    assert out[2]["prd_end_dt"] is None and out[3]["prd_end_dt"] is None
    assert (out[1]["cat_id"], out[1]["prd_key"], out[1]["prd_line"]) == ("CP_TN", "X1", "Mountain")
    assert (out[2]["prd_cost"], out[2]["prd_line"], out[3]["prd_line"]) == (0, "Road", "n/a")


def test_newest_customer_row_wins_and_ties_break_on_names(spark):
    raw = spark.createDataFrame(
        [
            (1, "K1", " Ann", "Lee ", " s", "f", dt.date(2020, 1, 1)),
            (1, "K1", "Old", "Row", "M", "M", dt.date(2019, 1, 1)),
            (1, "K1", "Zed", "Row", "M", "M", None),
            (2, "K2", "B", "X", "m", None, None),
            (2, "K2", "A", "X", "m", None, None),
            (None, "K3", "N", "N", "S", "F", dt.date(2021, 1, 1)),
        ],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    out = {r["cst_id"]: r for r in S.silver_customers(raw).collect()}
    assert set(out) == {1, 2}
    assert (out[1]["cst_firstname"], out[1]["cst_lastname"], out[1]["cst_marital_status"], out[1]["cst_gndr"]) == (
        "Ann", "Lee", "Single", "Female")
    assert (out[2]["cst_firstname"], out[2]["cst_marital_status"], out[2]["cst_gndr"]) == ("A", "Married", "n/a")


def test_surrogate_keys_are_gap_free(spark, sf001):
    dim = W.dim_customers(spark, sf001)
    stats = dim.agg(F.min("customer_key"), F.max("customer_key"), F.count_distinct("customer_key"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_generic_building_blocks(spark):
    from quarry.functions.clean import prefer_source, replace_missing
    from quarry.operators.joins import attach_global_stats, not_in_join
    from quarry.operators.ranking import close_validity, latest_per_key
    from quarry.operators.relational import filter_rows

    df = spark.createDataFrame([(1, "a", 3), (1, "b", 5), (2, None, 1), (None, "z", 9)], "k bigint, s string, v int")
    latest = {r["k"]: r["s"] for r in latest_per_key(df, ["k"], [-F.col("v")]).collect()}
    assert latest == {1: "b", 2: None}
    assert [r[0] for r in df.select(replace_missing("s", fill="n/a")).collect()] == ["a", "b", "n/a", "z"]
    assert [r[0] for r in df.select(prefer_source(F.lit("n/a"), "s")).collect()] == ["a", "b", "n/a", "z"]
    centred = attach_global_stats(df, {"mean_v": F.avg("v")})
    assert {r["mean_v"] for r in centred.collect()} == {4.5}
    assert filter_rows(df, "v > :lo", {"lo": 2}).count() == 3
    versions = spark.createDataFrame([("x", dt.date(2020, 1, 1)), ("x", dt.date(2020, 3, 1))], "k string, start date")
    ends = sorted(r["end_date"] or dt.date.max for r in close_validity(versions, ["k"], "start").collect())
    assert ends == [dt.date(2020, 2, 29), dt.date.max]
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    one = spark.createDataFrame([(1,)], "k bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "k bigint")
    empty = spark.createDataFrame([], "k bigint")
    assert sorted(r[0] for r in not_in_join(left, one, "k", "k").collect()) == [2]
    assert not_in_join(left, with_null, "k", "k").count() == 0
    assert not_in_join(left, empty, "k", "k").count() == 3


def test_orders_of_unknown_products_count_once(spark):
    lines = [("o1", "p1", 1, 10, 1), ("o1", "p1", 1, 5, 1), ("o2", "p1", 1, 1, 1), ("o1", "x", 1, 2, 1), ("o1", "y", 1, 3, 1), ("o3", None, 1, 4, 1)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([(1, "p1", "n", "c"), (2, "p2", "n", "c")], "product_key bigint, product_number string, product_name string, category string")
    customers = spark.createDataFrame([(1,)], "customer_id int")
    got = {r["product_key"]: (r["total_sales"], r["total_quantity"], r["orders"]) for r in R.sales_by_product(sales, products, customers).collect()}
    assert got == {1: (16, 3, 2), None: (9, 3, 2)}
    assert R.sales_by_product(sales.where("sls_prd_key = 'p1'"), products, customers).count() == 1
