"""Warehouse jobs: each takes a session and the folder holding the raw source tables
(``<name>.parquet``) and returns its result as a DataFrame."""

from __future__ import annotations

import datetime as dt
from functools import partial
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as Q
from quarry.operators.aggregate import numeric_summary, range_histogram
from quarry.operators.ranking import interpolated_quantiles
from quarry.operators.relational import first_rows, sample_rows
from quarry.plans.warehouse import customers as C
from quarry.plans.warehouse import gold as G
from quarry.plans.warehouse import insights as I
from quarry.plans.warehouse import layers as L
from quarry.plans.warehouse import reports as R
from quarry.plans.warehouse import silver as S
from quarry.plans.warehouse.forecast import sales_forecast as forecast_sales
from quarry.session import scratch_folder
from quarry.sources.files import full_refresh
from quarry.sources.tables import read_table

AS_OF = S.DEFAULT_AS_OF
SOURCES = list(L.BRONZE_SCHEMAS)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- silver -------------------------------------------------------------------------------

def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silver_customers(_raw(spark, data_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silver_products(_raw(spark, data_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silver_sales(_raw(spark, data_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF.date()) -> DataFrame:
    return S.silver_demographics(_raw(spark, data_dir, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.silver_locations(_raw(spark, data_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.silver_categories(_raw(spark, data_dir, "erp_px_cat_g1v2"), as_of)


def _customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.customer_rows(
        silver_customers(spark, data_dir), silver_demographics(spark, data_dir), silver_locations(spark, data_dir)
    )


def _current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.current_product_rows(silver_products(spark, data_dir), silver_categories(spark, data_dir))


# ---- gold (materialised) ------------------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Builds the customer dimension and replaces the gold table at ``out`` (a new folder if None)."""
    path = out or scratch_folder(spark, "gold-dim_customers")
    dim = G.dim_customers(
        silver_customers(spark, data_dir), silver_demographics(spark, data_dir), silver_locations(spark, data_dir)
    )
    full_refresh(dim, path)
    return spark.read.parquet(path)


def dim_products(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or scratch_folder(spark, "gold-dim_products")
    full_refresh(G.dim_products(silver_products(spark, data_dir), silver_categories(spark, data_dir)), path)
    return spark.read.parquet(path)


def _star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sales fact over written dimensions, which fix the surrogate keys; its rows are made as they are read."""
    root = scratch_folder(spark, "gold")
    dim_p = dim_products(spark, data_dir, f"{root}/dim_products")
    dim_c = dim_customers(spark, data_dir, f"{root}/dim_customers")
    return G.fact_sales(silver_sales(spark, data_dir), dim_p, dim_c), dim_p, dim_c


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir)[0]


# ---- star-schema reports ------------------------------------------------------------------

def sales_by_category_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's flagship report: total sales by product category and customer country."""
    products = _current_products(spark, data_dir).select("product_number", "category")
    customers = _customer_rows(spark, data_dir).select("customer_id", "country")
    return R.sales_by_category_country(silver_sales(spark, data_dir), products, customers)


def sales_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _current_products(spark, data_dir).select("product_number")
    customers = _customer_rows(spark, data_dir).select("customer_id", "country", "gender", "marital_status")
    return R.sales_by_customer_profile(silver_sales(spark, data_dir), products, customers)


def yearly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per order year and category: the trend view of the warehouse's analytics goals."""
    products = _current_products(spark, data_dir).select("product_number", "category")
    customers = _customer_rows(spark, data_dir).select("customer_id")
    return R.yearly_sales_trend(silver_sales(spark, data_dir), products, customers)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _customer_rows(spark, data_dir).select("customer_id")
    return R.sales_by_product(silver_sales(spark, data_dir), dim_products(spark, data_dir), customers)


def best_selling_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest sales, on a tie those with the smaller key."""
    return first_rows(sales_by_product(spark, data_dir).where("product_key IS NOT NULL"), n, [F.desc_nulls_last("total_sales"), F.col("product_key")])


def monthly_category_sales(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    # The raw number of a date lets the scan skip other months.
    first = (year * 100 + month) * 100
    lines = _raw(spark, data_dir, "crm_sales_details").where(F.col("sls_order_dt").between(first + 1, first + 31))
    products = _current_products(spark, data_dir).select("product_number", "category")
    return R.monthly_category_sales(S.silver_sales(lines), products, _customer_rows(spark, data_dir).select("customer_id"), year, month)


# ---- customer and product insights --------------------------------------------------------

def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.product_lifecycle(silver_products(spark, data_dir), silver_sales(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.products_bought_together(_raw(spark, data_dir, "crm_sales_details"))


def customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF.date()) -> DataFrame:
    fact, _, dim_c = _star(spark, data_dir)
    return I.customer_segments(fact, dim_c, as_of)


def customer_360(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF.date()) -> DataFrame:
    fact, dim_p, dim_c = _star(spark, data_dir)
    return C.customer_360(fact, dim_c, dim_p, as_of)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_history(_raw(spark, data_dir, "crm_cust_info"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_retention(silver_sales(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str, year: int = AS_OF.year) -> DataFrame:
    fact, dim_p, _ = _star(spark, data_dir)
    return forecast_sales(fact, dim_p, year)


# ---- checks -------------------------------------------------------------------------------

def customer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_key(_raw(spark, data_dir, "crm_cust_info"), ["cst_id"]).select("cst_id", F.col("row_count").cast("bigint"))


def customer_number_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer rows whose customer number is not two letters and a whole number."""
    numbered = _raw(spark, data_dir, "crm_cust_info").select("cst_id", "cst_key", F.substring("cst_key", 3, 100).alias("digits"))
    return Q.check_cast_roundtrip(numbered, "digits", "bigint").select("cst_id", "cst_key")


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_int_dates(_raw(spark, data_dir, "crm_sales_details"), "sls_order_dt")


def sales_date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_date_order(silver_sales(spark, data_dir), [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def sales_amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_amounts(silver_sales(spark, data_dir), "sls_sales", "sls_quantity", "sls_price")


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_orphans(fact_sales(spark, data_dir), ["product_key", "customer_key"])


def customer_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _customer_rows(spark, data_dir)
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).where("row_count > 1")


def gender_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _customer_rows(spark, data_dir)
    return rows.select(
        F.col("_crm_gender").alias("crm_gender"), F.col("_erp_gender").alias("erp_gender"), "gender"
    ).distinct()


def name_whitespace_check(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "crm_cust_info")
    return Q.check_whitespace(raw, ["cst_firstname", "cst_lastname"], carry=["cst_id", "cst_key"])


# Low-cardinality code columns of the warehouse sources, reviewed by ``code_domains``.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "crm_prd_info": ["prd_line"],
}


def code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_domains({t: (_raw(spark, data_dir, t), cols) for t, cols in CODE_COLUMNS.items()})


def birthdate_range_violations(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF.date()) -> DataFrame:
    return Q.check_date_range(silver_demographics(spark, data_dir, as_of), "bdate", dt.date(1924, 1, 1), as_of)


def product_cost_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_non_negative(_raw(spark, data_dir, "crm_prd_info"), "prd_cost").select("prd_id", "prd_key", "prd_cost")


def product_date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "crm_prd_info")
    return Q.check_date_order(raw, [("prd_start_dt", "prd_end_dt")]).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def sales_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.count_duplicate_rows(_raw(spark, data_dir, "crm_sales_details"))


# ---- exploration of the sales lines --------------------------------------------------------

def order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order number: its product numbers sorted and joined by ', ', and its line count."""
    raw = _raw(spark, data_dir, "crm_sales_details")
    listed = raw.groupBy("sls_ord_num").agg(
        F.array_sort(F.collect_list("sls_prd_key")).alias("_keys"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    return listed.select(
        "sls_ord_num",
        F.when(F.size("_keys") > 0, F.array_join("_keys", ", ")).alias("products"),
        "lines",
    )


def customer_name_search(spark: SparkSession, data_dir: str, patterns: Sequence[str] = ("%ren%", "ka%")) -> DataFrame:
    """Raw customer rows whose last name matches any wildcard pattern, ignoring case."""
    raw = _raw(spark, data_dir, "crm_cust_info")
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col("cst_lastname").ilike(p)
    return raw.where(cond)


def sample_customers(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    return sample_rows(silver_customers(spark, data_dir), n, "cst_id", seed)


def approx_distinct_sales_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, customers and products by HyperLogLog++ (1% relative error target)."""
    raw = _raw(spark, data_dir, "crm_sales_details")
    return raw.agg(
        F.approx_count_distinct("sls_ord_num", 0.01).cast("bigint").alias("orders"),
        F.approx_count_distinct("sls_cust_id", 0.01).cast("bigint").alias("customers"),
        F.approx_count_distinct("sls_prd_key", 0.01).cast("bigint").alias("products"),
    )


def sales_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = numeric_summary(silver_sales(spark, data_dir), ["sls_sales", "sls_quantity", "sls_price"])
    return out.select(
        "column_name",
        F.col("minimum").cast("bigint"),
        F.col("maximum").cast("bigint"),
        "mean",
        "stddev_pop",
        "stddev_samp",
    )


def sales_amount_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Cleaned lines whose total lies beyond ``k`` interquartile ranges outside the quartiles."""
    sales = silver_sales(spark, data_dir)
    quartiles = interpolated_quantiles(sales, "sls_sales", [0.25, 0.75]).collect()
    if not quartiles:
        return sales.limit(0)
    q = {round(r["q"], 2): r["quantile"] for r in quartiles}
    iqr = q[0.75] - q[0.25]
    lo, hi = q[0.25] - k * iqr, q[0.75] + k * iqr
    return sales.where((F.col("sls_sales") < F.lit(lo)) | (F.col("sls_sales") > F.lit(hi)))


# Unit-price ranges of the text chart: (label, low, high), bounds inclusive; anything else is '>6K'.
PRICE_RANGES = [("0-0.5K", 0, 500), ("0.5K- 1.5K", 501, 1500), ("1.5K- 3K", 1501, 3000), ("3K- 6K", 3001, 6000)]


def sales_price_ranges(spark: SparkSession, data_dir: str, per_mark: int = 5) -> DataFrame:
    return range_histogram(silver_sales(spark, data_dir), "sls_price", PRICE_RANGES, ">6K", per_mark).select(
        "bucket", "lines", "bar"
    )


# ---- layer loads --------------------------------------------------------------------------

def _source_paths(data_dir: str) -> dict[str, str]:
    return {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in SOURCES}


def load_bronze(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    root = out or scratch_folder(spark, "bronze")
    return L.load_bronze(spark, _source_paths(data_dir), root, fmt="parquet")


def load_silver(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, out: str | None = None) -> DataFrame:
    """Bronze is read from the delivered tables with their declared schemas, then silver is rebuilt."""
    bronze = {
        name: partial(L.read_source, spark, path, L.BRONZE_SCHEMAS[name], "parquet") for name, path in _source_paths(data_dir).items()
    }
    return L.load_silver(spark, bronze, out or scratch_folder(spark, "silver"), as_of)


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, root: str | None = None) -> DataFrame:
    return L.warehouse_refresh(spark, _source_paths(data_dir), root or scratch_folder(spark, "warehouse"), as_of, "parquet")


def publish_warehouse(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild the three layers and publish them under their names; lists what can be read by name."""
    return L.publish_warehouse(spark, _source_paths(data_dir), root or scratch_folder(spark, "warehouse"), as_of, "parquet")


def warehouse_audit(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The nineteen checks over freshly built silver and gold tables, one count per check.

    Each silver table and dimension is cleaned and written once; a check then reads its own columns.
    """
    root = scratch_folder(spark, "audit")
    load_silver(spark, data_dir, as_of, root)
    silver = L.read_layer(spark, root, S.SILVER_BUILDERS)
    gold = {
        "dim_customers": G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
    }
    for name, frame in gold.items():
        full_refresh(frame, f"{root}/{name}")
    gold = L.read_layer(spark, root, gold)
    gold["fact_sales"] = G.fact_sales(silver["crm_sales_details"], gold["dim_products"], gold["dim_customers"])
    checks = L.audit_checks(_raw(spark, data_dir, "crm_sales_details"), silver, gold, as_of.date())
    return L.audit_report(checks)
