"""Gold star schema: customer and product dimensions with surrogate keys, and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import number_rows

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers enriched with ERP birth date, fallback gender and country, before numbering.

    Both lookups join on the same key, so the second join reuses the first one's partitioning.
    A customer with several matching ERP rows appears once per combination.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = customers.join(demo, F.col("cst_key") == F.col("_demo_cid"), "left").join(
        loc, F.col("cst_key") == F.col("_loc_cid"), "left"
    )
    gender = F.when(F.col("cst_gndr") != F.lit("n/a"), F.col("cst_gndr")).otherwise(F.coalesce("gen", F.lit("n/a")))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("_crm_gender"),
        F.col("gen").alias("_erp_gender"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by customer id, then country, gender, birth date (NULLs first)."""
    rows = customer_rows(customers, demographics, locations).drop("_crm_gender", "_erp_gender")
    order = [F.asc_nulls_first(c) for c in ("customer_id", "country", "gender", "birthdate")]
    keyed = number_rows(rows, order, "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def current_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open validity) with their category details, before numbering."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = products.where(F.col("prd_end_dt").isNull())
    joined = current.join(cats, F.col("cat_id") == F.col("_cat_id"), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product number, id, category, subcategory."""
    rows = current_product_rows(products, categories)
    order = [F.asc_nulls_first(c) for c in ("start_date", "product_number", "product_id", "category", "subcategory")]
    return number_rows(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, dim_products_df: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """Sales lines with natural keys swapped for surrogate keys; unmatched lines keep NULL keys.

    Spark broadcasts a dimension that it measures as small; against a larger one the lines are
    shuffled, and adaptive execution splits the partitions of hot products and customers.
    """
    prod = dim_products_df.select(F.col("product_number").alias("_pn"), "product_key")
    cust = dim_customers_df.select(F.col("customer_id").alias("_cid"), "customer_key")
    joined = sales.join(prod, F.col("sls_prd_key") == F.col("_pn"), "left").join(
        cust, F.col("sls_cust_id") == F.col("_cid"), "left"
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
