"""Reports over the star schema, computed from the cleaned sales lines and the dimensions' rows.

Lines are summed by their natural keys before they meet a dimension: the line table is scanned once and
folded map-side, so a best-seller or busy customer is a few rows when it reaches a join, however large
the dimensions are. Results equal those over the fact table, fan-out included: a line stands for one
fact row for each pair of product and customer rows that its keys match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fact_rows(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``sales`` with ``_w``, the number of customer rows that each line matches (1 if none).

    Only customers with several rows are joined: few, as a customer has one row unless sources disagree.
    """
    several = customers.groupBy(F.col("customer_id").alias("_cid")).agg(F.count("*").alias("_n")).where("_n > 1")
    return sales.join(several, F.col("sls_cust_id") == F.col("_cid"), "left").withColumn("_w", F.coalesce("_n", F.lit(1)))


def sales_by_category_country(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales and line count by product category and customer country.

    ``sales`` are silver sales lines; ``products`` has product_number, category (current
    versions, one row per dimension row); ``customers`` has customer_id, country (one row per
    dimension row).
    """
    prod = products.select(F.col("product_number").alias("_pn"), "category")
    per_pair = sales.groupBy("sls_prd_key", "sls_cust_id").agg(F.sum("sls_sales").alias("_sales"), F.count("*").alias("_lines"))
    per_customer = per_pair.join(prod, F.col("sls_prd_key") == F.col("_pn"), "left").groupBy("category", "sls_cust_id").agg(
        F.sum("_sales").alias("_sales"), F.sum("_lines").alias("_lines"))
    cust = customers.select(F.col("customer_id").alias("_cid"), "country")
    joined = per_customer.join(cust, F.col("sls_cust_id") == F.col("_cid"), "left")
    return joined.groupBy("category", "country").agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum("_lines").cast("bigint").alias("order_lines"),
    )


def sales_by_customer_profile(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Total sales, distinct customers and lines by customer country, gender and marital status.

    ``products`` holds one row per product dimension row (product_number); a line matching k
    product rows stands for k fact rows, so it is weighted by k (1 when unmatched).
    ``customers`` holds one row per customer dimension row (customer_id, country, gender,
    marital_status). Lines are folded per customer id first; each dimension row a customer id
    matches is one distinct customer of its profile group.
    """
    weights = products.groupBy(F.col("product_number").alias("_pn")).agg(F.count(F.lit(1)).alias("_w"))
    per_pair = sales.groupBy("sls_prd_key", "sls_cust_id").agg(F.sum("sls_sales").alias("_sales"), F.count("*").alias("_lines"))
    w = F.coalesce(F.col("_w"), F.lit(1))
    per_customer = per_pair.join(weights, F.col("sls_prd_key") == F.col("_pn"), "left").groupBy("sls_cust_id").agg(
        F.sum(F.col("_sales") * w).alias("_sales"), F.sum(F.col("_lines") * w).alias("_lines"))
    cust = customers.select(F.col("customer_id").alias("_cid"), "country", "gender", "marital_status")
    joined = per_customer.join(cust, F.col("sls_cust_id") == F.col("_cid"), "left")
    return joined.groupBy("country", "gender", "marital_status").agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.count_if(F.col("_cid").isNotNull()).cast("bigint").alias("customers"),
        F.sum("_lines").cast("bigint").alias("order_lines"),
    )


def sales_by_product(sales: DataFrame, dim_products_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product key (NULL = unmatched lines): total sales, quantity and distinct orders.

    ``customers`` has one row per customer dimension row (customer_id).
    """
    per_order = _fact_rows(sales, customers).groupBy("sls_prd_key", "sls_ord_num").agg(
        F.sum(F.col("sls_sales") * F.col("_w")).alias("_sales"), F.sum(F.col("sls_quantity") * F.col("_w")).alias("_quantity"))
    names = ["product_key", "product_number", "product_name", "category"]
    prod = dim_products_df.select(*names)
    matches = F.col("sls_prd_key") == F.col("product_number")
    # Lines of one product number hold each order once by now; only lines of unknown products can share orders.
    sold = per_order.groupBy("sls_prd_key").agg(
        F.sum("_sales").alias("_sales"), F.sum("_quantity").alias("_quantity"), F.count("sls_ord_num").alias("_orders"))
    known = sold.join(prod, matches).groupBy(*names).agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.max("_orders").cast("bigint").alias("orders"),
    )
    unknown = per_order.join(prod, matches, "left_anti").agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("sls_ord_num").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("_lines"),
    ).where("_lines > 0")
    nothing = [F.lit(None).cast(prod.schema[c].dataType).alias(c) for c in names]
    return known.unionByName(unknown.select(*nothing, "total_sales", "total_quantity", "orders"))


def _by_category(sales: DataFrame, products: DataFrame, customers: DataFrame, *by: str) -> DataFrame:
    """Sales total, fact rows and distinct orders per ``by`` columns of the lines and product category."""
    per_order = _fact_rows(sales, customers).groupBy(*by, "sls_prd_key", "sls_ord_num").agg(
        F.sum(F.col("sls_sales") * F.col("_w")).alias("_sales"), F.sum("_w").alias("_lines"))
    prod = products.select(F.col("product_number").alias("_pn"), "category")
    return per_order.join(prod, F.col("sls_prd_key") == F.col("_pn"), "left").groupBy(*by, "category").agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum("_lines").cast("bigint").alias("order_lines"),
        F.count_distinct("sls_ord_num").cast("bigint").alias("orders"),
    )


def monthly_category_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, year: int, month: int) -> DataFrame:
    """Sales total, lines and distinct orders per category for one calendar month of order dates."""
    first = dt.date(year, month, 1)
    after = dt.date(year + (month == 12), month % 12 + 1, 1)
    in_month = sales.where((F.col("sls_order_dt") >= F.lit(first)) & (F.col("sls_order_dt") < F.lit(after)))
    return _by_category(in_month, products, customers)


def yearly_sales_trend(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order year and product category: total sales, lines and distinct orders over the fact rows.

    Lines without an order date form the NULL year.
    """
    return _by_category(sales.withColumn("order_year", F.year("sls_order_dt")), products, customers, "order_year")
