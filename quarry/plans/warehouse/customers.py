"""Customers over time: complete profiles, the history of their master data, and how many come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.warehouse import silver

_PROFILE = {"cst_firstname": "first_name", "cst_lastname": "last_name", "cst_marital_status": "marital_status", "cst_gndr": "gender"}


def completed_years(birthdate: str, as_of: dt.date) -> Column:
    """Age in completed years on ``as_of``; NULL without a birth date."""
    birthday = F.month(birthdate) * 100 + F.dayofmonth(birthdate)
    return as_of.year - F.year(birthdate) - (birthday > as_of.month * 100 + as_of.day).cast("int")


def customer_360(fact: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer of the dimension: profile, age, orders, sales, first and last order, top category.

    ``top_category`` has the largest sales; on a tie the first by name. Customers without sales have 0
    orders and NULLs. Lines are summed per customer, order and category first, so what a hot customer
    sends on grows with its orders, not its lines.
    """
    lines = fact.where("customer_key IS NOT NULL").join(products.select("product_key", "category"), "product_key", "left")
    bought = lines.groupBy("customer_key", "category", "order_number").agg(
        F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    totals = bought.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"), F.sum("sales").alias("total_sales"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    per_category = bought.groupBy("customer_key", "category").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    ranked = F.when(F.col("category").isNotNull(), F.struct(-F.col("sales"), "category"))
    top = per_category.groupBy("customer_key").agg(F.min(ranked)["category"].alias("top_category"))
    return customers.join(totals, "customer_key", "left").join(top, "customer_key", "left").select(
        "customer_key", "customer_id", "first_name", "last_name", "country", "gender", "marital_status",
        completed_years("birthdate", as_of).alias("age"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "total_sales", "first_order", "last_order", "top_category")


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of a customer's cleaned names and codes with the days it held.

    A raw row holds from its create date on (NULL comes before every date). Of several rows of one day the
    one preferred by the customer cleaning counts. Neighbouring rows with equal values are one version, and a
    value that returns after a change starts a new one. The last version has no ``valid_to``.
    """
    # At most one row per customer and calendar day is put in order.
    daily = silver.silver_customers(raw, per=("cst_id", "cst_create_date"))
    order = Window.partitionBy("cst_id").orderBy(F.asc_nulls_first("cst_create_date"))
    profile = F.struct(*_PROFILE)
    changed = (F.row_number().over(order) == 1) | ~profile.eqNullSafe(F.lag(profile).over(order))
    versions = daily.withColumn("changed", changed).where("changed")
    return versions.select(
        F.col("cst_id").alias("customer_id"), *[F.col(c).alias(name) for c, name in _PROFILE.items()],
        F.col("cst_create_date").alias("valid_from"), F.date_sub(F.lead("cst_create_date").over(order), 1).alias("valid_to"))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first orders and months since: how many of those customers ordered, and for how much.

    ``sales`` are cleaned sales lines; those without a customer or order date are ignored.
    """
    months = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL").groupBy(
        "sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).agg(F.sum("sls_sales").alias("sales"))
    cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = cohort.groupBy("cohort_month", later).agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    # All customers of a cohort are active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_later", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales")
