"""Silver layer of the sales warehouse: one cleaning plan per raw CRM / ERP table.

Every function is ``raw DataFrame -> cleaned DataFrame`` and stays lazy; only row-local
expressions are used except where a row depends on others (newest customer row, product
validity end dates).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.clean import (
    decode_values,
    null_after,
    parse_int_date,
    remove_chars,
    repair_sales_amounts,
    split_category_key,
    standardize_values,
    strip_prefix,
    trim_spaces,
)
from quarry.operators.ranking import close_validity

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

# Code tables of the source systems (code -> label).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country spellings folded to one name.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]
SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]


def _as_date(as_of: dt.date | dt.datetime) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def newest_customer_rows(raw: DataFrame, per: Sequence[str] = ("cst_id",)) -> DataFrame:
    """One row per non-NULL ``cst_id`` (or combination of ``per``): the latest ``cst_create_date`` (NULL dates lose), ties to the
    row whose raw names and codes sort first (binary, NULLs first).

    Expressed as ``min(struct(...))`` per id instead of a ranking window: the aggregate combines
    map-side, so an id repeated millions of times never reaches one task as millions of rows.
    """
    newest_first = F.coalesce(-F.unix_date("cst_create_date").cast("bigint"), F.lit(1 << 62))
    pick = F.min(
        F.struct(
            newest_first.alias("k0"),
            F.col("cst_firstname").alias("k1"),
            F.col("cst_lastname").alias("k2"),
            F.col("cst_marital_status").alias("k3"),
            F.col("cst_gndr").alias("k4"),
            F.col("cst_key").alias("k5"),
            F.col("cst_create_date").alias("k6"),
        )
    ).alias("r")
    best = raw.where(F.col("cst_id").isNotNull()).groupBy(*per).agg(pick)
    return best.select(
        "cst_id",
        F.col("r.k5").alias("cst_key"),
        F.col("r.k1").alias("cst_firstname"),
        F.col("r.k2").alias("cst_lastname"),
        F.col("r.k3").alias("cst_marital_status"),
        F.col("r.k4").alias("cst_gndr"),
        F.col("r.k6").alias("cst_create_date"),
    )


def silver_customers(raw: DataFrame, per: Sequence[str] = ("cst_id",)) -> DataFrame:
    """Newest row per customer id (or combination of ``per``), names trimmed, marital status and gender codes decoded."""
    newest = newest_customer_rows(raw, per)
    return newest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_values("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_values("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Split the category id off the product key, default costs, decode lines, rebuild end dates.

    A version ends the day before the earliest strictly later start among rows sharing the raw
    (unsplit) key; the raw end date is ignored.
    """
    cat_id, product_number = split_category_key("prd_key")
    return close_validity(raw.drop("prd_end_dt"), ["prd_key"], "prd_start_dt", "prd_end_dt").select(
        "prd_id",
        cat_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        decode_values("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        "prd_end_dt",
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parse the three integer dates and repair inconsistent totals and prices; row-local only."""
    sales, price = repair_sales_amounts("sls_sales", "sls_quantity", "sls_price")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
    )


def silver_demographics(raw: DataFrame, as_of: dt.date | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strip the ``NAS`` key prefix, blank out birth dates after ``as_of``, standardise gender."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", _as_date(as_of)).alias("bdate"),
        decode_values("gen", ERP_GENDER).alias("gen"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Remove hyphens from customer keys and fold country spellings."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY_ALIASES).alias("cntry"),
    )


def silver_categories(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The category lookup, unchanged, stamped with the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", F.lit(str(as_of)).cast("timestamp_ntz").alias("dwh_create_date"))


SILVER_BUILDERS = {
    "crm_cust_info": lambda df, as_of: silver_customers(df),
    "crm_prd_info": lambda df, as_of: silver_products(df),
    "crm_sales_details": lambda df, as_of: silver_sales(df),
    "erp_cust_az12": lambda df, as_of: silver_demographics(df, as_of),
    "erp_loc_a101": lambda df, as_of: silver_locations(df),
    "erp_px_cat_g1v2": lambda df, as_of: silver_categories(df, as_of),
}
