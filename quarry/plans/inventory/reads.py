"""Read-side inventory jobs: dashboard figures, listings, movement history and price statistics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarry.operators.aggregate import mean_two_places
from quarry.operators.joins import not_in_join
from quarry.operators.ranking import rank_table
from quarry.operators.relational import union_tagged
from quarry.sources.tables import read_table

TABLES = ["products", "suppliers", "reorders", "shipments", "stock_entries"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- ledger value and restock figures ------------------------------------------------------

def movement_values(entries: DataFrame, products: DataFrame, months: int = 3) -> DataFrame:
    """Sale and restock value of the last ``months`` calendar months before the ledger's latest entry.

    The anchor is read first (one small aggregate) and becomes a literal, so the date filter is
    pushed into the ledger scan. Quantities are summed per product and change type before the
    join, so only one row per product meets the products table.
    """
    anchor = entries.agg(F.max("entry_date")).first()[0]
    schema = "sales_value decimal(38,2), restock_value decimal(38,2)"
    if anchor is None:
        return entries.sparkSession.createDataFrame([(None, None)], schema)
    recent = entries.where(
        (F.col("entry_date") >= F.add_months(F.lit(anchor), -months)) & F.col("change_type").isin("Sale", "Restock")
    )
    per_product = recent.groupBy("product_id", "change_type").agg(F.sum(F.abs("change_quantity")).alias("_units"))
    priced = per_product.join(products.select("product_id", "price"), "product_id", "inner")
    value = F.col("_units").cast(DecimalType(38, 0)) * F.col("price")
    return priced.agg(
        F.round(F.sum(F.when(F.col("change_type") == "Sale", value)), 2).cast("decimal(38,2)").alias("sales_value"),
        F.round(F.sum(F.when(F.col("change_type") == "Restock", value)), 2).cast("decimal(38,2)").alias("restock_value"),
    )


def restock_gap(products: DataFrame, reorders: DataFrame) -> DataFrame:
    """Products below reorder level whose id is NOT IN the Pending reorders' product ids (SQL NULL rules)."""
    low = products.where(F.col("stock_quantity") < F.col("reorder_level"))
    pending = reorders.where(F.col("status") == "Pending").select("product_id")
    gap = not_in_join(low, pending, "product_id", "product_id")
    return gap.agg(F.count(F.lit(1)).cast("bigint").alias("products_to_restock"))


def inventory_kpis(products: DataFrame, suppliers: DataFrame, reorders: DataFrame, entries: DataFrame) -> DataFrame:
    """One row of dashboard figures, assembled from one-row aggregates."""
    counts = products.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_products"),
        F.count_distinct("category").cast("bigint").alias("total_categories"),
    ).first()
    total_suppliers = suppliers.count()
    values = movement_values(entries, products).first()
    gap = restock_gap(products, reorders).first()[0]
    return products.sparkSession.createDataFrame(
        [(total_suppliers, counts["total_products"], counts["total_categories"], values["sales_value"],
          values["restock_value"], gap)],
        "total_suppliers bigint, total_products bigint, total_categories bigint, sales_value_3m decimal(38,2), "
        "restock_value_3m decimal(38,2), products_to_restock bigint",
    )


# ---- listings ------------------------------------------------------------------------------

def stock_by_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    sup = suppliers.select("supplier_id", "supplier_name")
    return (
        products.join(sup, "supplier_id", "inner")
        .select("product_id", "product_name", "supplier_name", "stock_quantity", "reorder_level")
        .orderBy(F.asc_nulls_last("product_name"))
    )


def needs_reorder(products: DataFrame, inclusive: bool = True) -> DataFrame:
    below = F.col("stock_quantity") <= F.col("reorder_level") if inclusive else F.col("stock_quantity") < F.col("reorder_level")
    return products.where(below).select("product_id", "product_name", "stock_quantity", "reorder_level")


def supplier_contacts(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", "supplier_name", "contact_name", "email", "phone")


def product_history(products: DataFrame, shipments: DataFrame, entries: DataFrame) -> DataFrame:
    """Shipments and ledger entries as one timeline per product, newest first.

    The supplier is the product's, not the shipment's; movements of unknown products drop.
    """
    moves = union_tagged(
        {
            "Shipment": shipments.select(
                "product_id",
                F.col("shipment_date").cast("timestamp_ntz").alias("record_date"),
                F.col("quantity_received").alias("quantity"),
                F.lit(None).cast("string").alias("change_type"),
            ),
            "Stock Entry": entries.select(
                "product_id",
                F.col("entry_date").cast("timestamp_ntz").alias("record_date"),
                F.col("change_quantity").alias("quantity"),
                "change_type",
            ),
        },
        "record_type",
    )
    joined = moves.join(products.select("product_id", "supplier_id"), "product_id", "inner")
    return joined.select("product_id", "record_type", "record_date", "quantity", "change_type", "supplier_id").orderBy(
        F.asc_nulls_last("product_id"), F.desc_nulls_last("record_date")
    )


def reorder_list(reorders: DataFrame, products: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Reorder ids with product names, optionally only the listed statuses (trimmed, any case)."""
    kept = reorders
    if statuses:
        kept = kept.where(F.upper(F.trim("status")).isin([s.strip().upper() for s in statuses]))
    names = products.select("product_id", "product_name")
    return kept.join(names, "product_id", "inner").select("reorder_id", "product_name")


# ---- price statistics ----------------------------------------------------------------------

def price_percent_ranks(products: DataFrame) -> DataFrame:
    """Distinct prices with (rows strictly cheaper) / (n - 1), 2 places; 0 when n = 1."""
    ranks = rank_table(products, "price")
    pct = F.when(F.col("group_rows") <= 1, F.lit(0)).otherwise(
        mean_two_places(F.col("rows_before").cast("decimal(20,2)"), F.col("group_rows") - 1)
    )
    return ranks.select(
        F.col("price").cast("decimal(10,2)").alias("price"),
        pct.cast("decimal(3,2)").alias("pct_rank"),
    )


def price_at_percent_rank(products: DataFrame, ps: Sequence[float] = (0.25, 0.50, 0.75)) -> DataFrame:
    """For each requested rank p: the largest distinct price whose rounded percent rank is p (else NULL)."""
    spark = products.sparkSession
    wanted = spark.createDataFrame([(str(p),) for p in ps], "p string").select(F.col("p").cast("decimal(3,2)").alias("p"))
    ranks = price_percent_ranks(products).groupBy("pct_rank").agg(F.max("price").alias("price"))
    return wanted.join(F.broadcast(ranks), wanted["p"] == ranks["pct_rank"], "left").select("p", "price")


def _scalar_moments(products: DataFrame, x: str, y: str):
    return products.agg(
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg(F.col(y).cast("double")).alias("my"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop(F.col(x).cast("double")).alias("sx"),
        F.stddev_pop(F.col(y).cast("double")).alias("sy"),
    ).first()


def price_stock_moments(products: DataFrame, x: str = "price", y: str = "stock_quantity", mode: str = "worksheet") -> DataFrame:
    """Covariance, correlation and slope between two columns.

    ``mode='worksheet'`` follows the original worksheet: means use each column's own non-NULL
    rows while the covariance divisor counts all rows, and the correlation divides the already
    rounded covariance by population deviations (two passes: whole-table scalars first, then
    centred sums with the scalars as literals). ``mode='standard'`` gives the textbook sample
    covariance, Pearson correlation and least-squares slope over rows where both are present.
    """
    if mode == "standard":
        xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
        return products.agg(
            F.covar_samp(xx, yy).alias("covariance"),
            F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx))).alias("correlation"),
            F.regr_slope(yy, xx).alias("slope"),
        )
    m = _scalar_moments(products, x, y)
    spark = products.sparkSession
    schema = "covariance double, correlation double, slope double"
    if m["mx"] is None or m["my"] is None:
        return spark.createDataFrame([(None, None, None)], schema)
    dx = F.col(x).cast("double") - F.lit(m["mx"])
    dy = F.col(y).cast("double") - F.lit(m["my"])
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    sums = products.where(both).agg(F.sum(dx * dy).alias("sxy"), F.sum(dx * dx).alias("sxx"))
    cov = F.round(F.try_divide(F.col("sxy"), F.lit(float(m["n"] - 1)) if m["n"] > 1 else F.lit(None).cast("double")), 2)
    denom = (m["sx"] or 0.0) * (m["sy"] or 0.0)
    corr = F.round(F.try_divide(cov, F.lit(denom)) if denom else F.lit(None).cast("double"), 2)
    slope = F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx"))
    return sums.select(cov.alias("covariance"), corr.alias("correlation"), slope.alias("slope"))


def category_covariance(products: DataFrame, x: str = "price", y: str = "stock_quantity") -> DataFrame:
    """Per category: centred cross-products about whole-table means over (group rows - 1), 2 places."""
    m = _scalar_moments(products, x, y)
    dx = F.col(x).cast("double") - F.lit(m["mx"]).cast("double")
    dy = F.col(y).cast("double") - F.lit(m["my"]).cast("double")
    grouped = products.groupBy("category").agg(F.sum(dx * dy).alias("_sxy"), F.count(F.lit(1)).alias("_n"))
    cov = F.when(F.col("_n") > 1, F.round(F.col("_sxy") / (F.col("_n") - 1), 2))
    return grouped.select("category", cov.cast("double").alias("covariance"))


def _two_places(c):
    """Round half away from zero to 2 places, as DECIMAL(12,2)."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(12,2)")


def category_price_summary(products: DataFrame) -> DataFrame:
    """Per category compared ignoring case (reported as its smallest spelling): price mean, min,
    max and population deviation, each to 2 places."""
    price = F.col("price")
    grouped = products.groupBy(F.lower("category").alias("_key")).agg(
        F.min("category").alias("category"),
        mean_two_places(F.sum(price), F.count(price)).cast("decimal(12,2)").alias("mean"),
        F.min(price).alias("_min"),
        F.max(price).alias("_max"),
        F.stddev_pop(price.cast("double")).alias("_sd"),
    )
    return grouped.select(
        "category", "mean", _two_places(F.col("_min")).alias("minimum"),
        _two_places(F.col("_max")).alias("maximum"), _two_places(F.col("_sd")).alias("stddev"),
    )


def suppliers_per_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count_distinct("supplier_id").cast("bigint").alias("suppliers"))


# ---- jobs over a folder of tables -----------------------------------------------------------

def movement_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement_values(_t(spark, data_dir, "stock_entries"), _t(spark, data_dir, "products"))


def restock_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restock_gap(_t(spark, data_dir, "products"), _t(spark, data_dir, "reorders"))


def inventory_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_kpis(
        _t(spark, data_dir, "products"), _t(spark, data_dir, "suppliers"),
        _t(spark, data_dir, "reorders"), _t(spark, data_dir, "stock_entries"),
    )


def stock_by_supplier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_by_supplier(_t(spark, data_dir, "products"), _t(spark, data_dir, "suppliers"))


def needs_reorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return needs_reorder(_t(spark, data_dir, "products"))


def supplier_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_contacts(_t(spark, data_dir, "suppliers"))


def product_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_history(
        _t(spark, data_dir, "products"), _t(spark, data_dir, "shipments"), _t(spark, data_dir, "stock_entries")
    )


def reorder_list_job(spark: SparkSession, data_dir: str, statuses: Sequence[str] | None = None) -> DataFrame:
    return reorder_list(_t(spark, data_dir, "reorders"), _t(spark, data_dir, "products"), statuses)


def price_percent_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_percent_ranks(_t(spark, data_dir, "products"))


def price_at_percent_rank_job(spark: SparkSession, data_dir: str, ps: Sequence[float] = (0.25, 0.50, 0.75)) -> DataFrame:
    return price_at_percent_rank(_t(spark, data_dir, "products"), ps)


def price_stock_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stock_moments(_t(spark, data_dir, "products"))


def category_covariance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_covariance(_t(spark, data_dir, "products"))


def category_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_summary(_t(spark, data_dir, "products"))


def suppliers_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppliers_per_category(_t(spark, data_dir, "products"))


def as_of_default() -> dt.date:
    return dt.date(2026, 1, 1)


def inventory_directory(tables: dict[str, DataFrame], kind: str) -> DataFrame:
    """The application's lookup lists: 'categories' (distinct, sorted), 'suppliers' (names, sorted),
    'products' (id and name by name) or 'contacts' (the supplier contact directory)."""
    products, suppliers = tables["products"], tables["suppliers"]
    if kind == "categories":
        return products.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")
    if kind == "suppliers":
        return suppliers.select("supplier_id", "supplier_name").orderBy("supplier_name", "supplier_id")
    if kind == "products":
        return products.select("product_id", "product_name").orderBy("product_name", "product_id")
    if kind == "contacts":
        return supplier_contacts(suppliers)
    raise ValueError(f"unknown directory {kind!r}")


def lookup_lists(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``list_name, id, label``: the application's choices of category, supplier and product, each list by label.

    Categories are distinct as stored, NULL included, and have no id; suppliers and products keep equal names.
    """
    categories = products.select("category").distinct().select(F.lit("category").alias("list_name"), F.lit(None).cast("bigint").alias("id"), F.col("category").alias("label"))
    names = [
        table.select(F.lit(kind).alias("list_name"), F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_name").alias("label"))
        for kind, table in (("supplier", suppliers), ("product", products))
    ]
    return categories.unionByName(names[0]).unionByName(names[1]).orderBy("list_name", "label", "id")


def lookup_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_lists(_t(spark, data_dir, "products"), _t(spark, data_dir, "suppliers"))


def stock_balance_check(products: DataFrame, opening: DataFrame, entries: DataFrame) -> DataFrame:
    """Products whose stock differs from their opening stock plus all ledger changes since the opening date.

    A product without opening stock starts from 0 and all its entries count. The ledger is summed per product
    and day before it meets the opening dates, so that a product with very many entries is few rows by then.
    """
    daily = entries.groupBy("product_id", "entry_date").agg(F.sum("change_quantity").alias("change"))
    counted = daily.join(opening.select("product_id", "opening_date"), "product_id", "left").where("opening_date is null or entry_date >= opening_date")
    changes = counted.groupBy("product_id").agg(F.sum("change").alias("change"))
    start, change = F.coalesce("opening_quantity", F.lit(0)), F.coalesce("change", F.lit(0))
    expected = products.join(opening, "product_id", "left").join(changes, "product_id", "left").withColumn("expected_quantity", start + change)
    return expected.where("stock_quantity <> expected_quantity").select(
        "product_id", "product_name", "stock_quantity", "expected_quantity", (F.col("stock_quantity") - F.col("expected_quantity")).alias("difference"))


def stock_balance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_balance_check(*(_t(spark, data_dir, name) for name in ("products", "opening_stock", "stock_entries")))
