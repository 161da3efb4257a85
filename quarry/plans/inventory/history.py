"""Stock over time: daily closing stock, the lead time of reorders, and when to reorder next.

Both sum or pick per product and day first. What is then ordered in time has at most one row for
each calendar day of a product, however busy the product is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def stock_level_history(products: DataFrame, opening: DataFrame, entries: DataFrame) -> DataFrame:
    """Net change, closing stock and need to reorder for each product and day with ledger entries.

    Stock starts from the product's opening count, which already holds all entries before its day;
    without one it starts from 0. An entry counts on its own date however late it was recorded, and
    entries of unknown products are ignored.
    """
    counted = opening.select("product_id", "opening_quantity", "opening_date")
    known = products.select("product_id", "reorder_level").join(counted, "product_id", "left")
    daily = entries.groupBy("product_id", "entry_date").agg(F.sum("change_quantity").alias("net_change"))
    moved = daily.join(known, "product_id").where("opening_date IS NULL OR entry_date >= opening_date")
    so_far = Window.partitionBy("product_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.coalesce("opening_quantity", F.lit(0)) + F.sum("net_change").over(so_far)
    return moved.select("product_id", "entry_date", "net_change", closing.alias("closing_quantity"), "reorder_level").select(
        "product_id", "entry_date", "net_change", "closing_quantity",
        (F.col("closing_quantity") <= F.col("reorder_level")).alias("needs_reorder"))


def reorder_matches(reorders: DataFrame, shipments: DataFrame) -> DataFrame:
    """``product_id, reorder_date, reorders, shipment_id, supplier_id, shipment_date``: the received reorders
    of a product and day with the earliest shipment of that product on or after it.

    On equal dates the smallest shipment id answers. Reorders without such a shipment are left out.
    """
    received = reorders.where(F.upper(F.trim("status")) == "RECEIVED").groupBy(
        "product_id", F.col("reorder_date").alias("day")).agg(F.count("*").alias("reorders"))
    arrived = shipments.groupBy("product_id", F.col("shipment_date").alias("day")).agg(
        F.min(F.struct("shipment_id", "supplier_id", "shipment_date")).alias("shipment"))
    days = received.join(arrived, ["product_id", "day"], "full")
    # Read backwards in time, the last shipment seen is the earliest one to come.
    backwards = Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    answered = days.withColumn("answer", F.last("shipment", ignorenulls=True).over(backwards))
    return answered.where("reorders IS NOT NULL AND answer IS NOT NULL").select(
        "product_id", F.col("day").alias("reorder_date"), "reorders", "answer.*")


def reorder_lead_time(reorders: DataFrame, shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Median days and interquartile range from reorder to shipment, per supplier of the shipments."""
    days = F.datediff("shipment_date", "reorder_date").alias("days")
    counts = reorder_matches(reorders, shipments).groupBy("supplier_id", days).agg(F.sum("reorders").alias("reorders"))
    # ``percentile`` keeps one entry per distinct value: the days of a calendar at most.
    spread = counts.groupBy("supplier_id").agg(
        F.sum("reorders").alias("reorders"), F.percentile("days", [0.25, 0.5, 0.75], F.col("reorders")).alias("q"))
    return spread.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "supplier_name", "reorders", F.col("q")[1].alias("median_days"), (F.col("q")[2] - F.col("q")[0]).alias("iqr_days"))


def reorder_deadlines(products: DataFrame, entries: DataFrame, reorders: DataFrame, lead_times: DataFrame, months: int = 3) -> DataFrame:
    """Days within which each product must be reordered: how long its stock and open reorders last at the
    pace of its sales in the ledger's last ``months`` months, less its supplier's median lead time.

    ``lead_times`` is the result of ``reorder_lead_time``. A product that sold nothing, or whose supplier has
    no lead time, has no deadline; a negative one is overdue.
    """
    # Read first, so that the dates reach the ledger's scan as literals.
    start, end = entries.select(F.max("entry_date").alias("end")).select(F.add_months("end", -months), "end").first()
    recent = entries.where(F.col("entry_date").between(F.lit(start), F.lit(end)) & (F.col("change_type") == "Sale"))
    sold = recent.groupBy("product_id").agg(F.sum(F.abs("change_quantity")).alias("units_sold"))
    awaited = reorders.where(F.upper(F.trim("status")).isin("ORDERED", "PENDING")).groupBy("product_id").agg(
        F.sum("reorder_quantity").alias("on_order"))
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    known = products.join(sold, "product_id", "left").join(awaited, "product_id", "left").join(
        lead_times.select("supplier_id", F.col("median_days").alias("lead_days")), "supplier_id", "left").select(
        "product_id", "product_name", "supplier_id", "stock_quantity", amount("units_sold"), amount("on_order"), "lead_days")
    days = (end - start).days + 1 if end else 0
    lasts = F.expr(f"greatest((stock_quantity + on_order) * {days} div nullif(units_sold, 0), 0L)")
    left = F.when(F.col("units_sold") > 0, lasts)
    return known.withColumn("days_left", left).select(
        "product_id", "product_name", "supplier_id", "units_sold", "on_order", "days_left", "lead_days",
        (F.col("days_left") - F.col("lead_days")).alias("order_within_days"))


# ---- jobs over a folder of tables -----------------------------------------------------------

def stock_level_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_level_history(*(read_table(spark, data_dir, t) for t in ("products", "opening_stock", "stock_entries")))


def reorder_lead_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_lead_time(*(read_table(spark, data_dir, t) for t in ("reorders", "shipments", "suppliers")))


def reorder_deadlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products, entries, reorders = (read_table(spark, data_dir, t) for t in ("products", "stock_entries", "reorders"))
    return reorder_deadlines(products, entries, reorders, reorder_lead_time_job(spark, data_dir))
