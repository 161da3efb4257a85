"""Write-side inventory jobs, run as batches: a DataFrame of requests in, new table snapshots out.

Parquet files are immutable, so nothing is updated in place: each job writes new snapshots of the
tables it changes to a new folder (never over a path it reads) and returns a result table that
says what happened to every request. One writer at a time is assumed; there is no cross-table
transaction, so a failed job leaves only an unused output folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import violation_rows
from quarry.operators.ranking import number_rows
from quarry.sources.files import counted_write, import_tables
from quarry.sources.tables import read_table, table_path

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Declared schemas of the application's tables, as exported with a header row.
INVENTORY_SCHEMAS = {
    "products": "product_id bigint, product_name string, category string, price decimal(10,2), "
    "stock_quantity bigint, reorder_level bigint, supplier_id bigint",
    "suppliers": "supplier_id bigint, supplier_name string, contact_name string, email string, phone string, "
    "address string",
    "reorders": "reorder_id bigint, product_id bigint, reorder_quantity bigint, reorder_date date, status string",
    "shipments": "shipment_id bigint, product_id bigint, supplier_id bigint, quantity_received bigint, "
    "shipment_date date",
    "stock_entries": "entry_id bigint, product_id bigint, change_quantity bigint, change_type string, entry_date date",
}


def next_id(df: DataFrame, id_col: str) -> int:
    """First free id after the current maximum (1 for an empty table)."""
    top = df.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def _write(df: DataFrame, path: str) -> DataFrame:
    counted_write(df, path, mode="errorifexists")
    return df.sparkSession.read.parquet(path)


def receive_open_reorders(tables: Mapping[str, DataFrame], out: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Receive every open (Ordered or Pending, any case, trimmed) reorder.

    A reorder whose product exists is received: it gets the product's supplier and new shipment
    and entry ids numbered consecutively after each table's maximum in reorder_id order; others are
    rejected with a reason. Writes new snapshots under ``out``: reorders (received ones marked
    Received), products (stock raised by received quantities), shipments and stock_entries (one
    new row each per received reorder). Returns the per-reorder outcome table.
    """
    products, reorders = tables["products"], tables["reorders"]
    shipments, entries = tables["shipments"], tables["stock_entries"]
    is_open = F.upper(F.trim("status")).isin("ORDERED", "PENDING")
    known = products.select("product_id", F.col("supplier_id").alias("_supplier"), F.lit(True).alias("_known"))
    open_rows = reorders.where(is_open).join(known, "product_id", "left")
    received = number_rows(
        open_rows.where(F.col("_known")).select("reorder_id"), [F.asc("reorder_id")], "_seq"
    )
    first_ship, first_entry = next_id(shipments, "shipment_id"), next_id(entries, "entry_id")
    outcome = (
        open_rows.join(received, "reorder_id", "left")
        .select(
            "reorder_id",
            "product_id",
            F.col("reorder_quantity").alias("quantity"),
            F.when(F.col("_known"), F.lit("received")).otherwise(F.lit("rejected: unknown product")).alias("outcome"),
            F.when(F.col("_known"), F.col("_supplier")).alias("supplier_id"),
            (F.lit(first_ship - 1) + F.col("_seq")).alias("shipment_id"),
            (F.lit(first_entry - 1) + F.col("_seq")).alias("entry_id"),
        )
    )
    result = _write(outcome, f"{out}/receipts")
    done = result.where(F.col("outcome") == "received")

    marked = reorders.join(done.select("reorder_id", F.lit(True).alias("_done")), "reorder_id", "left").select(
        *[F.when(F.col("_done"), F.lit("Received")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
          for c in reorders.columns]
    )
    _write(marked, f"{out}/reorders")
    added = done.groupBy("product_id").agg(F.sum("quantity").alias("_added"))
    raised = products.join(added, "product_id", "left").select(
        *[(F.col(c) + F.coalesce(F.col("_added"), F.lit(0))).alias(c) if c == "stock_quantity" else F.col(c)
          for c in products.columns]
    )
    _write(raised, f"{out}/products")
    new_ships = done.select(
        "shipment_id", "product_id", "supplier_id", F.col("quantity").alias("quantity_received"),
        F.lit(as_of).alias("shipment_date"),
    )
    _write(shipments.unionByName(new_ships), f"{out}/shipments")
    new_entries = done.select(
        "entry_id", "product_id", F.col("quantity").alias("change_quantity"), F.lit("Restock").alias("change_type"),
        F.lit(as_of).alias("entry_date"),
    )
    _write(entries.unionByName(new_entries), f"{out}/stock_entries")
    return result.orderBy("reorder_id")


def add_products(tables: Mapping[str, DataFrame], batch: DataFrame, out: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add new products; each accepted one also gets an opening shipment and a Restock entry.

    ``batch`` has request_seq (submission order), product_name, category, price, stock_quantity,
    reorder_level, supplier_id. A request needs a non-blank name, non-negative numbers and a known
    supplier. Accepted requests get product, shipment and entry ids after each table's maximum in
    request order. Writes products, shipments and stock_entries snapshots under ``out`` and returns
    one outcome row per request.
    """
    products, suppliers = tables["products"], tables["suppliers"]
    shipments, entries = tables["shipments"], tables["stock_entries"]
    known = suppliers.select("supplier_id", F.lit(True).alias("_sup"))
    checked = batch.join(known, "supplier_id", "left")
    reason = (
        F.when(F.col("product_name").isNull() | (F.trim("product_name") == ""), F.lit("rejected: name required"))
        .when(F.col("price").isNull() | (F.col("price") < 0), F.lit("rejected: price must be non-negative"))
        .when(F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0), F.lit("rejected: stock must be non-negative"))
        .when(F.col("reorder_level").isNull() | (F.col("reorder_level") < 0), F.lit("rejected: reorder level must be non-negative"))
        .when(F.col("_sup").isNull(), F.lit("rejected: unknown supplier"))
        .otherwise(F.lit("added"))
    )
    judged = checked.withColumn("outcome", reason)
    accepted = number_rows(judged.where(F.col("outcome") == "added").select("request_seq"), [F.asc("request_seq")], "_seq")
    first_p, first_s, first_e = next_id(products, "product_id"), next_id(shipments, "shipment_id"), next_id(entries, "entry_id")
    outcome = judged.join(accepted, "request_seq", "left").select(
        "request_seq", "product_name", "category", F.col("price").cast("decimal(10,2)").alias("price"),
        "stock_quantity", "reorder_level", "supplier_id", "outcome",
        (F.lit(first_p - 1) + F.col("_seq")).alias("product_id"),
        (F.lit(first_s - 1) + F.col("_seq")).alias("shipment_id"),
        (F.lit(first_e - 1) + F.col("_seq")).alias("entry_id"),
    )
    result = _write(outcome, f"{out}/requests")
    ok = result.where(F.col("outcome") == "added")
    _write(products.unionByName(ok.select(*products.columns)), f"{out}/products")
    _write(shipments.unionByName(ok.select(
        "shipment_id", "product_id", "supplier_id", F.col("stock_quantity").alias("quantity_received"),
        F.lit(as_of).alias("shipment_date"))), f"{out}/shipments")
    _write(entries.unionByName(ok.select(
        "entry_id", "product_id", F.col("stock_quantity").alias("change_quantity"), F.lit("Restock").alias("change_type"),
        F.lit(as_of).alias("entry_date"))), f"{out}/stock_entries")
    return result.orderBy("request_seq")


def place_reorders(tables: Mapping[str, DataFrame], batch: DataFrame, out: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append reorders dated ``as_of`` with status Ordered, ids after the current maximum.

    ``batch`` has request_seq, product_id, reorder_quantity. The quantity must be positive and the
    product known. Writes the reorders snapshot under ``out``; returns one outcome row per request.
    """
    products, reorders = tables["products"], tables["reorders"]
    known = products.select("product_id", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("reorder_quantity").isNull() | (F.col("reorder_quantity") <= 0), F.lit("rejected: quantity must be positive"))
        .when(F.col("_known").isNull(), F.lit("rejected: unknown product"))
        .otherwise(F.lit("placed"))
    )
    judged = batch.join(known, "product_id", "left").withColumn("outcome", reason)
    placed = number_rows(judged.where(F.col("outcome") == "placed").select("request_seq"), [F.asc("request_seq")], "_seq")
    first = next_id(reorders, "reorder_id")
    outcome = judged.join(placed, "request_seq", "left").select(
        "request_seq", "product_id", "reorder_quantity", "outcome",
        (F.lit(first - 1) + F.col("_seq")).alias("reorder_id"),
        F.when(F.col("outcome") == "placed", F.lit(as_of)).alias("reorder_date"),
        F.when(F.col("outcome") == "placed", F.lit("Ordered")).alias("status"),
    )
    result = _write(outcome, f"{out}/requests")
    new_rows = result.where(F.col("outcome") == "placed").select(*reorders.columns)
    _write(reorders.unionByName(new_rows), f"{out}/reorders")
    return result.orderBy("request_seq")


# Allowed code values, exact spelling.
REORDER_STATUSES = ["Ordered", "Pending", "Received"]
CHANGE_TYPES = ["Sale", "Restock", "Adjustment"]


def inventory_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of keys, references, required values, allowed codes and non-negative
    quantities, as (table_name, row_id, rule, column_name). NULL passes reference, code and sign rules.

    Row-local rules run in one scan per table; key repeats come from a per-id count joined back
    (semi join); references are anti joins, which shuffle when both sides are large.
    """
    parts = []
    for name, schema_ddl in INVENTORY_SCHEMAS.items():
        df = tables[name]
        id_col = df.columns[0]
        rules = [("not_null", c, F.col(c).isNull()) for c in df.columns if not (name == "suppliers" and c == "email")]
        for c in ("price", "stock_quantity", "reorder_level", "reorder_quantity", "quantity_received"):
            if c in df.columns:
                rules.append(("non_negative", c, F.col(c) < 0))
        if name == "reorders":
            rules.append(("allowed", "status", ~F.col("status").isin(REORDER_STATUSES)))
        if name == "stock_entries":
            rules.append(("allowed", "change_type", ~F.col("change_type").isin(CHANGE_TYPES)))
        parts.append(violation_rows(df, F.col(id_col), name, rules))
        repeated = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(id_col)
        pk_rows = df.where(F.col(id_col).isNull()).select(id_col).unionByName(df.join(repeated, id_col, "left_semi").select(id_col))
        parts.append(pk_rows.select(
            F.lit(name).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
            F.lit("primary_key").alias("rule"), F.lit(id_col).alias("column_name")))
    references = [
        ("reorders", "product_id", "products"), ("shipments", "product_id", "products"),
        ("stock_entries", "product_id", "products"), ("products", "supplier_id", "suppliers"),
        ("shipments", "supplier_id", "suppliers"),
    ]
    for child, col, parent in references:
        df = tables[child]
        parent_keys = tables[parent].select(F.col(col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(parent_keys, F.col(col) == F.col("_pk"), "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("row_id"),
            F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over a folder of tables -----------------------------------------------------------

def read_inventory(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in INVENTORY_SCHEMAS}


def import_inventory(spark: SparkSession, data_dir: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the five extracts into new tables with their declared schemas; an existing target fails the job."""
    def reader(session, path, schema):
        r = session.read.schema(schema)
        return r.option("header", True).option("mode", "FAILFAST").csv(path) if fmt == "csv" else r.parquet(path)

    ext = "csv" if fmt == "csv" else "parquet"
    manifest = {name: (f"{data_dir.rstrip('/')}/{name}.{ext}", schema) for name, schema in INVENTORY_SCHEMAS.items()}
    if fmt != "csv":
        manifest = {name: (table_path(data_dir, name), schema) for name, schema in INVENTORY_SCHEMAS.items()}
    return import_tables(spark, manifest, target_root, reader)


def inventory_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_constraints(read_inventory(spark, data_dir))


def receive_reorders_job(spark: SparkSession, data_dir: str, out: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return receive_open_reorders(read_inventory(spark, data_dir), out, as_of)
