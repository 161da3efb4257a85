"""A sales fact table that grows by delivered batches, each added once.

Layout under the table's ``root``::

    root/rows/batch=<id>/     fact rows of one batch
    root/ledger/              one small row per added batch: id, fingerprint, rows, sales total

A batch counts from the moment it stands in the ledger, which is written last. A run that stops
in between leaves rows that nobody reads, and the next attempt replaces them. Batches are added by
one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.warehouse.gold import fact_sales
from quarry.plans.warehouse.silver import silver_sales
from quarry.session import is_folder

FACT_SCHEMA = ("order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, "
               "due_date date, sales_amount int, quantity int, price int")
_LEDGER = "batch string, fingerprint string, fact_rows bigint, total_sales bigint"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch that the fact table holds."""
    if not is_folder(spark, f"{root}/ledger"):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(f"{root}/ledger")


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all added batches; folders of unfinished ones are not opened."""
    if not is_folder(spark, f"{root}/rows"):
        return spark.createDataFrame([], FACT_SCHEMA)
    rows = spark.read.schema(f"{FACT_SCHEMA}, batch string").parquet(f"{root}/rows")
    added = read_ledger(spark, root).select("batch")  # one short row per delivery
    return rows.join(F.broadcast(added), "batch", "left_semi").drop("batch")


def fingerprint(lines: DataFrame) -> str:
    """Row count and an order-free hash sum of a delivery."""
    total = F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))
    count, sum_of_hashes = lines.agg(F.count("*"), total).first()
    return f"{count}:{sum_of_hashes or 0}"


def add_sales_batch(batch: str, lines: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, root: str) -> int:
    """Clean the raw sales ``lines``, give them their surrogate keys and add them as ``batch``.

    Returns the fact rows added: 0 for a batch that was added before, and for one without lines. An
    id that comes back with other lines than it first had fails, as one of the two would be lost.
    """
    spark = lines.sparkSession
    delivered = fingerprint(lines)
    known = read_ledger(spark, root).where(F.col("batch") == batch).first()
    if known:
        if known["fingerprint"] != delivered:
            raise ValueError(f"batch {batch!r} was added before with other lines")
        return 0
    folder = f"{root}/rows/batch={batch}"
    fact_sales(silver_sales(lines), dim_products, dim_customers).write.mode("overwrite").parquet(folder)
    written = spark.read.schema(FACT_SCHEMA).parquet(folder)
    entry = written.agg(F.count("*").alias("fact_rows"), F.sum("sales_amount").alias("total_sales")).select(
        F.lit(batch).alias("batch"), F.lit(delivered).alias("fingerprint"), "fact_rows", "total_sales")
    row = entry.first()
    spark.createDataFrame([row], _LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return row["fact_rows"]
