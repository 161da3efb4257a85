"""Continuously maintained aggregates over arriving rows.

* Daily sales totals: raw sales lines arrive as files in any order; each line is cleaned with the
  silver rules and added to its order date's running total. There is no watermark, because late
  lines for old dates must still count; the state holds one row per date, which stays small.
* Stock movement: ledger entries arrive as files; an entry delivered twice counts once, so the
  stream drops repeated entry ids before aggregating per product and change type. That state
  grows with the number of entries, so it lives in the RocksDB state store (on disk, per shuffle
  partition) rather than on the executors' heap.

Both write through ``versioned_writer`` and restart from their checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.inventory.writes import INVENTORY_SCHEMAS
from quarry.plans.warehouse.layers import BRONZE_SCHEMAS
from quarry.plans.warehouse.silver import silver_sales
from quarry.session import is_folder, scratch_folder
from quarry.sources.tables import table_path
from quarry.streaming.sinks import read_current, versioned_writer

DAILY_KEYS, DAILY_VALUES = ["order_date"], ["total_sales", "lines"]
MOVEMENT_KEYS, MOVEMENT_VALUES = ["product_id", "change_type"], ["net_quantity", "entries", "last_entry_date"]

# Input read by one micro-batch. Every batch costs the same fixed work per state partition, so batches are bounded by
# bytes: many small files arrive together instead of making many small batches.
BATCH_BYTES = 1 << 30

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_sales_updates(lines: DataFrame) -> DataFrame:
    clean = silver_sales(lines)
    return clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("bigint").alias("total_sales"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def stock_movement_updates(entries: DataFrame) -> DataFrame:
    once = entries.dropDuplicates(["entry_id"])
    return once.groupBy("product_id", "change_type").agg(
        F.sum("change_quantity").cast("bigint").alias("net_quantity"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.max("entry_date").alias("last_entry_date"),
    )


def _start(updates: DataFrame, sink: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(versioned_writer(sink))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _file_stream(spark: SparkSession, schema: str, source: str, files_per_batch: int | None, name_glob: str | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source)


def start_daily_sales(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
    name_glob: str | None = None,
) -> StreamingQuery:
    """Stream raw sales files from the folder ``source`` (optionally only names matching
    ``name_glob``) into the daily totals sink, ``files_per_batch`` at a time (None: ``BATCH_BYTES``)."""
    lines = _file_stream(spark, BRONZE_SCHEMAS["crm_sales_details"], source, files_per_batch, name_glob)
    return _start(daily_sales_updates(lines), sink, checkpoint, available_now, "daily_sales")


def start_stock_movement(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
    name_glob: str | None = None,
) -> StreamingQuery:
    """Stream ledger files from ``source`` into the per product and type movement sink, batched as daily sales are."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    entries = _file_stream(spark, INVENTORY_SCHEMAS["stock_entries"], source, files_per_batch, name_glob)
    return _start(stock_movement_updates(entries), sink, checkpoint, available_now, "stock_movement")


def daily_sales_table(spark: SparkSession, sink: str) -> DataFrame:
    return read_current(spark, sink, DAILY_KEYS, DAILY_VALUES, "order_date date, total_sales bigint, lines bigint")


def stock_movement_table(spark: SparkSession, sink: str) -> DataFrame:
    return read_current(spark, sink, MOVEMENT_KEYS, MOVEMENT_VALUES,
                        "product_id bigint, change_type string, net_quantity bigint, entries bigint, last_entry_date date")


def run_daily_sales(spark: SparkSession, source: str, root: str, name_glob: str | None = None) -> DataFrame:
    """Process everything available in ``source`` (resuming from ``root``'s checkpoint) and return the totals."""
    query = start_daily_sales(spark, source, f"{root}/sink", f"{root}/checkpoint", name_glob=name_glob)
    query.awaitTermination()
    return daily_sales_table(spark, f"{root}/sink")


def run_stock_movement(spark: SparkSession, source: str, root: str, name_glob: str | None = None) -> DataFrame:
    query = start_stock_movement(spark, source, f"{root}/sink", f"{root}/checkpoint", name_glob=name_glob)
    query.awaitTermination()
    return stock_movement_table(spark, f"{root}/sink")


def _table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name filter that stream a table stored as a folder of part files or as one file."""
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def stream_daily_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The sales table of ``data_dir`` read as a stream into daily totals (state under ``root``)."""
    source, names = _table_source(spark, data_dir, "crm_sales_details")
    return run_daily_sales(spark, source, root or scratch_folder(spark, "daily-sales"), names)


def stream_stock_movement(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ledger of ``data_dir`` read as a stream into per product and type movement (state under ``root``)."""
    source, names = _table_source(spark, data_dir, "stock_entries")
    return run_stock_movement(spark, source, root or scratch_folder(spark, "stock-movement"), names)
