"""Streaming aggregates: arrival order, split batches, restarts and re-delivered rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quarry.plans.warehouse import jobs as W
from quarry.streaming import aggregates as S
from tests.conftest import assert_same_rows


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as several files, newest rows first, so lines arrive out of order."""
    ranked = df.withColumn("_part", F.abs(F.xxhash64(order_col)) % parts)
    for p in reversed(range(parts)):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p:03d}")


def test_daily_sales_stream_equals_batch_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    raw = spark.read.parquet(f"{sf001}/crm_sales_details.parquet")
    source = f"{work}/source"
    _split_into_files(raw, source, 6, "sls_ord_num")
    files = f"{source}/*"
    first = S.start_daily_sales(spark, files, f"{work}/sink", f"{work}/ckpt", files_per_batch=2)
    first.awaitTermination()
    # A second run on the same checkpoint processes nothing twice.
    S.start_daily_sales(spark, files, f"{work}/sink", f"{work}/ckpt", files_per_batch=2).awaitTermination()
    got = S.daily_sales_table(spark, f"{work}/sink").collect()
    batch = W.silver_sales(spark, sf001).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("bigint"), F.count("*").cast("bigint")).collect()
    assert_same_rows(got, batch)


def test_daily_sales_on_whole_table(spark, sf0001):
    got = S.stream_daily_sales(spark, sf0001).collect()
    batch = W.silver_sales(spark, sf0001).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("bigint"), F.count("*").cast("bigint")).collect()
    assert_same_rows(got, batch)


def test_stock_movement_counts_redelivered_entries_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="quarry-ledger-")
    entries = spark.read.parquet(f"{sf0001}/stock_entries.parquet")
    source = f"{work}/source"
    _split_into_files(entries, source, 4, "entry_id")
    S.start_stock_movement(spark, f"{source}/*", f"{work}/sink", f"{work}/ckpt", files_per_batch=1).awaitTermination()
    # The same entries delivered again in a new file after the restart.
    entries.where(F.col("entry_id") % 3 == 0).coalesce(1).write.parquet(f"{source}/part=999")
    S.start_stock_movement(spark, f"{source}/*", f"{work}/sink", f"{work}/ckpt", files_per_batch=1).awaitTermination()
    got = S.stock_movement_table(spark, f"{work}/sink").collect()
    batch = entries.groupBy("product_id", "change_type").agg(
        F.sum("change_quantity").cast("bigint"), F.count("*").cast("bigint"), F.max("entry_date")).collect()
    assert_same_rows(got, batch)


def test_small_files_arrive_in_one_batch(spark, sf0001, tmp_path):
    for name, run in (("crm_sales_details", S.run_daily_sales), ("stock_entries", S.run_stock_movement)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(20).write.parquet(f"{tmp_path}/{name}")
        assert run(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-out").count()
        assert [p.name for p in (tmp_path / f"{name}-out/sink").glob("batch_id=*")] == ["batch_id=0"]


def test_tables_stored_as_folders_of_part_files(spark, sf0001, tmp_path):
    for name in ("crm_sales_details", "stock_entries"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (S.stream_daily_sales, S.stream_stock_movement):
        whole = job(spark, sf0001).collect()
        assert whole
        assert_same_rows(job(spark, str(tmp_path)).collect(), whole)
