"""Inventory jobs over a folder of tables, each (spark, folder) -> DataFrame.

Jobs that write snapshots put them in a new folder under the shared checkpoint root unless an
output folder is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.inventory import history as H
from quarry.plans.inventory import reads as R
from quarry.plans.inventory import writes as W
from quarry.session import scratch_folder

movement_value = R.movement_value_job
restock_gap = R.restock_gap_job
inventory_kpis = R.inventory_kpis_job
stock_by_supplier = R.stock_by_supplier_job
needs_reorder = R.needs_reorder_job
supplier_contacts = R.supplier_contacts_job
product_history = R.product_history_job
reorder_list = R.reorder_list_job
price_percent_ranks = R.price_percent_ranks_job
price_at_percent_rank = R.price_at_percent_rank_job
price_stock_moments = R.price_stock_moments_job
category_covariance = R.category_covariance_job
category_price_summary = R.category_price_summary_job
suppliers_per_category = R.suppliers_per_category_job
lookup_lists = R.lookup_lists_job
stock_balance_check = R.stock_balance_check_job
stock_level_history = H.stock_level_history_job
reorder_lead_time = H.reorder_lead_time_job
reorder_deadlines = H.reorder_deadlines_job
inventory_constraints = W.inventory_constraints_job


def import_inventory(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    return W.import_inventory(spark, data_dir, target_root or scratch_folder(spark, "inventory-import"))


def receive_reorders(spark: SparkSession, data_dir: str, as_of: dt.date = W.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    return W.receive_reorders_job(spark, data_dir, out or scratch_folder(spark, "inventory-receipts"), as_of)


def add_products(spark: SparkSession, data_dir: str, batch: DataFrame, as_of: dt.date = W.DEFAULT_AS_OF,
                 out: str | None = None) -> DataFrame:
    return W.add_products(W.read_inventory(spark, data_dir), batch, out or scratch_folder(spark, "inventory-new"), as_of)


def place_reorders(spark: SparkSession, data_dir: str, batch: DataFrame, as_of: dt.date = W.DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    return W.place_reorders(W.read_inventory(spark, data_dir), batch, out or scratch_folder(spark, "inventory-reorders"), as_of)
