"""Whole-warehouse refresh: layers written to a run folder, published only when complete."""

from __future__ import annotations

import tempfile

import pytest

from quarry.plans.warehouse import layers as L


def _sources(data_dir):
    return {name: f"{data_dir}/{name}.parquet" for name in L.BRONZE_SCHEMAS}


def test_refresh_publishes_complete_runs_only(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quarry-wh-")
    log = {(r["layer"], r["table_name"]): r["rows_written"]
           for r in L.warehouse_refresh(spark, _sources(sf0001), root, fmt="parquet").collect()}
    assert len(log) == 15
    assert log[("bronze", "crm_sales_details")] == spark.read.parquet(f"{sf0001}/crm_sales_details.parquet").count()
    first = L.published_root(spark, root)
    assert spark.read.parquet(f"{first}/gold/fact_sales").count() == log[("gold", "fact_sales")]
    audit = spark.read.parquet(f"{first}/gold/_audit")
    assert audit.count() == 19
    broken = dict(_sources(sf0001), erp_loc_a101=f"{sf0001}/no_such_table.parquet")
    with pytest.raises(Exception):
        L.warehouse_refresh(spark, broken, root, fmt="parquet")
    # The failed run was never published: readers still see the first complete run.
    assert L.published_root(spark, root) == first
