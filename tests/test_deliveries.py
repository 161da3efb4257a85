"""Batches that are added once, and extracts that survive the way through delimited files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans.extracts import EXTRACT_SCHEMAS, column_report, load_extracts
from quarry.plans.warehouse import batches as B
from quarry.plans.warehouse import jobs as W
from quarry.sources.files import write_csv
from quarry.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return W.dim_products(spark, sf0001), W.dim_customers(spark, sf0001)


def test_batches_add_up_to_the_whole_fact_table(spark, sf0001, star):
    lines = read_table(spark, sf0001, "crm_sales_details")
    odd = F.coalesce(F.col("sls_quantity") % 2 == 1, F.lit(False))
    root = tempfile.mkdtemp(prefix="quarry-batches-")
    first = B.add_sales_batch("a", lines.where(odd), *star, root)
    files = set(B.read_fact(spark, root).inputFiles())
    second = B.add_sales_batch("b", lines.where(~odd), *star, root)
    assert B.add_sales_batch("b", lines.where(~odd), *star, root) == 0
    assert files < set(B.read_fact(spark, root).inputFiles())
    fact = B.read_fact(spark, root)
    assert first and second and fact.count() == first + second
    assert_same_rows(fact.collect(), W.fact_sales(spark, sf0001).collect())
    with pytest.raises(ValueError, match="other lines"):
        B.add_sales_batch("a", lines, *star, root)


def test_a_stop_before_the_ledger_entry_leaves_nothing_behind(spark, sf0001, star):
    lines = read_table(spark, sf0001, "crm_sales_details").where("sls_quantity = 1")
    root = tempfile.mkdtemp(prefix="quarry-batches-")
    added = B.add_sales_batch("a", lines, *star, root)
    # The rows of a batch whose run ended before the ledger entry.
    spark.read.parquet(f"{root}/rows/batch=a").write.parquet(f"{root}/rows/batch=b")
    assert B.read_fact(spark, root).count() == added
    assert B.add_sales_batch("b", lines, *star, root) == added
    assert B.read_fact(spark, root).count() == 2 * added
    assert B.add_sales_batch("empty", lines.limit(0), *star, root) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extracts_arrive_with_all_their_values(spark, data_root, folder):
    root = tempfile.mkdtemp(prefix="quarry-extracts-")
    want = []
    for name in EXTRACT_SCHEMAS:
        table = read_table(spark, f"{data_root}/{folder}", name)
        write_csv(table, f"{root}/{name}")
        want += column_report(name, table).collect()
    assert_same_rows(load_extracts(spark, {name: f"{root}/{name}" for name in EXTRACT_SCHEMAS}, f"{root}/loaded").collect(), want)


def test_awkward_text_survives_and_misfits_fail(spark):
    root = tempfile.mkdtemp(prefix="quarry-awkward-")
    # Made-up values with every character that delimited files treat specially.
    texts = [' a, "b" ', 'x\ny', 'x\r\ny', 'x\ry', '"', '""', "\\", '\\"', 'é, ü\n', ",", "\n", " ", "#1", "'", '\\,"']
    rows = [(i, t, dt.datetime(2024, 5, 6, 7, 8, 9, 123456)) for i, t in enumerate(texts)]
    schema = {"t": "id bigint, name string, at timestamp_ntz"}
    write_csv(spark.createDataFrame(rows, schema["t"]), f"{root}/t")
    load_extracts(spark, {"t": f"{root}/t"}, f"{root}/loaded", schema)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/loaded/t").collect())) == rows
    write_csv(spark.createDataFrame([("1", "a"), ("one", "b")], "id string, name string"), f"{root}/misfit")
    with pytest.raises(Exception):
        load_extracts(spark, {"t": f"{root}/misfit"}, f"{root}/again", {"t": "id bigint, name string"})


def test_exports_are_cut_into_files_that_separate_tasks_can_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quarry.sources.files.CSV_ROWS_PER_FILE", 10)
    write_csv(spark.range(25).coalesce(1), f"{tmp_path}/t")
    assert len(list((tmp_path / "t").glob("*.csv"))) == 3
    assert spark.read.csv(f"{tmp_path}/t", header=True).count() == 25
