"""Sources and sinks through fresh temporary folders: CSV round trips, quoting, create-only
imports, full refresh, and the bronze load's stop-at-first-failure rule."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans.warehouse import layers as L
from quarry.sources.files import append_rows, full_refresh, read_csv_inferred, read_csv_quoted, read_csv_typed, write_csv
from tests.conftest import assert_same_rows


def test_csv_round_trip_with_declared_schema(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/crm_cust_info.parquet")
    folder = tempfile.mkdtemp(prefix="quarry-csv-") + "/customers"
    write_csv(src, folder)
    back = read_csv_typed(spark, folder, L.BRONZE_SCHEMAS["crm_cust_info"])
    # Empty strings and NULLs both come back as NULL from CSV; compare with that folding.
    fold = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in src.dtypes]
    assert_same_rows(back.collect(), src.select(*fold).collect())


def test_quoted_fields_commas_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="quarry-quoted-")
    # Made-up supplier rows with an embedded comma, a doubled quote and a line break.
    text = 'supplier_id,address\r\n1,"12 Main St, Springfield"\r\n2,"Unit ""B"", Dock 4"\r\n3,"Line one\nLine two"\r\n'
    with open(f"{folder}/suppliers.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv_quoted(spark, f"{folder}/suppliers.csv", "supplier_id bigint, address string", multi_line=True).collect()
    assert [tuple(r) for r in rows] == [(1, "12 Main St, Springfield"), (2, 'Unit "B", Dock 4'), (3, "Line one\nLine two")]
    with open(f"{folder}/plain.csv", "w", encoding="utf-8") as fh:
        fh.write("supplier_id,rating\n1,4.5\n2,3.0\n")
    inferred = read_csv_inferred(spark, f"{folder}/plain.csv")
    assert dict(inferred.dtypes) == {"supplier_id": "int", "rating": "double"}


def test_full_refresh_replaces_and_append_fills_defaults(spark):
    folder = tempfile.mkdtemp(prefix="quarry-refresh-") + "/t"
    assert full_refresh(spark.createDataFrame([(1,), (2,)], "id bigint"), folder) == 2
    assert full_refresh(spark.createDataFrame([(3,)], "id bigint"), folder) == 1
    append_rows(spark.createDataFrame([(4,)], "id bigint").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")), folder)
    stamped = tempfile.mkdtemp(prefix="quarry-append-") + "/t"
    append_rows(spark.createDataFrame([(5,)], "id bigint"), stamped, {"loaded_at": F.lit(dt.datetime(2026, 1, 1))})
    assert spark.read.parquet(stamped).first()["loaded_at"] == dt.datetime(2026, 1, 1)
    assert sorted(r["id"] for r in spark.read.parquet(folder).collect()) == [3, 4]


def test_bronze_load_from_csv_and_stop_at_first_failure(spark, sf0001):
    src = tempfile.mkdtemp(prefix="quarry-src-")
    paths = {}
    for name in L.BRONZE_SCHEMAS:
        write_csv(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{src}/{name}")
        paths[name] = f"{src}/{name}"
    bronze = tempfile.mkdtemp(prefix="quarry-bronze-")
    log = L.load_bronze(spark, paths, bronze).collect()
    assert [r["table_name"] for r in log] == list(L.BRONZE_SCHEMAS)
    for r in log:
        assert r["status"] == "ok" and r["rows_loaded"] == spark.read.parquet(f"{sf0001}/{r['table_name']}.parquet").count()
    broken = dict(paths, crm_sales_details=f"{src}/missing")
    again = tempfile.mkdtemp(prefix="quarry-bronze-")
    with pytest.raises(Exception):
        L.load_bronze(spark, broken, again)
    written = {name: spark.read.parquet(f"{again}/{name}").count() > 0 for name in ["crm_cust_info", "crm_prd_info"]}
    assert all(written.values())
    with pytest.raises(Exception):
        spark.read.parquet(f"{again}/erp_cust_az12").count()


def test_tables_are_written_with_zstd(spark, tmp_path):
    assert full_refresh(spark.range(5), f"{tmp_path}/t") == 5
    assert all(p.name.endswith(".zstd.parquet") for p in (tmp_path / "t").glob("*.parquet"))
