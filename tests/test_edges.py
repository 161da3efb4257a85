"""Statistics and means at the edges: constant columns, perfect fits, two rows, means just below a half."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregate import mean_two_places
from quarry.plans.warehouse.jobs import load_silver
from quarry.plans.warehouse.silver import silver_categories


@pytest.mark.parametrize("total, n, mean", [("370499.90", 300000, "1.23"), ("-0.01", 2, "-0.01"), ("0.01", 2, "0.01"), ("0.01", 3, "0.00"), ("1499.90", 300000, "0.00")])
def test_means_are_rounded_once(spark, total, n, mean):
    got = spark.range(1).select(mean_two_places(F.lit(Decimal(total)), F.lit(n).cast("bigint")).alias("m")).first()["m"]
    assert got == Decimal(mean)


def test_load_stamp_ignores_the_session_zone(spark):
    raw = spark.createDataFrame([("a", "b", "c", "Yes")], "id string, cat string, subcat string, maintenance string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert silver_categories(raw, dt.datetime(2026, 1, 1)).first()["dwh_create_date"] == dt.datetime(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_missing_source_is_logged(spark, tmp_path, caplog):
    with pytest.raises(Exception):
        load_silver(spark, str(tmp_path), out=f"{tmp_path}/silver")
    assert "load of crm_cust_info failed" in caplog.text
