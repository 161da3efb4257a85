"""Generic operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import aggregate as A
from quarry.operators import quality as Q
from quarry.operators import relational as R
from quarry.sources.catalog import publish_layer, published_objects


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", "10"), (2, None, "x"), (3, "c", None)], "id bigint, s string, n string")
    assert R.add_column(df, "flag", F.lit(1), after="id").columns == ["id", "flag", "s", "n"]
    upd = R.update_where(df, F.col("s") == "a", {"n": F.lit("99")})
    assert [r["n"] for r in upd.orderBy("id").collect()] == ["99", "x", None]
    # A NULL predicate keeps the row.
    assert sorted(r["id"] for r in R.delete_where(df, F.col("s") == "c").collect()) == [1, 2]
    typed = R.retype_columns(df, {"n": "int"})
    assert [r["n"] for r in typed.orderBy("id").collect()] == [10, None, None]
    assert R.reshape_columns(df, keep=["id", "s"], rename={"s": "label"}).columns == ["id", "label"]
    tagged = R.union_tagged({"a": df.select("id"), "b": df.select("id", "s")}, "source")
    assert tagged.columns == ["source", "id", "s"] and tagged.count() == 6
    assert R.concat_rows([df, df]).count() == 6
    assert R.first_rows(df, 2, [F.desc("id")]).collect()[0]["id"] == 3
    assert R.sample_rows(df, 2, "id", 7).count() == 2
    assert R.filter_like(df, "s", ["A%"]).count() == 1


def test_trailing_months_clamps_to_month_end(spark):
    df = spark.createDataFrame([(dt.date(2025, 5, 31),), (dt.date(2025, 2, 28),), (dt.date(2025, 2, 27),)], "d date")
    kept = sorted(r["d"] for r in R.trailing_months(df, "d", 3).collect())
    assert kept == [dt.date(2025, 2, 28), dt.date(2025, 5, 31)]


def test_pivots_and_string_aggregate(spark):
    long = spark.createDataFrame([("x", "a", 1.0), ("x", "a", 3.0), ("x", "b", None), ("y", "b", 5.0)], "k string, c string, v double")
    wide = {r["k"]: r for r in A.pivot_mean(long, ["k"], "c", "v", ["a", "b"]).collect()}
    assert wide["x"]["a"] == 2.0 and wide["x"]["b"] is None and wide["y"]["b"] == 5.0
    unique = long.where(F.col("v").isNotNull() & (F.col("v") != 3.0))
    assert {r["k"]: r["a"] for r in A.pivot_unique(unique, ["k"], "c", "v", ["a", "b"]).collect()} == {"x": 1.0, "y": None}
    with pytest.raises(Exception):
        A.pivot_unique(long, ["k"], "c", "v", ["a", "b"]).collect()
    joined = {r["k"]: r["vals"] for r in A.string_aggregate(long, ["k"], F.col("c"), ", ", "vals").collect()}
    assert joined == {"x": "a, a, b", "y": "b"}


def test_summaries(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    row = A.numeric_summary(df, ["v"]).first()
    assert round(row["stddev_pop"], 4) == 1.1180 and round(row["stddev_samp"], 4) == 1.2910
    ranges = {r["bucket"]: r["lines"] for r in A.range_histogram(
        spark.createDataFrame([(500.0,), (500.5,), (None,)], "p double"), "p", [("low", 0, 500)], "other").collect()}
    assert ranges == {"low": 1, "other": 2}
    assert A.count_summary(df, ["v"]).first()["distinct_v"] == 4


def test_cast_roundtrip_and_key_checks(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,), ("1",)], "s string")
    assert [r["s"] for r in Q.check_cast_roundtrip(df, "s", "int").collect()] == ["x"]
    keys = {r["s"]: r["row_count"] for r in Q.check_key(df, ["s"]).collect()}
    assert keys == {"1": 2, None: 1}


def test_published_names_are_replaced_and_outlive_the_session(spark):
    root = tempfile.mkdtemp(prefix="quarry-layer-")
    for n in (2, 3):
        spark.range(n).write.parquet(f"{root}/{n}")
    publish_layer(spark, "layer_test", f"{root}/db", tables={"t": f"{root}/2", "u": f"{root}/2"}, views={"v": f"{root}/2"})
    publish_layer(spark, "layer_test", f"{root}/db", tables={"t": f"{root}/3", "v": f"{root}/3"}, views={"u": f"{root}/3"})
    got = published_objects(spark.newSession(), {"layer_test": ["t", "u", "v"]}).collect()
    assert [tuple(r) for r in got] == [("layer_test", "t", "table", 1, 3), ("layer_test", "u", "view", 1, 3), ("layer_test", "v", "table", 1, 3)]


def test_pivot_refuses_repeated_cells(spark):
    cells = spark.createDataFrame([("a", "x", 1.0), ("a", "y", None), ("b", "x", 3.0)], "k string, c string, v double")
    assert sorted(map(tuple, A.pivot_unique(cells, ["k"], "c", "v", ["x", "y"]).collect())) == [("a", 1.0, None), ("b", 3.0, None)]
    with pytest.raises(Exception, match="repeated pivot cell"):
        A.pivot_unique(cells.union(cells.where("v = 3")), ["k"], "c", "v", ["x", "y"]).collect()


def test_repeated_rows_are_counted_without_grouping_whole_rows(spark):
    # NULLs leave a hash as it is, so the first three rows share one although only two of them are equal.
    rows = [(None, 1), (1, None), (None, 1), (2, 2), (None, None), (3, 3), (3, 3), (3, 3)]
    counted = Q.count_duplicate_rows(spark.createDataFrame(rows, "a int, b int"))
    assert counted.first().asDict() == {"total_rows": 8, "distinct_rows": 5, "duplicate_rows": 3}
    # Whole rows are grouped only if another row has their hash.
    assert "LeftSemi" in counted._jdf.queryExecution().toString()
    assert Q.count_duplicate_rows(spark.createDataFrame([], "a int, b int")).first().asDict() == {
        "total_rows": 0, "distinct_rows": 0, "duplicate_rows": 0}
