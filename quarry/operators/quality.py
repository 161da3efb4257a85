"""Data-quality checks. Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import small_side


def check_key(df: DataFrame, keys: Sequence[str], allow_null: bool = False) -> DataFrame:
    """Key values held by more than one row (and, unless ``allow_null``, NULL keys) with counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") > 1
    if not allow_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return counted.where(bad)


def check_whitespace(df: DataFrame, cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per row and column whose value differs from its space-trimmed form.

    Columns are unpivoted in one scan; output has ``carry...``, ``column_name``, ``value``.
    """
    long = df.select(
        *carry,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("_kv"),
    ).select(*carry, "_kv.column_name", "_kv.value")
    return long.where(F.col("value") != F.trim(F.col("value")))


def profile_domains(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct raw values (exact, NULL included) of low-cardinality columns with their row counts.

    ``tables`` maps table name -> (frame, columns). Each table is unpivoted and counted in one pass.
    """
    parts = []
    for name, (df, cols) in tables.items():
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
            ).alias("_kv")
        ).select(F.lit(name).alias("table_name"), "_kv.column_name", "_kv.value")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows where any (earlier, later) pair is out of order; NULL comparisons are not violations."""
    cond = F.lit(False)
    for earlier, later in pairs:
        cond = cond | F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
    return df.where(cond)


def check_int_dates(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Distinct integer dates (0 read as NULL) that are NULL, non-positive, not 8 digits or out of range."""
    v = F.nullif(F.col(col), F.lit(0))
    bad = v.isNull() | (v <= 0) | (F.length(v.cast("string")) != 8) | (v > hi) | (v < lo)
    return df.select(v.alias(col)).where(bad).distinct()


def check_amounts(df: DataFrame, total: str, qty: str, price: str) -> DataFrame:
    """Distinct (total, qty, price) where total != qty * price or any is NULL, zero or negative."""
    t, q, p = F.col(total), F.col(qty), F.col(price)
    bad = (
        F.coalesce(t.cast("bigint") != q.cast("bigint") * p.cast("bigint"), F.lit(False))
        | t.isNull() | q.isNull() | p.isNull()
        | (t <= 0) | (q <= 0) | (p <= 0)
    )
    return df.where(bad).select(total, qty, price).distinct()


def check_date_range(df: DataFrame, col: str, lo: dt.date, as_of: dt.date) -> DataFrame:
    """Distinct non-NULL dates before ``lo`` or after ``as_of``."""
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(as_of))).select(col).distinct()


def check_orphans(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows whose dimension key is NULL (no dimension row matched, NULL natural keys included)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return fact.where(cond)


def check_cast_roundtrip(df: DataFrame, col: str, to_type: str) -> DataFrame:
    """Non-NULL values that a cast to ``to_type`` would lose (the safe cast gives NULL)."""
    c = F.col(col)
    return df.where(c.isNotNull() & c.try_cast(to_type).isNull())


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, duplicate_rows (rows repeating an earlier row in every column).

    Rows are first counted by a hash, which takes far less memory than whole rows do; only rows that
    share their hash with another are then compared in full.
    """
    row_hash = F.xxhash64(*df.columns)
    shared = small_side(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    copies = df.join(shared, row_hash == F.col("_hash"), "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    total = F.lit(df.count()).cast("bigint")
    repeats = F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
    return copies.agg(repeats.alias("duplicate_rows")).select(
        total.alias("total_rows"), (total - F.col("duplicate_rows")).alias("distinct_rows"), "duplicate_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: name, simple type name, non-NULL and NULL counts, from one aggregate pass."""
    aggs = []
    for field in df.schema.fields:
        aggs.append(F.count(F.col(f"`{field.name}`")).alias(f"nn_{len(aggs)}"))
    total = F.count(F.lit(1)).alias("_total")
    counts = df.agg(total, *aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"nn_{i}").cast("bigint").alias("non_null"),
            (F.col("_total") - F.col(f"nn_{i}")).cast("bigint").alias("nulls"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def violation_rows(df: DataFrame, id_col: Column, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate (rule, column, predicate) triples in one scan; one output row per true predicate.

    Output: table_name, row_id, rule, column_name.
    """
    flags = F.array(
        *[F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, pred in rules]
    )
    return (
        df.select(id_col.cast("bigint").alias("row_id"), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("_v"))
        .select(F.lit(table).alias("table_name"), "row_id", "_v.rule", "_v.column_name")
    )
