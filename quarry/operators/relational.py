"""Projections, filters, sorts, sampling and set operations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reshape_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select / reorder, rename and drop columns in one projection."""
    out = df.select(*keep) if keep else df
    out = out.drop(*drop) if drop else out
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_like(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows whose value matches any SQL wildcard pattern (``%``, ``_``), ignoring case."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.col(col).ilike(p)
    return df.where(cond)


def add_column(df: DataFrame, name: str, expr: Column, after: str | None = None) -> DataFrame:
    """Add a derived column at a given position (after ``after``, else last)."""
    cols = [c for c in df.columns if c != name]
    pos = cols.index(after) + 1 if after else len(cols)
    return df.select(*[F.col(c) for c in cols[:pos]], expr.alias(name), *[F.col(c) for c in cols[pos:]])


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns on rows where the predicate is true (NULL predicate leaves the row)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def retype_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Change column types; ``safe`` turns unparseable values into NULL instead of failing."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def trailing_months(df: DataFrame, date_col: str, months: int, anchor: dt.date | None = None) -> DataFrame:
    """Rows on or after (latest date - ``months`` calendar months); the anchor is the table's own max.

    ``add_months`` clamps to the month's last day (May 31 - 3 months = Feb 28/29).
    """
    if anchor is None:
        anchor = df.agg(F.max(date_col)).first()[0]
    if anchor is None:
        return df.limit(0)
    return df.where(F.col(date_col) >= F.add_months(F.lit(anchor), -months))


def in_month(df: DataFrame, ts_col: str, year: int, month: int) -> DataFrame:
    """Rows in one calendar month as a half-open range, which Parquet row-group stats can prune."""
    first = dt.datetime(year, month, 1)
    after = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    c = F.col(ts_col)
    return df.where((c >= F.lit(first)) & (c < F.lit(after)))


def extract_entity(wide: DataFrame, prefix: str, present: str, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Take the ``Prefix.*`` columns of a wide sheet and drop rows whose presence column is empty."""
    cols = [c for c in wide.columns if c.startswith(prefix + ".")]
    out = wide.select(*[F.col(f"`{c}`").alias(c[len(prefix) + 1:]) for c in cols])
    out = out.where(F.col(present).isNotNull() & (F.trim(F.col(present)) != ""))
    return out.withColumnsRenamed(dict(rename)) if rename else out


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort; callers state NULL placement with asc_nulls_first / desc_nulls_last."""
    return df.orderBy(*keys)


def first_rows(df: DataFrame, n: int, order: Sequence[Column] = ()) -> DataFrame:
    """Top-n preview (ordered when ``order`` is given): a bounded per-partition heap, not a full sort."""
    return (df.orderBy(*order) if order else df).limit(n)


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash of ``key``: each key equally likely,
    the same input and seed give the same sample. Runs as a bounded top-n, not a global sort."""
    score = F.xxhash64(F.col(key), F.lit(seed))
    return df.withColumn("_qscore", score).orderBy("_qscore", key).limit(n).drop("_qscore")


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """UNION ALL of differently shaped frames, each labelled with its source, NULL padded."""
    out = None
    for label, frame in frames.items():
        tagged = frame.select(F.lit(label).alias(tag), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def concat_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def filter_rows(df: DataFrame, predicate: Column | str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Rows where ``predicate`` is true; a SQL text predicate may use named ``:param`` markers
    bound from ``args`` (values are bound, never pasted into the text)."""
    if isinstance(predicate, str):
        view = f"_filter_rows_{abs(hash((id(df), predicate))) % 10**9}"
        df.createOrReplaceTempView(view)
        try:
            return df.sparkSession.sql(f"SELECT * FROM {view} WHERE {predicate}", args=dict(args or {}))
        finally:
            df.sparkSession.catalog.dropTempView(view)
    return df.where(predicate)
