"""Aggregations and reshaping: summaries, frequency tables, histograms, pivots, string aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_two_places(total: Column, n: Column) -> Column:
    """``total / n`` for an exact total with two decimals, rounded once to two places, halves away from zero."""
    cents = (total * 100).cast("bigint")
    twice = F.abs(cents) * 2 + n
    whole = F.try_divide(twice - twice % F.nullif(n * 2, F.lit(0)), n * 2).cast("decimal(20,0)")
    return (F.when(cents < 0, -whole).otherwise(whole) / 100).cast("decimal(20,2)")


def count_summary(df: DataFrame, distinct_cols: Sequence[str]) -> DataFrame:
    """Row count and exact distinct counts in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(c).alias(f"distinct_{c}") for c in distinct_cols],
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column (one row each): minimum, maximum, mean, population and sample deviation.

    One aggregate pass computes every column's moments; ``inline`` turns them into rows.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"), F.avg(x).alias(f"avg{i}"),
            F.stddev_pop(x).alias(f"sp{i}"), F.stddev_samp(x).alias(f"ss{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"min{i}").cast("double").alias("minimum"),
            F.col(f"max{i}").cast("double").alias("maximum"),
            F.col(f"avg{i}").alias("mean"),
            F.col(f"sp{i}").alias("stddev_pop"),
            F.col(f"ss{i}").alias("stddev_samp"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def grouped_summary(df: DataFrame, keys: Sequence[Column | str], col: str, places: int = 2) -> DataFrame:
    """Mean, min, max and population deviation per group, rounded half away from zero."""
    x = F.col(col)
    return df.groupBy(*keys).agg(
        F.round(F.avg(x), places).alias("mean"),
        F.round(F.min(x), places).alias("minimum"),
        F.round(F.max(x), places).alias("maximum"),
        F.round(F.stddev_pop(x), places).alias("stddev"),
    )


def grouped_measures(df: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), means: Sequence[str] = ()) -> DataFrame:
    """Sums and means over observed groups only."""
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(f"sum_{c}") for c in sums], *[F.avg(c).alias(f"mean_{c}") for c in means]
    )


def value_counts(df: DataFrame, col: str, count_name: str = "rows", dropna: bool = True) -> DataFrame:
    """Frequency and percentage share of each value (share of non-NULL rows when ``dropna``).

    The total is one scalar aggregate applied as a literal, so no window gathers the grouped
    rows into one task however many distinct values there are.
    """
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    total = src.count()
    return counts.withColumn("percent", F.try_divide(F.lit(100.0) * F.col(count_name), F.lit(float(total))))


def grouped_distinct_count(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count_distinct(col).cast("bigint").alias(name))


def conditional_share(df: DataFrame, key: str, col: str, values: Sequence[str]) -> DataFrame:
    """Per group: non-NULL count, count in ``values``, and the percentage (NULL when nothing counted)."""
    return df.groupBy(key).agg(
        F.count(col).cast("bigint").alias("staged"),
        F.count_if(F.col(col).isin(list(values))).cast("bigint").alias("early"),
    ).withColumn("early_pct", F.try_divide(F.lit(100.0) * F.col("early"), F.col("staged")))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max (last bin closed); empty bins included.

    One pass finds min and max; a second assigns bins with native expressions and counts them.
    """
    x = F.col(col).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, patients bigint"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("patients"),
    )


def range_histogram(
    df: DataFrame, col: str, ranges: Sequence[tuple[str, float, float]], other: str, per_mark: int = 5
) -> DataFrame:
    """Counts per labelled inclusive range (anything else, NULL included, is ``other``) and a
    text bar of ``round(n / per_mark)`` stars, halves rounded up."""
    x = F.col(col)
    label = None
    for name, lo, hi in ranges:
        cond = x.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.lit(other))
    counts = df.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    stars = F.floor(F.col("lines") / F.lit(per_mark) + F.lit(0.5)).cast("int")
    return counts.withColumn("bar", F.repeat(F.lit("*"), stars))


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Long to wide, averaging repeats; NULL values are dropped first."""
    return df.where(F.col(value).isNotNull()).groupBy(*index).pivot(column, values).agg(F.avg(value))


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Long to wide where every (index, column) cell must be unique; a repeated cell fails the job."""
    found = df.groupBy(*index, column).agg(F.count("*").alias("_rows"), F.first(value).alias("_value"))
    repeated = F.raise_error(F.concat(F.lit("repeated pivot cell: "), F.to_json(F.struct(*index, column))))
    cells = found.withColumn("_value", F.when(F.col("_rows") > 1, repeated).otherwise(F.col("_value")))
    return cells.groupBy(*index).pivot(column, values).agg(F.first("_value"))


def string_aggregate(df: DataFrame, keys: Sequence[str], expr: Column, sep: str, name: str) -> DataFrame:
    """Join the group's values, sorted, into one string (NULL when the group has none)."""
    agg = df.groupBy(*keys).agg(F.array_sort(F.collect_list(expr)).alias("_vals"))
    return agg.select(*keys, F.when(F.size("_vals") > 0, F.array_join("_vals", sep)).alias(name))
