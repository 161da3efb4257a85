"""Global numbering and ranking without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. The helpers here keep the work
spread out:

* ``number_rows`` sorts with range partitioning, cuts lineage with a reliable checkpoint so the
  partitioning is fixed, and adds per-partition offsets (one small row per partition, broadcast)
  to each row's position inside its partition.
* ``rank_table`` ranks *distinct values* with their counts, so one value held by a third of all
  rows is still one row. Distinct values are split into buckets at approximate quantiles, ranked
  inside each bucket, and bucket offsets are added. Ties get exact counts, so average ranks,
  percent ranks and exact order statistics follow from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | position in partition


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the global ``order`` (gap-free, no single partition).

    Rows tied on every ``order`` key are numbered in an arbitrary but fixed order; pass enough
    keys to make the order total when the numbering must be reproducible.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = cut_lineage(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_nr_pos", mid)
    part = F.shiftright(F.col("_nr_pos"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_nr_part")).agg(F.count(F.lit(1)).alias("_nr_n"))
    offsets = sizes.select(
        "_nr_part",
        (F.sum("_nr_n").over(Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_nr_off"),
    ).fillna(0, subset=["_nr_off"])
    # One row per partition: the broadcast is bounded by the partition count, not the data.
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_nr_part"), "inner")
    local = F.col("_nr_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return numbered.withColumn(name, F.col("_nr_off") + local + F.lit(start)).drop("_nr_pos", "_nr_part", "_nr_n", "_nr_off")


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """As many buckets as a shuffle has partitions, and at least 64."""
    return buckets or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bounds(value: str, buckets: int) -> Column:
    """Ascending values that split the distinct ones into about equal buckets."""
    return F.percentile_approx(value, [i / buckets for i in range(1, buckets)], max(10_000, 20 * buckets))


def _bounds_below(bounds: Column, value: str, buckets: int) -> Column:
    """How many of fewer than ``buckets`` ascending ``bounds`` lie below the value, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    # Past the last bound the comparison is NULL, so the step isn't taken.
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(bounds, n + step - 1) < F.col(value), n + step).otherwise(n))


def rank_table(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Distinct non-NULL values of ``value`` per ``by`` group, with exact tie counts.

    They are ranked in ``buckets`` tasks, by default as many as a shuffle has partitions.

    With ``weight``, each input row stands for that many rows (input already folded to counts).

    Columns: ``by...``, ``value``, ``n_value`` (rows holding the value), ``rows_before`` (rows in
    the group with a strictly smaller value), ``group_rows`` (non-NULL rows in the group).
    Average rank (1-based) is ``rows_before + (n_value + 1) / 2``.
    """
    by = list(by)
    if not by:
        return _rank_table_whole(df, value, buckets, weight)[0]
    buckets = _bucket_count(df, buckets)
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(rows.cast("bigint").alias("n_value"))
    bounds = counts.groupBy(*by).agg(
        _bounds(value, buckets).alias("_qbounds"),
        F.sum("n_value").alias("group_rows"),
    )
    # Bounded by (groups x buckets): safe to broadcast.
    bucket = _bounds_below(F.col("_qbounds"), value, buckets)
    bucketed = counts.join(F.broadcast(bounds), by, "inner").withColumn("_qbucket", bucket).drop("_qbounds")
    totals = bucketed.groupBy(*by, "_qbucket").agg(F.sum("n_value").alias("_qbucket_rows"))
    running = Window.partitionBy(*by).orderBy("_qbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_qbucket", F.coalesce(F.sum("_qbucket_rows").over(running), F.lit(0)).alias("_nr_off"))
    inside = Window.partitionBy(*by, "_qbucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), [*by, "_qbucket"], "inner").withColumn(
        "rows_before", (F.col("_nr_off") + F.coalesce(F.sum("n_value").over(inside), F.lit(0))).cast("bigint")
    )
    return ranked.select(*by, value, "n_value", "rows_before", F.col("group_rows").cast("bigint").alias("group_rows"))


def _rank_table_whole(df: DataFrame, value: str, buckets: int | None, weight: str | None) -> tuple[DataFrame, int]:
    """``rank_table`` without groups, and its row total. Total and bucket bounds are one small
    aggregate, applied as literals, so no join against a one-row table is needed."""
    buckets = _bucket_count(df, buckets)
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(rows.cast("bigint").alias("n_value"))
    stats = counts.agg(_bounds(value, buckets).alias("b"), F.sum("n_value").alias("n")).first()
    bounds, total = stats["b"] or [], int(stats["n"] or 0)
    bucket = _bounds_below(F.array(*map(F.lit, bounds)), value, buckets) if bounds else F.lit(0)
    bucketed = counts.withColumn("_qbucket", bucket)
    totals = bucketed.groupBy("_qbucket").agg(F.sum("n_value").alias("_qbucket_rows"))
    # At most ``buckets`` rows: the running sum over them is tiny.
    running = Window.orderBy("_qbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_qbucket", F.coalesce(F.sum("_qbucket_rows").over(running), F.lit(0)).alias("_nr_off"))
    inside = Window.partitionBy("_qbucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), "_qbucket", "inner").withColumn(
        "rows_before", (F.col("_nr_off") + F.coalesce(F.sum("n_value").over(inside), F.lit(0))).cast("bigint")
    )
    out = ranked.select(value, "n_value", "rows_before", F.lit(total).cast("bigint").alias("group_rows"))
    return out, total


def average_rank(rank_rows: DataFrame) -> Column:
    """1-based average rank of a ``rank_table`` row (ties share the mean of their positions)."""
    return F.col("rows_before") + (F.col("n_value") + F.lit(1)) / F.lit(2.0)


def order_statistics(rank_rows: DataFrame, value: str, positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Value at each requested 0-based position ``pos`` (a column of ``positions``, joined on ``by``).

    A value covers positions ``rows_before .. rows_before + n_value - 1``; the join is a range
    lookup on the distinct-value table, so no group's values are gathered into one buffer.
    """
    by = list(by)
    if not by:
        raise ValueError("order_statistics needs at least one group column (use a constant one)")
    # Rename the request side so the join never compares a column with itself when both
    # sides derive from the same plan.
    extra = [c for c in positions.columns if c not in (*by, "pos")]
    req = positions.select(
        *[F.col(k).alias(f"_req_{k}") for k in by], F.col("pos").alias("_req_pos"),
        *[F.col(c).alias(f"_req_x_{c}") for c in extra],
    )
    vals = rank_rows.select(*by, F.col(value).alias("_val"), "rows_before", "n_value")
    cond = [F.col(k) == F.col(f"_req_{k}") for k in by] + [
        F.col("_req_pos") >= F.col("rows_before"),
        F.col("_req_pos") < F.col("rows_before") + F.col("n_value"),
    ]
    joined = vals.join(F.broadcast(req), cond, "inner")
    return joined.select(
        *[F.col(f"_req_{k}").alias(k) for k in by], F.col("_req_pos").alias("pos"), F.col("_val").alias("value"),
        *[F.col(f"_req_x_{c}").alias(c) for c in extra],
    )


def _whole_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Ungrouped quantiles: the needed order positions are known literals once the row total is,
    so the distinct-value table is filtered to the values covering them (a handful of rows)."""
    ranks, n = _rank_table_whole(df, value, None, None)
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "q double, quantile double")
    wanted = []
    for q in probs:
        h = (n - 1) * float(q)
        lo = int(h // 1)
        wanted.append((float(q), h, lo, "lo"))
        wanted.append((float(q), h, min(lo + 1, n - 1), "hi"))
    covers = F.lit(False)
    for _, _, pos, _ in wanted:
        covers = covers | ((F.col("rows_before") <= pos) & (F.lit(pos) < F.col("rows_before") + F.col("n_value")))
    hits = ranks.where(covers).select(
        F.col(value).cast("double").alias("v"), "rows_before", "n_value",
        F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.lit(h).alias("h"), F.lit(pos).alias("pos"), F.lit(part).alias("part"))
                            for q, h, pos, part in wanted])).alias("_w"),
    ).where((F.col("rows_before") <= F.col("_w.pos")) & (F.col("_w.pos") < F.col("rows_before") + F.col("n_value")))
    pivoted = hits.groupBy(F.col("_w.q").alias("q"), F.col("_w.h").alias("h")).agg(
        F.max(F.when(F.col("_w.part") == "lo", F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("_w.part") == "hi", F.col("v"))).alias("_hi"),
    )
    frac = F.col("h") - F.floor("h")
    return pivoted.select("q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).cast("double").alias("quantile"))


def interpolated_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics at position (n-1)q.

    Returns ``by...``, ``q``, ``quantile``. Built on ``rank_table``: no group's values are held
    in one buffer, unlike the ``percentile`` aggregate.
    """
    by = list(by)
    if not by:
        return _whole_quantiles(df, value, probs)
    ranks = rank_table(df, value, by)
    groups = ranks.select(*by, "group_rows").distinct()
    wanted = groups.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs]))).withColumn(
        "h", (F.col("group_rows") - 1) * F.col("q")
    )
    lo = wanted.withColumn("pos", F.floor("h").cast("bigint")).withColumn("part", F.lit("lo"))
    hi = wanted.withColumn("pos", F.least(F.floor("h").cast("bigint") + 1, F.col("group_rows") - 1)).withColumn(
        "part", F.lit("hi")
    )
    stats = order_statistics(ranks, value, lo.unionByName(hi), by)
    pivoted = stats.groupBy(*by, "q", "h").agg(
        F.max(F.when(F.col("part") == "lo", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("part") == "hi", F.col("value"))).alias("_hi"),
    )
    frac = F.col("h") - F.floor("h")
    return pivoted.select(
        *by, "q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).cast("double").alias("quantile")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column], drop_null_keys: bool = True) -> DataFrame:
    """Each key's first row in the ``newest_first`` order (ties go to the smaller remaining columns).

    Implemented as ``min(struct(order..., row))`` per key, an aggregate that combines map-side:
    a key repeated across a large share of the rows is reduced before the shuffle instead of
    being sorted in one task. ``newest_first`` expressions must sort ascending (negate or
    invert descending keys before passing them).
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    src = df.where(~any_null) if drop_null_keys else df
    order = [e.alias(f"_o{i}") for i, e in enumerate(newest_first)]
    best = src.groupBy(*keys).agg(F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def close_validity(df: DataFrame, keys: Sequence[str], start: str, name: str = "end_date") -> DataFrame:
    """Add ``name``: the day before the key's next strictly later start day.

    It is NULL for a key's last versions and for rows without a key or start. The next start is
    looked up among each key's distinct days, so the work grows with the versions of a key and not
    with their square, and a key's versions spread over tasks by day.
    """
    day = F.to_date(start)
    following = F.lead("_cv_day").over(Window.partitionBy(*keys).orderBy("_cv_day"))
    days = df.select(*keys, day.alias("_cv_day")).where("_cv_day IS NOT NULL").distinct()
    ends = days.select(*keys, "_cv_day", F.date_sub(following, 1).alias(name))
    return df.withColumn("_cv_day", day).join(ends, [*keys, "_cv_day"], "left").select(*df.columns, name)
