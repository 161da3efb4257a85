"""Join building blocks: chained enrichment, null-aware anti join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# So many numeric keys fit into the memory of every executor.
BROADCAST_KEYS = 1_000_000


def left_enrich(base: DataFrame, lookups: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    """Chain of left joins: unmatched base rows stay, repeated lookup keys multiply rows."""
    out = base
    for lookup, on in lookups:
        out = out.join(lookup, on, "left")
    return out


def inner_join(left: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    out = left
    for right, on in steps:
        out = out.join(right, on, "inner")
    return out


def small_side(keys: DataFrame) -> DataFrame:
    """Numeric keys that are usually few, computed once; broadcast if they are, so that the rows they are matched
    with stay where they are. Spark's own estimate of such a derived side is as large as the tables behind it."""
    found = cut_lineage(keys)
    return F.broadcast(found) if found.count() <= BROADCAST_KEYS else found


def not_in_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)`` with its NULL rules.

    Nothing survives when ``right`` holds a NULL key; a NULL left key survives only an empty
    ``right``. The right side is summarised into one row (is it empty, does it hold a NULL), and
    the anti join itself is an ordinary equi anti join that can shuffle when both sides are big.
    """
    summary = right.agg(
        F.count(F.lit(1)).alias("_nin_rows"),
        F.count_if(F.col(right_key).isNull()).alias("_nin_nulls"),
    ).first()
    if summary["_nin_nulls"] > 0:
        return left.limit(0)
    if summary["_nin_rows"] == 0:
        return left
    keys = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_nin_key")).distinct()
    return left.where(F.col(left_key).isNotNull()).join(keys, F.col(left_key) == F.col("_nin_key"), "left_anti")


def exists_join(left: DataFrame, right: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Correlated ``EXISTS`` on several keys: a left-semi join (never multiplies left rows)."""
    filtered = right.where(where) if where is not None else right
    return left.join(filtered.select(*keys), list(keys), "left_semi")


def attach_global_stats(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Put whole-table scalars (e.g. means for centring) on every row.

    The one-row aggregate is computed first and applied as literals, so the row-level plan has
    no join at all and the scalars can be folded into expressions.
    """
    row = df.agg(*[a.alias(n) for n, a in aggs.items()]).first()
    return df.withColumns({n: F.lit(row[n]) for n in aggs})
