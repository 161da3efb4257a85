"""Cleaning expressions. Each returns a native Column, so whole tables are cleaned inside
whole-stage code generation with no Python per row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Col = Column | str


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Col) -> Column:
    """Strip leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(_c(c))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({name: trim_spaces(name) for name in cols})


def decode_values(c: Col, mapping: Mapping[str, str], default: str | None = "n/a") -> Column:
    """Trim, fold case and map codes to labels; anything else (NULL and empty included) -> ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def standardize_values(c: Col, aliases: Mapping[str, str], blank: str = "n/a") -> Column:
    """Map alias spellings (compared trimmed, ignoring case) to one name; blank or NULL -> ``blank``;
    everything else passes through trimmed, as written."""
    t = trim_spaces(c)
    key = F.upper(t)
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for alias, name in aliases.items():
        out = out.when(key == F.lit(alias.upper()), F.lit(name))
    return out.otherwise(t)


def strip_prefix(c: Col, prefix: str) -> Column:
    """Remove a leading ``prefix`` matched ignoring case; other values pass unchanged."""
    c = _c(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()), F.substring(c, n + 1, 1 << 30)).otherwise(c)


def remove_chars(c: Col, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_c(c), chars, "")


def null_after(c: Col, as_of: dt.date | dt.datetime) -> Column:
    """Values later than ``as_of`` become NULL (a future birth date is not a birth date)."""
    c = _c(c)
    return F.when(c <= F.lit(as_of), c)


def parse_int_date(c: Col) -> Column:
    """``yyyymmdd`` integer -> DATE. 0, NULL, anything not exactly 8 characters, or not a real
    calendar date gives NULL instead of failing the load."""
    s = _c(c).cast("string")
    return F.when((F.length(s) == 8) & (_c(c) != 0), F.try_to_date(s, "yyyyMMdd"))


def split_category_key(c: Col) -> tuple[Column, Column]:
    """Composite product key ``AA-BB-rest``: characters 1-5 (``-`` -> ``_``) are the category id,
    characters 7 onward the product number used by sales lines."""
    c = _c(c)
    return F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_")), F.substring(c, 7, 1 << 30)


def repair_sales_amounts(sales: Col, qty: Col, price: Col) -> tuple[Column, Column]:
    """Repair a line total and unit price from each other, both read from the raw values.

    total: ``qty * |price|`` when the total is NULL, non-positive, or differs from it (a NULL
    comparison does not count as differing). price: ``total / qty`` truncated toward zero when the
    price is NULL or non-positive (NULL when qty is 0 or total NULL).
    """
    s, q, p = _c(sales).cast("bigint"), _c(qty).cast("bigint"), _c(price).cast("bigint")
    expected = q * F.abs(p)
    differs = F.coalesce(s != expected, F.lit(False))
    new_sales = F.when(s.isNull() | (s <= 0) | differs, expected).otherwise(s)
    # s - s % q is an exact multiple of q (Spark's % keeps the dividend's sign), so the
    # division truncates toward zero without floating-point rounding.
    derived_price = F.when((q != 0) & s.isNotNull(), ((s - s % q) / q).cast("bigint"))
    new_price = F.when(p.isNull() | (p <= 0), derived_price).otherwise(p)
    return new_sales.cast("int"), new_price.cast("int")


def replace_missing(c: Col, fill=None, sentinel=None) -> Column:
    """NULL -> ``fill`` (when given); a ``sentinel`` value -> NULL (when given)."""
    out = _c(c)
    if sentinel is not None:
        out = F.nullif(out, F.lit(sentinel))
    if fill is not None:
        out = F.coalesce(out, F.lit(fill))
    return out


def prefer_source(primary: Col, fallback: Col, unknown: str = "n/a") -> Column:
    """The primary value unless it is the ``unknown`` marker, then the fallback, then the marker."""
    return F.coalesce(F.nullif(_c(primary), F.lit(unknown)), _c(fallback), F.lit(unknown))
