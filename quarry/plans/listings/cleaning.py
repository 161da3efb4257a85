"""Listing cleaning as one projection: every rule is a native Column expression, applied in a
single pass instead of one table rewrite per rule.

Raw columns: ``Sub Category``, ``Title``, ``Price``, ``Discount``, ``Rating``, ``Currency``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import mean_two_places

# Sub-category whose rows the analysis leaves out.
EXCLUDED_SUB_CATEGORY = "Home Security Systems & Cameras"
# Markup applied to the price when a discount's list price cannot be read from its text.
LIST_PRICE_MARKUP = 1.27
# Brand fixes: a first word containing '$' is a Nintendo listing; these fragments are Apple products.
DOLLAR_BRAND = "Nintendo"
APPLE_FRAGMENTS = ["%mac%", "%ipad%", "%airpods%"]


def parse_price(c: Column) -> Column:
    """'$1,299.99' -> 1299.99; '$10.00through-$20.00' -> 15.00 (midpoint of the range)."""
    plain = F.translate(c, "$,", "")
    dehyphen = F.replace(plain, F.lit("-"), F.lit(""))
    low = F.substring_index(dehyphen, "through", 1).try_cast("decimal(20,2)")
    high = F.substring_index(dehyphen, "through", -1).try_cast("decimal(20,2)")
    ranged = ((low + high) / 2).cast("decimal(20,2)")
    return F.when(c.ilike("%through%"), ranged).otherwise(plain.try_cast("decimal(20,2)"))


def discount_given(discount: Column) -> Column:
    """'No' when the text says No Discount, otherwise 'Yes' (NULL text included)."""
    return F.when(F.coalesce(discount.ilike("%No Discount%"), F.lit(False)), F.lit("No")).otherwise(F.lit("Yes"))


def list_price(price: Column, discount: Column) -> Column:
    """No Discount -> price; 'After ...' -> price plus the text's digits; otherwise price x markup."""
    digits = F.regexp_replace(discount, "[^0-9]", "").try_cast("decimal(20,0)")
    return (
        F.when(F.coalesce(discount.ilike("%No Discount%"), F.lit(False)), price)
        .when(F.coalesce(discount.ilike("%After%"), F.lit(False)), F.round(price + digits, 2))
        .otherwise(F.round(price * F.lit(LIST_PRICE_MARKUP).cast("decimal(3,2)"), 2))
        .cast("decimal(20,2)")
    )


def discount_type(discount: Column) -> Column:
    """First matching class wins; anything else is a Special Discount."""
    t = F.coalesce(discount, F.lit(""))
    return (
        F.when(t.ilike("%No Discount%"), F.lit("No Discount"))
        .when(t.ilike("%Price valid%"), F.lit("Price Valid Discount"))
        .when(t.ilike("%After%"), F.lit("Flat Discount Offers"))
        .otherwise(F.lit("Special Discount"))
    )


def average_rating(rating: Column) -> Column:
    """First decimal number in the text, NULL when there is none."""
    return F.regexp_substr(rating, F.lit(r"[0-9]+(\.[0-9]+)?")).try_cast("decimal(5,2)")


def reviews_count(rating: Column) -> Column:
    """Digits directly before ' reviews'."""
    return F.regexp_extract(rating, r"([0-9]+) reviews", 1).try_cast("int")


def brand_name(title: Column) -> Column:
    first = F.substring_index(title, " ", 1)
    brand = F.when(first.contains("$"), F.lit(DOLLAR_BRAND)).otherwise(first)
    apple = None
    for pattern in APPLE_FRAGMENTS:
        hit = brand.ilike(pattern)
        apple = hit if apple is None else apple | hit
    return F.when(F.coalesce(apple, F.lit(False)), F.lit("Apple")).otherwise(brand)


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed listing columns; the currency and raw rating columns are dropped, as are rows of the
    excluded sub-category (a NULL sub-category is kept)."""
    price = parse_price(F.col("Price"))
    discount = F.col("Discount")
    kept = raw.where(~F.coalesce(F.col("`Sub Category`") == F.lit(EXCLUDED_SUB_CATEGORY), F.lit(False)))
    return kept.select(
        F.col("`Sub Category`").alias("sub_category"),
        F.col("Title").alias("title"),
        price.alias("price"),
        list_price(price, discount).alias("mrp"),
        discount_type(discount).alias("discount_type"),
        discount_given(discount).alias("discount_given"),
        reviews_count(F.col("Rating")).alias("reviews_count"),
        average_rating(F.col("Rating")).alias("average_rating"),
        brand_name(F.col("Title")).alias("brandname"),
    )


def brand_summary(clean: DataFrame) -> DataFrame:
    """Per brand, compared ignoring case (reported as its smallest spelling): listings, price
    mean / min / max / population deviation to 2 places, and distinct sub-categories sold."""
    price = F.col("price")
    grouped = clean.groupBy(F.lower("brandname").alias("_key")).agg(
        F.min("brandname").alias("brandname"),
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        mean_two_places(F.sum(price), F.count(price)).alias("mean_price"), F.min(price).alias("_min"), F.max(price).alias("_max"),
        F.stddev_pop(price.cast("double")).alias("_sd"),
        F.count_distinct("sub_category").cast("bigint").alias("sub_categories"),
    )

    def two(c):
        return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(20,2)")

    return grouped.select("brandname", "listings", "mean_price",
                          two(F.col("_min")).alias("min_price"), two(F.col("_max")).alias("max_price"),
                          two(F.col("_sd")).alias("stddev_price"), "sub_categories")
