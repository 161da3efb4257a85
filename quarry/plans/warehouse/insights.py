"""Customer and product insights over the cleaned sales lines: product lifecycles, products bought
together and customer segments."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import interpolated_quantiles
from quarry.session import cut_lineage

# ---- product lifecycle -----------------------------------------------------------------------

_MEASURES = ["lines", "sales", "sales_lines", "quantity", "quantity_lines"]


def product_lifecycle(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Every cleaned product version with its validity range and the sales made on its days.

    A version gets the lines of its product number ordered from its start to its end date, both
    included; versions that are valid on the same day each get them. Lines that fit no version make
    one more row per product number. Counts are 0 and sums NULL where a version sold nothing.

    Lines are first summed per product and day. Running totals over those days then answer each
    version with two look-ups (all sales before its start, all before the day after its end), so
    neither a best-seller nor a product with very many versions is compared line by line.
    """
    number, day = F.col("sls_prd_key").alias("number"), F.col("sls_order_dt").alias("day")
    daily = sales.groupBy(number, day).agg(
        F.count("*").alias("lines"),
        F.sum("sls_sales").alias("sales"), F.count("sls_sales").alias("sales_lines"),
        F.sum("sls_quantity").alias("quantity"), F.count("sls_quantity").alias("quantity_lines"))
    forever = F.lit(dt.date(9999, 12, 31))
    ranges = versions.select(
        "*", F.col("prd_start_dt").alias("from_day"),
        F.when(F.col("prd_start_dt").isNotNull(), F.coalesce(F.date_add("prd_end_dt", 1), forever)).alias("until_day"))

    # Days on which a product sold or its number of valid versions changed; a calendar bounds them.
    change = lambda column, step: ranges.select(
        F.col("prd_key").alias("number"), F.col(column).alias("day"), F.lit(step).alias("opened"))
    days = daily.withColumn("opened", F.lit(0)).unionByName(
        change("from_day", 1).unionByName(change("until_day", -1)).where("day IS NOT NULL"), allowMissingColumns=True)
    points = days.groupBy("number", "day").agg(*[F.sum(c).alias(c) for c in [*_MEASURES, "opened"]])
    order = Window.partitionBy("number").orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    dated = points.where("number IS NOT NULL AND day IS NOT NULL").select(
        "*", F.sum("opened").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("valid"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in _MEASURES])

    def before(side: str) -> DataFrame:
        return dated.select(F.col("number").alias(f"{side}_number"), F.col("day").alias(f"{side}_at"),
                            F.struct(*[F.col(f"{c}_before").alias(c) for c in _MEASURES]).alias(side))

    held = ranges.join(before("first"), (F.col("prd_key") == F.col("first_number")) & (F.col("from_day") == F.col("first_at")), "left").join(
        before("last"), (F.col("prd_key") == F.col("last_number")) & (F.col("until_day") == F.col("last_at")), "left")
    total = lambda c: F.coalesce(F.col(f"last.{c}") - F.col(f"first.{c}"), F.lit(0))
    sold = held.select(
        F.col("prd_key").alias("product_number"), F.col("prd_id").alias("product_id"), F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"), F.col("prd_start_dt").alias("start_date"), F.col("prd_end_dt").alias("end_date"),
        *_totals(total("lines"), total("sales"), total("sales_lines"), total("quantity"), total("quantity_lines")))

    # Days of sales on which no version was valid, and lines without a product number or date.
    unfit = dated.where("valid = 0").select("number", *_MEASURES).unionByName(
        points.where("number IS NULL OR day IS NULL").select("number", *_MEASURES)).where("lines > 0")
    rest = unfit.groupBy("number").agg(*[F.sum(c).alias(c) for c in _MEASURES]).select(
        F.col("number").alias("product_number"), *_totals(*[F.col(c) for c in _MEASURES]))
    return sold.unionByName(rest, allowMissingColumns=True)


def _totals(lines: Column, sales: Column, sales_lines: Column, quantity: Column, quantity_lines: Column) -> list[Column]:
    return [lines.cast("bigint").alias("order_lines"), F.when(sales_lines > 0, sales).cast("bigint").alias("total_sales"),
            F.when(quantity_lines > 0, quantity).cast("bigint").alias("total_quantity")]


# ---- products bought together ----------------------------------------------------------------

BASKET_BLOCK = 256  # products of one order that a task pairs with as many others at a time


def products_bought_together(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share an order, with their order counts and lift.

    ``lift`` is how much more often the pair occurs than if products were drawn independently. Lines
    without an order number or product number are ignored, and a product counts once per order.

    An order of more than ``block`` products is cut into blocks that are paired block by block, so that
    the pairs of one very large order (every pair is part of the result) are made by many tasks.
    """
    baskets = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).dropna().distinct()
    sizes = baskets.groupBy("order").agg(F.count("*").alias("size"))
    orders = sizes.count()
    blocks = F.ceil(F.col("size") / block)
    held = baskets.join(sizes.where("size > 1"), "order").select(
        "order", "product", blocks.alias("blocks"), F.pmod(F.xxhash64("product"), blocks).alias("own"))
    # Block i meets block j once, under the key (order, smaller of both, greater of both).
    spread = held.select("order", "product", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keyed = spread.select("order", "product", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    a, b = keyed.alias("a"), keyed.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order", "low", "high")]
    # Two products of one block also meet under every other block's key; only their own counts.
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high"))
    pairs = a.join(b, reduce(Column.__and__, [*same, F.col("a.product") < F.col("b.product"), once])).groupBy(
        F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(F.count("*").alias("orders_together"))
    popular = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    of = lambda side: popular.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# ---- customer segments -----------------------------------------------------------------------

def customer_measures(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """``customer_key, sales, orders, recency`` for every customer; NULL measures without sales rows."""
    bought = fact.where("customer_key IS NOT NULL").groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales"), F.max("order_date").alias("latest"))
    per_customer = bought.groupBy("customer_key").agg(
        F.sum("sales").alias("sales"), F.count("order_number").alias("orders"),
        F.datediff(F.lit(as_of), F.max("latest")).alias("recency"))
    return customers.select("customer_key").join(per_customer, "customer_key", "left")


def customer_segments(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers and their sales per combination of sales, order-count and recency bands.

    A band is 1 plus the number of the measure's exact quartiles below the customer's value, so band 1
    holds the least sales, the fewest orders and the most recent buyers. Customers without a value have
    no band. ``fact`` and ``customers`` are the star schema's sales fact and customer dimension.
    """
    measures = cut_lineage(customer_measures(fact, customers, as_of))  # read once for each band
    bands = []
    for name in ("sales", "orders", "recency"):
        quartiles = [r["quantile"] for r in interpolated_quantiles(measures, name, [0.25, 0.5, 0.75]).collect()]
        below = reduce(Column.__add__, [(F.col(name) > q).cast("int") for q in quartiles], F.lit(1))
        bands.append(F.when(F.col(name).isNotNull(), below).alias(f"{name}_band"))
    return measures.groupBy(*bands).agg(F.count("*").alias("customers"), F.sum("sales").cast("bigint").alias("total_sales"))
