"""Monthly sales forecasts per product category, with a forecast of the past year to judge them by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

HISTORY = 36  # months that a trend is fitted to


def sales_forecast(fact: DataFrame, products: DataFrame, year: int, history: int = HISTORY) -> DataFrame:
    """``category, month, actual, forecast`` for each month of ``year`` and of the year before it.

    A year's forecast knows only the sales before that year: a straight line through the category's last
    ``history`` months (0 without sales), moved half-way to what the month of the year usually sells
    above or below the line over all categories. It is never negative. Sales without a date or category
    or from ``year`` on are ignored; ``actual`` is NULL in ``year``.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    per_product = fact.where(F.col("order_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1))).groupBy(
        "product_key", number.alias("n")).agg(F.sum("sales_amount").alias("sales"))
    sold = per_product.join(products.select("product_key", "category").where("category IS NOT NULL"), "product_key")
    # One row per category and month from here on.
    monthly = cut_lineage(sold.groupBy("category", "n").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")))

    targets = monthly.select("category").distinct().select("category", F.explode(F.array(F.lit(year - 1), F.lit(year))).alias("target"))
    months = targets.select("*", F.explode(F.sequence(F.lit(-history), F.lit(11))).alias("x")).withColumn("n", F.col("target") * 12 + F.col("x"))
    known = months.join(monthly, ["category", "n"], "left").withColumn(
        "sales", F.when(F.col("n") < year * 12, F.coalesce("sales", F.lit(0))))
    before = known.where("x < 0")
    line = before.groupBy("category", "target").agg(F.regr_slope("sales", "x").alias("slope"), F.regr_intercept("sales", "x").alias("base"))
    fitted = known.join(line, ["category", "target"]).withColumn("trend", F.greatest(F.expr("base + slope * x"), F.lit(0.0)))
    same_month = Window.partitionBy("target", F.col("n") % 12)
    past = lambda c: F.sum(F.when(F.col("x") < 0, F.col(c))).over(same_month)
    season = F.coalesce(F.try_divide(past("sales"), past("trend")), F.lit(1.0))
    return fitted.withColumn("forecast", F.col("trend") * (1 + season) / 2).where("x >= 0").select(
        "category", F.make_date("target", F.col("x") + 1, F.lit(1)).alias("month"), F.col("sales").cast("bigint").alias("actual"), "forecast")
