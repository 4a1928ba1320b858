"""Whether a figure is unusual or a difference real, judged by how much the figures vary anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import distinct_lines, distinct_orders

WEEKS = 8  # before and after a day that it is compared with
MAX_SCORE = 3.5
NORMAL_SPREAD = 1.4826  # a normal distribution's standard deviation by its median distance from the median
MIN_ORDERS = 100


def unusual_sales_days(orders: DataFrame) -> DataFrame:
    """Per calendar day: completed revenue, what the same weekday usually brings (the median of the eight weeks before and
    after), how far the day is from it by the usual spread, and whether that is ``unusual``."""
    sold = distinct_orders(orders, "order_date", "total_amount", completed_only=True).where("order_date IS NOT NULL")
    daily = sold.groupBy(F.col("order_date").alias("day")).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    weeks = F.explode(F.array(*(F.lit(7 * w) for w in range(-WEEKS, WEEKS + 1) if w)))
    peers = days.select(F.col("revenue").cast("double").alias("peer"), "day", weeks.alias("shift")).select(
        F.expr("date_add(day, shift)").alias("day"), "peer")
    usual = peers.groupBy("day").agg(F.median("peer").alias("expected"), F.collect_list("peer").alias("peers"))
    spread = usual.select("day", "expected", F.explode("peers").alias("peer")).groupBy("day", "expected").agg(
        F.median(F.abs(F.col("peer") - F.col("expected"))).alias("spread"))
    score = (F.col("revenue").cast("double") - F.col("expected")) / (NORMAL_SPREAD * F.col("spread"))
    return days.join(spread, "day", "left").select("day", "revenue", "expected", F.when(F.col("spread") > 0, score).alias("score")).withColumn(
        "unusual", F.coalesce(F.abs("score") > MAX_SCORE, F.lit(False)))


def category_order_value_interval(products: DataFrame, orders: DataFrame, items: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Per category: how much more orders with it are worth on average than those without, and the 95 % confidence interval
    of that difference, from the variances of both groups.

    Orders without a category follow from the sums over all orders, so none of them is read for each category. All sums
    are exact, so the result doesn't depend on the order of rows."""
    amounts = distinct_orders(orders, "total_amount").where("total_amount IS NOT NULL")
    amount = F.col("total_amount")
    sums = F.count(F.lit(1)).alias("n"), F.sum(amount).alias("sum"), F.sum((amount * amount).cast("decimal(38,4)")).alias("squares")
    lines = distinct_lines(items, "order_id", "product_id").join(products.select("product_id", "category").dropDuplicates(["product_id"]), "product_id")
    having = lines.where("category IS NOT NULL").select("order_id", "category").distinct().join(amounts, "order_id").groupBy("category").agg(*sums)
    both = having.withColumn("all", amounts.agg(*sums).select(F.struct("n", "sum", "squares")).scalar())
    sides = both.select("category", F.col("n").alias("orders_with"), (F.col("all.n") - F.col("n")).alias("orders_without"),
                        *(F.col(c).cast("double").alias(f"{c}_with") for c in ("sum", "squares")),
                        *((F.col(f"all.{c}") - F.col(c)).cast("double").alias(f"{c}_without") for c in ("sum", "squares"))).where(
        (F.col("orders_with") >= min_orders) & (F.col("orders_without") >= min_orders))

    def error(side: str) -> str:  # the squared standard error of a mean
        return f"(squares_{side} - sum_{side} * sum_{side} / orders_{side}) / (orders_{side} - 1) / orders_{side}"

    measured = sides.withColumns({"difference": F.expr("sum_with / orders_with - sum_without / orders_without"),
                                  "error": F.expr(f"sqrt({error('with')} + {error('without')})")})
    return measured.select("category", "orders_with", "orders_without", "difference", F.expr("difference - 1.96 * error").alias("low"),
                           F.expr("difference + 1.96 * error").alias("high"))
