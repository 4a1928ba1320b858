"""The purchases behind reviews, which name a customer and a product but no order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.common import distinct_orders, lines_by_order


def verified_reviews(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per review: whether its customer had bought the product by that day (``verified``), the latest such order with its
    date, the ``days_after`` it and the number of ``purchases``.

    An as-of join: purchases and questions of one customer and product go through one window in the order of their days.
    Both shrink to a row for each day first, so that a window never holds more than two rows for each day of the data,
    however often a customer bought or reviewed a product.
    """
    pair = ["customer_id", "product_id"]
    dated = distinct_orders(orders, "customer_id", "order_date").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    bought = lines_by_order(items.where("product_id IS NOT NULL"), keys=("product_id",)).join(dated, "order_id").groupBy(*pair, F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_id").alias("order_id"))
    asked = reviews.select(*pair, F.col("review_date").alias("day")).dropna().distinct()
    days = bought.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*pair).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(~F.col("asked"), F.struct("order_id", "day"))
    answers = days.select(*pair, "day", "asked", F.sum("orders").over(so_far).alias("purchases"),
                          F.last(purchase, ignorenulls=True).over(so_far).alias("latest")).where("asked AND purchases > 0")
    answers = answers.select(*pair, F.col("day").alias("review_date"), "purchases", "latest")
    return reviews.select("review_id", *pair, "review_date").join(answers, [*pair, "review_date"], "left").select(
        "review_id", F.col("latest").isNotNull().alias("verified"), "latest.order_id", F.col("latest.day").alias("order_date"),
        F.date_diff("review_date", "latest.day").alias("days_after"), F.coalesce("purchases", F.lit(0)).alias("purchases"))
