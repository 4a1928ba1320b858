"""Building blocks shared by the operators: de-duplicated orders and lines, completed orders.

The order feed re-sends some rows in full, and some order lines repeat. An order is a
distinct ``order_id`` and a line a distinct ``order_item_id``; since repeated rows are
exact copies, de-duplicating on the key keeps every value. Callers name the columns they
need first, so the de-duplicating shuffle carries only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.partitions import spread
from tillroll.schema import COMPLETED


def distinct_orders(orders: DataFrame, *cols: str, completed_only: bool = False) -> DataFrame:
    """One row per ``order_id`` with the given columns (``order_id`` is always kept)."""
    keep = ["order_id"] + [c for c in cols if c != "order_id"]
    if completed_only:
        orders = orders.where(F.col("status") == F.lit(COMPLETED))
    return orders.select(*keep).dropDuplicates(["order_id"])


def completed_order_ids(orders: DataFrame) -> DataFrame:
    """Distinct ids of orders whose status is exactly 'Completed'."""
    return orders.where(F.col("status") == F.lit(COMPLETED)).select("order_id").distinct()


def distinct_lines(items: DataFrame, *cols: str) -> DataFrame:
    """One row per ``order_item_id`` with the given columns (``order_item_id`` is always kept)."""
    keep = ["order_item_id"] + [c for c in cols if c != "order_item_id"]
    return items.select(*keep).dropDuplicates(["order_item_id"])


def lines_by_order(items: DataFrame, *cols: str, keys: tuple[str, ...] = ("order_item_id",)) -> DataFrame:
    """One row per order and ``keys`` with the given columns, for steps that go on by order.

    Copies of a line share its order, so the lines are shuffled once, by order. Copies are dropped from sorted rows: a sort
    can spill and also serves the join with the orders, while a hash aggregate would hold all lines of a task twice."""
    keep = dict.fromkeys(["order_id", *keys, *cols])
    copy = F.row_number().over(Window.partitionBy("order_id", *keys).orderBy(keys[-1]))
    return spread(items.select(*keep), "order_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def completed_lines(items: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines whose order is a completed order."""
    return lines_by_order(items, *cols).join(completed_order_ids(orders), "order_id", "left_semi")


def product_line_totals(lines: DataFrame) -> DataFrame:
    """Per product: units, revenue and line count. Partial aggregation collapses hot products map-side."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
