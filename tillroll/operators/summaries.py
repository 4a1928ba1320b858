"""Small stored summaries that answer later questions without reading the shop's tables again.

A day's customers are kept as a theta sketch and a month's values as a KLL sketch. Both merge: the sketch of a longer span is
made from those of shorter ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_key
from tillroll.operators.common import distinct_orders, lines_by_order
from tillroll.schema import COMPLETED

CUSTOMER_BITS = 14  # a sketch keeps up to 2^14 hashes: about 1 % error
VALUE_POINTS = 800  # accuracy of a value sketch: about 0.4 % of the values
COMPARED_RANKS = 400


def daily_customers(orders: DataFrame) -> DataFrame:
    """Per day with completed orders, a sketch of its customers: ``day``, ``customers``."""
    bought = orders.where((F.col("status") == COMPLETED) & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return bought.groupBy(F.col("order_date").alias("day")).agg(F.theta_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"))


def customers_in_spans(daily: DataFrame, spans: Sequence[int]) -> DataFrame:
    """From :func:`daily_customers`, a sketch ``last_<n>`` of the customers in the ``n`` days that end with each ``day``, for
    every day from the first to as many days after the last as the longest span has.

    Days are first merged in blocks of 1, 2, 4 and so on, and a span then takes the few largest blocks that fill it. So the
    rows grow with the days of the data, however long the spans and however many the customers."""
    levels = range(max(spans).bit_length())
    number = F.unix_date("day")
    merged = F.theta_union_agg("customers", CUSTOMER_BITS).alias("customers")
    blocks = daily.select("customers", F.explode(F.array(*(F.struct(F.lit(k).alias("level"), F.shiftright(number, k).alias("block")) for k in levels))).alias(
        "b")).select("customers", "b.*").groupBy("level", "block").agg(merged)
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", F.date_add("last", max(spans)))).alias("day"), F.explode(F.array(*map(F.lit, spans))).alias("span"))
    ends = days.select("day", "span", (number - F.col("span") + 1).alias("a"), (number + 1).alias("b"))
    fillers = []
    for k in levels:  # blocks low to high - 1 lie in the span; one at either end may have no neighbour to form a larger block with
        low, high = f"shiftright(a + {2 ** k - 1}, {k})", f"shiftright(b, {k})"
        fillers += [f"if({low} < {high} AND {low} % 2 <> 0, struct({k} AS level, {low} AS block), NULL)",
                    f"if({low} < {high} AND {high} % 2 <> 0, struct({k} AS level, {high} - 1 AS block), NULL)"]
    filled = ends.select("day", "span", F.explode(F.expr(f"array_compact(array({', '.join(fillers)}))")).alias("f")).select("day", "span", "f.*")
    found = filled.join(blocks, ["level", "block"]).groupBy("day", "span").agg(merged)
    return found.groupBy("day").agg(*(F.first(F.when(F.col("span") == n, F.col("customers")), ignorenulls=True).alias(f"last_{n}") for n in spans))


def rolling_active_customers(daily: DataFrame) -> DataFrame:
    """Per day: estimated customers with a completed order in the 7, 30 and 365 days that end with it, and those with one in
    the last 30 days who also had one in the 30 days before."""
    def estimate(sketch: str | Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    spans = customers_in_spans(daily, (7, 30, 365))
    before = spans.select(F.date_add("day", 30).alias("day"), F.col("last_30").alias("before"))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(spans, "day", "left").join(before, "day", "left").select(
        "day", *(estimate(f"last_{n}").alias(f"active_{n}d") for n in (7, 30, 365)),
        estimate(F.theta_intersection("last_30", "before")).alias("returning_30d"))


def monthly_values(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per numeric column and month of its order or review: ``value_count`` and a sketch of the ``values``."""
    def values(rows: DataFrame, table: str, date: str, columns: Sequence[str]) -> DataFrame:
        each = F.explode(F.array(*(F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns)))
        return rows.where(F.col(date).isNotNull()).select(F.trunc(date, "month").alias("first_day"), each.alias("v")).select("first_day", "v.*")

    amounts = distinct_orders(orders, "order_date", "total_amount")
    columns = ["quantity", "unit_price", "discount", "line_total"]
    lines = lines_by_order(items, *columns).join(amounts.select("order_id", "order_date"), "order_id")
    ratings = reviews.select("review_id", "review_date", "rating").dropDuplicates(["review_id"])
    found = values(amounts, "shop_orders", "order_date", ["total_amount"]).union(
        values(lines, "shop_order_items", "order_date", columns)).union(values(ratings, "shop_reviews", "review_date", ["rating"]))
    return found.where("value IS NOT NULL").groupBy("column_name", "first_day").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("value", VALUE_POINTS).alias("values"))


def monthly_value_drift(summaries: DataFrame) -> DataFrame:
    """From :func:`monthly_values`, the greatest difference between the shares of values up to any point in a month and in the
    month before. Each month is stood for by 401 evenly spread values, which move a share by less than 0.5 %."""
    before = summaries.select("column_name", F.add_months("first_day", 1).alias("first_day"), F.col("values").alias("before"))
    ranks = F.array(*(F.lit(i / COMPARED_RANKS) for i in range(COMPARED_RANKS + 1)))
    steps = F.concat(*(F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), _step(weight)) for sketch, weight in (("values", 1), ("before", -1))))
    month = ["column_name", "first_day", "value_count"]
    moved = summaries.join(before, ["column_name", "first_day"]).select(*month, F.explode(steps).alias("s")).groupBy(*month, "s.value").agg(
        F.sum("s.weight").alias("weight"))
    so_far = F.sum("weight").over(Window.partitionBy("column_name", "first_day").orderBy("value"))
    return moved.withColumn("apart", F.abs(so_far)).groupBy(*month).agg(F.max("apart").alias("apart")).select(
        "column_name", month_key("first_day").alias("month"), "value_count", (F.col("apart") / (COMPARED_RANKS + 1)).alias("distance"))


def _step(weight: int) -> Callable[[Column], Column]:
    return lambda value: F.struct(value.alias("value"), F.lit(weight).alias("weight"))
