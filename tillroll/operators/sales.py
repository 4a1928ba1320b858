"""Sales detail: the effect of discounts, returns, a cube for dashboards, overdue customers, complaints in reviews and
the headline figures of the business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_key, ratio, round_double
from tillroll.operators.common import completed_lines, distinct_orders, lines_by_order
from tillroll.schema import COMPLETED, MONEY

RETURNED = "Returned"
COMPLAINTS_PER_CATEGORY = 20


def discount_impact(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per category and discount: completed lines, units, revenue, discount given, gross profit and margin.

    Lines are summed per product and discount before they meet the catalogue."""
    lines = completed_lines(items, orders, "product_id", "quantity", "unit_price", "discount", "line_total")
    sold = lines.groupBy("product_id", "discount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_price") * F.col("discount")).alias("given"))
    totals = sold.join(products.select("product_id", "category", "cost"), "product_id").groupBy("category", "discount").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("given").alias("given"), F.sum(F.col("units") * F.col("cost")).alias("cogs"))
    return totals.select(
        "category", "discount", "lines", "units", ratio("units", "lines").alias("units_per_line"),
        F.col("revenue").cast(MONEY).alias("revenue"), F.round("given", 2).cast(MONEY).alias("discount_given"),
        (F.col("revenue") - F.col("cogs")).cast(MONEY).alias("gross_profit"),
        round_double("100 * (revenue - cogs)", "revenue", den_scale=2).alias("margin_pct"))


def returns_by_product(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product with completed or returned lines: units sold and returned, return rate and refunded revenue."""
    final = distinct_orders(orders.where(F.col("status").isin(COMPLETED, RETURNED)), "status").select(
        "order_id", (F.col("status") == RETURNED).alias("returned"))
    lines = lines_by_order(items, "product_id", "quantity", "line_total").join(final, "order_id")
    sold = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("quantity"))), F.lit(0)).alias("units_returned"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("line_total"))), F.lit(0)).cast(MONEY).alias("refunded_revenue"))
    return products.select("product_id", "name", "category").join(sold, "product_id").select(
        "product_id", "name", "category", "units_sold", "units_returned",
        F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")).alias("return_rate"), "refunded_revenue")


def dashboard_sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders, customers, units and revenue for every combination of month, category and state.

    Lines are first summed per order and category, and these per order. Each order then has one row at any level, so
    that orders are counted plainly and only customers need a distinct count."""
    done = distinct_orders(orders, "customer_id", "order_date", "shipping_state", completed_only=True).where(F.col("order_date").isNotNull())
    lines = completed_lines(items, orders, "product_id", "quantity", "line_total").join(products.select("product_id", "category"), "product_id")

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("order_id", *keys).agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total"))

    by_category = summed(lines, "category")
    parts = by_category.withColumn("split", F.lit(True)).unionByName(
        summed(by_category).withColumn("category", F.lit(None).cast("string")).withColumn("split", F.lit(False)))
    rows = parts.join(done, "order_id").withColumn("month", month_key("order_date")).withColumnRenamed("shipping_state", "state")
    split, category, month, state = (F.col(c) for c in ("split", "category", "month", "state"))
    cube = rows.groupingSets([[split, category, month, state], [split, category, month], [split, category, state], [split, category]],
                             split, category, month, state).agg(
        F.grouping("month").alias("all_months"), F.grouping("state").alias("all_states"),
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("units"), F.sum("line_total").cast(MONEY).alias("revenue"))
    level = F.concat_ws("+", F.when(F.col("all_months") == 0, "month"), F.when(split, "category"), F.when(F.col("all_states") == 0, "state"))
    return cube.select(F.when(level == "", "total").otherwise(level).alias("level"), "month", "category", "state",
                       "orders", "customers", "units", "revenue")


def customers_overdue(orders: DataFrame) -> DataFrame:
    """Customers with three or more purchase days: their usual gap between purchases and how far they are beyond it.

    Orders are summed per customer and day, so a customer's window holds at most the days of the data's span."""
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    days = done.groupBy("customer_id", "order_date").agg(F.sum("total_amount").alias("revenue"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    customers = days.withColumn("gap", F.date_diff("order_date", before)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("order_date").alias("last_purchase_date"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("long").alias("typical_gap_days"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue")).where("purchase_days >= 3")
    latest = orders.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull()).agg(F.max("order_date")).scalar()
    overdue = customers.withColumn("days_since_last", F.date_diff(latest, "last_purchase_date").cast("long"))
    return overdue.select("customer_id", "purchase_days", "last_purchase_date", "typical_gap_days", "days_since_last",
                          ratio("days_since_last", "typical_gap_days").alias("overdue_ratio"), "total_revenue")


def review_complaint_terms(reviews: DataFrame, products: DataFrame, terms: int = COMPLAINTS_PER_CATEGORY) -> DataFrame:
    """Per category, the words that bad reviews (1 or 2 stars) contain more often than good ones (4 or 5).

    Shares are compared exactly, as products of whole numbers."""
    rated = reviews.where("review_text IS NOT NULL AND rating IN (1, 2, 4, 5)").join(
        products.select("product_id", "category"), "product_id").select("category", (F.col("rating") <= 2).alias("bad"), "review_text")

    def counts(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.groupBy("category", *keys).agg(F.count_if("bad").alias(f"bad_{name}"), F.count_if(~F.col("bad")).alias(f"good_{name}"))

    runs = F.regexp_extract_all("review_text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = rated.select("category", "bad", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
    lead = F.expr("CAST(bad_reviews AS DECIMAL(19,0)) * greatest(good_total, 1) - CAST(good_reviews AS DECIMAL(19,0)) * bad_total")
    scored = counts(words, "reviews", "word").join(counts(rated, "total"), "category").withColumn("lead", lead).where("lead > 0")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("lead"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= terms).select(
        "category", "rank", "word", "bad_reviews", "good_reviews", (F.col("bad_reviews") / F.col("bad_total")).alias("bad_share"),
        F.when(F.col("good_total") > 0, F.col("good_reviews") / F.col("good_total")).otherwise(0.0).alias("good_share"))


def business_report_metrics(monthly: DataFrame, top_customers: DataFrame, orders: DataFrame, ratings: DataFrame,
                            categories: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The headline figures of the five business reports, one row per ``metric`` and ``detail``.

    Every report becomes one row of figures first, so that each is computed once."""
    def figures(row: DataFrame, *rows: str) -> DataFrame:
        """Rows of a metric, its detail and its value from the single row of a report, given as SQL."""
        fields = (f"struct('{metric}' AS metric, CAST({detail} AS STRING) AS detail, CAST({value} AS DOUBLE) AS value)"
                  for metric, detail, value in (r.split("|") for r in rows))
        return row.select(F.explode(F.expr(f"array({', '.join(fields)})")).alias("f")).select("f.*")

    money = "double(total_revenue)"
    months = monthly.agg(F.sum("total_revenue").alias("revenue"),
                         F.expr("min(struct(-total_revenue AS lost, year_month)) FILTER (WHERE total_revenue IS NOT NULL)").alias("peak"),
                         F.expr("max(struct(year_month, month_over_month_growth AS growth))").alias("last"))
    completed = distinct_orders(orders, "total_amount", completed_only=True).agg(F.sum("total_amount")).scalar()
    top = top_customers.agg(F.sum("total_revenue").alias("revenue")).withColumn("everyone", completed)
    rated = ratings.agg(F.expr(f"coalesce(sum({money}) FILTER (WHERE rating_bucket = '4-5'), 0)").alias("best"), F.expr(f"sum({money})").alias("revenue"))
    shares = categories.agg(F.expr(f"sum({money})").alias("revenue"), F.expr(f"collect_list(struct(category, {money} AS part))").alias("parts"))
    weakest = cohorts.where("cohort_month IS NOT NULL AND purchase_rate IS NOT NULL").agg(F.expr("min(struct(purchase_rate, cohort_month))").alias("low"))
    return (figures(months, "revenue_12m|NULL|revenue", "peak_month|peak.year_month|-peak.lost", "latest_growth_pct|last.year_month|last.growth")
            .union(figures(top, "top20_revenue|NULL|revenue", "top20_share_pct|NULL|100 * double(revenue) / nullif(double(everyone), 0)"))
            .union(figures(rated, "rated_4_5_share_pct|NULL|100 * best / nullif(revenue, 0)"))
            .union(shares.select("revenue", F.explode("parts").alias("p")).select(
                F.lit("category_share_pct"), "p.category", F.expr("100 * p.part / nullif(revenue, 0)")))
            .union(figures(weakest, "weakest_cohort|low.cohort_month|low.purchase_rate")))
