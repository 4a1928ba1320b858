"""Business analytics over the shop tables.

Every operator aggregates before it joins: order lines are summed per product or per
order first (partial aggregation collapses hot products and heavy buyers map-side), and
only those summaries meet the dimension tables. "Completed" means the status is exactly
'Completed'. Reported money is exact decimal; rounded ratios are rounded half away from
zero from the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import full_name, month_key, ratio, round_double, round_money
from tillroll.functions.ranking import positions
from tillroll.session import shared_dir
from tillroll.operators.common import (completed_lines, completed_order_ids, distinct_lines,
                                       distinct_orders, lines_by_order, product_line_totals)
from tillroll.schema import COMPLETED, MONEY


def _money(col: str) -> F.Column:
    return F.col(col).cast(MONEY)


def high_value_customers(customers: DataFrame, orders: DataFrame, items: DataFrame,
                         products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most completed order revenue.

    Revenue is the sum of the orders' stored totals. The ranking runs on per-customer
    aggregates (a partial top-n per task, then a merge); the favourite category is then
    computed only for the ``n`` winners, whose ids (at most ``n``) filter the order scan.
    Ties in revenue go to the smaller customer id; ties in category revenue to the
    alphabetically first category; 'N/A' when the customer's orders have no known lines.
    """
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True)
    per_customer = done.groupBy("customer_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("total_amount").alias("amount_count"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )
    known = per_customer.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
    ranked = known.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    # At most n rows: bring them back once, so the favourite-category pass can filter raw
    # orders by these ids (pushed into the scan) instead of re-deriving the ranking.
    rows = ranked.collect()
    top = orders.sparkSession.createDataFrame(rows, ranked.schema)
    ids = [r["customer_id"] for r in rows]

    their_orders = distinct_orders(orders.where(F.col("customer_id").isin(ids)), "customer_id",
                                   completed_only=True)
    lines = items.select("order_item_id", "order_id", "product_id", "line_total")
    per_product = (lines.join(their_orders, "order_id").dropDuplicates(["order_id", "order_item_id"])
                   .groupBy("customer_id", "product_id").agg(F.sum("line_total").alias("spent")))
    per_category = (per_product.join(products.select("product_id", "category"), "product_id")
                    .groupBy("customer_id", "category").agg(F.sum("spent").alias("spent")))
    favourite = per_category.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("spent")).alias("neg_spent"), F.col("category").alias("category"))).alias("best")
    ).select("customer_id", F.col("best.category").alias("favorite_category"))

    return (top.join(favourite, "customer_id", "left")
            .select(
                "customer_id",
                full_name().alias("customer_name"),
                _money("revenue").alias("total_revenue"),
                "order_count",
                round_money("revenue", "amount_count").alias("avg_order_value"),
                "first_purchase_date",
                "last_purchase_date",
                F.coalesce(F.datediff("last_purchase_date", "first_purchase_date").cast("long"),
                           F.lit(0).cast("long")).alias("customer_tenure_days"),
                F.coalesce(F.col("favorite_category"), F.lit("N/A")).alias("favorite_category"),
                F.col("revenue").alias("_revenue"),
            )
            .orderBy(F.col("_revenue").desc_nulls_last(), F.col("customer_id"))
            .drop("_revenue"))


def product_performance_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                                    reviews: DataFrame) -> DataFrame:
    """Per category: sold products, completed revenue and units, quantity-weighted price and
    review-weighted rating. Sales and reviews are each aggregated per product before they meet,
    so reviews never multiply sales."""
    lines = completed_lines(items, orders, "product_id", "quantity", "unit_price", "line_total")
    per_product = lines.groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("price_qty"),
    )
    sold = per_product.join(products.select("product_id", "category"), "product_id")
    review_stats = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum"))
    sold = sold.join(review_stats, "product_id", "left")
    by_category = sold.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("price_qty").alias("price_qty"),
        F.sum(F.coalesce(F.col("n_reviews"), F.lit(0))).alias("review_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return by_category.select(
        "category",
        "product_count",
        _money("revenue").alias("total_revenue"),
        F.col("units").alias("total_units_sold"),
        F.when(F.col("units") > 0, round_money("price_qty", "units"))
         .otherwise(F.lit(0).cast(MONEY)).alias("avg_unit_price"),
        round_double("rating_sum", "review_count").alias("avg_rating"),
        F.col("review_count").cast("long").alias("review_count"),
        round_money("revenue", "product_count").alias("revenue_per_product"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category"))


def monthly_revenue_trends(orders: DataFrame, months: int = 12) -> DataFrame:
    """Completed revenue, orders, customers, average order and month-over-month growth for the
    last ``months`` months of data, ending at the latest completed order.

    Orders are aggregated per month first; the window bound and the growth ``lag`` then run
    over the monthly rows only, whose number is bounded by the calendar, not the data size.
    """
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True)
    monthly = (done.where(F.col("order_date").isNotNull())
               .groupBy(F.trunc("order_date", "month").alias("month_start"))
               .agg(F.sum("total_amount").alias("revenue"),
                    F.count(F.lit(1)).alias("order_count"),
                    F.count_distinct("customer_id").alias("unique_customers"),
                    F.max("order_date").alias("last_date")))
    everything = Window.partitionBy()
    start = F.add_months(F.trunc(F.max("last_date").over(everything), "month"), -(months - 1))
    recent = monthly.withColumn("window_start", start).where(F.col("month_start") >= F.col("window_start"))
    by_month = Window.orderBy("month_start")
    recent = recent.withColumn("previous", F.lag("revenue").over(by_month))
    return recent.select(
        month_key("month_start").alias("year_month"),
        _money("revenue").alias("total_revenue"),
        "order_count",
        "unique_customers",
        round_money("revenue", "order_count").alias("avg_order_value"),
        round_double("(revenue - previous) * 100", "previous", den_scale=2).alias("month_over_month_growth"),
    ).orderBy("year_month")


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registration month: cohort size, share who bought, and completed revenue and orders
    per customer, every ratio over the whole cohort (buyers or not)."""
    done = distinct_orders(orders, "customer_id", "total_amount", completed_only=True)
    per_customer = done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY))).alias("spent"))
    members = (customers.select("customer_id", month_key("registration_date").alias("cohort_month"))
               .join(per_customer, "customer_id", "left"))
    cohorts = members.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("n_orders") > 0).alias("purchasers"),
        F.sum(F.coalesce(F.col("spent"), F.lit(0).cast(MONEY))).alias("revenue"),
        F.sum(F.coalesce(F.col("n_orders"), F.lit(0))).alias("orders"),
    )
    return cohorts.select(
        "cohort_month",
        "customer_count",
        F.col("purchasers").alias("total_customers_who_purchased"),
        round_double("100 * purchasers", "customer_count").alias("purchase_rate"),
        round_money("revenue", "customer_count").alias("avg_revenue_per_customer"),
        round_double("orders", "customer_count").alias("avg_orders_per_customer"),
    ).orderBy("cohort_month")


def _rating_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum"))


def _sold_and_reviewed(orders: DataFrame, items: DataFrame, products: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Per catalogue product with a completed sale and a review: units, revenue, review count and rating sum."""
    sales = product_line_totals(completed_lines(items, orders, "product_id", "quantity", "line_total"))
    sales = sales.join(products.select("product_id"), "product_id", "left_semi")
    return sales.join(_rating_stats(reviews), "product_id")


def rating_impact_on_sales(orders: DataFrame, items: DataFrame, products: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """Products bucketed by mean review rating, with their completed sales per bucket.

    Bucket bounds are compared exactly (rating sum against bound times review count)."""
    products_rated = _sold_and_reviewed(orders, items, products, reviews)
    s, n = F.col("rating_sum"), F.col("n_reviews")
    bucket = (F.when(s < n * 2, "1-2").when(s < n * 3, "2-3").when(s < n * 4, "3-4").otherwise("4-5"))
    grouped = products_rated.groupBy(bucket.alias("rating_bucket")).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return grouped.select(
        "rating_bucket",
        "product_count",
        round_double("units", "product_count").alias("avg_units_sold"),
        round_money("revenue", "product_count").alias("avg_revenue_per_product"),
        _money("revenue").alias("total_revenue"),
    ).orderBy("rating_bucket")


def product_sales_summary(products: DataFrame, items: DataFrame, orders: DataFrame | None = None,
                          completed_only: bool = False) -> DataFrame:
    """Per catalogue product: distinct orders, units, revenue, and mean price and discount per line.

    By default every line counts whatever its order's status; ``completed_only`` keeps lines
    of completed orders. The first line of a product in an order is marked while lines lie
    together by order, which makes the distinct order count a plain count.
    """
    lines = lines_by_order(items, "quantity", "unit_price", "discount", "line_total", keys=("product_id", "order_item_id"))
    nth = F.row_number().over(Window.partitionBy("order_id", "product_id").orderBy("order_item_id"))
    lines = lines.withColumn("first_of_order", nth == 1)
    if completed_only:
        if orders is None:
            raise ValueError("completed_only needs the orders table")
        lines = lines.join(completed_order_ids(orders), "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(
        F.count_if("first_of_order").alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("line_total").alias("total_revenue"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.sum("discount").alias("discount_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    return (products.select("product_id", "name", "category", "subcategory")
            .join(per_product, "product_id", "left")
            .select(
                "product_id", "name", "category", "subcategory",
                F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                F.col("total_quantity_sold").cast("long").alias("total_quantity_sold"),
                _money("total_revenue").alias("total_revenue"),
                ratio("unit_price_sum", "lines").alias("avg_unit_price"),
                ratio("discount_sum", "lines").alias("avg_discount"),
            ))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: orders of any status, completed spend and mean, first and last order date.
    Customers without orders stay, with 0 orders and 0 spend."""
    all_orders = distinct_orders(orders, "customer_id", "order_date", "status", "total_amount")
    completed = F.col("status") == F.lit(COMPLETED)
    per_customer = (all_orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("total_orders"),
                        F.min("order_date").alias("first_order_date"),
                        F.max("order_date").alias("last_order_date"),
                        F.sum(F.when(completed, F.col("total_amount"))).alias("spent"),
                        F.count(F.when(completed, F.col("total_amount"))).alias("spent_count")))
    return (customers.select("customer_id", "first_name", "last_name", "email", "registration_date")
            .join(per_customer, "customer_id", "left")
            .select(
                "customer_id",
                full_name().alias("customer_name"),
                "email",
                "registration_date",
                F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                F.coalesce(F.col("spent"), F.lit(0)).cast(MONEY).alias("total_spent"),
                ratio("spent", "spent_count").alias("avg_order_value"),
                "first_order_date",
                "last_order_date",
            ))


def monthly_sales_summary(orders: DataFrame, items: DataFrame, line_weighted: bool = True) -> DataFrame:
    """Per order month over all history: completed orders that have lines, their customers, line
    revenue and mean order value.

    With ``line_weighted`` (the default) the mean is taken over (order, line) pairs, so an
    order weighs by its line count; otherwise each order counts once.
    """
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True)
    per_order = distinct_lines(items, "order_id", "line_total").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").alias("line_revenue"))
    with_lines = done.join(per_order, "order_id")
    if line_weighted:
        amount = F.col("total_amount") * F.col("n_lines")
        weight = F.when(F.col("total_amount").isNotNull(), F.col("n_lines"))
    else:
        amount = F.col("total_amount")
        weight = F.when(F.col("total_amount").isNotNull(), F.lit(1))
    # Two levels instead of a distinct count: per (month, customer), then per month.
    per_customer = with_lines.groupBy(month_key("order_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_revenue").alias("revenue"),
        F.sum(amount).alias("amount_sum"),
        F.sum(weight).alias("amount_weight"),
    )
    per_month = per_customer.groupBy("month").agg(
        F.sum("orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_weight").alias("amount_weight"),
    )
    return per_month.select(
        "month",
        F.col("total_orders").cast("long").alias("total_orders"),
        "unique_customers",
        _money("total_revenue").alias("total_revenue"),
        ratio("amount_sum", "amount_weight").alias("avg_order_value"),
    ).orderBy("month")


def top_selling_products(products: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most line revenue (all statuses), with their sales summary."""
    summary = product_sales_summary(products, items)
    return summary.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id")).limit(n)


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest completed spend, with their order summary."""
    summary = customer_order_summary(customers, orders)
    return summary.orderBy(F.col("total_spent").desc(), F.col("customer_id")).limit(n)


def product_review_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per catalogue product; unreviewed products have 0 and NULL."""
    stats = _rating_stats(reviews)
    return (products.select("product_id", "name").join(stats, "product_id", "left")
            .select("product_id", "name",
                    F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long").alias("review_count"),
                    ratio("rating_sum", "n_reviews").alias("avg_rating"))
            .orderBy(F.col("review_count").desc(), F.col("product_id")))


def top_products_per_category(products: DataFrame, items: DataFrame, orders: DataFrame,
                              k: int = 5) -> DataFrame:
    """The ``k`` products with the most completed line revenue in each category.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the shuffle, so
    only ``k`` candidates per category and task are exchanged.
    """
    sales = product_line_totals(completed_lines(items, orders, "product_id", "quantity", "line_total"))
    ranked = sales.join(products.select("product_id", "name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id", "name",
                    _money("revenue").alias("revenue"), F.col("units").cast("long").alias("units"))
            .orderBy("category", "rank"))


def customer_acquisition_by_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month: new registrations and customers whose first completed order falls in it."""
    new = (customers.where(F.col("registration_date").isNotNull())
           .groupBy(month_key("registration_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_customers")))
    done = distinct_orders(orders, "customer_id", "order_date", completed_only=True)
    first = (done.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    buyers = first.groupBy(month_key("first_date").alias("month")).agg(
        F.count(F.lit(1)).alias("first_time_buyers"))
    both = (new.select("month", "new_customers", F.lit(0).cast("long").alias("first_time_buyers"))
            .unionByName(buyers.select("month", F.lit(0).cast("long").alias("new_customers"), "first_time_buyers")))
    return (both.groupBy("month").agg(F.sum("new_customers").cast("long").alias("new_customers"),
                                      F.sum("first_time_buyers").cast("long").alias("first_time_buyers"))
            .orderBy("month"))


def revenue_by_calendar_month(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per calendar month across all years, with each month's share."""
    done = distinct_orders(orders, "order_date", "total_amount", completed_only=True)
    monthly = (done.where(F.col("order_date").isNotNull())
               .groupBy(F.month("order_date").cast("int").alias("month_of_year"))
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue")))
    all_months = Window.partitionBy()  # at most twelve rows
    return (monthly.withColumn("year_revenue", F.sum("total_revenue").over(all_months))
            .select("month_of_year", "order_count", _money("total_revenue").alias("total_revenue"),
                    ratio("total_revenue", "year_revenue").alias("revenue_share"))
            .orderBy("month_of_year"))


def margin_by_category(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category: completed revenue, cost of goods at catalogue cost, gross profit and margin."""
    sales = product_line_totals(completed_lines(items, orders, "product_id", "quantity", "line_total"))
    priced = sales.join(products.select("product_id", "category", "cost"), "product_id")
    by_category = priced.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("units") * F.col("cost")).alias("cogs"))
    return by_category.select(
        "category",
        _money("revenue").alias("revenue"),
        _money("cogs").alias("cost_of_goods"),
        (F.col("revenue") - F.col("cogs")).cast(MONEY).alias("gross_profit"),
        round_double("100 * (revenue - cogs)", "revenue", den_scale=2).alias("margin_pct"),
    ).orderBy("category")


def inventory_turnover(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: completed units sold against stock on hand."""
    sales = product_line_totals(completed_lines(items, orders, "product_id", "quantity", "line_total"))
    joined = products.select("product_id", "category", "stock_quantity").join(
        sales.select("product_id", "units"), "product_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return joined.select(
        "product_id", "category", units.alias("units_sold"), "stock_quantity",
        F.when(F.col("stock_quantity") > 0, units.cast("double") / F.col("stock_quantity").cast("double"))
         .alias("turnover"))


def rating_sales_correlation(orders: DataFrame, items: DataFrame, products: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Pearson correlation, across products with a completed sale and a review, of mean rating
    with completed units and with completed revenue."""
    rated = _sold_and_reviewed(orders, items, products, reviews).select(
        (F.col("rating_sum").cast("double") / F.col("n_reviews").cast("double")).alias("rating"),
        F.col("units").cast("double").alias("units"),
        F.col("revenue").cast("double").alias("revenue"))
    stats = rated.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.corr("rating", "units").alias("c_units"),
        F.corr("rating", "revenue").alias("c_revenue"),
        (F.min("rating") == F.max("rating")).alias("flat_rating"),
        (F.min("units") == F.max("units")).alias("flat_units"),
        (F.min("revenue") == F.max("revenue")).alias("flat_revenue"))
    usable = (F.col("product_count") >= 2) & ~F.col("flat_rating")
    return stats.select(
        "product_count",
        F.when(usable & ~F.col("flat_units"), F.col("c_units")).alias("pearson_units"),
        F.when(usable & ~F.col("flat_revenue"), F.col("c_revenue")).alias("pearson_revenue"))


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Per month and payment method: orders, completed revenue and the method's share of the month's orders."""
    dated = distinct_orders(orders, "order_date", "payment_method", "status", "total_amount").where(
        F.col("order_date").isNotNull())
    completed = F.col("status") == F.lit(COMPLETED)
    mix = dated.groupBy(month_key("order_date").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("revenue"))
    month = Window.partitionBy("month")  # a handful of methods per month
    return mix.select(
        "month", "payment_method", "orders",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("completed_revenue"),
        (F.col("orders").cast("double") / F.sum("orders").over(month).cast("double")).alias("order_share"),
    ).orderBy("month", "payment_method")


def customer_rfm_segments(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per customer with completed orders.

    A score counts the customers with a strictly worse value, so ties share a score. Each
    measure is reduced to its distinct values with their customer counts; a prefix sum over
    those values gives, per value, the number of customers below it, which then joins back
    to the customers by value.
    """
    shared_dir(orders.sparkSession)  # where the customers' measures are kept for this call
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True).where(
        F.col("customer_id").isNotNull())
    per_customer = (done.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0).cast(MONEY))).alias("monetary"))
        .where(F.col("last_date").isNotNull())).checkpoint()
    stats = per_customer.agg(F.max("last_date").alias("ref"), F.count(F.lit(1)).alias("n")).first()
    ref, n = stats["ref"], stats["n"]
    scored = (per_customer.withColumn("recency_days", F.datediff(F.lit(ref), F.col("last_date")).cast("long"))
              .withColumn("_neg_recency", -F.col("recency_days")))

    def worse_counts(measure: str, out: str, bounded: bool) -> DataFrame:
        values = scored.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
        if bounded:
            below = Window.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)
            # Small by the bound below, so it is broadcast: a value most customers share (one
            # order, say) then never lands in a single join task.
            return F.broadcast(values.select(measure, F.coalesce(F.sum("_n").over(below), F.lit(0)).alias(out)))
        # Spend: fixed 5% ranges of a signed log (monotone, few ranges) with exact spend inside.
        scaled = values.withColumn("_log", F.signum(measure) * F.log1p(F.abs(F.col(measure).cast("double"))))
        return positions(scaled, ["_log", measure], weight="_n", output=out, bucket_width=0.05).drop("_n", "_log")

    # Distinct recency values are bounded by the days in the data's date span, and distinct
    # order counts by sqrt(2 * orders), so those prefix sums fit one small window; distinct
    # spend values can be as many as customers and go through range-bucketed positions.
    for measure, out, bounded in (("_neg_recency", "_r_worse", True), ("frequency", "_f_worse", True),
                                  ("monetary", "_m_worse", False)):
        scored = scored.join(worse_counts(measure, out, bounded), measure)

    def score(worse: str) -> F.Column:
        return F.expr(f"CAST(({worse} * 5) div {n} + 1 AS INT)")

    out = scored.select(
        "customer_id", "recency_days", F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast(MONEY).alias("monetary"),
        score("_r_worse").alias("r_score"), score("_f_worse").alias("f_score"), score("_m_worse").alias("m_score"))
    return out.withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))


def rollup_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total recomputed as the sum of its lines (0.00 without lines)."""
    sums = distinct_lines(items, "order_id", "line_total").groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum"))
    return (distinct_orders(orders).join(sums, "order_id", "left")
            .select("order_id", F.coalesce(F.col("line_sum"), F.lit(0)).cast(MONEY).alias("total_amount")))


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the sum of their lines."""
    sums = distinct_lines(items, "order_id", "line_total").groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum"))
    joined = distinct_orders(orders, "status", "total_amount").join(sums, "order_id", "left").withColumn(
        "line_sum", F.coalesce(F.col("line_sum"), F.lit(0)).cast(MONEY))
    return (joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("line_sum")))
            .select("order_id", "status", F.col("total_amount").alias("stored_total"), "line_sum",
                    (F.col("total_amount") - F.col("line_sum")).cast(MONEY).alias("difference")))


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed line revenue, units and orders per product category and order month.

    Lines are summed per (category, month, order) and then per (category, month), which
    makes the distinct order count a plain count without an expanded distinct aggregate."""
    done = distinct_orders(orders, "order_date", completed_only=True).where(F.col("order_date").isNotNull())
    lines = distinct_lines(items, "order_id", "product_id", "quantity", "line_total")
    dated = lines.join(done, "order_id").join(products.select("product_id", "category"), "product_id")
    per_order = dated.groupBy("category", month_key("order_date").alias("month"), "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    return (per_order.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy("category", "month"))


def customer_retention_matrix(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registration cohort and months since registration: customers of the cohort with a
    completed order in that month, and their share of the cohort.

    Orders are reduced to distinct (customer, order month) pairs before they meet the
    customers, so a heavy buyer contributes one row per month."""
    done = distinct_orders(orders, "customer_id", "order_date", completed_only=True).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = done.select("customer_id", F.trunc("order_date", "month").alias("active_month")).distinct()
    members = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_start"))
    sizes = members.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(members, "customer_id")
               .withColumn("months_since", F.months_between("active_month", "cohort_start").cast("int"))
               .where(F.col("months_since") >= 0)
               .groupBy("cohort_start", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return (offsets.join(sizes, "cohort_start")
            .select(month_key("cohort_start").alias("cohort_month"), "months_since", "cohort_size",
                    "active_customers", round_double("100 * active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def supplier_performance(products: DataFrame, items: DataFrame, orders: DataFrame,
                         reviews: DataFrame) -> DataFrame:
    """Per supplier: catalogue size, products sold, completed revenue, units, gross margin and
    mean review rating of its products. Sales and reviews are summed per product first."""
    sales = product_line_totals(completed_lines(items, orders, "product_id", "quantity", "line_total"))
    rated = _rating_stats(reviews)
    per_product = (products.select("product_id", "supplier", "cost")
                   .join(sales, "product_id", "left").join(rated, "product_id", "left"))
    per_supplier = per_product.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("revenue").alias("products_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("units") * F.col("cost")), F.lit(0)).alias("cogs"),
        F.sum("rating_sum").alias("rating_sum"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("reviews"))
    return per_supplier.select(
        "supplier", "products", "products_sold",
        _money("revenue").alias("revenue"), F.col("units").cast("long").alias("units"),
        round_double("100 * (revenue - cogs)", "revenue", den_scale=2).alias("margin_pct"),
        F.col("reviews").cast("long").alias("review_count"),
        ratio("rating_sum", "reviews").alias("avg_rating"),
    ).orderBy(F.col("revenue").desc(), "supplier")
