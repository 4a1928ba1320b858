"""Seeded generation of related shop tables at any size.

Every column is a function of (seed, stream, row key), so the same seed gives the same
tables on any cluster. Row keys come from the caller (``spark.range`` or an existing
table's keys); no step runs on the driver or in a single task. Names, streets, cities,
suppliers and review phrases are this library's own invented word lists.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.random import DEFAULT_SEED, uniform, uniform_int, weighted_choice
from tillroll.functions.ranking import positions
from tillroll.operators import sampling as G
from tillroll.operators.analytics import rollup_order_totals
from tillroll.session import job_dir

# Subcategories per category.
SUBCATEGORIES = {
    "Electronics": ("Headphones", "Tablets", "Smart Home", "Photography", "Routers"),
    "Clothing": ("Knitwear", "Denim", "Rainwear", "Socks"),
    "Home & Garden": ("Cookware", "Bedding", "Storage", "Planters"),
    "Sports": ("Running", "Climbing", "Swimming", "Racquets"),
    "Books": ("Novels", "Biography", "Travel", "Poetry"),
}
# List-price band per category, in dollars.
PRICE_BANDS = {"Electronics": (79, 2500), "Clothing": (15, 300), "Home & Garden": (25, 1000),
               "Sports": (20, 800), "Books": (8, 120)}
# Order status and payment shares.
STATUS_WEIGHTS = (("Completed", 0.80), ("Processing", 0.10), ("Cancelled", 0.05), ("Returned", 0.05))
PAYMENT_WEIGHTS = (("Credit Card", 0.60), ("PayPal", 0.25), ("Debit", 0.15))
# Units per line, 1 to 5, and discount shares.
QUANTITY_WEIGHTS = ((1, 0.45), (2, 0.30), (3, 0.15), (4, 0.07), (5, 0.03))
DISCOUNT_WEIGHTS = (("0.0000", 0.70), ("0.1000", 0.20), ("0.2000", 0.08), ("0.2500", 0.02))
WHALE_ORDER_WEIGHT = 7.0
HOME_ADDRESS_SHARE = 0.85

# Invented word lists.
FIRST_NAMES = ("Arlo", "Brina", "Cato", "Dalia", "Emrys", "Fenna", "Gideon", "Halle", "Ivo", "Jora", "Kestrel",
               "Liora", "Maddox", "Nerys", "Orin", "Petra", "Quill", "Rosalind", "Soren", "Talia", "Ulric",
               "Vesna", "Wren", "Yara")
LAST_NAMES = ("Ashdown", "Brightwater", "Calloway", "Dunmore", "Elsworth", "Fairbanks", "Greaves", "Holloway",
              "Ingram", "Jessop", "Kingsley", "Lockhart", "Merriweather", "Northcott", "Oakes", "Pembrook",
              "Quarry", "Redfern", "Stroud", "Thackeray", "Underhill", "Vance", "Whitlock", "Yardley")
STREETS = ("Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fir", "Hawthorn", "Juniper", "Laurel", "Maple",
           "Poplar", "Willow")
STREET_SUFFIXES = ("St", "Ave", "Rd", "Ln", "Way", "Ct")
CITIES = (("Fairhaven", "WA"), ("Millbrook", "NY"), ("Cedar Falls", "IA"), ("Riverton", "WY"),
          ("Lakeside", "CA"), ("Brookfield", "WI"), ("Oak Ridge", "TN"), ("Greenville", "SC"),
          ("Springdale", "AR"), ("Westport", "CT"), ("Clearwater", "FL"), ("Stonebridge", "TX"))
EMAIL_DOMAINS = ("mailbox.test", "inbox.test", "post.test", "letters.test", "webmail.test")
SUPPLIERS = (("Northwind Supply", 0.30), ("Bluepeak Trading", 0.20), ("Harbor Goods", 0.15),
             ("Summit Wholesale", 0.10), ("Kestrel Imports", 0.08), ("Granite Distributors", 0.07),
             ("Lumen Partners", 0.05), ("Orchard Sourcing", 0.05))
ADJECTIVES = ("Classic", "Deluxe", "Compact", "Premium", "Everyday", "Pro", "Lite", "Ultra", "Essential",
              "Signature", "Heritage", "Modern")
# Review phrases by sentiment; positive ones name the category.
POSITIVE_REVIEWS = ("Excellent {category} purchase, works exactly as described.",
                    "Really happy with this {category} item, great value.")
NEUTRAL_REVIEWS = ("It is okay, nothing special but does the job.",
                   "Average quality for the price, might buy again.")
NEGATIVE_REVIEWS = ("Disappointed, it stopped working after a week.",
                    "Poor quality and not as described, would not recommend.")


def _pick(u: Column, values: Sequence[str]) -> Column:
    """One of ``values`` chosen uniformly by ``u``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _by_category(category: Column, mapping: dict[str, Column]) -> Column:
    expr = None
    for name, value in mapping.items():
        cond = category == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _uniform_date(u: Column, start: str, end: str) -> Column:
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    return F.date_add(F.lit(start).cast("date"), F.floor(u * (days + 1)).cast("int"))


def generate_products(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A catalogue row for every ``product_id`` of ``keys``: category, subcategory, price in the
    category's band, a 20-50% margin, stock, supplier and listing date."""
    def u(stream: str) -> Column:
        return uniform(seed, f"product.{stream}", "product_id")

    category = weighted_choice(u("category"), G.CATEGORY_WEIGHTS)
    df = keys.select("product_id").withColumn("category", category)
    cat = F.col("category")
    sub = _by_category(cat, {c: _pick(u("subcategory"), subs) for c, subs in SUBCATEGORIES.items()})
    low = _by_category(cat, {c: F.lit(b[0]) for c, b in PRICE_BANDS.items()})
    high = _by_category(cat, {c: F.lit(b[1]) for c, b in PRICE_BANDS.items()})
    price_cents = F.round((low + u("price") * (high - low)) * 100).cast("long")
    margin = F.lit(0.20) + u("margin") * F.lit(0.30)
    raw_cost = F.round(F.col("_price_cents") * (F.lit(1.0) - margin)).cast("long")
    # Keep the rounded cost inside the 20-50% margin band, in whole cents.
    cost_cents = F.least(F.greatest(raw_cost, F.expr("(_price_cents + 1) div 2")), F.expr("(_price_cents * 4) div 5"))
    name = F.format_string("%s %s %d", _pick(u("adjective"), ADJECTIVES), F.col("subcategory"),
                           uniform_int(u("model"), 100, 999))
    return (df.withColumn("subcategory", sub)
            .withColumn("_price_cents", price_cents)
            .withColumn("_cost_cents", cost_cents)
            .select("product_id", name.alias("name"), "category", "subcategory",
                    (F.col("_price_cents").cast("decimal(20,0)") / 100).cast(S.MONEY).alias("price"),
                    (F.col("_cost_cents").cast("decimal(20,0)") / 100).cast(S.MONEY).alias("cost"),
                    uniform_int(u("stock"), 10, 1000).alias("stock_quantity"),
                    weighted_choice(u("supplier"), SUPPLIERS).alias("supplier"),
                    _uniform_date(u("created"), "2022-01-01", "2024-10-31").alias("created_date")))


def _address(u, prefix: str = "") -> list[Column]:
    city_index = F.floor(u("city") * len(CITIES)).cast("int") + 1
    cities = F.array(*[F.lit(c) for c, _ in CITIES])
    states = F.array(*[F.lit(s) for _, s in CITIES])
    return [
        F.format_string("%d %s %s", uniform_int(u("house"), 1, 9999), _pick(u("street"), STREETS),
                        _pick(u("suffix"), STREET_SUFFIXES)).alias(f"{prefix}address"),
        F.element_at(cities, city_index).alias(f"{prefix}city"),
        F.element_at(states, city_index).alias(f"{prefix}state"),
        F.format_string("%05d", uniform_int(u("zip"), 0, 99999)).alias(f"{prefix}zip"),
    ]


def generate_customers(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A customer for every ``customer_id`` of ``keys`` with names, address, phone, a unique
    first.last e-mail (collisions numbered in id order) and a registration date."""
    def u(stream: str) -> Column:
        return uniform(seed, f"customer.{stream}", "customer_id")

    people = keys.select(
        "customer_id",
        _pick(u("first"), FIRST_NAMES).alias("first_name"),
        _pick(u("last"), LAST_NAMES).alias("last_name"),
        F.when(u("has_phone") < 0.75, F.format_string("(%03d) %03d-%04d", uniform_int(u("area"), 200, 999),
                                                       uniform_int(u("exchange"), 200, 999),
                                                       uniform_int(u("line"), 0, 9999))).alias("phone"),
        *_address(u),
        F.lit("USA").alias("country"),
        _uniform_date(u("registered"), "2023-01-01", "2024-10-31").alias("registration_date"),
        _pick(u("domain"), EMAIL_DOMAINS).alias("_domain"),
    )
    with_mail = people.withColumn("email", F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"),
                                                    F.lit("@"), F.col("_domain")))
    numbered = G.unique_emails(with_mail)
    return (with_mail.drop("email", "_domain").join(numbered.withColumnRenamed("new_email", "email"), "customer_id")
            .select(*S.SCHEMAS[S.CUSTOMERS].fieldNames()))


def generate_orders(order_keys: DataFrame, customers: DataFrame, whales: DataFrame,
                    end: str = "2024-12-31", seed: int = DEFAULT_SEED) -> DataFrame:
    """An order for every ``order_id`` of ``order_keys``: heavy buyers are seven times as likely to
    be the customer; the date is seasonal between registration and ``end``; status, payment and
    (usually the customer's own) shipping address. Totals are 0 until rolled up from the lines."""
    pool = (customers.select("customer_id").join(whales.withColumn("_whale", F.lit(True)), "customer_id", "left")
            .withColumn("_w", F.when(F.col("_whale"), F.lit(WHALE_ORDER_WEIGHT)).otherwise(F.lit(1.0))))
    picked = G.weighted_pick(order_keys.select("order_id"), "order_id", pool, "customer_id", "_w", seed,
                             "order.customer", output="customer_id")
    with_customer = picked.join(customers.select("customer_id", "registration_date", "address", "city", "state", "zip"),
                                "customer_id")
    dated = G.seasonal_dates(with_customer, "order_id", "registration_date", end, seed=seed,
                             stream="order.date", output="order_date")

    def u(stream: str) -> Column:
        return uniform(seed, f"order.{stream}", "order_id")

    home = u("home") < HOME_ADDRESS_SHARE
    other = _address(u, "other_")
    return dated.select(
        "order_id", "customer_id", "order_date",
        weighted_choice(u("status"), STATUS_WEIGHTS).alias("status"),
        weighted_choice(u("payment"), PAYMENT_WEIGHTS).alias("payment_method"),
        F.when(home, F.col("address")).otherwise(other[0]).alias("shipping_address"),
        F.when(home, F.col("city")).otherwise(other[1]).alias("shipping_city"),
        F.when(home, F.col("state")).otherwise(other[2]).alias("shipping_state"),
        F.when(home, F.col("zip")).otherwise(other[3]).alias("shipping_zip"),
        F.lit("USA").alias("shipping_country"),
        F.lit(0).cast(S.MONEY).alias("total_amount"),
    )


def generate_order_items(orders: DataFrame, products: DataFrame, whales: DataFrame, total_lines: int,
                         seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Exactly ``total_lines`` order lines spread 1-5 per order, and the orders with their totals
    rolled up from those lines.

    Products are picked by category appeal and price rank (heavy buyers lean to pricier
    items); quantity, price jitter of +-5%, discount and the line total follow."""
    counts = G.allocate_counts(orders.select("order_id"), "order_id", total_lines, seed=seed)
    slots = counts.select("order_id", F.explode(F.sequence(F.lit(1), F.col("line_count"))).alias("line_no"))
    slots = slots.withColumn("order_item_id", F.col("order_id") * 10 + F.col("line_no"))
    is_whale = (orders.select("order_id", "customer_id")
                .join(whales.withColumn("_whale", F.lit(True)), "customer_id", "left")
                .select("order_id", F.coalesce(F.col("_whale"), F.lit(False)).alias("_whale")))
    slots = slots.join(is_whale, "order_id")
    regular = G.weighted_pick(slots.where(~F.col("_whale")), "order_item_id", G.product_pick_weights(products),
                              "product_id", "weight", seed, "line.product", output="product_id")
    heavy = G.weighted_pick(slots.where(F.col("_whale")), "order_item_id",
                            G.product_pick_weights(products, whale=True), "product_id", "weight", seed,
                            "line.product", output="product_id")
    lines = regular.unionByName(heavy).join(products.select("product_id", "price"), "product_id")

    def u(stream: str) -> Column:
        return uniform(seed, f"line.{stream}", "order_item_id")

    quantity = weighted_choice(u("quantity"), QUANTITY_WEIGHTS).cast("long")
    quantity = F.when(F.col("_whale") & (u("bump") < 0.3), F.least(quantity + 1, F.lit(5))).otherwise(quantity)
    unit_price = F.round(F.col("price") * (F.lit(0.95) + u("jitter") * F.lit(0.10)).cast("decimal(6,5)"), 2)
    discount = weighted_choice(u("discount"), DISCOUNT_WEIGHTS).cast(S.FRACTION)
    items = (lines.withColumn("quantity", quantity)
             .withColumn("unit_price", unit_price.cast(S.MONEY))
             .withColumn("discount", discount)
             .withColumn("line_total", F.round(F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount")), 2)
                         .cast(S.MONEY))
             .select(*S.SCHEMAS[S.ORDER_ITEMS].fieldNames()))
    return items, with_order_totals(orders, items)


def with_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The orders with their totals summed from the lines."""
    totals = rollup_order_totals(orders.select("order_id"), items)
    return orders.drop("total_amount").join(totals, "order_id").select(*S.SCHEMAS[S.ORDERS].fieldNames())


def generate_reviews(orders: DataFrame, items: DataFrame, products: DataFrame, count: int,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """``count`` reviews of order lines sampled by revenue; the rating leans up with the product's
    price rank, the text matches rating and category, and the date falls 1-60 days after the order.
    Review ids are numbered in review-date order."""
    sampled = G.weighted_sample(items.select("order_item_id", "order_id", "product_id", "line_total"),
                                "order_item_id", "line_total", k=count, seed=seed, stream="review.sample")
    ranked = G.price_percentile_rank(products).join(products.select("product_id", "category"), "product_id")
    rows = (sampled.join(orders.select("order_id", "customer_id", "order_date"), "order_id")
            .join(ranked.select("product_id", "category", "price_percentile"), "product_id"))

    def u(stream: str) -> Column:
        return uniform(seed, f"review.{stream}", "order_item_id")

    s = (F.col("price_percentile") - F.lit(0.5)) * F.lit(0.3)
    raw = [F.lit(0.40) + s, F.lit(0.30) + s / 2, F.lit(0.15), F.lit(0.10) - s / 2, F.lit(0.05) - s]
    floored = [F.greatest(p, F.lit(0.01)) for p in raw]
    total = floored[0] + floored[1] + floored[2] + floored[3] + floored[4]
    draw = u("rating") * total
    rating = (F.when(draw < floored[0], F.lit(5))
              .when(draw < floored[0] + floored[1], F.lit(4))
              .when(draw < floored[0] + floored[1] + floored[2], F.lit(3))
              .when(draw < floored[0] + floored[1] + floored[2] + floored[3], F.lit(2))
              .otherwise(F.lit(1))).cast("long")
    which = u("text") < 0.5
    positive = F.when(which, F.lit(POSITIVE_REVIEWS[0])).otherwise(F.lit(POSITIVE_REVIEWS[1]))
    positive = F.replace(positive, F.lit("{category}"), F.lower(F.col("category")))
    text = (F.when(F.col("rating") >= 4, positive)
            .when(F.col("rating") == 3, F.when(which, F.lit(NEUTRAL_REVIEWS[0])).otherwise(F.lit(NEUTRAL_REVIEWS[1])))
            .otherwise(F.when(which, F.lit(NEGATIVE_REVIEWS[0])).otherwise(F.lit(NEGATIVE_REVIEWS[1]))))
    dated = (rows.withColumn("rating", rating)
             .withColumn("review_text", text)
             .withColumn("review_date", F.date_add(F.col("order_date"), uniform_int(u("delay"), 1, 60).cast("int")))
             .withColumn("_day", F.unix_date("review_date")))
    numbered = positions(dated, ["_day", "order_item_id"], output="review_id", bucket_width=7)
    return numbered.select(*S.SCHEMAS[S.REVIEWS].fieldNames())


DEFAULT_SIZES = {S.PRODUCTS: 200, S.CUSTOMERS: 1000, S.ORDERS: 3000, S.ORDER_ITEMS: 8000, S.REVIEWS: 2500}


def generate_dataset(spark: SparkSession, sizes: Mapping[str, int] | None = None, seed: int = DEFAULT_SEED,
                     whale_fraction: float = 0.2, folder: str | None = None) -> dict[str, DataFrame]:
    """The five related shop tables at the given sizes, generated in dependency order.

    Each table is written to ``<folder>/<table>`` as Parquet (by default a new folder below the session's
    shared one) and read back before the next one uses it. So each is computed once, and a lost executor
    costs only the work on the table at hand. ``validate_dataset`` checks the result."""
    sizes = {**DEFAULT_SIZES, **(sizes or {})}
    folder = folder or job_dir(spark, "generated_shop")

    def keys(table: str) -> DataFrame:
        return spark.range(1, sizes[table] + 1).withColumnRenamed("id", S.PRIMARY_KEYS[table])

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    products = stored(generate_products(keys(S.PRODUCTS), seed), S.PRODUCTS)
    customers = stored(generate_customers(keys(S.CUSTOMERS), seed), S.CUSTOMERS)
    whales = stored(G.sample_whales(customers, whale_fraction, seed), "_heavy_buyers")
    placed = stored(generate_orders(keys(S.ORDERS), customers, whales, seed=seed), "_orders_without_totals")
    items = stored(generate_order_items(placed, products, whales, sizes[S.ORDER_ITEMS], seed)[0], S.ORDER_ITEMS)
    orders = stored(with_order_totals(placed, items), S.ORDERS)
    reviews = stored(generate_reviews(orders, items, products, sizes[S.REVIEWS], seed), S.REVIEWS)
    return {S.PRODUCTS: products, S.CUSTOMERS: customers, S.ORDERS: orders, S.ORDER_ITEMS: items, S.REVIEWS: reviews}


def validate_dataset(tables: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
    """Checks a generated shop: exact sizes, no orphans, no order before its customer's
    registration, margins in band, heavy-buyer revenue concentration, the electronics order
    value lift and status shares near their weights. One row per check: (check_name, value,
    passed)."""
    from tillroll.operators import quality as Q

    def row(name: str, value: F.Column, passed: F.Column) -> list[F.Column]:
        return [F.lit(name).alias("check_name"), value.cast("double").alias("value"), passed.alias("passed")]

    parts = [Q.check_expected_counts(tables, sizes).select(
        F.concat(F.lit("rows:"), F.col("table_name")).alias("check_name"),
        F.col("actual").cast("double").alias("value"), F.col("passed"))]
    parts.append(Q.check_foreign_keys(tables).select(
        F.concat(F.lit("orphans:"), F.col("child_table"), F.lit("."), F.col("child_column")).alias("check_name"),
        F.col("orphan_rows").cast("double").alias("value"), F.col("passed")))
    early = Q.orders_before_registration(tables[S.ORDERS], tables[S.CUSTOMERS]).agg(F.count(F.lit(1)).alias("n"))
    parts.append(early.select(*row("orders_before_registration", F.col("n"), F.col("n") == 0)))
    margins = Q.check_profit_margins(tables[S.PRODUCTS]).agg(F.count(F.lit(1)).alias("n"))
    parts.append(margins.select(*row("margin_violations", F.col("n"), F.col("n") == 0)))
    share = Q.revenue_concentration(tables[S.ORDERS], tables[S.ORDER_ITEMS])
    parts.append(share.select(*row("revenue_concentration", F.col("share"), F.col("passed"))))
    lift = Q.category_order_value_lift(tables[S.ORDERS], tables[S.ORDER_ITEMS], tables[S.PRODUCTS])
    parts.append(lift.select(*row("electronics_order_value_lift", F.col("mean_with") - F.col("mean_without"),
                                  F.col("passed"))))
    statuses = Q.check_status_distribution(tables[S.ORDERS])
    parts.append(statuses.select(F.concat(F.lit("status_share:"), F.col("status")).alias("check_name"),
                                 F.col("observed_share").alias("value"), F.col("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
