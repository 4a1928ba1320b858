"""Generation jobs: seeded shop tables sized and keyed from the tables in a folder.

Each job takes its row keys or sizes from the given tables, so its work grows with them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import generate as GEN
from tillroll.operators import sampling as G
from tillroll.operators.common import distinct_lines, distinct_orders
from tillroll.operators.loading import gate
from tillroll.session import job_dir
from tillroll.sources.snapshots import SnapshotStore
from tillroll.sources.tables import read_shop_tables

# Rows per order line, order and review at the default proportions (8000 lines, 3000 orders,
# 1000 customers, 2500 reviews).
ORDERS_PER_CUSTOMER = 3.0
LINES_PER_ORDER = 8000 / 3000
REVIEWS_PER_LINE = 2500 / 8000


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generated catalogue with the same product keys as the given one."""
    keys = read_shop_tables(spark, tables_dir).products.select("product_id").where(
        F.col("product_id").isNotNull()).distinct()
    return GEN.generate_products(keys)


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated customers with the same keys as the given customer table."""
    keys = read_shop_tables(spark, tables_dir).customers.select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return GEN.generate_customers(keys)


def generate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three generated orders per given customer, drawn over those customers."""
    customers = (read_shop_tables(spark, tables_dir).customers
                 .where(F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull())
                 .dropDuplicates(["customer_id"]))
    whales = G.sample_whales(customers)
    n = math.ceil(customers.count() * ORDERS_PER_CUSTOMER)
    keys = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    return GEN.generate_orders(keys, customers, whales)


def generate_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated lines for the given orders (8 lines per 3 orders) over the given catalogue."""
    t = read_shop_tables(spark, tables_dir)
    orders = distinct_orders(t.orders, *S.SCHEMAS[S.ORDERS].fieldNames())
    whales = G.sample_whales(orders.where(F.col("customer_id").isNotNull()))
    n = orders.count()
    total = min(max(round(n * LINES_PER_ORDER), n), 5 * n)
    items, _ = GEN.generate_order_items(orders, t.products.dropDuplicates(["product_id"]), whales, total)
    return items


def generate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated reviews of the given order lines (5 reviews per 16 lines)."""
    t = read_shop_tables(spark, tables_dir)
    items = distinct_lines(t.order_items, *S.SCHEMAS[S.ORDER_ITEMS].fieldNames())
    count = math.floor(items.count() * REVIEWS_PER_LINE)
    orders = distinct_orders(t.orders, "customer_id", "order_date")
    return GEN.generate_reviews(orders, items, t.products.dropDuplicates(["product_id"]), count)


def generate_shop_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole generated shop, sized like the given tables, published as a snapshot that can be read or loaded.

    The written tables go through the load gate, and the snapshot is published if all pass. Further checks
    (sizes, concentration, category lift, status shares) are saved beside them as ``_checks``. Returns, per
    table, its rows, whether it passed and the folder that holds it."""
    given = read_shop_tables(spark, tables_dir).by_name()
    sizes = {name: given[name].select(S.PRIMARY_KEYS[name]).distinct().count() for name in S.LOAD_ORDER}
    sizes[S.ORDER_ITEMS] = min(max(sizes[S.ORDER_ITEMS], sizes[S.ORDERS]), 5 * sizes[S.ORDERS])
    sizes[S.REVIEWS] = min(sizes[S.REVIEWS], sizes[S.ORDER_ITEMS])
    store, snapshot_id = SnapshotStore(spark, job_dir(spark, "generated_shops", "store")), uuid.uuid4().hex
    tables = GEN.generate_dataset(spark, sizes, folder=store.path(snapshot_id))
    GEN.validate_dataset(tables, sizes).write.parquet(store.path(snapshot_id, "_checks"))
    gate(tables).write.parquet(store.path(snapshot_id, "_gate"))
    gated = spark.read.parquet(store.path(snapshot_id, "_gate"))
    if gated.where(~F.col("passed")).isEmpty():
        store.publish(snapshot_id)
    return gated.select("table_name", F.col("rows_read").alias("row_count"), "passed",
                        F.concat(F.lit(store.path(snapshot_id) + "/"), "table_name").alias("folder"))
