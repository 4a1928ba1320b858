"""Reading the shop tables from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One shop table from ``<tables_dir>/<name>.parquet``, projected to its declared columns.

    The projection keeps the declared column order; Catalyst prunes it further to the
    columns a job uses, so scans only read what is needed.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*S.SCHEMAS[name].fieldNames())


def read_tables_as_given(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The named tables with the columns that their files have, for checks of these columns."""
    return {name: spark.read.parquet(table_path(tables_dir, name)) for name in names}


class TableSet(Mapping[str, DataFrame]):
    """The shop tables by name, each opened on first use, so a job lists and reads only the
    tables it touches."""

    def __init__(self, open_table: Callable[[str], DataFrame | None], names: tuple[str, ...] = S.ALL_TABLES):
        self._open = open_table
        self._names = names
        self._opened: dict[str, DataFrame | None] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class ShopTables:
    """The six shop tables as lazy DataFrames, opened on first use."""

    def __init__(self, tables: TableSet):
        self._tables = tables

    products = property(lambda self: self._tables[S.PRODUCTS])
    customers = property(lambda self: self._tables[S.CUSTOMERS])
    orders = property(lambda self: self._tables[S.ORDERS])
    order_items = property(lambda self: self._tables[S.ORDER_ITEMS])
    reviews = property(lambda self: self._tables[S.REVIEWS])
    order_events = property(lambda self: self._tables[S.ORDER_EVENTS])

    def by_name(self) -> TableSet:
        return self._tables


def read_shop_tables(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(TableSet(lambda name: read_table(spark, tables_dir, name)))


def shop_tables_from(frames: Mapping[str, DataFrame]) -> ShopTables:
    return ShopTables(TableSet(lambda name: frames.get(name)))


def register_shop_views(spark: SparkSession, tables: ShopTables) -> list[str]:
    """Registers the six tables and three summary views as temporary views for SQL:
    ``product_sales_summary``, ``customer_order_summary`` and ``monthly_sales_summary``."""
    from tillroll.operators import analytics

    views = {name: tables.by_name()[name] for name in S.ALL_TABLES}
    views["product_sales_summary"] = analytics.product_sales_summary(tables.products, tables.order_items)
    views["customer_order_summary"] = analytics.customer_order_summary(tables.customers, tables.orders)
    views["monthly_sales_summary"] = analytics.monthly_sales_summary(tables.orders, tables.order_items)
    for name, df in views.items():
        if df is not None:
            df.createOrReplaceTempView(name)
    return sorted(views)
