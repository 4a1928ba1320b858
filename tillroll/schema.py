"""Table definitions of the shop: declared columns and types, keys, foreign keys and row rules.

Parquet enforces none of these, so they are held here and evaluated by the checks in
``tillroll.operators.quality``. Row rules are SQL boolean expressions that Spark and
other SQL engines evaluate the same way; a rule whose result is NULL passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(18, 2)
FRACTION = DecimalType(5, 4)

PRODUCTS = "shop_products"
CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
REVIEWS = "shop_reviews"
ORDER_EVENTS = "shop_order_events"
EVENT_RECEIPTS = "shop_event_receipts"

# The five tables of a load, parents before children.
LOAD_ORDER = (PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, REVIEWS)
ALL_TABLES = LOAD_ORDER + (ORDER_EVENTS,)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    PRODUCTS: _struct(
        ("product_id", LongType()), ("name", StringType()), ("category", StringType()),
        ("subcategory", StringType()), ("price", MONEY), ("cost", MONEY),
        ("stock_quantity", LongType()), ("supplier", StringType()), ("created_date", DateType())),
    CUSTOMERS: _struct(
        ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("email", StringType()), ("phone", StringType()), ("address", StringType()),
        ("city", StringType()), ("state", StringType()), ("zip", StringType()),
        ("country", StringType()), ("registration_date", DateType())),
    ORDERS: _struct(
        ("order_id", LongType()), ("customer_id", LongType()), ("order_date", DateType()),
        ("status", StringType()), ("payment_method", StringType()),
        ("shipping_address", StringType()), ("shipping_city", StringType()),
        ("shipping_state", StringType()), ("shipping_zip", StringType()),
        ("shipping_country", StringType()), ("total_amount", MONEY)),
    ORDER_ITEMS: _struct(
        ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("quantity", LongType()), ("unit_price", MONEY), ("discount", FRACTION),
        ("line_total", MONEY)),
    REVIEWS: _struct(
        ("review_id", LongType()), ("product_id", LongType()), ("customer_id", LongType()),
        ("rating", LongType()), ("review_text", StringType()), ("review_date", DateType())),
    ORDER_EVENTS: _struct(
        ("event_id", LongType()), ("order_id", LongType()), ("status", StringType()),
        ("changed_at", TimestampType()), ("channel", StringType())),
    EVENT_RECEIPTS: _struct(("receipt_id", LongType()), ("event_id", LongType()), ("received_at", TimestampType())),
}

# Primary key: the first column of every table.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Columns that may be absent from an input file, with the value that fills them.
COLUMN_DEFAULTS = {
    CUSTOMERS: {"country": "USA", "phone": None},
    ORDERS: {"shipping_country": "USA"},
}

# Columns a load requires to be present (every declared column except the optional phone).
REQUIRED_COLUMNS = {
    name: [c for c in SCHEMAS[name].fieldNames() if not (name == CUSTOMERS and c == "phone")]
    for name in LOAD_ORDER
}

# Columns that must not hold NULL at load: all but the phone number.
NOT_NULL_COLUMNS = REQUIRED_COLUMNS

# Columns whose NULLs a row-level quarantine tolerates (review text is optional there).
QUARANTINE_NULLABLE = {CUSTOMERS: {"phone"}, REVIEWS: {"review_text"}}

DATE_COLUMNS = (
    (PRODUCTS, "created_date"),
    (CUSTOMERS, "registration_date"),
    (ORDERS, "order_date"),
    (REVIEWS, "review_date"),
)

# The order statuses and payment methods the shop knows, in their canonical spelling.
ORDER_STATUSES = ("Completed", "Processing", "Cancelled", "Returned")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Debit")
COMPLETED = "Completed"


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    on_delete: str = "RESTRICT"

    @property
    def parent_column(self) -> str:
        return PRIMARY_KEYS[self.parent_table]


# Declared relationships with their rule on deleting a parent row: RESTRICT refuses while a
# child references it, CASCADE deletes the children too.
FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "RESTRICT"),
    ForeignKey(ORDER_ITEMS, "order_id", ORDERS, "CASCADE"),
    ForeignKey(ORDER_ITEMS, "product_id", PRODUCTS, "RESTRICT"),
    ForeignKey(REVIEWS, "product_id", PRODUCTS, "CASCADE"),
    ForeignKey(REVIEWS, "customer_id", CUSTOMERS, "CASCADE"),
)


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    sql: str


# The sixteen declared row rules. The margin rule multiplies both sides by price squared,
# which keeps it exact in decimal arithmetic and gives NULL (a pass) for a price of 0.
EARLIEST_DATE = "2023-01-01"
RULES = (
    Rule("price_positive", PRODUCTS, "price > 0"),
    Rule("cost_range", PRODUCTS, "cost >= 0 AND cost < price"),
    Rule("stock_nonnegative", PRODUCTS, "stock_quantity >= 0"),
    Rule("margin_range", PRODUCTS,
         "CASE WHEN price = 0 THEN NULL ELSE (price - cost) * price >= 0.20 * price * price "
         "AND (price - cost) * price <= 0.50 * price * price END"),
    Rule("email_format", CUSTOMERS, "email LIKE '%@%.%'"),
    Rule("order_date_min", ORDERS, f"order_date >= DATE '{EARLIEST_DATE}'"),
    Rule("status_valid", ORDERS, "status IN ('Completed', 'Processing', 'Cancelled', 'Returned')"),
    Rule("payment_valid", ORDERS, "payment_method IN ('Credit Card', 'PayPal', 'Debit')"),
    Rule("total_nonnegative", ORDERS, "total_amount >= 0"),
    Rule("quantity_positive", ORDER_ITEMS, "quantity > 0"),
    Rule("unit_price_positive", ORDER_ITEMS, "unit_price > 0"),
    Rule("discount_range", ORDER_ITEMS, "discount >= 0 AND discount <= 1"),
    Rule("line_total_nonnegative", ORDER_ITEMS, "line_total >= 0"),
    Rule("line_total_matches", ORDER_ITEMS,
         "abs(line_total - quantity * unit_price * (1 - discount)) < 0.01"),
    Rule("rating_range", REVIEWS, "rating >= 1 AND rating <= 5"),
    Rule("review_date_min", REVIEWS, f"review_date >= DATE '{EARLIEST_DATE}'"),
)


def rules_for(table: str) -> list[Rule]:
    return [r for r in RULES if r.table == table]
