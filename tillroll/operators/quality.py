"""Data-quality checks: load-gate rules, business-rule audits and anomaly lists.

Summary checks return one row per rule even when nothing is wrong. Each table is scanned
once per check: all row rules of a table, or all null counts, are one aggregate. Child
tables are reduced to distinct keys (with counts) before they meet their parents, so a
hot key costs one row, not millions, in the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from tillroll import schema as S
from tillroll.functions.partitions import spread
from tillroll.functions.ranking import positions
from tillroll.operators.common import distinct_lines, distinct_orders, lines_by_order


def _lit_str(value: str) -> Column:
    return F.lit(value).cast("string")


def check_required_columns(spark: SparkSession, frames: Mapping[str, DataFrame],
                           required: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Per table and required column: whether the input's schema has a column of that name."""
    required = required or S.REQUIRED_COLUMNS
    rows = []
    for table, cols in required.items():
        present = set(frames[table].columns) if table in frames else set()
        rows += [(table, c, c in present) for c in cols]
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                         StructField("present", BooleanType())])
    return spark.createDataFrame(rows, schema)


def check_duplicate_keys(frames: Mapping[str, DataFrame], tables: tuple[str, ...] = S.ALL_TABLES,
                         sample: int = 5) -> DataFrame:
    """Per table: key values on two or more rows, the rows carrying them, and the smallest few.

    The sample comes from a top-k (each task keeps its ``sample`` smallest), never from
    collecting every duplicated key.
    """
    parts = []
    for table in tables:
        key = S.PRIMARY_KEYS[table]
        dups = (frames[table].where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        stats = dups.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                         F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("duplicate_rows"))
        smallest = dups.orderBy(key).limit(sample).agg(
            F.sort_array(F.collect_list(F.col(key).cast("long"))).alias("sample_keys"))
        parts.append(stats.select(_lit_str(table).alias("table_name"), "duplicate_keys", "duplicate_rows",
                                  F.lit(None).cast(ArrayType(LongType())).alias("sample_keys")))
        parts.append(smallest.select(_lit_str(table).alias("table_name"),
                                     F.lit(None).cast("long").alias("duplicate_keys"),
                                     F.lit(None).cast("long").alias("duplicate_rows"), "sample_keys"))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    out = merged.groupBy("table_name").agg(
        F.max("duplicate_keys").alias("duplicate_keys"),
        F.max("duplicate_rows").alias("duplicate_rows"),
        F.first("sample_keys", ignorenulls=True).alias("sample_keys"))
    keys = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(S.PRIMARY_KEYS[t]))])
    return out.select("table_name", keys[F.col("table_name")].alias("key_column"), "duplicate_keys",
                      "duplicate_rows", "sample_keys", (F.col("duplicate_keys") == 0).alias("passed"))


def check_nulls(frames: Mapping[str, DataFrame], columns: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Per table and required column: rows holding NULL there (one aggregate per table)."""
    columns = columns or S.NOT_NULL_COLUMNS
    parts = []
    for table, cols in columns.items():
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "null_count")
        parts.append(long.select(_lit_str(table).alias("table_name"), "column_name",
                                 F.col("null_count").cast("long").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_count") == 0)


def check_unique(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Values of ``cols`` (compared exactly, rows with a NULL among them ignored) shared by two or
    more rows, with the count and the sorted ``key`` values of those rows."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    repeated = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    owners = present.select(*cols, key).join(repeated.select(*cols), cols, "left_semi")
    keys = owners.groupBy(*cols).agg(F.sort_array(F.collect_list(key)).alias(f"{key}s"))
    return repeated.join(keys, cols)


def check_not_empty(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's row count and whether it has any rows (an empty table is a warning)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        _lit_str(name).alias("table_name"), "rows", (F.col("rows") > 0).alias("passed"))


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key (the row-level form of a foreign-key check)."""
    parents = parent.select(F.col(parent_key or child_key).alias(child_key)).distinct()
    return child.join(parents, child_key, "left_anti")


def check_unique_email(customers: DataFrame) -> DataFrame:
    """E-mail values (compared exactly) on two or more customer rows, with those rows' ids."""
    repeated = (customers.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.count(F.lit(1)).alias("customer_count")).where(F.col("customer_count") > 1))
    owners = customers.select("email", "customer_id").join(repeated.select("email"), "email", "left_semi")
    ids = owners.groupBy("email").agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return repeated.join(ids, "email").select("email", "customer_count", "customer_ids")


def check_constraints(frames: Mapping[str, DataFrame], rules: tuple[S.Rule, ...] = S.RULES) -> DataFrame:
    """Violations of each declared row rule, repeats included; a NULL rule result passes."""
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        table_rules = [r for r in rules if r.table == table]
        counts = frames[table].agg(*[F.count_if(~F.expr(r.sql)).alias(r.name) for r in table_rules])
        long = counts.unpivot([], [r.name for r in table_rules], "rule", "violations")
        parts.append(long.select("rule", _lit_str(table).alias("table_name"),
                                 F.col("violations").cast("long").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def matched_keys(children: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Per value of a foreign key: its child ``rows`` and its ``parents``, NULL where there are none. Further numbers in
    ``children`` are summed too; a column ``rows`` there stands for that many rows.

    Both tables are counted in one grouping, which holds a key once, where a join would group and sort both sides."""
    one = F.lit(1).cast("long")
    if "rows" not in children.columns:
        children = children.select(column, one.alias("rows"))
    both = children.withColumn("_parent", F.lit(False)).unionByName(
        parents.select(F.col(parent_column).alias(column), one.alias("parents"), F.lit(True).alias("_parent")), allowMissingColumns=True)
    # A NULL key has no parent, not even one whose own key is NULL.
    apart = F.when(F.col(column).isNull(), F.col("_parent")).alias("_apart")
    numbers = [c for c in both.columns if c not in (column, "_parent")]
    return both.groupBy(column, apart).agg(*[F.sum(c).alias(c) for c in numbers]).drop("_apart")


def _orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose key is NULL or matches no parent key."""
    orphans = matched_keys(child.select(column), column, parent, parent_column).where("parents IS NULL")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"))


def check_foreign_keys(frames: Mapping[str, DataFrame],
                       foreign_keys: tuple[S.ForeignKey, ...] = S.FOREIGN_KEYS) -> DataFrame:
    """Orphan child rows per declared relationship (a NULL key is an orphan)."""
    parts = []
    for fk in foreign_keys:
        count = _orphan_count(frames[fk.child_table], fk.child_column, frames[fk.parent_table], fk.parent_column)
        parts.append(count.select(_lit_str(fk.child_table).alias("child_table"),
                                  _lit_str(fk.child_column).alias("child_column"),
                                  _lit_str(fk.parent_table).alias("parent_table"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def orders_before_registration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders dated strictly before their customer's registration."""
    o = distinct_orders(orders, "customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    c = customers.select("customer_id", "registration_date").where(F.col("registration_date").isNotNull())
    early = o.join(c, "customer_id").where(F.col("order_date") < F.col("registration_date"))
    return early.select("order_id", "customer_id", "order_date", "registration_date",
                        F.datediff("registration_date", "order_date").cast("long").alias("days_early"))


def reviews_before_order(reviews: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of a review and a later order line by the same customer for the same product.

    Instead of joining every review to every purchase, lines and reviews are counted per (product, customer, day). A
    window then adds up the lines of later days. It never holds more than one row for each day of the data, however
    often a customer bought or reviewed a product.
    """
    pair = ["product_id", "customer_id"]
    o = distinct_orders(orders, "customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    bought = lines_by_order(items.where(F.col("product_id").isNotNull()), "product_id").join(o, "order_id").select(
        *pair, F.col("order_date").alias("day"), one.alias("lines"), none.alias("reviews"))
    written = reviews.select("review_id", *pair, F.col("review_date").alias("day")).dropna().select(
        *pair, "day", none.alias("lines"), one.alias("reviews"))
    days = spread(bought.unionByName(written), *pair, "day").groupBy(*pair, "day").agg(
        F.sum("lines").alias("lines"), F.sum("reviews").alias("reviews"))
    later = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    reviewed = spread(days, *pair).withColumn("later_lines", F.sum("lines").over(later)).where("reviews > 0")
    return reviewed.agg(
        F.coalesce(F.sum(F.col("later_lines") * F.col("reviews")), F.lit(0)).cast("long").alias("pair_count"),
        F.coalesce(F.sum(F.when(F.col("later_lines") > 0, F.col("reviews"))), F.lit(0)).cast("long").alias("review_count"),
    ).withColumn("passed", F.col("pair_count") == 0)


def check_profit_margins(products: DataFrame, lo: float = 0.20, hi: float = 0.50) -> DataFrame:
    """Products whose margin (price - cost) / price lies outside [lo, hi].

    The comparison is made exactly by multiplying both sides by price squared."""
    p, c = F.col("price"), F.col("cost")
    gain = (p - c) * p
    square = p * p
    outside = (gain < F.lit(lo).cast("decimal(10,4)") * square) | (gain > F.lit(hi).cast("decimal(10,4)") * square)
    has_margin = p.isNotNull() & c.isNotNull() & (p != 0)
    return products.where(has_margin & outside).select(
        "product_id", "price", "cost", ((p - c).cast("double") / p.cast("double")).alias("margin"))


def check_line_totals(items: DataFrame, tol: float = 0.01) -> DataFrame:
    """Lines whose stored total is more than ``tol`` from quantity x unit price x (1 - discount)."""
    expected = (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))).cast("decimal(38,6)")
    diff = (F.col("line_total") - F.col("expected")).cast("decimal(38,6)")
    # Copies of a line have the same totals, so only wrong lines need to be told apart.
    wrong = (items.withColumn("expected", expected).withColumn("difference", diff)
             .where(F.abs(F.col("difference")) > F.lit(tol).cast("decimal(10,4)")))
    return distinct_lines(wrong, "order_id", "line_total", "expected", "difference")


def table_row_counts(frames: Mapping[str, DataFrame], tables: tuple[str, ...] = S.ALL_TABLES) -> DataFrame:
    """Per table: all rows, rows after removing full repeats, and whether it is empty.

    Both counts come from one aggregation over the whole row."""
    parts = []
    for table in tables:
        df = frames[table]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = grouped.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                             F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(counts.select(_lit_str(table).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("empty", F.col("rows") == 0)


def date_ranges(frames: Mapping[str, DataFrame], columns: tuple[tuple[str, str], ...] = S.DATE_COLUMNS) -> DataFrame:
    """Earliest and latest value and NULL count of each date column."""
    parts = []
    for table, column in columns:
        stats = frames[table].agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"),
                                  F.count_if(F.col(column).isNull()).alias("null_count"))
        parts.append(stats.select(_lit_str(table).alias("table_name"), _lit_str(column).alias("column_name"),
                                  "min_date", "max_date", F.col("null_count").cast("long").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def products_without_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue products on no order line of any status."""
    sold = items.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "name", "category")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order row of any status."""
    buyers = orders.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select("customer_id", "email", "registration_date")


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no order lines."""
    with_lines = items.select("order_id").distinct()
    return (distinct_orders(orders, "customer_id", "status", "total_amount")
            .join(with_lines, "order_id", "left_anti")
            .select("order_id", "customer_id", "status", "total_amount"))


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is NULL or matches no customer row."""
    return (orphan_rows(distinct_orders(orders, "customer_id", "order_date", "status"), customers, "customer_id")
            .select("order_id", "customer_id", "order_date", "status"))


DEFAULT_EXPECTED_COUNTS = {S.PRODUCTS: 200, S.CUSTOMERS: 1000, S.ORDERS: 3000, S.ORDER_ITEMS: 8000, S.REVIEWS: 2500}


def check_expected_counts(frames: Mapping[str, DataFrame],
                          expected: Mapping[str, int] | None = None) -> DataFrame:
    """Per configured table: the target row count against the actual one (repeats included)."""
    expected = expected or DEFAULT_EXPECTED_COUNTS
    parts = [frames[t].agg(F.count(F.lit(1)).alias("actual")).select(
        _lit_str(t).alias("table_name"), F.lit(n).cast("long").alias("expected"), "actual")
        for t, n in expected.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def revenue_concentration(orders: DataFrame, items: DataFrame, fraction: float = 0.2,
                          min_share: float = 0.58) -> DataFrame:
    """Share of line revenue (any status) earned from the top ``fraction`` of customers.

    The top customers are found by range-bucketed positions, not a global sort into one task."""
    lines = distinct_lines(items, "order_id", "line_total")
    buyers = distinct_orders(orders, "customer_id").where(F.col("customer_id").isNotNull())
    revenue = (lines.join(buyers, "order_id").groupBy("customer_id")
               .agg(F.sum("line_total").alias("revenue"))
               .withColumn("_neg_revenue", -F.col("revenue"))
               .withColumn("_neg_log", -F.signum("revenue") * F.log1p(F.abs(F.col("revenue").cast("double")))))
    # Ranges are fixed-width slices of a signed log of revenue (monotone, few ranges), so the
    # per-customer revenue is not computed an extra time to find bounds; exact revenue and the
    # customer id order rows inside a range.
    ranked = positions(revenue, ["_neg_log", "_neg_revenue", "customer_id"], output="_pos", total="_n",
                       bucket_width=0.05)
    k = F.ceil(F.col("_n") * F.lit(fraction))
    stats = ranked.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.max(k), F.lit(0)).cast("long").alias("segment_size"),
        F.coalesce(F.sum(F.when(F.col("_pos") <= k, F.col("revenue"))), F.lit(0)).cast(S.MONEY).alias("segment_revenue"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(S.MONEY).alias("total_revenue"))
    share = F.when(F.col("total_revenue") != 0,
                   F.col("segment_revenue").cast("double") / F.col("total_revenue").cast("double"))
    return stats.withColumn("share", share).withColumn("passed", F.col("share") >= F.lit(min_share))


def category_order_value_lift(orders: DataFrame, items: DataFrame, products: DataFrame,
                              category: str = "Electronics") -> DataFrame:
    """Mean order total of orders containing ``category`` against all other orders."""
    in_category = products.where(F.col("category") == F.lit(category)).select("product_id")
    with_ids = (distinct_lines(items, "order_id", "product_id").join(in_category, "product_id", "left_semi")
                .select("order_id").distinct().withColumn("_with", F.lit(True)))
    flagged = distinct_orders(orders, "total_amount").join(with_ids, "order_id", "left")
    w = F.col("_with").isNotNull()
    amount = F.col("total_amount")
    stats = flagged.agg(
        F.count_if(w).alias("orders_with"), F.count_if(~w).alias("orders_without"),
        F.sum(F.when(w, amount)).alias("sum_with"), F.count(F.when(w, amount)).alias("n_with"),
        F.sum(F.when(~w, amount)).alias("sum_without"), F.count(F.when(~w, amount)).alias("n_without"))
    mean_with = F.when(F.col("n_with") > 0, F.col("sum_with").cast("double") / F.col("n_with"))
    mean_without = F.when(F.col("n_without") > 0, F.col("sum_without").cast("double") / F.col("n_without"))
    return stats.select("orders_with", "orders_without", mean_with.alias("mean_with"),
                        mean_without.alias("mean_without"),
                        (mean_with >= mean_without).alias("passed"))


DEFAULT_STATUS_SHARES = {"Completed": 0.80, "Processing": 0.10, "Cancelled": 0.05, "Returned": 0.05}


def check_distribution(df: DataFrame, column: str, expected: Mapping[str, float], tol: float = 0.05) -> DataFrame:
    """Observed share of each expected value (exact match) against its expected share.

    Unlisted values count only in the denominator; an absent value has share 0."""
    values = list(expected)
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(column) == F.lit(v)).alias(f"_v{i}") for i, v in enumerate(values)])
    rows = F.array(*[F.struct(F.lit(v).alias(column), F.lit(float(expected[v])).alias("expected_share"),
                              F.col(f"_v{i}").alias("n")) for i, v in enumerate(values)])
    long = counts.select("_total", F.explode(rows).alias("r")).select("_total", "r.*")
    observed = F.when(F.col("_total") > 0, F.col("n").cast("double") / F.col("_total")).otherwise(F.lit(0.0))
    return long.select(column, "expected_share", observed.alias("observed_share")).withColumn(
        "passed", F.abs(F.col("observed_share") - F.col("expected_share")) <= F.lit(tol))


def check_status_distribution(orders: DataFrame, expected: Mapping[str, float] | None = None,
                              tol: float = 0.05) -> DataFrame:
    """Order status shares (each order once) against their expected values."""
    return check_distribution(distinct_orders(orders, "status"), "status", expected or DEFAULT_STATUS_SHARES, tol)


def join_many_to_one(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Joins ``right`` onto ``left`` after checking that ``key`` is unique on the right.

    Raises before any row is produced if a key repeats, naming one such key."""
    repeated = (right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(key).limit(1).collect())
    if repeated:
        raise ValueError(f"{key} {repeated[0][0]} occurs on more than one row of the lookup table")
    return left.join(right, key, how)


def enrich_order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's name and category; refuses if a product key repeats."""
    lines = distinct_lines(items, "order_id", "product_id", "quantity", "line_total")
    enriched = join_many_to_one(lines, products.select("product_id", "name", "category"), "product_id")
    return enriched.select("order_item_id", "order_id", "product_id", "quantity", "line_total", "name", "category")


def column_statistics(frames: Mapping[str, DataFrame], tables: tuple[str, ...] = S.LOAD_ORDER) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, and smallest and largest value as text.

    Extremes and NULL counts are one plain aggregate per table. Distinct counts unpivot the
    table into (column, value) pairs and count them in two grouping steps, instead of one
    expanded distinct aggregate per column."""
    parts = []
    for table in tables:
        df = frames[table]
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                     F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
        stats = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                  F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
                         for i, c in enumerate(cols)])
        long = stats.select("_rows", F.explode(rows).alias("r")).select(
            _lit_str(table).alias("table_name"), "r.column_name", F.col("_rows").alias("row_count"),
            F.col("r.null_count").cast("long").alias("null_count"), "r.min_value", "r.max_value")
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        pairs = as_text.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
        distinct = (pairs.select("column_name", "value").distinct().groupBy("column_name")
                    .agg(F.count(F.lit(1)).alias("distinct_count")))
        long = long.join(distinct, "column_name", "left").select(
            "table_name", "column_name", "row_count", "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "min_value", "max_value")
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keys_of(frames: Mapping[str, DataFrame], fk: S.ForeignKey) -> DataFrame:
    """The matched keys of a relationship; for orders as children also the ``orders`` without repeats."""
    children = frames[fk.child_table]
    if fk.child_table == S.ORDERS:
        children = children.groupBy(fk.child_column, "order_id").agg(F.count(F.lit(1)).alias("rows")).select(
            fk.child_column, "rows", F.lit(1).cast("long").alias("orders"))
    else:
        children = children.select(fk.child_column)
    return matched_keys(children, fk.child_column, frames[fk.parent_table], fk.parent_column)


def data_quality_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One long table of the audit after a load: row counts, date ranges, orphans, business-rule
    violations and anomalies, each with a severity and a pass flag; every check is always present."""
    products, customers, orders = frames[S.PRODUCTS], frames[S.CUSTOMERS], frames[S.ORDERS]
    items, reviews = frames[S.ORDER_ITEMS], frames[S.REVIEWS]

    def row(check: str, severity: str, value: Column, min_date: Column | None = None,
            max_date: Column | None = None) -> list[Column]:
        return [_lit_str(check).alias("check_name"), _lit_str(severity).alias("severity"),
                value.cast("long").alias("value"),
                (min_date if min_date is not None else F.lit(None)).cast("date").alias("min_date"),
                (max_date if max_date is not None else F.lit(None)).cast("date").alias("max_date")]

    parts = []
    dated = dict(S.DATE_COLUMNS)
    for table in S.LOAD_ORDER:
        # Row count and the table's date range come from one aggregate over one scan.
        column = dated.get(table)
        aggs = [F.count(F.lit(1)).alias("v")]
        if column:
            aggs += [F.count(column).alias("dv"), F.min(column).alias("lo"), F.max(column).alias("hi")]
        stats = frames[table].agg(*aggs)
        rows = [F.struct(*row(f"rows:{table}", "warning", F.col("v")))]
        if column:
            rows.append(F.struct(*row(f"dates:{table}.{column}", "info", F.col("dv"), F.col("lo"), F.col("hi"))))
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    # Missing parents and parents without children come from one count per key.
    childless = {(S.ORDER_ITEMS, "product_id"): ("products_without_sales", F.sum(F.when(F.col("rows").isNull(), F.col("parents")))),
                 (S.ORDERS, "customer_id"): ("customers_without_orders", F.sum(F.when(F.col("rows").isNull(), F.col("parents")))),
                 (S.ORDER_ITEMS, "order_id"): ("orders_without_items", F.count_if(F.col("rows").isNull()))}
    for fk in S.FOREIGN_KEYS:
        orphan = F.col("parents").isNull()
        checks = {f"orphans:{fk.child_table}.{fk.child_column}": ("error", F.sum(F.when(orphan, F.col("rows"))))}
        if (fk.child_table, fk.child_column) in childless:
            name, value = childless[fk.child_table, fk.child_column]
            checks[name] = ("anomaly", value)
        if fk.child_table == S.ORDERS:
            checks["orders_without_customer"] = ("anomaly", F.sum(F.when(orphan, F.col("orders"))))
        totals = _keys_of(frames, fk).agg(*[value.alias(name) for name, (_, value) in checks.items()])
        rows = [F.struct(*row(name, severity, F.coalesce(F.col(f"`{name}`"), F.lit(0)))) for name, (severity, _) in checks.items()]
        parts.append(totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))

    def counted(name: str, severity: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v")).select(*row(name, severity, F.col("v")))

    parts.append(counted("orders_before_registration", "error", orders_before_registration(orders, customers)))
    parts.append(counted("margin_violations", "error", check_profit_margins(products)))
    parts.append(counted("line_total_violations", "error", check_line_totals(items)))
    parts.append(reviews_before_order(reviews, items, orders).select(*row("reviews_before_order", "warning", F.col("pair_count"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = (F.when(F.col("check_name").startswith("rows:"), F.col("value") > 0)
              .when(F.col("check_name").startswith("dates:"), F.lit(True))
              .otherwise(F.col("value") == 0))
    return out.withColumn("passed", passed)
