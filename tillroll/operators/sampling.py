"""Repeatable random assignment and sampling on any table.

Every draw hashes (seed, stream, key), so a result depends only on the seed and the
rows, never on partitioning or retries. Selections of exactly k rows and cumulative
weights use the range-bucketed positions of ``tillroll.functions.ranking``, so no step
funnels the table through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.random import DEFAULT_SEED, uniform, weighted_choice
from tillroll.functions.ranking import positions
from tillroll.operators.common import distinct_lines, distinct_orders

# Category shares of the catalogue.
CATEGORY_WEIGHTS = (("Electronics", 0.30), ("Clothing", 0.25), ("Home & Garden", 0.20),
                    ("Sports", 0.15), ("Books", 0.10))
# How strongly each category attracts order lines; unlisted categories weigh 1.0.
CATEGORY_PICK_WEIGHTS = {"Electronics": 2.2, "Clothing": 1.0, "Home & Garden": 1.2, "Sports": 1.1, "Books": 0.8}
# Probability of 1 to 5 lines in an order.
LINE_COUNT_PROBABILITIES = (0.10, 0.35, 0.30, 0.15, 0.10)
# Seasonal order weights, January to December.
MONTH_WEIGHTS = (0.85, 0.80, 0.90, 0.95, 1.00, 1.05, 1.10, 1.05, 1.10, 1.20, 1.60, 1.65)
# Integer scale for pick weights, so cumulative sums are exact and order-independent.
WEIGHT_SCALE = 1_000_000
# Width of the ranges that split hashed uniforms for exact-k selections (1024 ranges).
UNIFORM_RANGE = 1.0 / 1024
# Width of the ranges that split keys on a logarithmic scale (about 5% steps).
LOG_RANGE = 0.05


def assign_weighted_category(df: DataFrame, key: str = "product_id",
                             weights: Sequence[tuple[str, float]] = CATEGORY_WEIGHTS,
                             seed: int = DEFAULT_SEED, output: str = "drawn_category") -> DataFrame:
    """Adds a value drawn from a weighted list; each row's draw depends only on (seed, key)."""
    return df.withColumn(output, weighted_choice(uniform(seed, "category", key), weights))


def sample_exact(df: DataFrame, key: str, k: int | Column | None = None, fraction: float | None = None,
                 seed: int = DEFAULT_SEED, stream: str = "sample") -> DataFrame:
    """A uniform sample of exactly ``k`` distinct keys (or ``floor(fraction * N)``): the keys with
    the smallest hashed uniforms. Every k-subset is equally likely."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_u", uniform(seed, stream, key))
    # The hashed uniforms are spread evenly over (0, 1), so equal-width ranges are balanced.
    ranked = positions(keys, ["_u", key], output="_pos", total="_n", bucket_width=UNIFORM_RANGE)
    limit = F.lit(k) if isinstance(k, int) else k if k is not None else F.floor(F.col("_n") * F.lit(fraction))
    return ranked.where(F.col("_pos") <= limit).select(key)


def sample_whales(customers: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``floor(fraction * N)`` customers, uniformly at random, as heavy buyers."""
    return sample_exact(customers, "customer_id", fraction=fraction, seed=seed, stream="whale")


def percentile_rank(df: DataFrame, col: str, output: str = "percentile") -> DataFrame:
    """Adds each row's percentile of ``col`` among the rows with a value: (below + (ties + 1) / 2) / n,
    so ties share their average rank. Rows with a NULL value are left out."""
    valued = df.where(F.col(col).isNotNull())
    ranked = positions(valued, [col], method="rank", output="_rank", total="_n", ties="_ties")
    pct = ((F.col("_rank") - 1) * 2 + F.col("_ties") + 1).cast("double") / (F.col("_n") * 2).cast("double")
    return ranked.withColumn(output, pct).drop("_rank", "_n", "_ties")


def price_percentile_rank(products: DataFrame) -> DataFrame:
    """Each priced product's percentile within the catalogue."""
    return percentile_rank(products.select("product_id", "price"), "price", "price_percentile")


def weighted_pick(draws: DataFrame, draw_key: str, pool: DataFrame, pool_key: str, weight: str,
                  seed: int = DEFAULT_SEED, stream: str = "pick", output: str = "picked") -> DataFrame:
    """Gives every draw row one pool row, with replacement, in proportion to ``weight``.

    Weights are scaled to integers and laid end to end (an exact prefix sum); a draw's
    target falls in exactly one interval. The lookup is an equi-join on a fixed-width
    bucket of the target plus a range test, so draws spread evenly over buckets (the
    targets are uniform) and no draw meets more than a couple of intervals.
    """
    scaled = (pool.where(F.col(weight) > 0)
              .select(F.col(pool_key).alias("_pool_key"),
                      F.greatest(F.round(F.col(weight) * WEIGHT_SCALE), F.lit(1)).cast("long").alias("_w")))
    cumulative = positions(scaled, ["_pool_key"], weight="_w", output="_lo")
    stats = scaled.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("n")).first()
    total, n = stats["total"], stats["n"]
    if not total:
        raise ValueError("the pool has no positive weight")
    width = max(1, math.ceil(total / max(n, 1)))
    intervals = (cumulative.withColumn("_hi", F.col("_lo") + F.col("_w"))
                 .withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width),
                                                             F.floor((F.col("_hi") - 1) / width))))
                 .select("_bucket", "_lo", "_hi", "_pool_key"))
    target = F.least(F.floor(uniform(seed, stream, draw_key) * F.lit(float(total))), F.lit(total - 1)).cast("long")
    placed = draws.withColumn("_t", target).withColumn("_bucket", F.floor(F.col("_t") / width))
    picked = placed.join(intervals, "_bucket").where((F.col("_t") >= F.col("_lo")) & (F.col("_t") < F.col("_hi")))
    return picked.withColumnRenamed("_pool_key", output).drop("_bucket", "_lo", "_hi", "_t")


def product_pick_weights(products: DataFrame, whale: bool = False) -> DataFrame:
    """Pick weight per priced product: category appeal times a price-rank factor."""
    factor = F.lit(1.0)
    for category, w in CATEGORY_PICK_WEIGHTS.items():
        factor = F.when(F.col("category") == F.lit(category), F.lit(w)).otherwise(factor)
    ranked = price_percentile_rank(products).join(products.select("product_id", "category"), "product_id")
    base, slope = (0.85, 1.10) if whale else (0.65, 0.70)
    return ranked.withColumn("weight", factor * (F.lit(base) + F.lit(slope) * F.col("price_percentile")))


def weighted_pick_products(items: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct order line gets a product drawn with replacement by category appeal and price rank."""
    lines = distinct_lines(items)
    pool = product_pick_weights(products)
    picked = weighted_pick(lines, "order_item_id", pool, "product_id", "weight", seed, "product",
                           output="picked_product_id")
    return picked.select("order_item_id", "picked_product_id")


def weighted_sample(df: DataFrame, key: str, weight: str, k: int | None = None, fraction: float | None = None,
                    seed: int = DEFAULT_SEED, stream: str = "weighted", floor_weight: float = 0.01) -> DataFrame:
    """``k`` rows without replacement, each draw in proportion to weight among the rows left.

    Uses the Efraimidis-Spirakis keys ``-ln(u) / w``: the ``k`` smallest keys have exactly
    the distribution of successive weighted draws. Weights at or below 0 count as ``floor_weight``.
    """
    w = F.when(F.col(weight) > 0, F.col(weight).cast("double")).otherwise(F.lit(floor_weight))
    keyed = df.withColumn("_es", -F.log(uniform(seed, stream, key)) / w).withColumn("_log_es", F.log("_es"))
    # Ranges are fixed-width slices of log(key): monotone in the key and few in number, so no
    # extra pass over the input is needed to find bounds; the full key breaks ties exactly.
    ranked = positions(keyed, ["_log_es", "_es", key], output="_pos", total="_n", bucket_width=LOG_RANGE)
    limit = F.lit(k) if k is not None else F.floor(F.col("_n") * F.lit(fraction))
    return ranked.where(F.col("_pos") <= limit).drop("_es", "_log_es", "_pos", "_n")


def weighted_review_sample(items: DataFrame, fraction: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    """``floor(fraction * lines)`` order lines chosen to be reviewed, weighted by line revenue."""
    lines = distinct_lines(items, "line_total")
    return weighted_sample(lines, "order_item_id", "line_total", fraction=fraction, seed=seed,
                           stream="review").select("order_item_id")


def _cumulative_day_weight(date: Column, weights: Sequence[float]) -> Column:
    """Sum of day weights from 1970-01-01 up to (not including) ``date``.

    A day weighs its month's weight over the month's length, so every year sums to
    ``sum(weights)`` and the cumulative weight has a closed form."""
    year_total = float(sum(weights))
    before = [0.0]
    for w in weights:
        before.append(before[-1] + w)
    month_start = F.element_at(F.array(*[F.lit(x) for x in before[:12]]), F.month(date))
    month_weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.month(date))
    month_len = F.dayofmonth(F.last_day(date))
    return ((F.year(date) - 1970) * year_total + month_start
            + (F.dayofmonth(date) - 1) * month_weight / month_len)


def seasonal_dates(df: DataFrame, key: str, not_before: str, end: str, weights: Sequence[float] = MONTH_WEIGHTS,
                   seed: int = DEFAULT_SEED, stream: str = "date", output: str = "new_date") -> DataFrame:
    """Adds a date in [``not_before``, ``end``] drawn with day weight = month weight / month length.

    The draw inverts the closed-form cumulative weight: no calendar table, join or retry."""
    year_total = float(sum(weights))
    before = [0.0]
    for w in weights:
        before.append(before[-1] + w)
    lo = _cumulative_day_weight(F.col(not_before), weights)
    hi = _cumulative_day_weight(F.date_add(F.lit(end).cast("date"), 1), weights)
    # One column for each step: later steps use the earlier ones many times, and one nested expression would repeat them all.
    df = df.withColumns({"_lo": lo, "_hi": hi})
    df = df.withColumn("_target", F.col("_lo") + uniform(seed, stream, key) * (F.col("_hi") - F.col("_lo")))
    df = df.withColumn("_years", F.floor(F.col("_target") / F.lit(year_total)))
    df = df.withColumn("_rest", F.col("_target") - F.col("_years") * F.lit(year_total))
    month = F.lit(1)
    for m in range(1, 12):
        month = month + F.when(F.col("_rest") >= F.lit(before[m]), F.lit(1)).otherwise(F.lit(0))
    df = df.withColumn("_month", month.cast("int"))
    df = df.withColumn("_first", F.make_date((F.col("_years") + 1970).cast("int"), F.col("_month"), F.lit(1)))
    month_len = F.dayofmonth(F.last_day("_first"))
    month_start = F.element_at(F.array(*[F.lit(x) for x in before[:12]]), F.col("_month"))
    month_weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.col("_month"))
    day = F.floor((F.col("_rest") - month_start) / (month_weight / month_len)) + 1
    df = df.withColumn("_day", F.least(F.greatest(day, F.lit(1)), month_len).cast("int"))
    drawn = F.greatest(F.date_add("_first", F.col("_day") - 1), F.col(not_before))
    return df.withColumn(output, F.least(drawn, F.lit(end).cast("date"))).drop(
        "_lo", "_hi", "_target", "_years", "_rest", "_month", "_first", "_day")


def seasonal_order_dates(orders: DataFrame, customers: DataFrame, end: str = "2024-12-31",
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """A seasonal order date between each order's customer registration and ``end``."""
    o = distinct_orders(orders, "customer_id")
    c = customers.select("customer_id", "registration_date").where(
        F.col("registration_date") <= F.lit(end).cast("date"))
    eligible = o.join(c, "customer_id")
    return seasonal_dates(eligible, "order_id", "registration_date", end, seed=seed).select("order_id", "new_date")


def allocate_counts(df: DataFrame, key: str, total: int, probabilities: Sequence[float] = LINE_COUNT_PROBABILITIES,
                    seed: int = DEFAULT_SEED, output: str = "line_count") -> DataFrame:
    """Gives each row a count in 1..len(probabilities) drawn from ``probabilities``, then adjusts
    by one on random rows within the bounds until the counts sum exactly to ``total``.

    The adjustment explodes each row's spare (or removable) slots and takes exactly the
    needed number with the smallest hashed uniforms, so no retry loop is needed.
    """
    top = len(probabilities)
    keys = df.select(key).distinct()
    n = keys.count()
    if not n <= total <= top * n:
        raise ValueError(f"a total of {total} cannot be split over {n} rows with 1 to {top} each")
    drawn = keys.withColumn("_c", weighted_choice(uniform(seed, "count", key),
                                                  [(i + 1, p) for i, p in enumerate(probabilities)]).cast("int"))
    current = drawn.agg(F.sum("_c")).first()[0] or 0
    gap = total - current
    if gap == 0:
        return drawn.withColumnRenamed("_c", output)
    if gap > 0:
        slots = drawn.where(F.col("_c") < top).select(key, F.explode(F.sequence(F.col("_c") + 1, F.lit(top))).alias("_slot"))
    else:
        slots = drawn.where(F.col("_c") > 1).select(key, F.explode(F.sequence(F.lit(2), F.col("_c"))).alias("_slot"))
    slots = slots.withColumn("_u", uniform(seed, "adjust", key, "_slot"))
    chosen = positions(slots, ["_u", key, "_slot"], output="_pos", bucket_width=UNIFORM_RANGE).where(
        F.col("_pos") <= abs(gap))
    changes = chosen.groupBy(key).agg(F.count(F.lit(1)).alias("_d"))
    sign = 1 if gap > 0 else -1
    adjusted = drawn.join(changes, key, "left").select(
        key, (F.col("_c") + F.lit(sign) * F.coalesce(F.col("_d"), F.lit(0))).cast("int").alias(output))
    return adjusted


def allocate_line_counts(orders: DataFrame, items: DataFrame, total: int | None = None,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Line counts of 1 to 5 per distinct order summing exactly to ``total`` (default: distinct lines)."""
    if total is None:
        total = items.select("order_item_id").distinct().count()
    return allocate_counts(distinct_orders(orders), "order_id", total, seed=seed)


def unique_emails(customers: DataFrame) -> DataFrame:
    """E-mails rebuilt as first.last@domain, numbered first, 1, 2, ... in customer id order
    among customers sharing name and domain."""
    base = F.concat(F.lower(F.trim(F.col("first_name"))), F.lit("."), F.lower(F.trim(F.col("last_name"))))
    taking_part = customers.where(F.col("email").contains("@") & F.col("first_name").isNotNull()
                                  & F.col("last_name").isNotNull())
    named = taking_part.select("customer_id", base.alias("_base"),
                               F.lower(F.substring_index(F.col("email"), "@", -1)).alias("_domain"))
    numbered = positions(named, ["customer_id"], partition_by=["_base", "_domain"], output="_n")
    suffix = F.when(F.col("_n") == 1, F.lit("")).otherwise((F.col("_n") - 1).cast("string"))
    return numbered.select("customer_id", F.concat(F.col("_base"), suffix, F.lit("@"), F.col("_domain")).alias("new_email"))
