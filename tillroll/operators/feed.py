"""Reports on the status change feed: the backlog of open orders and events that arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import utc_date
from tillroll.functions.ranking import positions
from tillroll.operators.maintenance import canonical_status

HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000


def order_backlog_by_day(events: DataFrame) -> DataFrame:
    """Per calendar day: orders that went into processing, left it, and were in it at the end of the day.

    Events shrink to the last of each order and day, so an order's window holds at most the days of the feed. The
    running total goes over one row a day."""
    valid = events.withColumn("status", canonical_status()).where("status IS NOT NULL AND changed_at IS NOT NULL")
    last = valid.select("order_id", utc_date("changed_at").alias("day"), "changed_at", "event_id", (F.col("status") == "Processing").alias("open")).groupBy(
        "order_id", "day").agg(F.expr("max(struct(changed_at, event_id, open)).open").alias("open"))
    before = F.coalesce(F.lag("open").over(Window.partitionBy("order_id").orderBy("day")), F.lit(False))
    changes = last.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("open") & ~F.col("before")).alias("opened"), F.count_if(~F.col("open") & F.col("before")).alias("closed"))
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(changes, "day", "left").fillna(0, ["opened", "closed"])
    return days.withColumn("open_orders", F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day")))


def late_event_audit(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC day of arrival: events, those that arrived after a newer one of their order, and their delays.

    The earliest arrival among newer events comes from the days after an event's own (a row per order and day) and
    from a window within that day, so that no order's events all meet in one task."""
    arrivals = receipts.groupBy("event_id").agg(F.min("received_at").alias("arrived"))
    feed = events.select("event_id", "order_id", "changed_at").dropDuplicates(["event_id"]).join(arrivals, "event_id").select(
        "order_id", F.unix_micros("changed_at").alias("changed"), F.unix_micros("arrived").alias("arrived"), utc_date("arrived").alias("day"))
    feed = feed.withColumn("changed_day", F.floor(F.col("changed") / DAY_US)).withColumn("age", -F.col("changed"))
    order_days = feed.where("order_id IS NOT NULL").groupBy("order_id", "changed_day").agg(F.min("arrived").alias("first"))
    later_days = Window.partitionBy("order_id").orderBy("changed_day").rowsBetween(1, Window.unboundedFollowing)
    newer = order_days.select("order_id", "changed_day", F.min("first").over(later_days).alias("later_day"))
    same_day = Window.partitionBy("order_id", "changed_day").orderBy("age").rangeBetween(Window.unboundedPreceding, -1)
    judged = feed.join(newer, ["order_id", "changed_day"], "left").withColumn("first_newer", F.least("later_day", F.min("arrived").over(same_day)))
    judged = judged.withColumn("late", F.col("order_id").isNotNull() & F.coalesce(F.col("first_newer") < F.col("arrived"), F.lit(False)))
    late = judged.where("late").select("day", "order_id", (F.col("arrived") - F.col("changed")).alias("delay"))
    ranked = positions(late, ["delay"], partition_by=["day"], output="position", total="n", bucket_width=HOUR_US)
    delays = ranked.groupBy("day").agg(
        F.min(F.when(F.col("position") * 2 >= F.col("n"), F.col("delay"))).alias("p50"),
        F.min(F.when(F.col("position") * 10 >= F.col("n") * 9, F.col("delay"))).alias("p90"), F.max("delay").alias("longest"))
    late_orders = late.select("day", "order_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("late_orders"))
    days = judged.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.count_if("late").alias("late_events"))
    return days.join(late_orders, "day", "left").join(delays, "day", "left").select(
        "day", "events", "late_events", F.coalesce("late_orders", F.lit(0)).alias("late_orders"), (F.col("p50") / 1e6).alias("p50_delay_s"),
        (F.col("p90") / 1e6).alias("p90_delay_s"), (F.col("longest") / 1e6).alias("max_delay_s"))
