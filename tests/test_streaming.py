"""Streaming jobs: rows arriving over several files, repeats across files, late and invalid
events, and a restart from the checkpoint that must not count anything twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tillroll import schema as S
from tillroll.operators.maintenance import latest_valid_events
from tillroll.streaming import feeds, jobs


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


# Invented status events: ids repeat across files, some statuses are misspelt or unknown,
# and file three carries events older than those already seen.
FILES = [
    [(1, 10, "Processing", _ts(1), "web"), (2, 10, "Completed", _ts(2), "web"), (3, 11, "processing ", _ts(1), None)],
    [(2, 10, "Completed", _ts(2), "web"), (4, 11, "RETURNED", _ts(5), "support"), (5, 12, "Refunded", _ts(3), "web")],
    [(6, 10, "Processing", _ts(1, 5), "mobile"), (7, 12, "Cancelled", _ts(4), None), (4, 11, "RETURNED", _ts(5), "support")],
]
LATER = [(8, 10, "Returned", _ts(9), "support"), (8, 10, "Returned", _ts(9), "support")]


def _write(spark, folder, index, rows):
    spark.createDataFrame(rows, S.SCHEMAS[S.ORDER_EVENTS]).coalesce(1).write.parquet(
        os.path.join(folder, f"part{index}"))


def _as_dict(rows):
    return {r["order_id"]: (r["status"], r["changed_at"], r["event_count"]) for r in rows}


def test_latest_status_over_files_and_restart(spark, scratch):
    source = os.path.join(scratch, "events")
    for i, rows in enumerate(FILES):
        _write(spark, source, i, rows)
    work = os.path.join(scratch, "work")
    got = _as_dict(feeds.latest_order_status(spark, os.path.join(source, "part*"), work).collect())
    all_rows = spark.createDataFrame([r for f in FILES for r in f], S.SCHEMAS[S.ORDER_EVENTS])
    expected = _as_dict(latest_valid_events(all_rows)[0].collect())
    assert got == expected
    assert got[10][0] == "Completed" and got[10][2] == 3
    assert got[11] == ("Returned", _ts(5), 2)

    # A restart with one more file: only the new events count.
    _write(spark, source, 3, LATER)
    again = _as_dict(feeds.latest_order_status(spark, os.path.join(source, "part*"), work).collect())
    assert again[10] == ("Returned", _ts(9), 4)
    assert again[11] == got[11] and again[12] == got[12]
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert sorted(r["event_id"] for r in quarantined.collect()) == [5]


def test_status_changes_per_day_counts_each_event_once(spark, scratch):
    source = os.path.join(scratch, "events")
    for i, rows in enumerate(FILES):
        _write(spark, source, i, rows)
    got = {(r["day"], r["status"]): (r["events"], r["orders"]) for r in
           feeds.status_changes_per_day(spark, os.path.join(source, "part*"), os.path.join(scratch, "w")).collect()}
    assert got[(dt.date(2024, 3, 1), "Processing")] == (3, 2)
    assert got[(dt.date(2024, 3, 2), "Completed")] == (1, 1)
    assert got[(dt.date(2024, 3, 5), "Returned")] == (1, 1)
    assert (dt.date(2024, 3, 3), "Refunded") not in got


# Invented orders and lines: lines come before, with and after their orders; some rows come twice, one order never does.
def _order(key, status="Completed", day=dt.date(2024, 3, 1)):
    return key, 1, day, status, "Debit", "", "", "", "", "", Decimal(1)


def _line(key, order, units=1):
    return key, order, 5, units, Decimal(3), Decimal(0), Decimal(3 * units)


ORDER_FILES = [[_order(1)], [_order(2), _order(3, "Returned"), _order(1)], [_order(4, day=dt.date(2024, 4, 2)), _order(5, day=None)]]
LINE_FILES = [[_line(10, 1), _line(20, 2, 2), _line(40, 4)], [_line(11, 1), _line(10, 1), _line(30, 3), _line(90, 9)], [_line(41, 4, 7), _line(50, 5)]]
PER_MONTH = {"2024-03": (2, 4, Decimal(12)), "2024-04": (1, 8, Decimal(24))}


def _write_table(spark, folder, table, index, rows, age_days=0):
    path = os.path.join(folder, f"{table}{index}.parquet")
    spark.createDataFrame(rows, S.SCHEMAS[table]).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 - 86_400 * age_days,) * 2)


def _per_month(df):
    return {r.month: (r.orders, r.units, r.revenue) for r in df.collect()}


def test_lines_and_orders_meet_in_any_order_of_arrival_and_over_restarts(spark, scratch):
    for order_files, line_files, name in ((ORDER_FILES, LINE_FILES, "a"), (ORDER_FILES[::-1], LINE_FILES, "b")):
        folder = os.path.join(scratch, name)
        for i in range(3):
            _write_table(spark, folder, S.ORDERS, i, order_files[i])
            _write_table(spark, folder, S.ORDER_ITEMS, i, line_files[i])
            got = _per_month(jobs.stream_monthly_line_revenue(spark, folder))
        assert got == PER_MONTH == _per_month(jobs.stream_monthly_line_revenue(spark, folder))


def test_lines_whose_order_never_came_or_came_too_late_are_set_aside(spark, scratch):
    for i in range(3):
        _write_table(spark, scratch, S.ORDERS, i, ORDER_FILES[i], age_days=90 - 30 * i)
        _write_table(spark, scratch, S.ORDER_ITEMS, i, LINE_FILES[i], age_days=90 - 30 * i)
    sources = [os.path.join(scratch, f"{t}*.parquet") for t in (S.ORDERS, S.ORDER_ITEMS)]
    for wait, missing in ((None, [90]), ("40 days", [40, 90])):
        work = os.path.join(scratch, f"work{len(missing)}")
        feeds.monthly_line_revenue(spark, *sources, work, wait=wait, files_per_batch=1)
        assert sorted(r.order_item_id for r in spark.read.parquet(f"{work}/without_order").collect()) == missing


def test_copies_of_lines_count_once_without_a_list_of_all_lines(spark, scratch):
    for i in range(2):
        _write_table(spark, scratch, S.ORDERS, i, [_order(1), _order(1)])
        _write_table(spark, scratch, S.ORDER_ITEMS, i, [_line(10, 1), _line(10, 1), _line(11 + i, 1, 2)])
    sources, work = [os.path.join(scratch, f"{t}*.parquet") for t in (S.ORDERS, S.ORDER_ITEMS)], os.path.join(scratch, "work")
    assert _per_month(feeds.monthly_line_revenue(spark, *sources, work, files_per_batch=1)) == {"2024-03": (1, 5, Decimal(15))}
    kept = [name for name in os.listdir(f"{work}/checkpoint/state") if name.isdigit()]
    assert len(kept) == 2  # order ids, and what waits for its counterpart


def test_a_replaced_file_starts_the_job_anew(spark, scratch):
    _write_table(spark, scratch, S.ORDERS, 0, [_order(1), _order(2)])
    _write_table(spark, scratch, S.ORDERS, 1, [_order(3)])
    assert [r.orders for r in jobs.stream_monthly_completed_revenue(spark, scratch).collect()] == [3]
    _write_table(spark, scratch, S.ORDERS, 2, [_order(4)])
    assert [r.orders for r in jobs.stream_monthly_completed_revenue(spark, scratch).collect()] == [4]
    path = os.path.join(scratch, f"{S.ORDERS}0.parquet")
    spark.createDataFrame([_order(1)], S.SCHEMAS[S.ORDERS]).coalesce(1).write.mode("overwrite").parquet(path)
    assert [r.orders for r in jobs.stream_monthly_completed_revenue(spark, scratch).collect()] == [3]


def test_merged_batches_give_the_same_table(spark, scratch):
    for batch in range(5):
        rows = spark.createDataFrame([(batch % 2, batch), (batch + 10, batch)], "k long, v long")
        feeds.append_to(scratch)(rows, batch)
        before = sorted(map(tuple, feeds.read_table(spark, scratch, ["k"]).collect()))
        feeds.merge_batches(spark, scratch, ["k"], merge_after=2)
        assert before == sorted(map(tuple, feeds.read_table(spark, scratch, ["k"]).collect()))
    assert before == [(0, 4), (1, 3), *((b + 10, b) for b in range(5))]
    assert os.path.isdir(f"{scratch}/merged/3") or os.path.isdir(f"{scratch}/merged/2")
