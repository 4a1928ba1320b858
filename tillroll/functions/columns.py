"""Month keys, exact rounding and ratios.

Money is summed as decimals, so sums are exact. Ratios that are reported rounded are
rounded half away from zero from the exact quotient, formed in integer arithmetic so no
intermediate rounding can carry a value across a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp column, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / 86_400).cast("int"))


def month_key(date_col: str | Column) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    return F.date_format(date_col, "yyyy-MM")


def rounded_units_sql(num: str, den: str, places: int = 2, den_scale: int = 0) -> str:
    """SQL for ``num / den`` rounded half away from zero, as a whole number of 10^-places units.

    ``num`` and ``den`` are SQL expressions with exact values: ``num`` has at most
    ``places + den_scale`` decimals and ``den`` at most ``den_scale``. The result is
    ``sign * ((2|a| + |d|) div 2|d|)`` with ``a`` and ``d`` scaled to integers; NULL when
    ``den`` is 0 or NULL.
    """
    a = f"CAST(({num}) * {10 ** (places + den_scale)} AS DECIMAL(38,0))"
    d = f"CAST(({den}) * {10 ** den_scale} AS DECIMAL(38,0))"
    return (f"(CASE WHEN {d} = 0 THEN NULL "
            f"WHEN ({a} < 0) <> ({d} < 0) "
            f"THEN -((2 * abs({a}) + abs({d})) div (2 * abs({d}))) "
            f"ELSE (2 * abs({a}) + abs({d})) div (2 * abs({d})) END)")


def round_money(num: str, den: str, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to cents, as decimal(18,2)."""
    units = rounded_units_sql(num, den, 2, den_scale)
    return F.expr(f"CAST(CAST({units} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))")


def round_double(num: str, den: str, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to two places, as a double."""
    units = rounded_units_sql(num, den, 2, den_scale)
    return F.expr(f"CAST({units} AS DOUBLE) / 100.0")


def ratio(num: str, den: str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.expr(f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END")


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def duckdb_rounded_units(num: str, den: str, places: int = 2, den_scale: int = 0) -> str:
    """The same rounding as :func:`rounded_units_sql`, written for DuckDB (used by the equivalent SQL of the jobs)."""
    a = f"CAST(({num}) * {10 ** (places + den_scale)} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL "
            f"WHEN ({a} < 0) <> ({d} < 0) "
            f"THEN -((2 * abs({a}) + abs({d})) // (2 * abs({d}))) "
            f"ELSE (2 * abs({a}) + abs({d})) // (2 * abs({d})) END)")


def duckdb_round_money(num: str, den: str, den_scale: int = 0) -> str:
    return f"CAST({duckdb_rounded_units(num, den, 2, den_scale)} AS DECIMAL(38,0)) / 100::DECIMAL(38,2)"


def duckdb_round_double(num: str, den: str, den_scale: int = 0) -> str:
    return f"CAST({duckdb_rounded_units(num, den, 2, den_scale)} AS DOUBLE) / 100.0"
