"""Calendar-month arithmetic. Operands are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def truncate_to_month(date: str) -> Column:
    """Truncate a date to the first day of its month."""
    return expr(f"trunc({date}, 'month')")


def month_number(date: str) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return expr(f"year({date}) * 12 + month({date}) - 1")


def month_number_to_date(month_index: str) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return expr(f"add_months(DATE '2000-01-01', ({month_index}) - 2000 * 12)")


def calendar_months_between(start: str, end: str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")
