"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, make_dt_interval, substring, to_date

from tillhouse.functions.arithmetic import as_column
from tillhouse.schema import TIME

SECONDS_PER_HOUR = 3600


def moment(text: str | None) -> Column:
    """Return a timestamp literal from ``yyyy-MM-dd`` with an optional time of day."""
    return lit(text).cast(TIME)


def timestamp_or_now(text: str | None) -> Column:
    """Return a timestamp literal, defaulting to now. The value stays fixed when the DataFrame is recomputed."""
    return moment(text or datetime.now().isoformat())


def days(num_days: int) -> Column:
    return make_dt_interval(lit(num_days))


def format_year_month(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(to_date(end), to_date(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def shipping_days() -> Column:
    """Return the calendar days from purchase to delivery, or null for undelivered orders."""
    return calendar_days_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
