"""Historical inventory reports: alerts, monthly movements and stockout periods.

Reports read from the shop's stock ledger if it has one. Otherwise, the requests are replayed without being posted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from tillhouse.functions.arithmetic import money_sum, coalesce_zero, percent
from tillhouse.functions.dates import format_year_month
from tillhouse.inventory.alerts import (
    STOCK_ALERTS,
    build_all_review_alerts,
    affects_alerts,
    build_initial_stock_alerts,
    stock_alerts,
)
from tillhouse.inventory.book import (
    LOG,
    STOCK_MOVES,
    STOCK,
    has_stock_ledger,
    build_log_entries,
    movement_aggregates,
    build_opening_log_entries,
    opening_stock,
)
from tillhouse.inventory.requests import ORDER, decide, is_applied, is_request_type
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import POSITION, running_totals, sort_into_slices
from tillhouse.schema import LONG
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source


def _replay(shop: Shop) -> DataFrame:
    return decide(shop, shop["stock_requests"], opening_stock(shop["inventory"]))


def _lines(shop: Shop) -> DataFrame:
    """Return all processed lines, both applied and rejected."""
    return shop[STOCK_MOVES] if STOCK_MOVES in shop else shop.shared(_replay)


def _get_ordered_lines(shop: Shop, condition: Column) -> DataFrame:
    """Return the lines matching ``condition`` as slices sorted in processing order."""
    lines = _lines(shop).filter(condition)
    if STOCK_MOVES in shop:
        return sort_into_slices(
            lines.withColumnRenamed(POSITION, "line"),
            ["product_id", "posting_no", "line"],
        )
    return materialize(lines)


def _get_stock(shop: Shop) -> DataFrame:
    return shop[STOCK] if has_stock_ledger(shop) else opening_stock(shop[STOCK])


def stock_log(shop: Shop) -> DataFrame:
    """Return the log entries for all stock changes."""
    if LOG in shop:
        return shop[LOG]
    return build_opening_log_entries(_get_stock(shop)).unionByName(
        build_log_entries(_get_ordered_lines(shop, is_applied()))
    )


def _get_all_alerts(shop: Shop) -> DataFrame:
    if has_stock_ledger(shop):
        low_stock_alerts = shop[STOCK_ALERTS]
    else:
        low_stock_alerts = stock_alerts(
            _get_ordered_lines(shop, affects_alerts()),
            build_initial_stock_alerts(_get_stock(shop)),
        )
    tables = (low_stock_alerts, build_all_review_alerts(shop))
    return union_all(
        table.select("product_id", "alert_type", "created_at", "is_resolved")
        for table in tables
    )


def alert_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count the low-stock and bad-review alerts raised per month, and how many have since been resolved."""
    resolved_count = count_if("is_resolved")
    return (
        _get_all_alerts(Shop.open(spark, source).short("order_id", "customer_id"))
        .groupBy(format_year_month("created_at").alias("month"), "alert_type")
        .agg(
            count("*").alias("alert_count"),
            resolved_count.alias("resolved_count"),
            percent(resolved_count, count("*")).alias("resolution_rate_pct"),
        )
        .orderBy("month", "alert_type")
    )


def open_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Count unresolved alerts by product and type, with their earliest and latest creation times."""
    shop = Shop.open(spark, source)
    return (
        _get_all_alerts(shop)
        .filter(~col("is_resolved"))
        .groupBy("product_id", "alert_type")
        .agg(
            count("*").alias("open_count"),
            F.min("created_at").alias("oldest_at"),
            F.max("created_at").alias("newest_at"),
        )
        .join(shop.catalog, "product_id", "left")
        .select(
            "product_id",
            "alert_type",
            "category",
            "open_count",
            "oldest_at",
            "newest_at",
        )
    )


def monthly_stock_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Return movement totals and opening, closing and minimum stock for each product and month with an applied change.

    Opening stock equals the product's previous closing stock, so the ledger can be reconciled month by month.
    """
    aggregates = movement_aggregates()
    monthly_totals = (
        _lines(Shop.open(spark, source))
        .filter(is_applied())
        .groupBy(
            "product_id",
            "opening_qty",
            format_year_month("requested_at").alias("month"),
        )
        .agg(
            *[units.alias(name) for name, units in aggregates.items()],
            F.sum("change").alias("moved"),
            F.min(least("old_stock", "new_stock")).alias("lowest_stock"),
        )
    )
    closing = col("opening_qty") + F.sum("moved").over(
        Window.partitionBy("product_id").orderBy("month")
    )
    opening = (closing - col("moved")).alias("opening_stock")
    return monthly_totals.select(
        "product_id",
        "month",
        opening,
        *aggregates,
        closing.alias("closing_stock"),
        "lowest_stock",
    )


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stockout periods, with the count and revenue of otherwise valid orders lost in each.

    ``started_at`` is null if the product had no opening stock, and ``ended_at`` is null if it is still out of stock.
    """
    shop = Shop.open(spark, source)
    old_stock = col("old_stock")
    new_stock = col("new_stock")
    is_start = (old_stock > 0) & (new_stock == 0)
    is_end = (old_stock == 0) & (new_stock > 0)
    is_lost_sale = (old_stock == 0) & is_request_type(ORDER) & (col("change") != 0)
    events = running_totals(
        _get_ordered_lines(shop, is_start | is_end | is_lost_sale),
        "product_id",
        sellouts=is_start.cast(LONG),
    )
    period_events = events.select(
        "product_id",
        (col("sellouts") + (col("opening_qty") == 0).cast(LONG)).alias("period_no"),
        when(is_start, col("requested_at")).alias("started_at"),
        when(is_end, col("requested_at")).alias("ended_at"),
        when(is_lost_sale, col("price")).alias("lost_price"),
    )
    initial_stockouts = (
        _get_stock(shop)
        .filter(col("opening_qty") == 0)
        .select("product_id", lit(1).alias("period_no"))
    )
    return (
        period_events.filter(col("period_no") > 0)
        .unionByName(initial_stockouts, allowMissingColumns=True)
        .groupBy("product_id", "period_no")
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("lost_price").alias("lost_orders"),
            coalesce_zero(money_sum("lost_price")).alias("lost_revenue"),
        )
    )
