"""Jobs that post requests to the stock ledger.

Each job publishes stock, log entries, alerts, orders and rejections in one commit, and skips requests already processed
in its ``output_dir``, so reruns and restarts are idempotent. The jobs differ in the requests they process and in what
they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.inventory.alerts import STOCK_ALERTS
from tillhouse.inventory.book import (
    LOG,
    STOCK_MOVES,
    STOCK,
    StockLedger,
    movement_aggregates,
)
from tillhouse.inventory.requests import (
    ADJUST,
    BULK_RESTOCK,
    ORDER,
    RESTOCK,
    is_applied,
    is_request_type,
    outcome,
)
from tillhouse.sources.shop import Source


def place_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Post all requests, and write a single-item order for each accepted order request.

    Returns every order request with its outcome.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new(until=until)
    requests = ledger.decided().filter(is_request_type(ORDER))
    return requests.select(
        "request_id",
        "product_id",
        outcome("placed"),
        "order_id",
        "order_status",
        col("order_estimated_delivery_date").alias("estimated_delivery"),
        col("shipping_limit_date").alias("shipping_limit"),
        when(is_applied(), col("new_stock")).alias("stock_after"),
    )


def inventory_close(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Post all requests, or those before ``until``. Returns opening stock, movements and closing stock per product."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new(until=until)
    aggregates = movement_aggregates()
    totals = (
        ledger.store.read(STOCK_MOVES)
        .groupBy("product_id")
        .agg(*[units.alias(name) for name, units in aggregates.items()])
    )
    return (
        ledger.store.read(STOCK)
        .join(totals, "product_id", "left")
        .select(
            "product_id",
            col("opening_qty").alias("opening_stock"),
            *[coalesce_zero(name).alias(name) for name in aggregates],
            col("stock_qty").alias("closing_stock"),
            "last_updated",
        )
    )


def inventory_audit_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post all requests and return the log: every product's opening entry and each change with old and new stock."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new()
    return ledger.store.read(LOG).drop("change_no", "request_type")


def low_stock_alert_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post all requests and return the low-stock alerts, each with the time at which a restock resolved it."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new()
    return ledger.store.read(STOCK_ALERTS).drop("alert_type", "request_id")


def restock_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post only single-product restocks. Returns each product's restock totals and the state of its initial alert."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new(only=[RESTOCK])
    restock_totals = (
        ledger.decided()
        .filter(is_request_type(RESTOCK))
        .groupBy("product_id")
        .agg(
            count_if(is_applied()).alias("restock_count"),
            movement_aggregates()["units_restocked"].alias("units_added"),
            count("refusal").alias("refused_count"),
        )
    )
    initial_alerts = ledger.store.read(STOCK_ALERTS).filter(col("request_id").isNull())
    alert_state = (
        when(col("is_resolved"), "resolved")
        .when(~col("is_resolved"), "open")
        .otherwise("none")
    )
    return (
        ledger.store.read(STOCK)
        .join(restock_totals, "product_id", "left")
        .join(initial_alerts, "product_id", "left")
        .select(
            "product_id",
            (col("stock_qty") - coalesce_zero("units_added")).alias("old_stock"),
            *[
                coalesce_zero(name).alias(name)
                for name in ("restock_count", "units_added", "refused_count")
            ],
            col("stock_qty").alias("new_stock"),
            alert_state.alias("alert_state"),
            "resolved_at",
        )
    )


def bulk_restock(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post only bulk restocks, and return the outcome of each entry in their product lists."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new(only=[BULK_RESTOCK])
    entries = ledger.decided().filter(is_request_type(BULK_RESTOCK))
    return entries.select(
        "request_id",
        "entry_no",
        "product_id",
        outcome("restocked"),
        when(is_applied(), col("quantity")).otherwise(0).alias("units_added"),
        when(is_applied(), col("new_stock")).alias("stock_after"),
    )


def adjust_inventory(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post only signed stock adjustments, and return each with the stock before and after it."""
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new(only=[ADJUST])
    adjustments = ledger.decided().filter(is_request_type(ADJUST))
    return adjustments.select(
        "request_id",
        "product_id",
        "quantity",
        outcome("applied"),
        "old_stock",
        "new_stock",
        when(is_applied(), col("reference_id")).alias("reference_id"),
    )
