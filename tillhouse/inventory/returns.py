"""Add the units from returned orders back to stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import timestamp_or_now
from tillhouse.inventory.book import StockLedger
from tillhouse.inventory.requests import RETURN, outcome
from tillhouse.operators.frames import Keys, to_key_df
from tillhouse.operators.joins import lookup_join, filter_by_batch_keys
from tillhouse.operators.ranking import running_totals, sort_into_slices
from tillhouse.schema import PURCHASED
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Append

RETURNS = "returns"
REFUSED_RETURNS = "refused_returns"
# Order statuses treated as returns when no explicit order list is given.
RETURNING_STATUSES = ("returned", "canceled")

_RETURN_KEY = ["order_id", "product_id"]
_REPORT_COLUMNS = [*_RETURN_KEY, "units", "outcome", "old_stock", "new_stock"]


def return_posting(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    orders: Keys | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Add the units from ``orders`` (by default, returned and canceled orders) back to stock, oldest order first.

    Each order and product pair is logged as one return, dated ``as_of`` or now, and is posted only once even if listed
    repeatedly. A return does not resolve alerts. The result has the outcome of every return processed so far, with the
    stock before and after.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    all_orders = ledger.shop["shop_orders"]
    if orders is None:
        returned_orders = all_orders.filter(
            col("order_status").isin(*RETURNING_STATUSES)
        )
    else:
        returned_orders = filter_by_batch_keys(
            all_orders, to_key_df(spark, orders, "order_id"), "order_id"
        )
    items = lookup_join(
        ledger.shop["order_items"],
        returned_orders.select("order_id", PURCHASED),
        "order_id",
    )
    pending_returns = items.groupBy(*_RETURN_KEY, PURCHASED).agg(
        count("*").alias("units")
    )
    for table in (RETURNS, REFUSED_RETURNS):
        pending_returns = ledger.store.unseen(pending_returns, table, _RETURN_KEY)

    sorted_returns = sort_into_slices(
        pending_returns, ["product_id", PURCHASED, "order_id"]
    )
    new_stock = col("stock_qty") + col("returned")
    line_columns = {
        "request_type": lit(RETURN),
        "requested_at": timestamp_or_now(as_of),
        "reference_id": col("order_id"),
        "refusal": when(col("stock_qty").isNull(), "unknown_product"),
        "change": col("units"),
        "old_stock": new_stock - col("units"),
        "new_stock": new_stock,
    }
    lines = ledger.with_stock(
        running_totals(sorted_returns, "product_id", returned=col("units"))
    ).withColumns(line_columns)
    posting = ledger.record(lines.withColumn("outcome", outcome("returned")))
    ledger.store.publish(
        *posting.changes,
        Append(RETURNS, posting.applied.narrowed(_REPORT_COLUMNS)),
        Append(REFUSED_RETURNS, posting.refused.narrowed(_REPORT_COLUMNS)),
    )
    return ledger.store.read(RETURNS).unionByName(ledger.store.read(REFUSED_RETURNS))
