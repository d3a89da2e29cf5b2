"""Allocate stock to inserted order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, greatest, least, lit

from tillhouse.functions.dates import timestamp_or_now
from tillhouse.functions.logic import first_matching_condition
from tillhouse.inventory.alerts import drops_to_low_stock
from tillhouse.inventory.book import STOCK_MOVES, StockLedger
from tillhouse.inventory.requests import ITEM, outcome
from tillhouse.operators.ranking import running_totals, sort_into_slices
from tillhouse.schema import LONG, ORDER_ITEMS
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Append

ACCEPTED_ITEMS = "accepted_items"
REFUSED_ITEMS = "refused_items"


def allocate_stock(
    ledger: StockLedger, items: DataFrame, requested_at: Column, *order_by: Column | str
) -> DataFrame:
    """Allocate one unit to each item in ``order_by`` order, and return the items as processed ledger lines.

    No restocks occur during allocation, so an item is accepted if and only if its row number within the product does
    not exceed the available stock.
    """
    ranked_items = running_totals(
        sort_into_slices(items, ["product_id", *order_by]), "product_id", place=lit(1)
    )
    stock = col("stock_qty")
    row_number = col("place")
    is_allocated = (row_number <= stock).eqNullSafe(True)
    remaining_stock = stock - least(row_number, greatest(stock, lit(0)))
    line_columns = {
        "request_type": lit(ITEM),
        "requested_at": requested_at,
        "reference_id": col("order_id"),
        "refusal": first_matching_condition(
            unknown_product=stock.isNull(), insufficient_stock=~is_allocated
        ),
        "change": -is_allocated.cast(LONG),
        "old_stock": remaining_stock + is_allocated.cast(LONG),
        "new_stock": remaining_stock,
    }
    return ledger.with_stock(ranked_items).withColumns(line_columns).drop("place")


def item_stock_deduction(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Deduct one unit per order item, earliest shipping deadline first, until the product is out of stock.

    Allocations are posted to the stock ledger with their log entries and alerts, dated ``as_of`` or now. Items that
    any job has already posted to the ledger are skipped. Returns the outcome of each allocation.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    items = ledger.store.unseen(
        ledger.shop["order_items"], STOCK_MOVES, ORDER_ITEMS.key
    )
    allocations = allocate_stock(
        ledger,
        items,
        timestamp_or_now(as_of),
        asc_nulls_last("shipping_limit_date"),
        *ORDER_ITEMS.key,
    )
    report_columns = {
        "outcome": outcome("accepted"),
        "stock_after": col("new_stock"),
        "raises_alert": drops_to_low_stock().eqNullSafe(True),
    }
    posting = ledger.record(allocations.withColumns(report_columns))
    output_columns = [*ORDER_ITEMS.columns, *report_columns]
    ledger.store.publish(
        *posting.changes,
        Append(ACCEPTED_ITEMS, posting.applied.narrowed(output_columns)),
        Append(REFUSED_ITEMS, posting.refused.narrowed(output_columns)),
    )
    processed_items = ledger.store.read(ACCEPTED_ITEMS).unionByName(
        ledger.store.read(REFUSED_ITEMS)
    )
    return processed_items.select(*ORDER_ITEMS.key, "product_id", *report_columns)
