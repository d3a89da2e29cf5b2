"""Derive order and order item columns from accepted order requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5, when

from tillhouse.functions.dates import days, moment
from tillhouse.inventory.requests import ORDER, is_applied, is_request_type

# Days from order placement to the estimated delivery date, and to the seller's shipping deadline.
DELIVERY_DAYS = 14
SHIPPING_DAYS = 3


def is_placed() -> Column:
    return is_applied() & is_request_type(ORDER)


def order_columns() -> dict[str, Column]:
    """Return the order and order item columns to add to a processed line. They are null unless an order was placed.

    The order ID is derived from the request ID, so it is stable across retries.
    """
    values = {
        "order_id": md5(concat(lit("request "), "request_id")),
        "order_status": lit("created"),
        "order_purchase_timestamp": col("requested_at"),
        "order_approved_at": moment(None),
        "order_delivered_carrier_date": moment(None),
        "order_delivered_customer_date": moment(None),
        "order_estimated_delivery_date": col("requested_at") + days(DELIVERY_DAYS),
        "order_item_id": lit(1),
        "shipping_limit_date": col("requested_at") + days(SHIPPING_DAYS),
    }
    placed = is_placed()
    return {name: when(placed, value) for name, value in values.items()}
