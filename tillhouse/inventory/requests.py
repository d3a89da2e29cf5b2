"""Validate and process order and stock requests in chronological order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    split,
    substring,
    when,
)

from tillhouse.functions.logic import first_matching_condition
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.balances import add_balances
from tillhouse.operators.joins import flag_matches, lookup_join, filter_by_batch_keys
from tillhouse.operators.ranking import running_totals, sort_into_slices
from tillhouse.sources.shop import Shop, has_valid_amounts

ORDER = "ORDER"
RESTOCK = "RESTOCK"
BULK_RESTOCK = "BULK_RESTOCK"
ADJUST = "ADJUST"
RESTOCK_TYPES = (RESTOCK, BULK_RESTOCK)
# Line types that do not originate from a request: inserted order items, returned orders and physical counts.
ITEM, RETURN, COUNT = "ITEM", "RETURN", "COUNT"
# Maximum number of entries processed per bulk restock; later entries are rejected.
MAX_BULK_ENTRIES = 10
# An adjustment's reason is truncated to this length in the log.
REFERENCE_CHARACTERS = 32


def is_request_type(*request_types: str) -> Column:
    return col("request_type").isin(*request_types)


def is_applied() -> Column:
    return col("refusal").isNull()


def outcome(success_label: str) -> Column:
    """Return a line's rejection reason, or ``success_label`` if it was applied."""
    return coalesce("refusal", lit(success_label)).alias("outcome")


def includes_orders(request_types: Collection[str]) -> bool:
    return not request_types or ORDER in request_types


def explode_request_lines(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and explode them into one row per product entry, numbered by ``entry_no``.

    Only bulk restocks produce multiple rows.
    """
    product_ids = split(coalesce("product_id_list", lit("")), ",")
    is_bulk = is_request_type(BULK_RESTOCK)
    entries = posexplode(
        when(is_bulk, product_ids).otherwise(array("product_id"))
    ).alias("place", "entry")
    return (
        requests.distinct()
        .select("*", entries)
        .select(
            "request_id",
            (col("place") + 1).alias("entry_no"),
            "requested_at",
            "request_type",
            when(is_bulk, trim_to_null("entry"))
            .otherwise(col("entry"))
            .alias("product_id"),
            "quantity",
            "customer_id",
            "seller_id",
            "price",
            "freight_value",
            substring("reason", 1, REFERENCE_CHARACTERS).alias("reference_id"),
        )
    )


def _rejection_reason(overdraws: Column) -> Column:
    """Return a line's rejection reason, or null. ``overdraws`` is true if its change would make stock negative."""
    unknown_product = col("stock_qty").isNull()
    invalid_quantity = ~(col("quantity") > 0).eqNullSafe(True)
    order_reason = first_matching_condition(
        unknown_customer=~col("known_customer"),
        unknown_product=unknown_product,
        insufficient_stock=overdraws,
        bad_amount=~has_valid_amounts().eqNullSafe(True),
        unknown_seller=~col("known_seller"),
    )
    restock_reason = first_matching_condition(
        bad_quantity=invalid_quantity,
        over_limit=col("entry_no") > MAX_BULK_ENTRIES,
        blank=is_request_type(BULK_RESTOCK) & col("product_id").isNull(),
        unknown_product=unknown_product,
        negative_stock=overdraws,
    )
    adjust_reason = first_matching_condition(
        unknown_product=unknown_product,
        bad_quantity=col("quantity").isNull(),
        negative_stock=overdraws,
    )
    return (
        when(is_request_type(ORDER), order_reason)
        .when(is_request_type(*RESTOCK_TYPES), restock_reason)
        .when(is_request_type(ADJUST), adjust_reason)
        .otherwise("unknown_type")
    )


def decide(
    shop: Shop,
    requests: DataFrame,
    stock: DataFrame,
    request_types: Collection[str] = (),
    is_increment: bool = False,
) -> DataFrame:
    """Replay ``requests`` against ``stock``, ordered by time and then ID, optionally filtered to ``request_types``.

    Returns the request lines as sorted slices, with the product's columns from ``stock`` plus ``old_stock``,
    ``new_stock`` and ``refusal``, which is null if the line was applied. ``change`` is the line's stock delta,
    assuming sufficient stock. A rejected line leaves stock unchanged; lines are never partially applied.

    An incremental batch (``is_increment``) references few customers, sellers and products, so only those are joined.
    """
    lines = explode_request_lines(
        requests.filter(is_request_type(*request_types)) if request_types else requests
    )
    if is_increment:
        stock = filter_by_batch_keys(stock, lines, "product_id")
    for entity in ("customer", "seller"):
        if includes_orders(request_types):
            ids = shop[f"{entity}s"].select(f"{entity}_id")
            lines = flag_matches(
                lines,
                (
                    filter_by_batch_keys(ids, requests, ids.columns)
                    if is_increment
                    else ids
                ),
                f"known_{entity}",
            )
        else:
            lines = lines.withColumn(f"known_{entity}", lit(False))
    requested_change = (
        when(is_request_type(ORDER), -1).otherwise(col("quantity")).cast("long")
    )
    change = when(
        _rejection_reason(overdraws=lit(False)).isNull(), requested_change
    ).otherwise(0)
    lines = lookup_join(lines, stock, "product_id", "left").withColumn("change", change)
    lines = sort_into_slices(
        lines, ["product_id", "requested_at", "request_id", "entry_no"]
    )

    if request_types and set(request_types) <= set(RESTOCK_TYPES):
        # Restocks alone cannot make stock negative, so a running total is sufficient.
        with_totals = running_totals(lines, "product_id", moved=col("change"))
        replayed = with_totals.withColumn(
            "balance", col("stock_qty") + col("moved") - col("change")
        ).drop("moved")
        overdraws = lit(False)
    else:
        replayed = add_balances(lines, "product_id", "stock_qty", "change", "balance")
        overdraws = col("balance") + requested_change < 0
    return (
        replayed.withColumn("refusal", _rejection_reason(overdraws))
        .withColumn("old_stock", when(col("stock_qty").isNotNull(), col("balance")))
        .withColumn(
            "new_stock",
            col("old_stock") + when(is_applied(), col("change")).otherwise(0),
        )
        .drop("balance", "known_customer", "known_seller")
    )
