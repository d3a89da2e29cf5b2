"""Upsert incoming order records into the orders table to update statuses and lifecycle timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, when

from tillhouse.loading.deliveries import (
    QUARANTINE_COLUMNS,
    parse_and_validate_records,
    init_working_copies,
)
from tillhouse.operators.joins import filter_by_batch_keys
from tillhouse.operators.ranking import top_per_key
from tillhouse.quality.rules import is_accepted
from tillhouse.schema import SHOP_ORDERS
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Append, Store, Upsert

ORDERS = SHOP_ORDERS.name
# Tables holding the latest applied record for each ingested order, and the quarantined records.
VERSIONS = "order_versions"
IGNORED = "ignored_order_records"


def build_merge_changes(
    store: Store, records: DataFrame
) -> tuple[Upsert, Upsert, Append]:
    """Build the changes to the orders, order versions and quarantine tables.

    For each order, the valid record with the highest ``record_id`` replaces the entire row. That ID is persisted,
    so the merge is idempotent and handles out-of-order records.
    """
    validated = parse_and_validate_records(
        store.unseen(records, IGNORED, ["record_id"]), SHOP_ORDERS
    )
    valid_part, rejected_part = store.write_split(
        "order_records", validated, is_accepted()
    )
    versions = valid_part.read(store.spark).select(*SHOP_ORDERS.columns, "record_id")
    latest = top_per_key(versions, ["order_id"], 1, [desc("record_id")]).drop("rank")
    if VERSIONS in store:
        stored = store.read_for(VERSIONS, versions).select(
            "order_id", col("record_id").alias("current_id")
        )
        current = filter_by_batch_keys(stored, versions, "order_id")
        is_newer = col("current_id").isNull() | (col("record_id") > col("current_id"))
        latest = (
            latest.join(current, "order_id", "left").filter(is_newer).drop("current_id")
        )
    updates_part = store.write(VERSIONS, latest)
    return (
        Upsert(ORDERS, updates_part.narrowed(SHOP_ORDERS.columns), SHOP_ORDERS.key),
        Upsert(VERSIONS, updates_part, SHOP_ORDERS.key),
        Append(
            IGNORED,
            rejected_part.narrowed(QUARANTINE_COLUMNS),
            HashBucketLayout("record_id"),
        ),
    )


def order_status_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert order records into a working copy of the orders table and quarantine invalid records.

    Returns the merged table, with each row marked as inserted, updated or unchanged relative to the source table.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "order-merge")
    store.publish(
        *init_working_copies(shop, store, [SHOP_ORDERS]),
        *build_merge_changes(store, shop["csv_records"]),
    )
    row = struct(*SHOP_ORDERS.columns)
    action = when(col("before").isNull(), "inserted").when(
        row != col("before"), "updated"
    )
    actions = (
        store.read(VERSIONS)
        .join(shop[ORDERS].select("order_id", row.alias("before")), "order_id", "left")
        .select("order_id", action.alias("action"))
    )
    return (
        store.read(ORDERS)
        .join(actions, "order_id", "left")
        .fillna({"action": "unchanged"})
    )
