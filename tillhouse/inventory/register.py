"""Consolidate the separate stock and review alert journals into a single alert table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.inventory.alerts import (
    STOCK_ALERTS,
    append_new_review_alerts,
    build_all_review_alerts,
)
from tillhouse.inventory.book import LOG, StockLedger
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.ranking import number_rows, running_totals, sort_into_slices
from tillhouse.quality.rules import is_accepted, reject_invalid, reject_orphans
from tillhouse.schema import INVENTORY_LOG, PRODUCT_ALERTS, TableSpec
from tillhouse.session import materialize
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Replace, Store

ALERTS = PRODUCT_ALERTS.name
ORPHAN_ALERTS = "orphan_alerts"
LOG_AUDIT = "inventory_log_audit"

_SCHEMA = """
    product_id string, alert_type string, alert_no long, alert_id long, alert_msg string,
    created_at timestamp_ntz, is_resolved boolean, resolved_at timestamp_ntz, review_id string, order_id string
"""


def union_alert_journals(
    spark: SparkSession, journals: Iterable[DataFrame]
) -> DataFrame:
    """Union stock and review alert journals into a common schema, filling missing columns with null."""
    alerts = create_local_df(spark, [], _SCHEMA)
    for journal in journals:
        alerts = alerts.unionByName(journal, allowMissingColumns=True).select(
            *alerts.columns
        )
    return alerts


def _assign_alert_ids(store: Store, alerts: DataFrame) -> DataFrame:
    """Preserve existing alert IDs, and assign new alerts sequential IDs after the current maximum."""
    # A late-arriving review renumbers its product's review alerts, so match those by review instead of alert_no.
    stock_alert_no = when(col("review_id").isNull(), col("alert_no")).alias("number")
    natural_key = struct(
        "product_id", "alert_type", stock_alert_no, "review_id", "order_id"
    ).alias("identity")
    existing_alerts = (
        store.read(ALERTS) if ALERTS in store else union_alert_journals(store.spark, [])
    )
    existing_ids = existing_alerts.select(natural_key, "alert_id")
    joined = (
        alerts.drop("alert_id")
        .select("*", natural_key)
        .join(existing_ids, "identity", "left")
    )
    new_alerts = number_rows(
        joined.filter(col("alert_id").isNull()), ["created_at", "identity"], "place"
    )
    next_id = (
        col("place") + existing_ids.agg(coalesce_zero(F.max("alert_id"))).first()[0]
    )
    return union_alert_journals(
        store.spark,
        [joined.dropna(subset="alert_id"), new_alerts.withColumn("alert_id", next_id)],
    )


def build_alert_table_changes(
    store: Store, stock_alerts: DataFrame, review_alerts: DataFrame, products: DataFrame
) -> list[Replace]:
    """Build the changes that sync the alert table with both journals, quarantining alerts for unknown products."""
    sorted_review_alerts = sort_into_slices(
        review_alerts, ["product_id", "created_at", "review_id", "order_id"]
    )
    alerts = union_alert_journals(
        store.spark,
        [
            stock_alerts,
            running_totals(sorted_review_alerts, "product_id", alert_no=lit(1)),
        ],
    )
    checked = materialize(
        reject_orphans(alerts, PRODUCT_ALERTS, {"products": products})
    )
    valid_alerts = checked.filter(is_accepted()).select(*alerts.columns)
    orphans = checked.filter(~is_accepted())
    return [
        Replace(ALERTS, _assign_alert_ids(store, valid_alerts)),
        Replace(ORPHAN_ALERTS, orphans),
    ]


def _get_rejected_rows(
    df: DataFrame, table: TableSpec, products: DataFrame
) -> DataFrame:
    return reject_orphans(
        reject_invalid(df, table), table, {"products": products}
    ).filter(~is_accepted())


def alert_register(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Generate all stock and review alerts, and publish them as the ``product_alerts`` table and SQL view.

    Alerts for unknown products go to ``orphan_alerts``, and log entries that violate schema constraints are listed in
    ``inventory_log_audit``. Returns every alert, marked as stored or orphan. Alert IDs are stable across runs.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new()
    shop, store = ledger.shop, ledger.store
    review_alert_change = store.written(
        append_new_review_alerts(store, build_all_review_alerts(shop))
    )
    store.publish(
        review_alert_change,
        *build_alert_table_changes(
            store,
            store.read(STOCK_ALERTS),
            store.preview(review_alert_change),
            shop["products"],
        ),
        Replace(
            LOG_AUDIT,
            _get_rejected_rows(store.read(LOG), INVENTORY_LOG, shop["products"]),
        ),
    )
    store.read(ALERTS).createOrReplaceTempView(ALERTS)
    stored_alerts = store.read(ALERTS).withColumn("outcome", lit("stored"))
    return stored_alerts.unionByName(store.read(ORPHAN_ALERTS).drop("reason")).drop(
        "review_id", "order_id"
    )
