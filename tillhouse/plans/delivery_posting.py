"""Load a batch of delivered CSV records and post the resulting stock changes and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, translate, when

from tillhouse.inventory.alerts import (
    STOCK_DROP_MESSAGE,
    LOW_STOCK,
    append_new_review_alerts,
    drops_to_low_stock,
    first_items,
    review_alerts,
)
from tillhouse.inventory.book import Posting, StockLedger
from tillhouse.inventory.claims import allocate_stock
from tillhouse.inventory.register import build_alert_table_changes
from tillhouse.inventory.requests import is_applied, outcome
from tillhouse.loading.deliveries import (
    StagedRecords,
    stage_records,
    build_load_changes,
    read_working_copy,
)
from tillhouse.operators.joins import filter_by_batch_keys
from tillhouse.quality.rules import LOADED
from tillhouse.schema import (
    ORDER_ITEMS,
    ORDER_REVIEWS,
    PRODUCTS,
    SOURCE_TABLES,
    TableSpec,
)
from tillhouse.session import materialize
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Append, ParquetPart

POSTED_RECORDS = "posted_records"

_RECORD_COLUMNS = ["record_id", "target_table", "order_id", "product_id"]


def _post_items(ledger: StockLedger, items_df: DataFrame) -> Posting:
    """Allocate stock to the items, keeping their source columns so that each row can be loaded or quarantined."""
    allocations_df = allocate_stock(ledger, items_df, col("received_at"), "record_id")
    record_columns = {
        "outcome": outcome(LOADED),
        "reason": concat(lit("product_id: "), translate("refusal", "_", " ")),
        "record_text": when(~is_applied(), col("record_text")),
    }
    return ledger.record(allocations_df.withColumns(record_columns))


def _build_report(
    allocations_df: DataFrame, reviews_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    items_df = allocations_df.select(
        *_RECORD_COLUMNS,
        outcome("deducted"),
        col("new_stock").alias("stock_after"),
        when(drops_to_low_stock(), LOW_STOCK).alias("alert_type"),
        when(
            drops_to_low_stock(),
            format_string(STOCK_DROP_MESSAGE, "new_stock", "safety_stock"),
        ).alias("alert_msg"),
    )
    review_outcome = (
        when(col("alert_type").isNull(), "no_alert")
        .otherwise("alerted")
        .alias("outcome")
    )
    reviews_df = reviews_df.join(alerts_df, ["review_id", "order_id"], "left")
    return items_df.unionByName(
        reviews_df.select(*_RECORD_COLUMNS, review_outcome, "alert_type", "alert_msg"),
        allowMissingColumns=True,
    )


def delivery_stock_posting(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append the delivered records to all nine tables and post the resulting stock changes and alerts.

    Each new item is allocated one unit in record order, and is quarantined if allocation fails. Alerts are raised
    when stock drops to the safety level and for new negative reviews. Rows, stock, log and alerts are published
    atomically, and no record is posted twice. Returns the outcome of every item and review posted so far.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    shop, store = ledger.shop, ledger.store
    staged = stage_records(shop, store, SOURCE_TABLES, keep_text=[ORDER_ITEMS.name])
    posting = _post_items(ledger, staged[ORDER_ITEMS].loaded.read(spark))
    staged[ORDER_ITEMS] = StagedRecords(
        posting.applied,
        ParquetPart.combined([staged[ORDER_ITEMS].rejected, posting.refused]),
    )

    def preview_table(table: TableSpec) -> DataFrame:
        return read_working_copy(shop, store, table).unionByName(
            staged[table].loaded.narrowed(table.columns).read(spark)
        )

    reviews_df = staged[ORDER_REVIEWS].loaded.read(spark)
    alerts_df = materialize(
        review_alerts(
            reviews_df,
            first_items(
                filter_by_batch_keys(preview_table(ORDER_ITEMS), reviews_df, "order_id")
            ),
        )
    )
    stock_alert_change = store.written(posting.alerts)
    review_alert_change = append_new_review_alerts(store, alerts_df)
    allocations_df = ParquetPart.combined([posting.applied, posting.refused]).read(
        spark
    )
    store.publish(
        *build_load_changes(shop, store, staged),
        posting.stock,
        *posting.records,
        stock_alert_change,
        review_alert_change,
        *build_alert_table_changes(
            store,
            store.preview(stock_alert_change),
            store.preview(review_alert_change),
            preview_table(PRODUCTS),
        ),
        Append(POSTED_RECORDS, _build_report(allocations_df, reviews_df, alerts_df)),
    )
    return store.read(POSTED_RECORDS)
