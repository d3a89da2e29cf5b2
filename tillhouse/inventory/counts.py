"""Reconcile the stock ledger with physical counts taken while the shop stayed open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, struct, when

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.functions.logic import first_matching_condition
from tillhouse.inventory.alerts import drops_to_low_stock
from tillhouse.inventory.book import STOCK_MOVES, StockLedger
from tillhouse.inventory.requests import COUNT, is_applied, outcome
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import POSITION, SLICE
from tillhouse.schema import STOCK_COUNTS
from tillhouse.session import materialize
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Append, ParquetPart

DECIDED_COUNTS = "decided_counts"
REFUSED_COUNTS = "refused_counts"

_RECONCILIATION_COLUMNS = [
    "outcome",
    "book_qty",
    "difference",
    "old_stock",
    "new_stock",
    "raises_alert",
]


def _get_latest_counts(ledger: StockLedger, new_counts: DataFrame) -> DataFrame:
    """Return each product's latest valid count, with the net stock change up to that time in ``moved``."""
    previous_counts = (
        [ledger.store.read(DECIDED_COUNTS).select(*new_counts.columns)]
        if DECIDED_COUNTS in ledger.store
        else []
    )
    valid_counts = union_all([new_counts, *previous_counts]).filter(
        col("counted_qty") >= 0
    )
    latest_counts = valid_counts.groupBy("product_id").agg(
        F.max(struct("counted_at", "count_id")).alias("latest")
    )
    net_changes = (
        lookup_join(
            ledger.store.read(STOCK_MOVES).filter(is_applied()),
            latest_counts,
            "product_id",
        )
        .filter(col("requested_at") <= col("latest.counted_at"))
        .groupBy("product_id")
        .agg(F.sum("change").alias("moved"))
    )
    return latest_counts.join(net_changes, "product_id", "left").select(
        "latest.count_id", coalesce_zero("moved").alias("moved")
    )


def _reconcile_counts(ledger: StockLedger, new_counts: DataFrame) -> DataFrame:
    """Convert counts to processed ledger lines. At most one per product is applied, so no sort is needed."""
    ledger_qty = col("opening_qty") + col("moved")
    difference = col("counted_qty") - ledger_qty
    old_stock = when(ledger_qty.isNotNull(), col("stock_qty"))
    rejection_reason = first_matching_condition(
        unknown_product=col("stock_qty").isNull(),
        bad_quantity=~(col("counted_qty") >= 0).eqNullSafe(True),
        superseded=col("moved").isNull(),
        matched=difference == 0,
        negative_stock=old_stock + difference < 0,
    )
    change = when(rejection_reason.isNull(), difference).otherwise(0)
    line_columns = {
        SLICE: lit(0),
        POSITION: col("count_id"),
        "request_type": lit(COUNT),
        "requested_at": col("counted_at"),
        "reference_id": format_string("count %d", "count_id"),
        "book_qty": ledger_qty,
        "difference": difference,
        "refusal": rejection_reason,
        "change": change,
        "old_stock": old_stock,
        "new_stock": old_stock + change,
    }
    lines = ledger.with_stock(
        new_counts.join(_get_latest_counts(ledger, new_counts), "count_id", "left")
    ).withColumns(line_columns)
    return lines.withColumns(
        {
            "outcome": outcome("posted"),
            "raises_alert": drops_to_low_stock().eqNullSafe(True),
        }
    )


def stock_count_posting(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Post all requests, then post the differences between physical counts and the ledger as logged adjustments.

    Each count is compared with the ledger balance at the time of the count, and the difference is added to the closing
    stock so that later sales are preserved. Only a product's latest valid count is posted, and only if it would not
    make stock negative. Returns the outcome of every count processed so far.
    """
    ledger = StockLedger.for_job(spark, source, output_dir)
    ledger.post_new()
    new_counts = materialize(
        ledger.store.unseen(
            ledger.shop[STOCK_COUNTS.name].distinct(), DECIDED_COUNTS, STOCK_COUNTS.key
        )
    )
    posting = ledger.record(_reconcile_counts(ledger, new_counts))
    processed = ParquetPart.combined([posting.applied, posting.refused]).narrowed(
        [*STOCK_COUNTS.columns, *_RECONCILIATION_COLUMNS]
    )
    rejected = processed.read(spark).filter(~col("outcome").isin("posted", "matched"))
    ledger.store.publish(
        *posting.changes,
        Append(DECIDED_COUNTS, processed),
        Append(REFUSED_COUNTS, rejected),
    )
    return ledger.store.read(DECIDED_COUNTS).drop("counted_at")
