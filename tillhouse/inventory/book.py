"""The stock ledger: stock, audit log, alerts, processed requests and new orders, updated atomically in one store."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.functions.dates import moment
from tillhouse.functions.logic import first_matching_condition
from tillhouse.inventory.alerts import (
    STOCK_ALERTS,
    drops_to_low_stock,
    is_low_stock,
    build_initial_stock_alerts,
    stock_alerts,
)
from tillhouse.inventory.orders import is_placed, order_columns
from tillhouse.inventory.requests import (
    ADJUST,
    COUNT,
    ITEM,
    ORDER,
    RESTOCK_TYPES,
    RETURN,
    decide,
    is_applied,
    is_request_type,
    explode_request_lines,
    includes_orders,
)
from tillhouse.operators.joins import lookup_join, filter_new_rows
from tillhouse.operators.ranking import POSITION, running_totals
from tillhouse.quality.rules import trim_and_fill_defaults
from tillhouse.schema import (
    INT,
    INVENTORY,
    INVENTORY_LOG,
    LONG,
    MONEY,
    ORDER_ITEMS,
    SHOP_ORDERS,
    TEXT,
)
from tillhouse.session import materialize
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import (
    Append,
    Change,
    Drop,
    ParquetPart,
    Replace,
    Store,
    Upsert,
)

STOCK, LOG = INVENTORY.name, INVENTORY_LOG.name
APPLIED = "applied_requests"
REFUSED = "refused_requests"
# All processed lines of any type, applied or rejected. Each product's lines are ordered by posting number and position.
STOCK_MOVES = "stock_moves"

# Optional columns that only some line types have, followed by the columns persisted for every line.
_DETAIL_COLUMN_TYPES = {
    "request_id": LONG,
    "order_id": TEXT,
    "order_item_id": INT,
    "price": MONEY,
}
_DECISION_COLUMNS = [
    "request_type",
    "requested_at",
    "change",
    "refusal",
    "old_stock",
    "new_stock",
]
_MOVE_COLUMNS = [
    "product_id",
    "opening_qty",
    "posting_no",
    POSITION,
    *_DECISION_COLUMNS,
    *_DETAIL_COLUMN_TYPES,
]


def has_stock_ledger(tables: Shop | Store) -> bool:
    return STOCK_ALERTS in tables


def opening_stock(inventory: DataFrame, logged: bool = True) -> DataFrame:
    """Convert inventory to the ledger schema: fill defaults and initialize the change, log entry and alert counters."""
    return trim_and_fill_defaults(inventory, INVENTORY).select(
        "product_id",
        col("stock_qty").cast(LONG).alias("stock_qty"),
        "safety_stock",
        "last_updated",
        col("stock_qty").cast(LONG).alias("opening_qty"),
        lit(0).cast(LONG).alias("change_count"),
        lit(logged).cast(LONG).alias("entry_count"),
        is_low_stock().cast(LONG).alias("alert_count"),
    )


def build_opening_log_entries(stock: DataFrame) -> DataFrame:
    """Build each product's INIT log entry from an ``opening_stock`` result, if it was created with ``logged`` set."""
    return stock.filter(col("entry_count") > 0).select(
        "product_id",
        col("entry_count").alias("entry_no"),
        lit(None).cast(LONG).alias("change_no"),
        lit(None).cast(LONG).alias("request_id"),
        lit(None).cast(TEXT).alias("request_type"),
        lit("INIT").alias("change_type"),
        col("stock_qty").alias("change_qty"),
        lit(0).cast(LONG).alias("old_stock"),
        col("stock_qty").alias("new_stock"),
        lit(None).cast(TEXT).alias("reference_id"),
        col("last_updated").alias("created_at"),
    )


def build_initial_ledger_changes(
    inventory: DataFrame, logged: bool = True
) -> list[Replace]:
    """Build the changes that initialize a ledger. If ``logged``, each product's log starts with its opening stock."""
    stock = opening_stock(inventory, logged)
    product_layout = HashBucketLayout("product_id")
    return [
        Replace(STOCK, stock, product_layout),
        Replace(LOG, build_opening_log_entries(stock)),
        Replace(STOCK_ALERTS, build_initial_stock_alerts(stock), product_layout),
    ]


def _log_entry_count() -> Column:
    return 1 + is_request_type(ADJUST).cast(LONG)


def build_log_entries(applied_lines: DataFrame) -> DataFrame:
    """Build one log entry per applied line, typed by movement direction. Adjustments get a second with the reason.

    Only the first has a ``change_no``. A return or stock count gets one RETURN or ADJUST entry referencing its source.
    """
    numbered_lines = running_totals(
        applied_lines, "product_id", changes=lit(1), entries=_log_entry_count()
    )
    is_reason_entry = col("place") == 2
    change_type = first_matching_condition(
        RETURN=is_request_type(RETURN),
        ADJUST=is_reason_entry | is_request_type(COUNT) | (col("change") == 0),
        ORDER=col("change") < 0,
        RESTOCK=col("change") > 0,
    )
    return numbered_lines.withColumn(
        "place", explode(sequence(lit(1), _log_entry_count()))
    ).select(
        "product_id",
        (col("entry_count") + col("entries") - _log_entry_count() + col("place")).alias(
            "entry_no"
        ),
        when(~is_reason_entry, col("change_count") + col("changes")).alias("change_no"),
        "request_id",
        "request_type",
        change_type.alias("change_type"),
        col("change").alias("change_qty"),
        "old_stock",
        "new_stock",
        when(is_reason_entry | col("request_id").isNull(), col("reference_id")).alias(
            "reference_id"
        ),
        col("requested_at").alias("created_at"),
    )


def closing_stock(applied_lines: DataFrame) -> DataFrame:
    """Return the updated stock row for each product with at least one applied line."""
    # A stock count is posted after requests with later timestamps, and must not move last_updated backwards.
    effective_at = greatest(
        "requested_at", when(is_request_type(COUNT), col("last_updated"))
    )
    last_changed_at = F.max(when(col("change") != 0, effective_at))
    return applied_lines.groupBy("product_id").agg(
        (F.max("stock_qty") + F.sum("change")).alias("stock_qty"),
        F.max("safety_stock").alias("safety_stock"),
        coalesce(last_changed_at, F.max("last_updated")).alias("last_updated"),
        F.max("opening_qty").alias("opening_qty"),
        (F.max("change_count") + count("*")).alias("change_count"),
        (F.max("entry_count") + F.sum(_log_entry_count())).alias("entry_count"),
        (F.max("alert_count") + count_if(drops_to_low_stock())).alias("alert_count"),
    )


def movement_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for applied units by movement type. Stock counts and returns are adjustments."""

    def sum_units(*request_types: str) -> Column:
        return coalesce_zero(
            F.sum(when(is_applied() & is_request_type(*request_types), col("change")))
        )

    return {
        "units_ordered": -sum_units(ORDER, ITEM),
        "units_restocked": sum_units(*RESTOCK_TYPES),
        "net_adjusted": sum_units(ADJUST, COUNT, RETURN),
    }


@dataclass(frozen=True)
class Posting:
    """Processed lines and the resulting table changes, staged but not yet published."""

    applied: ParquetPart
    refused: ParquetPart
    stock: Upsert
    alerts: Upsert
    records: list[Append]

    @property
    def changes(self) -> list[Change]:
        return [self.alerts, self.stock, *self.records]


class StockLedger:
    """A stock ledger backed by ``store``, initialized from the shop's inventory if it doesn't exist yet."""

    def __init__(self, shop: Shop, store: Store):
        self.shop, self.store = shop, store
        if not has_stock_ledger(store):
            store.publish(Drop(STOCK), *build_initial_ledger_changes(shop[STOCK]))

    @classmethod
    def for_job(
        cls, spark: SparkSession, source: Source, output_dir: str | None
    ) -> StockLedger:
        return cls(
            Shop.open(spark, source), Store.for_job(spark, output_dir, "stock-book")
        )

    def decided(self) -> DataFrame:
        """Return all request lines processed so far, whether applied or rejected."""
        return self.store.read(APPLIED).unionByName(self.store.read(REFUSED))

    @property
    def has_postings(self) -> bool:
        return APPLIED in self.store

    def undecided(self, requests: DataFrame) -> DataFrame:
        """Filter out already processed requests, materializing the result so Spark has accurate size statistics."""
        return (
            materialize(filter_new_rows(requests, self.decided(), "request_id"))
            if self.has_postings
            else requests
        )

    def with_stock(self, lines: DataFrame) -> DataFrame:
        """Left join the current stock columns, which are null for products missing from the ledger."""
        return lookup_join(lines, self.store.read(STOCK), "product_id", "left")

    def record(self, lines: DataFrame) -> Posting:
        """Build a posting from lines the caller has processed. They must be sorted slices with their stock columns."""
        return self._posting(*self._write(lines))

    def prepare(
        self,
        requests: DataFrame,
        only: Collection[str] = (),
        parties: Shop | None = None,
    ) -> Posting:
        """Evaluate ``requests`` against current stock and the customers and sellers in ``parties`` (default: the shop).

        Any job that posts an order request also writes its order and item, because later jobs skip that request.
        """
        stock = (
            self.store.read_for(STOCK, explode_request_lines(requests))
            if self.has_postings
            else self.store.read(STOCK)
        )
        lines = decide(
            parties or self.shop, requests, stock, only, is_increment=self.has_postings
        )
        placed_orders, other_applied, rejected = self._write(
            lines.withColumns(order_columns()), is_placed()
        )
        applied = ParquetPart.combined([placed_orders, other_applied])
        order_appends = [
            Append(table.name, placed_orders.narrowed(table.columns))
            for table in (SHOP_ORDERS, ORDER_ITEMS)
        ]
        request_appends = [Append(APPLIED, applied), Append(REFUSED, rejected)]
        return self._posting(
            applied,
            rejected,
            *request_appends,
            *(order_appends if includes_orders(only) else []),
        )

    def _write(self, lines: DataFrame, *split_conditions: Column) -> list[ParquetPart]:
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in _DETAIL_COLUMN_TYPES.items()
            if name not in lines.columns
        }
        stock_moves = lines.withColumns(
            {**missing_cols, "posting_no": lit(self.store.version + 1)}
        )
        return self.store.write_split(
            STOCK_MOVES, stock_moves, *split_conditions, is_applied()
        )

    def _posting(
        self, applied: ParquetPart, rejected: ParquetPart, *extra_appends: Append
    ) -> Posting:
        lines = applied.read(self.shop.spark)
        unresolved_alerts = self.store.read_for(STOCK_ALERTS, lines).filter(
            ~col("is_resolved")
        )
        changed_alerts = (
            stock_alerts(lines, unresolved_alerts)
            .filter(col("is_new") | col("is_resolved"))
            .drop("is_new")
        )
        return Posting(
            applied,
            rejected,
            Upsert(STOCK, closing_stock(lines), ["product_id"]),
            Upsert(STOCK_ALERTS, changed_alerts, ["product_id", "alert_no"]),
            [
                Append(LOG, build_log_entries(lines)),
                Append(
                    STOCK_MOVES,
                    ParquetPart.combined([applied, rejected]).narrowed(_MOVE_COLUMNS),
                ),
                *extra_appends,
            ],
        )

    def post_new(self, only: Collection[str] = (), until: str | None = None) -> None:
        """Post the shop's unprocessed requests, excluding those made at or after ``until``.

        History is never rewritten: a late-arriving request is applied after those already posted.
        """
        requests = self.shop["stock_requests"]
        if until is not None:
            requests = requests.filter(col("requested_at") < moment(until))
        self.store.publish(*self.prepare(self.undecided(requests), only).changes)
