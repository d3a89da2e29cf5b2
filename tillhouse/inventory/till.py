"""Single-request API for the stock ledger, intended for occasional manual orders and adjustments.

Each request is posted like any other batch, so stock, log, alerts and orders are updated together. A call takes a
few seconds; use the request table or its stream for frequent requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from tillhouse.inventory.book import StockLedger
from tillhouse.inventory.requests import ADJUST, BULK_RESTOCK, ORDER, RESTOCK
from tillhouse.operators.frames import create_local_df
from tillhouse.schema import STOCK_REQUESTS
from tillhouse.sources.shop import Source


class RequestRejectedError(ValueError):
    """Raised after the ledger rejects a request and records the rejection. The message is the rejection reason."""


@dataclass(frozen=True)
class InventoryService:
    """Posts individual requests to the ledger in ``output_dir``, timestamped by ``clock``.

    The caller supplies ``request_id`` as an idempotency key: a repeated call gives the same result and changes nothing.
    """

    spark: SparkSession
    source: Source
    output_dir: str
    clock: Callable[[], datetime] = datetime.now

    def place_order(
        self,
        request_id: int,
        customer_id: str,
        product_id: str,
        seller_id: str,
        price: Decimal,
        freight_value: Decimal,
    ) -> str:
        """Place an order for one unit and return the new order ID."""
        ids = {
            "customer_id": customer_id,
            "product_id": product_id,
            "seller_id": seller_id,
        }
        return self._post_one(
            request_id, ORDER, **ids, price=price, freight_value=freight_value
        ).order_id

    def restock(self, request_id: int, product_id: str, quantity: int) -> int:
        """Restock a product, resolving its low-stock alerts, and return its new stock level."""
        return self._post_one(
            request_id, RESTOCK, product_id=product_id, quantity=quantity
        ).new_stock

    def adjust(
        self, request_id: int, product_id: str, quantity: int, reason: str
    ) -> int:
        """Adjust a product's stock by a signed quantity and return its new stock level."""
        return self._post_one(
            request_id, ADJUST, product_id=product_id, quantity=quantity, reason=reason
        ).new_stock

    def restock_each(
        self, request_id: int, product_ids: Sequence[str], quantity: int
    ) -> list[int | None]:
        """Restock up to ten products. Returns the stock level after each entry, or None for rejected entries."""
        lines = self._post(
            request_id,
            BULK_RESTOCK,
            product_id_list=",".join(product_ids),
            quantity=quantity,
        )
        return [None if line.refusal else line.new_stock for line in lines]

    def _post_one(self, request_id: int, request_type: str, **fields) -> Row:
        (line,) = self._post(request_id, request_type, **fields)
        if line.refusal:
            raise RequestRejectedError(line.refusal)
        return line

    def _post(self, request_id: int, request_type: str, **fields) -> list[Row]:
        now = self.clock()
        record = dict(
            fields,
            request_id=request_id,
            request_type=request_type,
            requested_at=now,
            received_at=now,
        )
        request_df = create_local_df(
            self.spark,
            [[record.get(name) for name in STOCK_REQUESTS.columns]],
            STOCK_REQUESTS.schema,
        )
        ledger = StockLedger.for_job(self.spark, self.source, self.output_dir)
        if not ledger.undecided(request_df).isEmpty():
            ledger.store.publish(
                *ledger.prepare(request_df, only=[request_type]).changes
            )
        lines = (
            ledger.decided()
            .filter(col("request_id") == request_id)
            .orderBy("entry_no")
            .collect()
        )
        if lines[0].request_type != request_type:
            raise ValueError(
                f"request {request_id} exists already, as {lines[0].request_type}"
            )
        return lines
