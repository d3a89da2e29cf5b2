from __future__ import annotations

import itertools
from decimal import Decimal

import pytest

from tests.support import at, collect_sorted_rows, write_shop
from tillhouse import Shop, Store
from tillhouse.inventory.alerts import STOCK_ALERTS
from tillhouse.inventory.book import REFUSED, STOCK
from tillhouse.inventory.history import alert_trend
from tillhouse.inventory.till import RequestRejectedError, InventoryService


def test_inventory_service_end_to_end(spark, tmp_path, output_dir):
    source_dir = write_shop(
        tmp_path / "shop",
        customers=[{"customer_id": "c"}],
        sellers=[{"seller_id": "s"}],
        inventory=[
            {"product_id": product, "stock_qty": 1, "safety_stock": 0}
            for product in "ab"
        ],
    )
    hours = itertools.count(1)
    service = InventoryService(
        spark, source_dir, output_dir, clock=lambda: at(next(hours))
    )
    order_args = ("c", "a", "s", Decimal("9.90"), Decimal(1))

    order_id = service.place_order(1, *order_args)
    assert service.place_order(1, *order_args) == order_id
    with pytest.raises(RequestRejectedError, match="insufficient_stock"):
        service.place_order(2, *order_args)
    assert service.restock(3, "a", 5) == 5
    assert service.restock_each(4, ["b", "unknown", "b"], 2) == [3, None, 5]
    assert service.adjust(5, "a", -2, "breakage") == 3
    with pytest.raises(ValueError, match="exists already, as ORDER"):
        service.restock(1, "a", 5)

    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read(STOCK), "product_id", "stock_qty") == [
        ("a", 3),
        ("b", 5),
    ]
    assert collect_sorted_rows(store.read("order_items"), "order_id", "price") == [
        (order_id, Decimal("9.90"))
    ]
    assert collect_sorted_rows(
        store.read(STOCK_ALERTS), "product_id", "created_at", "resolved_at"
    ) == [("a", at(1), at(4))]
    assert collect_sorted_rows(store.read(REFUSED), "request_id", "refusal") == [
        (2, "insufficient_stock"),
        (4, "unknown_product"),
    ]
    assert collect_sorted_rows(alert_trend(spark, Shop(spark, source_dir, store))) == [
        ("2025-01", "LOW_STOCK", 1, 1, 100.0)
    ]
