from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, md5

from tests.support import (
    assert_matches_definition,
    at,
    crash_when_publishing,
    items_of,
    collect_sorted_rows,
    write_shop,
)
from tillhouse import Shop, Store
from tillhouse.inventory import postings
from tillhouse.inventory.alerts import STOCK_ALERTS, negative_review_alerts
from tillhouse.inventory.book import LOG, REFUSED, STOCK
from tillhouse.inventory.claims import item_stock_deduction
from tillhouse.inventory.history import (
    alert_trend,
    monthly_stock_movements,
    stockout_periods,
)
from tillhouse.inventory.opening import inventory_initialize
from tillhouse.inventory.reports import (
    inventory_status,
    inventory_turnover,
    low_stock_report,
)
from tillhouse.sources.store import Replace


def write_single_product_shop(
    shop_dir, stock_qty: int, safety_stock: int, *requests: tuple
) -> str:
    """Write a shop with one product, 'a', and a well-formed request per (type, quantity), spaced one hour apart."""
    request_defaults = {
        "product_id": "a",
        "customer_id": "c",
        "seller_id": "s",
        "price": 10,
        "freight_value": 1,
        "reason": "why" * 20,
    }
    return write_shop(
        shop_dir,
        customers=[{"customer_id": "c"}],
        sellers=[{"seller_id": "s"}],
        inventory=[
            {
                "product_id": "a",
                "stock_qty": stock_qty,
                "safety_stock": safety_stock,
                "last_updated": at(0),
            }
        ],
        stock_requests=[
            {
                **request_defaults,
                "request_id": n,
                "requested_at": at(n),
                "received_at": at(n),
                "request_type": request_type,
                "quantity": qty,
            }
            for n, (request_type, qty) in enumerate(requests, 1)
        ],
    )


def test_single_product_stockout_and_restock(spark, tmp_path, output_dir):
    order = ("ORDER", None)
    shop_dir = write_single_product_shop(
        tmp_path / "shop",
        2,
        1,
        order,
        order,
        order,
        ("RESTOCK", 3),
        ("ADJUST", -5),
        ("ADJUST", -2),
    )
    outcomes_df = postings.place_orders(spark, shop_dir, output_dir)
    assert collect_sorted_rows(outcomes_df, "request_id", "outcome", "stock_after") == [
        (1, "placed", 1),
        (2, "placed", 0),
        (3, "insufficient_stock", None),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read(LOG),
        "entry_no",
        "change_type",
        "old_stock",
        "new_stock",
        "reference_id",
    ) == [
        (1, "INIT", 0, 2, None),
        (2, "ORDER", 2, 1, None),
        (3, "ORDER", 1, 0, None),
        (4, "RESTOCK", 0, 3, None),
        (5, "ORDER", 3, 1, None),
        (6, "ADJUST", 3, 1, ("why" * 20)[:32]),
    ]
    assert collect_sorted_rows(
        store.read(STOCK_ALERTS), "alert_no", "alert_msg", "created_at", "resolved_at"
    ) == [
        (1, "Stock dropped to 1 (safety: 1)", at(1), at(4)),
        (2, "Stock dropped to 1 (safety: 1)", at(6), None),
    ]
    assert collect_sorted_rows(store.read(REFUSED), "request_id", "refusal") == [
        (3, "insufficient_stock"),
        (5, "negative_stock"),
    ]
    assert collect_sorted_rows(store.read(STOCK), "stock_qty", "last_updated") == [
        (1, at(6))
    ]
    assert collect_sorted_rows(stockout_periods(spark, shop_dir)) == [
        ("a", 1, at(2), at(4), 1, Decimal(10))
    ]

    order_ids = dict(
        collect_sorted_rows(outcomes_df.dropna(), "request_id", "order_id")
    )
    assert collect_sorted_rows(store.read("shop_orders")) == sorted(
        (order_ids[n], "c", "created", at(n), None, None, None, at(n + 14 * 24))
        for n in (1, 2)
    )
    assert collect_sorted_rows(store.read("order_items")) == sorted(
        (order_ids[n], 1, "a", "s", at(n + 3 * 24), 10, 1) for n in (1, 2)
    )


def test_orders_are_written_by_whichever_job_posts_their_requests(
    spark, tmp_path, output_dir
):
    shop_dir = write_single_product_shop(
        tmp_path / "shop", 5, 1, ("ORDER", None), ("RESTOCK", 3), ("ORDER", None)
    )
    postings.inventory_close(spark, shop_dir, output_dir, until=str(at(2)))
    order_ids = collect_sorted_rows(
        postings.place_orders(spark, shop_dir, output_dir), "order_id"
    )
    store = Store(spark, output_dir)
    assert len(order_ids) == 2
    assert (
        collect_sorted_rows(store.read("shop_orders"), "order_id")
        == collect_sorted_rows(store.read("order_items"), "order_id")
        == order_ids
    )


def test_slicing_skewed_product_preserves_results(
    spark, odd_shop, output_dir, many_slices
):
    for job in (
        postings.place_orders,
        postings.inventory_audit_log,
        postings.low_stock_alert_history,
    ):
        assert_matches_definition(
            job(spark, odd_shop, output_dir), odd_shop, job.__name__
        )
    for job in (
        postings.bulk_restock,
        stockout_periods,
        alert_trend,
        item_stock_deduction,
        low_stock_report,
    ):
        assert_matches_definition(job(spark, odd_shop), odd_shop, job.__name__)


def test_incremental_close_with_crash_matches_full_run(spark, odd_shop, output_dir):
    postings.place_orders(spark, odd_shop, output_dir, until="2025-01-15")
    stock_before = collect_sorted_rows(Store(spark, output_dir).read(STOCK))
    with crash_when_publishing(1):
        postings.place_orders(spark, odd_shop, output_dir, until="2025-02-01")
    assert collect_sorted_rows(Store(spark, output_dir).read(STOCK)) == stock_before
    postings.place_orders(spark, odd_shop, output_dir, until="2025-02-01")

    outcomes_df = postings.place_orders(spark, odd_shop, output_dir)
    assert_matches_definition(outcomes_df, odd_shop, "place_orders")
    for job in (
        postings.inventory_close,
        postings.inventory_audit_log,
        postings.low_stock_alert_history,
    ):
        assert_matches_definition(
            job(spark, odd_shop, output_dir), odd_shop, job.__name__
        )
    for report in (monthly_stock_movements, stockout_periods):
        assert_matches_definition(report(spark, output_dir), odd_shop, report.__name__)
    store = Store(spark, output_dir)
    order_ids = collect_sorted_rows(outcomes_df.dropna(subset="order_id"), "order_id")
    assert (
        collect_sorted_rows(store.read("shop_orders"), "order_id")
        == collect_sorted_rows(store.read("order_items"), "order_id")
        == order_ids
    )


@pytest.mark.parametrize(
    "job",
    [
        postings.restock_merge,
        postings.bulk_restock,
        postings.adjust_inventory,
        negative_review_alerts,
    ],
)
def test_job_is_idempotent(spark, odd_shop, output_dir, job):
    job(spark, odd_shop, output_dir)
    assert_matches_definition(job(spark, odd_shop, output_dir), odd_shop, job.__name__)


def test_bulk_restock_resolves_alerts_even_if_stock_stays_low(
    spark, tmp_path, output_dir
):
    request = {
        "request_id": 1,
        "requested_at": at(1),
        "request_type": "BULK_RESTOCK",
        "quantity": 5,
    }
    shop_dir = write_shop(
        tmp_path / "shop",
        inventory=[
            {"product_id": product, "stock_qty": 0, "safety_stock": 20}
            for product in "abc"
        ],
        stock_requests=[{**request, "product_id_list": "a, b,,zz,a,,,,,,c"}],
    )
    postings.bulk_restock(spark, shop_dir, output_dir)
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read(STOCK), "product_id", "stock_qty") == [
        ("a", 10),
        ("b", 5),
        ("c", 0),
    ]
    assert collect_sorted_rows(
        store.read(STOCK_ALERTS), "product_id", "resolved_at"
    ) == [("a", at(1)), ("b", at(1)), ("c", None)]


def test_stock_deduction_persists_item_outcomes_and_remaining_stock(
    spark, tmp_path, output_dir
):
    shop_dir = write_shop(
        tmp_path / "shop",
        inventory=[
            {"product_id": product, "stock_qty": 2, "safety_stock": 0}
            for product in "ab"
        ],
        order_items=items_of({"o1": "aax", "o2": "a"}),
    )
    item_stock_deduction(spark, shop_dir, output_dir)
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read("accepted_items"), "order_id", "order_item_id"
    ) == [("o1", 1), ("o1", 2)]
    assert collect_sorted_rows(store.read("refused_items"), "order_id", "outcome") == [
        ("o1", "unknown_product"),
        ("o2", "insufficient_stock"),
    ]
    assert collect_sorted_rows(store.read("inventory"), "product_id", "stock_qty") == [
        ("a", 0),
        ("b", 2),
    ]
    deductions_df = store.read(LOG).filter("change_type = 'ORDER'")
    assert collect_sorted_rows(deductions_df, "new_stock", "reference_id") == [
        (0, "o1"),
        (1, "o1"),
    ]
    assert collect_sorted_rows(store.read(STOCK_ALERTS), "product_id", "alert_msg") == [
        ("a", "Stock dropped to 0 (safety: 0)")
    ]


def test_stock_status_and_movement_class_boundaries(spark, tmp_path):
    stock = {"a": 0, "b": 10, "c": 20, "d": 21, "e": 2}
    shop_dir = write_shop(
        tmp_path,
        products=[{"product_id": product} for product in "abcdef"],
        inventory=[
            {"product_id": product, "stock_qty": qty, "safety_stock": 10}
            for product, qty in stock.items()
        ],
        order_items=items_of({"o": "abcef"}),
    )
    statuses = ["Out of Stock", "Low Stock", "Warning", "Healthy", "Low Stock"]
    assert collect_sorted_rows(
        inventory_status(spark, shop_dir), "product_id", "stock_status"
    ) == list(zip(stock, statuses))
    classes = [
        "Fast Moving",
        "Normal",
        "Slow Moving",
        "Dead Stock",
        "Fast Moving",
        "Fast Moving",
    ]
    assert collect_sorted_rows(
        inventory_turnover(spark, shop_dir), "product_id", "movement_class"
    ) == list(zip("abcdef", classes))


def test_opening_stock_is_random_but_reproducible(spark, output_dir):
    def make_shop(product_count: int) -> Shop:
        return Shop(
            spark,
            tables={
                "products": spark.range(product_count).select(
                    md5(col("id").cast("string")).alias("product_id")
                )
            },
        )

    opening_rows = collect_sorted_rows(
        inventory_initialize(spark, make_shop(20_000), output_dir)
    )
    assert {stock for _, stock, _, _ in opening_rows} == {*range(1, 9), *range(50, 500)}
    assert {safety for _, _, safety, _ in opening_rows} == set(range(10, 50))
    assert abs(sum(stock <= 8 for _, stock, _, _ in opening_rows) - 1000) < math.sqrt(
        20_000
    )
    for _, stock, safety, alert in opening_rows:
        assert alert == (
            f"Initial stock {stock} is at or below safety level {safety}"
            if stock <= safety
            else None
        )

    subset_rows = collect_sorted_rows(
        inventory_initialize(spark, make_shop(500), output_dir)
    )
    assert len(subset_rows) == 500 and set(subset_rows) < set(opening_rows)
    assert collect_sorted_rows(
        Store(spark, output_dir).read(STOCK_ALERTS).distinct(),
        "alert_type",
        "is_resolved",
    ) == [("LOW_STOCK", False) for *_, alert in subset_rows if alert]
    assert (
        collect_sorted_rows(inventory_initialize(spark, make_shop(500), seed=1))
        != subset_rows
    )


def test_inventory_initialize_does_not_overwrite_warehouse(spark, odd_shop, output_dir):
    Store(spark, output_dir).publish(
        Replace("products", Shop.open(spark, odd_shop).files("products"))
    )
    with pytest.raises(ValueError, match="shop's tables"):
        inventory_initialize(spark, output_dir, output_dir)
    assert Store(spark, output_dir).tables == ["products"]
