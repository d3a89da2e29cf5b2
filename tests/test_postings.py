"""Tests for delivery, return and stock count postings, the alert table, and jobs sharing an output directory."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, month

from tests import brute_force
from tests.support import (
    assert_matches_definition,
    at,
    crash_when_publishing,
    sort_rows,
    items_of,
    read_tables,
    collect_sorted_rows,
    values,
    write_shop,
)
from tillhouse import Shop, Store
from tillhouse.inventory import counts, register, returns
from tillhouse.inventory.alerts import STOCK_ALERTS
from tillhouse.inventory.book import LOG, STOCK
from tillhouse.inventory.claims import item_stock_deduction
from tillhouse.inventory.history import monthly_stock_movements
from tillhouse.inventory.postings import inventory_close
from tillhouse.inventory.reports import inventory_status
from tillhouse.inventory.till import InventoryService
from tillhouse.loading.deliveries import QUARANTINE
from tillhouse.loading.order_updates import order_status_upsert
from tillhouse.plans.delivery_posting import delivery_stock_posting
from tillhouse.plans.warehouse import warehouse_build
from tillhouse.quality.audits import missing_parents, rule_violation_counts
from tillhouse.reports.revenue import state_monthly_revenue
from tillhouse.schema import SOURCE_TABLES
from tillhouse.sources.store import Append


def reference_posting(tables: dict) -> tuple[list[tuple], list[dict], dict]:
    """Return the expected outcome of each loaded item and review, the final order items, and the remaining stock."""
    classified = brute_force.classify_records(tables, SOURCE_TABLES)
    loaded = [
        (table_name, record_id, row)
        for table_name, record_id, outcome, row in classified
        if outcome == "loaded"
    ]
    stock = {row["product_id"]: row["stock_qty"] for row in tables["inventory"]}
    safety_stock = {
        row["product_id"]: row["safety_stock"] for row in tables["inventory"]
    }
    items, report = list(tables["order_items"]), []
    for table_name, record_id, row in loaded:
        record = (record_id, table_name, row.get("order_id"))
        product = row.get("product_id")
        if table_name == "order_items" and stock.get(product, 0) > 0:
            stock[product] -= 1
            items.append(row)
            alert = (
                "LOW_STOCK",
                f"Stock dropped to {stock[product]} (safety: {safety_stock[product]})",
            )
            alert_fields = (
                alert if stock[product] == safety_stock[product] else (None, None)
            )
            report.append((*record, product, "deducted", stock[product], *alert_fields))
        elif table_name == "order_items":
            rejection_reason = (
                "insufficient_stock" if product in stock else "unknown_product"
            )
            report.append(
                (*record, product, rejection_reason, stock.get(product), None, None)
            )
        elif table_name == "order_reviews":
            order_items = [
                (item["order_item_id"], item["product_id"])
                for item in items
                if item["order_id"] == row["order_id"]
            ]
            message = f"Order {row['order_id']} received score {row['review_score']}"
            if order_items and row["review_score"] <= 2:
                report.append(
                    (
                        *record,
                        min(order_items)[1],
                        "alerted",
                        None,
                        "NEGATIVE_REVIEW",
                        message,
                    )
                )
            else:
                report.append((*record, None, "no_alert", None, None, None))
    return sort_rows(report), items, stock


@pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop"])
def test_delivery_posting_is_atomic_and_idempotent(
    spark, request, shop_name, output_dir
):
    shop_dir = request.getfixturevalue(shop_name)
    expected_report, expected_items, expected_stock = reference_posting(
        read_tables(shop_dir)
    )
    if shop_name == "odd_shop":
        with crash_when_publishing(2):
            delivery_stock_posting(spark, shop_dir, output_dir)
        assert Store(spark, output_dir).tables == [STOCK, LOG, STOCK_ALERTS]
        delivery_stock_posting(spark, shop_dir, output_dir)
    assert (
        collect_sorted_rows(delivery_stock_posting(spark, shop_dir, output_dir))
        == expected_report
    )

    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("order_items")) == values(expected_items)
    assert (
        dict(collect_sorted_rows(store.read(STOCK), "product_id", "stock_qty"))
        == expected_stock
    )
    assert collect_sorted_rows(
        store.read(LOG).filter("change_type = 'ORDER'"),
        "product_id",
        "old_stock",
        "new_stock",
    ) == sort_rows(
        (product, new_stock + 1, new_stock)
        for *_, product, outcome, new_stock, _, _ in expected_report
        if outcome == "deducted"
    )
    rejected_df = store.read(QUARANTINE).filter(col("outcome").contains("_")).dropna()
    assert collect_sorted_rows(rejected_df, "record_id") == [
        row[:1] for row in expected_report if row[4].endswith(("product", "stock"))
    ]
    new_alerts_df = store.read(register.ALERTS).filter(
        "NOT is_resolved AND alert_msg NOT LIKE 'Initial%'"
    )
    assert collect_sorted_rows(new_alerts_df, "alert_type", "alert_msg") == sort_rows(
        row[6:] for row in expected_report if row[6]
    )


def test_returns_are_posted_once_per_order_and_do_not_resolve_alerts(
    spark, tmp_path, output_dir
):
    shop_dir = write_shop(
        tmp_path / "shop",
        inventory=[{"product_id": "a", "stock_qty": 1, "safety_stock": 2}],
        shop_orders=[
            {"order_id": f"o{n}", "order_purchase_timestamp": at(-n)} for n in (1, 2, 3)
        ],
        order_items=items_of({"o1": "aax", "o2": "a", "o3": "a"}),
    )
    returns.return_posting(
        spark, shop_dir, output_dir, ["o1", "o2", "o1", "unknown"], as_of=str(at(5))
    )
    assert collect_sorted_rows(
        returns.return_posting(
            spark, shop_dir, output_dir, ["o1", "o3"], as_of=str(at(6))
        )
    ) == [
        ("o1", "a", 2, "returned", 2, 4),
        ("o1", "x", 1, "unknown_product", None, None),
        ("o2", "a", 1, "returned", 1, 2),
        ("o3", "a", 1, "returned", 4, 5),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read(LOG), "entry_no", "change_type", "reference_id", "created_at"
    )[1:] == [
        (2, "RETURN", "o2", at(5)),
        (3, "RETURN", "o1", at(5)),
        (4, "RETURN", "o3", at(6)),
    ]
    assert collect_sorted_rows(store.read(STOCK), "stock_qty") == [(5,)]
    assert collect_sorted_rows(store.read(STOCK_ALERTS), "is_resolved") == [(False,)]


def test_recount_uses_previous_count_as_baseline(spark, tmp_path, output_dir):
    counts_by_id = {1: (1, 4), 2: (3, 5), 3: (0, 99)}
    shop_dir = write_shop(
        tmp_path / "shop",
        inventory=[{"product_id": "a", "stock_qty": 10, "safety_stock": 3}],
        stock_requests=[
            {
                "request_id": 1,
                "requested_at": at(2),
                "request_type": "ADJUST",
                "product_id": "a",
                "quantity": -2,
            }
        ],
        stock_counts=[
            {
                "count_id": count_id,
                "product_id": "a",
                "counted_at": at(hour),
                "counted_qty": units,
            }
            for count_id, (hour, units) in counts_by_id.items()
        ],
    )
    shop = Shop.open(spark, shop_dir)
    first_count_df = shop["stock_counts"].filter("count_id = 1")
    counts.stock_count_posting(
        spark, shop.with_tables(stock_counts=first_count_df), output_dir
    )
    assert collect_sorted_rows(counts.stock_count_posting(spark, shop, output_dir)) == [
        (1, "a", 4, "posted", 10, -6, 8, 2, True),
        (2, "a", 5, "posted", 2, 3, 2, 5, False),
        (3, "a", 99, "superseded", None, None, None, None, False),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read(LOG), "entry_no", "change_type", "new_stock", "reference_id"
    )[3:] == [
        (4, "ADJUST", 2, "count 1"),
        (5, "ADJUST", 5, "count 2"),
    ]
    assert collect_sorted_rows(
        store.read(STOCK_ALERTS), "alert_msg", "is_resolved"
    ) == [("Stock dropped to 2 (safety: 3)", False)]
    assert collect_sorted_rows(
        store.read(counts.REFUSED_COUNTS), "count_id", "outcome"
    ) == [(3, "superseded")]


def test_alert_ids_are_stable_and_inventory_log_is_audited(
    spark, odd_shop, tmp_path, output_dir
):
    tables = read_tables(odd_shop)
    tables["products"] = [
        product for product in tables["products"] if product["product_id"] != "p007"
    ]
    shop_dir = write_shop(tmp_path / "shop", **tables)
    shop = Shop.open(spark, shop_dir)
    later_reviews_df = shop["order_reviews"].filter(month("review_creation_date") > 9)
    stable_columns = ("alert_id", "product_id", "alert_msg", "created_at")
    initial_alerts = collect_sorted_rows(
        register.alert_register(
            spark, shop.with_tables(order_reviews=later_reviews_df), output_dir
        ),
        *stable_columns,
    )
    store = Store(spark, output_dir)
    # Inject a synthetic log entry with an invalid change type.
    invalid_entry_df = (
        store.read(LOG)
        .filter("product_id = 'p000' AND entry_no = 1")
        .withColumn("change_type", lit("THEFT"))
    )
    store.publish(Append(LOG, invalid_entry_df))

    alerts_df = register.alert_register(spark, shop, output_dir)
    assert_matches_definition(alerts_df.drop("alert_id"), shop_dir, "registered_alerts")
    alert_outcomes = collect_sorted_rows(alerts_df, "alert_id", "outcome")
    stored_ids = [row[:1] for row in alert_outcomes if row[1] == "stored"]
    assert set(initial_alerts) < set(
        collect_sorted_rows(alerts_df, *stable_columns)
    ) and {row for row in alert_outcomes if row[0] is None} == {(None, "orphan")}
    assert (
        collect_sorted_rows(spark.table(register.ALERTS), "alert_id")
        == stored_ids
        == sorted(set(stored_ids))
    )

    store = Store(spark, output_dir)
    assert set(
        collect_sorted_rows(store.read(register.LOG_AUDIT), "product_id", "reason")
    ) == {
        ("p000", "change_type: range"),
        ("p007", "product_id: not in products"),
        ("unlisted", "product_id: not in products"),
    }
    shop_with_log = shop.with_tables(inventory_log=store.read(LOG))
    assert (LOG, "change_type", "range", 1) in collect_sorted_rows(
        rule_violation_counts(spark, shop_with_log).drop("rows_checked")
    )
    assert (LOG, "unlisted") in collect_sorted_rows(
        missing_parents(spark, shop_with_log), "child_table", "missing_value"
    )


def test_all_jobs_can_share_one_output_directory(spark, odd_shop, output_dir):
    source_shop = Shop.open(spark, odd_shop)

    def open_warehouse() -> Shop:
        incoming_tables = {
            name: source_shop[name]
            for name in ("csv_records", "stock_requests", "stock_counts")
        }
        return Shop.open(spark, output_dir).with_tables(**incoming_tables)

    warehouse_build(spark, odd_shop, output_dir, one_row_per_person=False)
    initial_order_ids = set(
        collect_sorted_rows(open_warehouse()["shop_orders"], "order_id")
    )
    assert not any(
        "shop_orders" in file
        for file in state_monthly_revenue(spark, output_dir, year=2023).inputFiles()
    )
    posted_items = collect_sorted_rows(
        delivery_stock_posting(spark, open_warehouse(), output_dir).filter(
            "outcome = 'deducted'"
        )
    )
    order_status_upsert(spark, open_warehouse(), output_dir)
    counts.stock_count_posting(spark, open_warehouse(), output_dir)
    deductions = collect_sorted_rows(
        item_stock_deduction(spark, output_dir, output_dir)
    )
    assert (
        collect_sorted_rows(item_stock_deduction(spark, output_dir, output_dir))
        == deductions
    )
    returns.return_posting(spark, output_dir, output_dir)
    restocked_product = deductions[0][2]
    new_stock = InventoryService(spark, output_dir, output_dir).restock(
        10**6, restocked_product, 50
    )

    closing_df = inventory_close(spark, output_dir, output_dir)
    shop = open_warehouse()
    stock = dict(
        collect_sorted_rows(inventory_status(spark, shop), "product_id", "stock_qty")
    )
    assert (
        posted_items
        and stock[restocked_product] == new_stock
        and initial_order_ids
        < set(collect_sorted_rows(shop["shop_orders"], "order_id"))
    )
    assert stock == {
        product: opening - outbound + inbound + adjustment
        for product, opening, outbound, inbound, adjustment, _, _ in collect_sorted_rows(
            closing_df
        )
    }
    rejected_count = sum(outcome != "accepted" for *_, outcome, _, _ in deductions)
    assert (
        sum(units for (units,) in collect_sorted_rows(closing_df, "units_ordered"))
        == shop["order_items"].count() - rejected_count
    )
    monthly_balances = collect_sorted_rows(
        monthly_stock_movements(spark, shop), "product_id", "month", "closing_stock"
    )
    assert {
        product: closing_stock for product, _, closing_stock in monthly_balances
    }.items() <= stock.items()
