from __future__ import annotations

import json
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    crash_when_publishing,
    items_of,
    read_tables,
    collect_sorted_rows,
    values,
    write_shop,
)
from tillhouse import Shop, Store
from tillhouse.inventory.book import build_initial_ledger_changes
from tillhouse.quality.audits import (
    AUDITED_TABLES,
    VIOLATIONS_TABLE,
    rule_violation_counts,
)
from tillhouse.quality.deletes import (
    REFUSED_DELETES,
    delete_rows,
    drop_categories,
    purge_canceled_orders,
    retire_sold_out_products,
)
from tillhouse.quality.persons import merge_repeat_customers
from tillhouse.sources.store import Replace


@pytest.fixture
def working_copy(spark, odd_shop, output_dir) -> str:
    """Copy `odd_shop` into a store with an inventory ledger so that jobs can modify it in place."""
    shop = Shop.open(spark, odd_shop)
    table_copies = [
        Replace(table.name, shop.files(table.name))
        for table in AUDITED_TABLES
        if table.name != "inventory"
    ]
    Store(spark, output_dir).publish(
        *table_copies, *build_initial_ledger_changes(shop["inventory"])
    )
    return output_dir


@pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop", "empty_shop"])
def test_rule_violation_counts_match_reference(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    tables = read_tables(shop_dir)
    row_violations = [
        (table.name, brute_force.broken_rules(row, table))
        for table in AUDITED_TABLES
        for row in tables[table.name]
    ]
    expected_counts = Counter(
        (name, *rule) for name, rules in row_violations for rule in rules
    )
    assert collect_sorted_rows(
        rule_violation_counts(spark, shop_dir, output_dir)
    ) == sorted(
        (*key, count, len(tables[key[0]])) for key, count in expected_counts.items()
    )
    assert Store(spark, output_dir).read(VIOLATIONS_TABLE).count() == sum(
        bool(rules) for _, rules in row_violations
    )


def test_invalid_row_is_stored_with_all_violated_rules(spark, tmp_path, output_dir):
    valid_row = {
        "order_id": "",
        "payment_sequential": 1,
        "payment_type": "🙂" * 20,
        "payment_installments": 1,
        "payment_value": 0,
    }
    invalid_row = {
        **valid_row,
        "payment_type": "x" * 21,
        "payment_installments": None,
        "payment_value": -0.01,
    }
    rule_violation_counts(
        spark,
        write_shop(tmp_path / "shop", order_payments=[valid_row, invalid_row]),
        output_dir,
    )
    (violation,) = Store(spark, output_dir).read(VIOLATIONS_TABLE).collect()
    assert json.loads(violation.row) == invalid_row
    assert [tuple(rule) for rule in violation.broken_rules] == [
        ("payment_type", "length"),
        ("payment_installments", "required"),
        ("payment_value", "range"),
    ]


def test_purge_cascades_and_is_atomic_and_idempotent(spark, odd_shop, working_copy):
    tables = read_tables(odd_shop)
    with crash_when_publishing(1):
        purge_canceled_orders(spark, working_copy, working_copy)
    assert Store(spark, working_copy).read("order_items").count() == len(
        tables["order_items"]
    )

    canceled_ids = {
        order_id
        for (order_id,) in collect_sorted_rows(
            purge_canceled_orders(spark, working_copy, working_copy), "order_id"
        )
    }
    assert canceled_ids == {
        row["order_id"]
        for row in tables["shop_orders"]
        if row["order_status"] == "canceled"
    }
    assert purge_canceled_orders(spark, working_copy, working_copy).isEmpty()
    store = Store(spark, working_copy)
    for table_name in ("shop_orders", "order_items", "order_reviews"):
        assert collect_sorted_rows(store.read(table_name)) == values(
            row for row in tables[table_name] if row["order_id"] not in canceled_ids
        )
    assert collect_sorted_rows(store.read("order_payments")) == values(
        tables["order_payments"]
    )


def test_retire_rejects_products_with_sales_and_cascade_deletes_the_rest(
    spark, odd_shop, working_copy
):
    outcomes_df = retire_sold_out_products(
        spark, working_copy, working_copy, products=["p007", "p088", "p089", "nothing"]
    )
    assert collect_sorted_rows(outcomes_df, "product_id", "outcome") == [
        ("p007", "refused"),
        ("p088", "deleted"),
        ("p089", "deleted"),
    ]
    store = Store(spark, working_copy)
    tables = read_tables(odd_shop)
    assert collect_sorted_rows(store.read(REFUSED_DELETES), "product_id", "reason") == [
        ("p007", "named in order_items")
    ]
    for table_name, source_table in [
        ("products", "products"),
        ("inventory", "inventory"),
        ("inventory_log", "inventory"),
    ]:
        remaining_ids = {row["product_id"] for row in tables[source_table]} - {
            "p088",
            "p089",
        }
        assert collect_sorted_rows(store.read(table_name), "product_id") == sorted(
            (product,) for product in remaining_ids
        )


def test_seller_with_order_items_cannot_be_deleted(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        sellers=[{"seller_id": "s"}, {"seller_id": "idle"}],
        order_items=items_of({"o": "ab"}),
    )
    store = delete_rows(spark, shop_dir, "sellers", ["s", "idle"]).store
    assert collect_sorted_rows(store.read("sellers"), "seller_id") == [("s",)]
    assert collect_sorted_rows(store.read(REFUSED_DELETES)) == [
        ("s", 2, "named in order_items")
    ]


def test_drop_categories_sets_product_category_to_null(spark, odd_shop, output_dir):
    report_df = drop_categories(spark, odd_shop, output_dir)
    store = Store(spark, output_dir)
    tables = read_tables(odd_shop)
    dropped_categories = ("pipas", "trens")
    category_column = "product_category_name"
    assert collect_sorted_rows(store.read("category_translation")) == values(
        row
        for row in tables["category_translation"]
        if row[category_column] not in dropped_categories
    )
    assert collect_sorted_rows(store.read("products")) == values(
        (
            {**row, category_column: None}
            if row[category_column] in dropped_categories
            else row
        )
        for row in tables["products"]
    )
    assert collect_sorted_rows(
        report_df, "product_id", "new_category"
    ) == collect_sorted_rows(store.read("products"), "product_id", category_column)


def test_customer_deduplication_preserves_orders_and_is_idempotent(
    spark, odd_shop, output_dir
):
    first_run_df = merge_repeat_customers(spark, odd_shop, output_dir)
    store = Store(spark, output_dir)
    tables = read_tables(odd_shop)
    sorted_customers = sorted(
        tables["customers"], key=lambda row: row["customer_id"], reverse=True
    )
    assert collect_sorted_rows(store.read("customers")) == values(
        {row["customer_unique_id"]: row for row in sorted_customers}.values()
    )
    customer_id_by_order = dict(
        collect_sorted_rows(first_run_df, "order_id", "customer_id")
    )
    assert collect_sorted_rows(store.read("shop_orders")) == values(
        {**row, "customer_id": customer_id_by_order[row["order_id"]]}
        for row in tables["shop_orders"]
    )
    assert (
        merge_repeat_customers(spark, output_dir, output_dir)
        .filter("changed")
        .isEmpty()
    )
