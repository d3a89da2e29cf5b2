"""Check reports against hand-computed results on small datasets with nulls, ties and rounding edge cases."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    at,
    items_of,
    collect_sorted_rows,
    write_shop,
)
from tillhouse import Shop
from tillhouse.cli import find_jobs
from tillhouse.schema import TABLES


def parse_month_day(month_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-{month_day}")


def listed(**tables: list[tuple]) -> dict[str, list[dict]]:
    """Convert each table's tuples to dicts keyed by column name. Omitted trailing columns are null."""
    return {
        name: [dict(zip(TABLES[name].columns, row)) for row in rows]
        for name, rows in tables.items()
    }


SALES_TABLES = listed(
    category_translation=[
        ("saude", "health"),
        ("beleza", "health"),
        ("pipas", "kites"),
    ],
    products=[
        ("a", "saude"),
        ("b", "beleza"),
        ("c", "pipas"),
        ("d", "untranslated"),
        ("e",),
    ],
    customers=[
        ("c1", "u1", "1", "", "AA"),
        ("c2", "u1", "2", "", "BB"),
        ("c3", "u2"),
        ("c4", "u3", "9", "", "AA"),
    ],
    sellers=[("s1", "1", "", "AA"), ("s2", "9"), ("s3", "2", "", "BB")],
    geolocation=[
        ("1", 0, -50),
        ("1", 0, -50),
        ("1", -2, -50),
        ("1", 40, -50),
        ("1",),
        ("2", 5, -50),
        ("9", 0, 0),
    ],
    shop_orders=[
        (
            "o1",
            "c1",
            "delivered",
            parse_month_day("01-31 23:59"),
            None,
            parse_month_day("02-02"),
            parse_month_day("02-01 00:01"),
            parse_month_day("02-01"),
        ),
        (
            "o2",
            "c2",
            "delivered",
            parse_month_day("03-01"),
            None,
            None,
            parse_month_day("03-16"),
            parse_month_day("03-16"),
        ),
        (
            "o3",
            "c3",
            "delivered",
            parse_month_day("03-10"),
            None,
            None,
            parse_month_day("03-08"),
        ),
        ("o4", "c4", "delivered", parse_month_day("04-01")),
        ("o5", "unknown", "delivered", parse_month_day("03-20")),
        ("o6", "c1", "canceled", parse_month_day("04-10")),
    ],
    order_items=[
        ("o1", 1, "a", "s1", parse_month_day("02-01"), 10, 1),
        ("o1", 2, "a", "s1", parse_month_day("02-02"), 10.01, 0),
        ("o1", 3, "c", "s2", None, 0, 2),
        ("o2", 1, "b", "s1", parse_month_day("03-02"), 20.01, 0.01),
        ("o2", 2, "b", "s1", None, -1, 1),
        ("o3", 1, "d", "s2", None, 5, 5),
        ("o3", 2, "e", "s2", None, None, 1),
        ("o5", 1, "x", "s1", None, 7, 1),
        ("o6", 1, "d", "s1", None, 3, 0),
    ],
    order_payments=[
        (order_id, sequence_no, "card", 1, value)
        for sequence_no, (order_id, value) in enumerate(
            [
                ("o1", 23.01),
                ("o2", 20.03),
                ("o3", 9.99),
                ("o4", 0),
                ("o5", -5),
                ("o5", None),
                ("lost", 4),
            ]
        )
    ],
    order_reviews=[
        *[
            (
                "r1",
                "o1",
                5,
                None,
                None,
                parse_month_day("02-03"),
                parse_month_day("02-03 01:00"),
            )
        ]
        * 2,
        ("r2", "o1", 1, None, None, parse_month_day("02-03"), parse_month_day("02-02")),
        (
            "r1",
            "o2",
            5,
            None,
            None,
            parse_month_day("02-04"),
            parse_month_day("02-04 02:30"),
        ),
        ("r3", "o3", 7, None, None, parse_month_day("02-04")),
        ("r4", "o4", 2, None, None, parse_month_day("04-02"), parse_month_day("04-02")),
        ("r5", "lost", 5, None, None, parse_month_day("02-05")),
    ],
    inventory=[("a", 0, 5), ("b", 5, 5), ("c", 10, 5)],
)
SALES_REPORTS = {
    "table_row_counts": [(name, len(rows)) for name, rows in SALES_TABLES.items()],
    "duplicate_keys": [
        ("customers", "u1", 2, 2, "c1"),
        ("order_reviews", "r1", 3, 2, "o1"),
    ],
    "payment_reconciliation": [
        ("lost", 0.0, 4.0, 4.0, "no_items"),
        ("o1", 23.01, 23.01, 0.0, "balanced"),
        ("o2", 20.02, 20.03, 0.01, "overpaid"),
        ("o3", 10.0, 9.99, -0.01, "underpaid"),
        ("o4", 0.0, 0.0, 0.0, "no_items"),
        ("o5", 8.0, 0.0, -8.0, "no_payment"),
        ("o6", 3.0, 0.0, -3.0, "no_payment"),
    ],
    "cohort_retention": [
        (f"2024-0{month}", month_offset, 1, 1, 1, 100.0)
        for month, month_offset in [(1, 0), (1, 2), (3, 0), (4, 0)]
    ],
    "repurchase_frequency": [("One-time", 2, 66.67), ("2-3 times", 1, 33.33)],
    "rfm_label_totals": [("Lost", 1, 40.02), ("At Risk", 1, 5.0)],
    "rfm_segment_summary": [
        ("122", 1, 40.02, 2.0, 40.0, "Lost Customers"),
        ("211", 1, 5.0, 1.0, 31.0, "At Risk"),
    ],
    "delivery_time_by_state": [
        ("AA", 1, 1.0, 1, 1, 0.0, "fast"),
        ("BB", 1, 15.0, 15, 15, 100.0, "medium"),
        (None, 1, -2.0, -2, -2, 0.0, "fast"),
    ],
    "customer_coordinates": [
        ("c1", "1", 2, -1.0, -50.0),
        ("c2", "2", 1, 5.0, -50.0),
        ("c3", None, 0, None, None),
        ("c4", "9", 0, None, None),
    ],
    "shipping_lanes": [
        ("AA", "AA", 1, 1.0, 1.0, 1, 0.0),
        ("AA", "BB", 1, 0.01, 15.0, 1, 6371 * math.radians(6)),
        (None, "AA", 1, 2.0, 1.0, 0, None),
        (None, None, 1, 5.0, -2.0, 0, None),
    ],
    "category_sales": [
        ("health", 2, 3, 40.02, 13.34, 0.34),
        ("kites", 1, 1, 0.0, 0.0, 2.0),
        (None, 2, 2, 8.0, 4.0, 2.5),
    ],
    "freight_ratio_by_category": [
        ("health", 3, 40.02, 1.01, 1.01 / 40.02, 0),
        ("kites", 1, 0.0, 2.0, None, 1),
        (None, 3, 15.0, 6.0, 0.4, 0),
    ],
    "top_categories": [("health", 1, 2, 3, 40.02, 13.34), ("kites", 2, 1, 1, 0.0, 0.0)],
    "top_products": [
        ("a", 1, "health", 1, 20.01, 10.01),
        ("b", 2, "health", 1, 20.01, 20.01),
        ("d", 3, None, 2, 8.0, 4.0),
        ("c", 4, "kites", 1, 0.0, 0.0),
    ],
    "monthly_revenue": [
        ("2024-01", 1, 1, 23.01, 7.67),
        ("2024-03", 3, 3, 38.02, 12.67),
    ],
    "monthly_sales_trend": [
        ("2024-01", 1, 1, 46.02),
        ("2024-03", 2, 2, 30.02),
        ("2024-04", 1, 1, None),
    ],
    "state_sales_ranking": [
        ("AA", 1, 2, 46.02, 46.02),
        ("BB", 2, 1, 20.02, 20.02),
        (None, 3, 1, 10.0, 10.0),
    ],
    "review_reply_times": [
        ("2024-02", 5, 3, 2, 1.75, 1.75),
        ("2024-02", 1, 1, 0, None, None),
        ("2024-04", 2, 1, 1, 0.0, 0.0),
    ],
    "review_score_distribution": [(1, 1, 20.0), (2, 1, 20.0), (5, 3, 60.0)],
    "review_score_vs_shipping": [
        (1, 1, 25.0, 1.0),
        (2, 1, 25.0, None),
        (5, 2, 50.0, 8.0),
    ],
    "seller_scorecard": [
        ("s1", "AA", 3, 4, 47.02, 1, 3, 1, 11 / 3),
        ("s2", None, 2, 2, 5.0, 0, 2, 1, 3.0),
        ("s3", "BB", 0, 0, 0.0, 0, 0, 0, None),
    ],
    "sellers_per_product": [
        ("a", 1, 2, 10.0, 10.01, "s1", 2),
        ("b", 1, 1, 20.01, 20.01, "s1", 1),
        ("c", 1, 1, 0.0, 0.0, "s2", 1),
        ("d", 2, 2, 3.0, 5.0, "s1", 1),
        ("x", 1, 1, 7.0, 7.0, "s1", 1),
    ],
    "category_cross_sell": [
        ("health", "kites", 1, 100.0),
        ("kites", "health", 1, 100.0),
    ],
    "cross_sell_cells": [
        (a, b, int(a != b)) for a in ("health", "kites") for b in ("health", "kites")
    ],
    "inventory_health_mix": [
        ("Out of Stock", 1, 33.33),
        ("Low Stock", 1, 33.33),
        ("Warning", 1, 33.33),
    ],
}

# Twenty orders as (product IDs, review score), with one character per item. Product x is not in the products table.
ORDERS = (
    [("ab", 3)] * 5
    + [("bc", None)] * 5
    + [("dx", 4)] * 5
    + [("de", None)] * 4
    + [("dd", 1)]
)
BASKET_TABLES = {
    **listed(
        category_translation=[("saude", "health")],
        products=[("a", "saude"), ("b",), ("c",), ("d",), ("e",)],
        inventory=[("a", 5, 5), ("b", 6, 5), ("c", 1, 0), ("d", 9, 1)],
        order_reviews=[
            (f"r{i}", f"o{i}", score) for i, (_, score) in enumerate(ORDERS)
        ],
    ),
    "order_items": items_of(
        {f"o{i}": product_ids for i, (product_ids, _) in enumerate(ORDERS)}
    ),
}
AB = ("a", "b", 5, 100.0, 25.0, 2.0)
BC = ("b", "c", 5, 50.0, 25.0, 2.0)
DX = ("d", "x", 5, 50.0, 25.0, 2.0)
BASKET_REPORTS = {
    "well_reviewed_pairs": [(*AB, 3.0, 3.0), (*DX, 3.14, 4.0)],
    "in_stock_pairs": [(*BC, 6, 5, 1, 0)],
    "top_pairs_by_count": [
        ("a", "b", 1, "health", None, 5, 100.0),
        ("b", "c", 2, None, None, 5, 50.0),
    ],
    "top_pairs_by_lift": [
        (*AB, 1, "health", None, "a... + b..."),
        (*BC, 2, None, None, "b... + c..."),
    ],
    "co_purchase_groups": [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 2, 1),
        ("x", "d", 2, 1),
    ],
}

# Stock requests as (hour, request type, quantity). February begins at hour 744.
REQUESTS = [
    (1, "ADJUST", -6),
    (744, "RESTOCK", 3),
    (745, "ORDER", None),
    (746, "ADJUST", -2),
    (747, "ADJUST", -9),
]
STOCK_TABLES = listed(
    customers=[("c",)],
    sellers=[("s",)],
    inventory=[("a", 10, 5), ("b", 5, 5)],
    stock_requests=[
        (n, at(n), at(n), request_type, "a", None, qty, "c", "s", 1, 1)
        for n, request_type, qty in REQUESTS
    ],
    order_items=[("o", 2, "b"), ("o", 1, "a")],
    order_reviews=[
        ("r1", "o", 1, None, None, at(3)),
        ("r2", "o", 2, None, None, at(9)),
        ("r3", "o", 3),
    ],
)
STOCK_REPORTS = {
    "monthly_stock_movements": [
        ("a", "2025-01", 10, 0, 0, -6, 4, 4),
        ("a", "2025-02", 4, 1, 3, -2, 4, 4),
    ],
    "open_alerts": [
        ("a", "LOW_STOCK", None, 1, at(746), at(746)),
        ("a", "NEGATIVE_REVIEW", None, 2, at(3), at(9)),
        ("b", "LOW_STOCK", None, 1, None, None),
    ],
}

CASES = [
    (SALES_TABLES, SALES_REPORTS),
    (BASKET_TABLES, BASKET_REPORTS),
    (STOCK_TABLES, STOCK_REPORTS),
]
EXPECTED = {name: rows for _, reports in CASES for name, rows in reports.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    jobs, futures = find_jobs(), {}
    with ThreadPoolExecutor(6) as pool:
        for tables, reports in CASES:
            shop = Shop.open(
                spark, write_shop(tmp_path_factory.mktemp("by_hand"), **tables)
            )
            for name in reports:
                futures[name] = pool.submit(
                    lambda job, source: collect_sorted_rows(job(spark, source)),
                    jobs[name],
                    shop,
                )
    return futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    rows = [
        [float(value) if isinstance(value, Decimal) else value for value in row]
        for row in results[name].result()
    ]
    assert_same_rows(rows, EXPECTED[name])
