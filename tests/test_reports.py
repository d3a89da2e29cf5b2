"""Tests for report options and for the error bounds of sampled and approximate reports."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_definition,
    at,
    items_of,
    collect_sorted_rows,
    run_sql,
    settings,
    values,
    write_shop,
)
from tillhouse import Shop
from tillhouse.definitions import get_sql_definition
from tillhouse.reports import estimates
from tillhouse.reports.delivery import order_stage_durations
from tillhouse.reports.orders import (
    hourly_order_pattern,
    order_days_and_total,
    order_full,
)
from tillhouse.reports.products import CHARTED_CATEGORIES, price_freight_sample
from tillhouse.reports.revenue import city_sales, state_monthly_revenue

SHOPS = pytest.mark.parametrize(
    "shop_name", ["large_sample_shop", "odd_shop", "empty_shop"]
)


def fetch_sql_rows(shop_dir: str, query: str) -> list[tuple]:
    return values(run_sql(shop_dir, query).to_pylist())


def test_order_totals_fan_out_per_review_unless_disabled(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        customers=[{"customer_id": "c"}],
        shop_orders=[{"order_id": "o", "customer_id": "c"}],
        order_items=items_of({"o": "ab"}),
        order_reviews=[
            {"review_id": f"r{score}", "order_id": "o", "review_score": score}
            for score in (1, 1, 4)
        ],
    )
    assert collect_sorted_rows(
        order_full(spark, shop_dir), "total_amount", "avg_review_score"
    ) == [(44, 2.5)]
    assert collect_sorted_rows(
        order_full(spark, shop_dir, repeat_per_review=False), "total_amount"
    ) == [(22,)]


def test_order_functions_are_callable_from_sql(spark, tmp_path):
    timestamps = {
        "order_purchase_timestamp": at(23.99),
        "order_delivered_customer_date": at(24.01),
    }
    shop_dir = write_shop(
        tmp_path,
        shop_orders=[{"order_id": "o", **timestamps}, {"order_id": "bare"}],
        order_items=items_of({"o": "ab"}),
    )
    order_days_and_total(spark, shop_dir)
    result_df = spark.sql(
        "SELECT id, shipping_days(id), order_total(id) FROM VALUES ('o'), ('bare'), ('unknown') AS ids(id)"
    )
    assert collect_sorted_rows(result_df) == [
        ("bare", None, 0),
        ("o", 1, 22),
        ("unknown", None, 0),
    ]


def test_monthly_revenue_filters_by_state_and_year(spark, sample_shop):
    all_rows = collect_sorted_rows(state_monthly_revenue(spark, sample_shop))
    filtered_rows = collect_sorted_rows(
        state_monthly_revenue(spark, sample_shop, state="QB", year=2023)
    )
    assert len(filtered_rows) == 12 and filtered_rows == [
        row for row in all_rows if (row[0], row[2]) == ("QB", 2023)
    ]


def test_city_key_normalizes_only_case_accents_and_trailing_spaces(spark, tmp_path):
    cities = [
        "São Paulo",
        "São Paulo",
        "SA\N{COMBINING TILDE}O PAULO  ",
        " sao paulo",
        "sao-paulo",
    ]
    shop_dir = write_shop(
        tmp_path,
        customers=[
            {"customer_id": str(n), "customer_city": city, "customer_state": "QB"}
            for n, city in enumerate(cities)
        ],
        shop_orders=[
            {"order_id": str(n), "customer_id": str(n), "order_status": "delivered"}
            for n in range(5)
        ],
        order_items=items_of({str(n): "a" for n in range(5)}),
    )
    assert collect_sorted_rows(
        city_sales(spark, shop_dir), "city_key", "city", "spelling_count", "order_count"
    ) == [
        (" sao paulo", " sao paulo", 1, 1),
        ("sao paulo", "São Paulo", 2, 3),
        ("sao-paulo", "sao-paulo", 1, 1),
    ]


def test_time_reports_are_independent_of_session_time_zone(spark, tmp_path):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    order = {
        "order_id": "o",
        "order_purchase_timestamp": dst_gap_timestamp,
        "order_approved_at": datetime(2024, 3, 11, 2, 30),
    }
    shop_dir = write_shop(tmp_path, shop_orders=[order])
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for job in (hourly_order_pattern, order_stage_durations):
            assert_matches_definition(job(spark, shop_dir), shop_dir, job.__name__)


def test_sample_is_unbiased_and_independent_of_row_order(spark, large_sample_shop):
    population = fetch_sql_rows(
        large_sample_shop,
        f"""SELECT order_id, order_item_id, price, freight_value, category
            FROM order_items JOIN ({get_sql_definition("product_catalog")}) USING (product_id)
            WHERE price >= 0 AND price < 2000 AND freight_value >= 0 AND freight_value < 200
              AND category IN {CHARTED_CATEGORIES}""",
    )
    sample = collect_sorted_rows(price_freight_sample(spark, large_sample_shop))
    assert len(set(sample)) == 3000 and set(sample) < set(population)
    category_predicates = [
        lambda row, category=category: row[4] == category
        for category in CHARTED_CATEGORIES
    ]
    for predicate in [
        *category_predicates,
        *[lambda row, price=price: row[2] <= price for price in (30, 60, 120, 400)],
    ]:
        assert (
            abs(
                sum(map(predicate, sample)) / 3000
                - sum(map(predicate, population)) / len(population)
            )
            < 0.03
        )

    shop = Shop.open(spark, large_sample_shop)
    assert (
        collect_sorted_rows(
            price_freight_sample(
                spark, shop.with_tables(order_items=shop["order_items"].repartition(5))
            )
        )
        == sample
    )
    assert collect_sorted_rows(price_freight_sample(spark, shop, seed=1)) != sample
    assert (
        collect_sorted_rows(price_freight_sample(spark, shop, size=len(population) + 1))
        == population
    )


@SHOPS
def test_approx_monthly_buyers_within_error_bounds(spark, request, shop_name):
    shop_dir = request.getfixturevalue(shop_name)
    exact_rows = fetch_sql_rows(
        shop_dir,
        f"""SELECT ['month_state', 'month', 'state', 'all'][grouping(month, customer_state) + 1], month, customer_state,
                   count(*), count(DISTINCT customer_unique_id)
            FROM ({get_sql_definition("timed_orders")}) JOIN customers USING (customer_id)
            WHERE order_status = 'delivered' AND customer_state IS NOT NULL
            GROUP BY CUBE (month, customer_state) HAVING count(*) > 0""",
    )
    for estimate, exact in zip(
        collect_sorted_rows(estimates.approx_monthly_buyers(spark, shop_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:4] == exact[:4] and abs(estimate[4] - exact[4]) <= max(
            2, 0.04 * exact[4]
        )


@SHOPS
def test_approx_delivery_percentiles_within_error_bounds(spark, request, shop_name):
    shop_dir = request.getfixturevalue(shop_name)
    exact_rows = fetch_sql_rows(
        shop_dir,
        """SELECT customer_state,
                  list_sort(list(epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600))
           FROM shop_orders JOIN customers USING (customer_id)
           WHERE order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp GROUP BY 1""",
    )
    estimated_rows = collect_sorted_rows(
        estimates.approx_delivery_percentiles(spark, shop_dir)
    )
    for (state, count, *percentiles), (expected_state, hours) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert (state, count) == (expected_state, len(hours))
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9


@SHOPS
def test_approx_rfm_scores_within_error_bounds(spark, request, shop_name):
    shop_dir = request.getfixturevalue(shop_name)
    scored_rows = collect_sorted_rows(estimates.approx_rfm_scores(spark, shop_dir))
    assert [row[:4] for row in scored_rows] == fetch_sql_rows(
        shop_dir, get_sql_definition("buyer_measures")
    )
    for metric_index, sign in enumerate((-1, 1, 1), 1):
        sorted_values = sorted(sign * row[metric_index] for row in scored_rows)
        value_scores = sorted(
            {(sign * row[metric_index], row[metric_index + 3]) for row in scored_rows}
        )
        assert len(value_scores) == len(set(sorted_values)) and [
            score for _, score in value_scores
        ] == sorted(score for _, score in value_scores)
        for value, score in value_scores:
            relative_rank = bisect.bisect_left(sorted_values, value) / len(
                sorted_values
            )
            tolerance = 0.001 + 1 / len(sorted_values)
            assert (
                math.floor(5 * (relative_rank - tolerance))
                <= score - 1
                <= math.floor(5 * (relative_rank + tolerance))
            )


@SHOPS
@pytest.mark.parametrize("share", [0.001, 0.02])
def test_approx_best_sellers_within_error_bounds(spark, request, shop_name, share):
    shop_dir = request.getfixturevalue(shop_name)
    exact_units = Counter(
        dict(
            fetch_sql_rows(
                shop_dir, "SELECT product_id, count(*) FROM order_items GROUP BY 1"
            )
        )
    )
    estimated_rows = collect_sorted_rows(
        estimates.approx_best_sellers(spark, shop_dir, share)
    )
    threshold = Decimal(str(share)) * exact_units.total()
    assert {
        product for product, count in exact_units.items() if count >= threshold
    } <= {row[0] for row in estimated_rows}
    for product, estimate, total in estimated_rows:
        assert total == exact_units.total() and exact_units[
            product
        ] >= threshold / 2 >= abs(estimate - exact_units[product])
