"""SQL interface to the shop's tables, report views and lookup functions."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory.alerts import REVIEW_ALERTS, STOCK_ALERTS
from tillhouse.inventory.register import union_alert_journals
from tillhouse.inventory.reports import inventory_status, inventory_turnover
from tillhouse.recommend.categories import category_cross_sell
from tillhouse.recommend.peers import bought_units
from tillhouse.recommend.rules import (
    in_stock_pairs,
    product_pair_rules,
    well_reviewed_pairs,
)
from tillhouse.reports.customers import customer_rfm
from tillhouse.reports.orders import order_days_and_total, order_full
from tillhouse.reports.products import category_sales
from tillhouse.reports.revenue import monthly_revenue, state_monthly_revenue
from tillhouse.session import run_in_parallel, create_isolated_session
from tillhouse.sources.shop import Shop, Source

# Each report is registered as a view named after its function.
REPORT_VIEWS = (
    order_full,
    category_sales,
    customer_rfm,
    monthly_revenue,
    product_pair_rules,
    category_cross_sell,
    well_reviewed_pairs,
    in_stock_pairs,
    inventory_status,
    inventory_turnover,
)
# Minimum number of report views registered at once to justify the cost of checking the ID fingerprints.
MANY_REPORTS = 4

TABLE_FUNCTIONS = {
    "state_revenue(wanted_state STRING, wanted_year INT)": """
        SELECT month, order_count, total_revenue
        FROM state_monthly_revenue
        WHERE state = wanted_state AND purchase_year = wanted_year
    """,
    "low_stock_products()": """
        SELECT product_id, category, stock_qty, safety_stock, surplus, last_updated
        FROM inventory_status LEFT SEMI JOIN products USING (product_id)
        WHERE surplus <= 0
    """,
    "suggest_for_product(wanted_product STRING, how_many INT)": """
        SELECT * FROM (
            SELECT row_number() OVER (ORDER BY lift DESC, co_purchase_count DESC, product_b) AS rank,
                   product_b AS recommended_product_id, category, co_purchase_count, confidence_pct, support_pct, lift
            FROM product_pair_rules JOIN product_catalog ON product_id = product_b
            WHERE product_a = wanted_product
        )
        WHERE rank <= how_many
    """,
    "suggest_for_person(wanted_person STRING, how_many INT)": """
        WITH owned AS (SELECT product_id FROM bought_units WHERE customer_unique_id = wanted_person),
        peers AS (SELECT DISTINCT customer_unique_id FROM bought_units LEFT SEMI JOIN owned USING (product_id)),
        offered AS (
            SELECT product_id, count(DISTINCT customer_unique_id) AS co_customer_count, count(*) AS units
            FROM bought_units JOIN peers USING (customer_unique_id)
            GROUP BY product_id
        )
        SELECT * FROM (
            SELECT row_number() OVER (ORDER BY co_customer_count DESC, product_id) AS rank, product_id, category,
                   co_customer_count,
                   CAST(round(CAST(units AS DECIMAL(20)) / co_customer_count, 2) AS DOUBLE) AS avg_peer_purchase
            FROM offered LEFT ANTI JOIN owned USING (product_id) JOIN product_catalog USING (product_id)
        )
        WHERE rank <= how_many
    """,
}

_WORD = re.compile(r"\w+")
_ORDER_FUNCTION = re.compile(r"(shipping_days|order_total)\W*\(", re.IGNORECASE)


def _view_factories(shop: Shop) -> dict[str, Callable[[], DataFrame]]:
    """Map each available view name to a function that builds its DataFrame."""
    reports = (*REPORT_VIEWS, state_monthly_revenue, order_days_and_total)
    journals = [name for name in (STOCK_ALERTS, REVIEW_ALERTS) if name in shop]
    return {
        **{name: partial(shop.__getitem__, name) for name in shop.tables},
        **{report.__name__: partial(report, shop.spark, shop) for report in reports},
        "product_catalog": lambda: shop.catalog,
        "bought_units": lambda: bought_units(shop).select(
            "customer_unique_id", "product_id"
        ),
        "raised_alerts": lambda: union_alert_journals(
            shop.spark, map(shop.__getitem__, journals)
        ).drop("alert_id"),
    }


def _register(shop: Shop, should_register: Callable[[str], bool]) -> None:
    """Register the views and table functions selected by ``should_register``.

    Building the ``order_days_and_total`` view also registers ``shipping_days`` and ``order_total``.
    """
    if sum(should_register(report.__name__) for report in REPORT_VIEWS) >= MANY_REPORTS:
        shop.expect_many_joins()
    factories = _view_factories(shop)
    run_in_parallel(
        shop.spark,
        lambda name: factories[name]().createOrReplaceTempView(name),
        filter(should_register, factories),
    )
    for signature, body in TABLE_FUNCTIONS.items():
        if should_register(signature.partition("(")[0]):
            shop.spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
            )


def register_sql(spark: SparkSession, source: Source) -> None:
    """Offer the shop's tables, ``REPORT_VIEWS``, ``TABLE_FUNCTIONS``, ``shipping_days`` and ``order_total`` in SQL.

    The views show the shop as it is now. Customer scores and pair counts are computed here, once; the rest on use.
    """
    _register(Shop.open(spark, source), lambda name: True)


def _referenced_names(statement: str) -> set[str]:
    """Return candidate identifiers from a statement and the functions it references. False positives are harmless."""
    names = set(_WORD.findall(statement.lower()))
    for signature, body in TABLE_FUNCTIONS.items():
        if signature.partition("(")[0] in names:
            names.update(_WORD.findall(body))
    return (
        names | {order_days_and_total.__name__}
        if _ORDER_FUNCTION.search(statement)
        else names
    )


class SqlSession:
    """Run SQL on a warehouse directory in an isolated Spark session, with the views and functions of ``register_sql``.

    Every statement sees the latest published tables. Views are registered on first reference and recreated on demand
    after each publish, so no manual refresh is needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = create_isolated_session(spark)
        self._folder = folder
        self._shop: Shop | None = None
        self._current: set[str] = set()

    def sql(self, statement: str) -> DataFrame:
        latest_shop = Shop.open(self._spark, self._folder)
        if (
            self._shop is None
            or latest_shop.version is None
            or latest_shop.version != self._shop.version
        ):
            self._shop, self._current = latest_shop, set()
        unregistered_names = _referenced_names(statement) - self._current
        _register(self._shop, unregistered_names.__contains__)
        self._current |= unregistered_names
        return self._spark.sql(statement)
