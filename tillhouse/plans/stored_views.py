"""Health check that queries a stored warehouse's report views from new sessions, before and after a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_local_df
from tillhouse.plans.sql_interface import SqlSession
from tillhouse.quality.audits import AUDITED_TABLES
from tillhouse.quality.deletes import purge_canceled_orders
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

# The column to sum for each view.
MEASURED_COLUMNS = {
    "order_full": "total_amount",
    "category_sales": "total_revenue",
    "customer_rfm": "monetary",
    "monthly_revenue": "total_revenue",
    "product_pair_rules": "co_purchase_count",
    "category_cross_sell": "co_purchase_count",
    "well_reviewed_pairs": "co_purchase_count",
    "in_stock_pairs": "co_purchase_count",
    "inventory_status": "surplus",
    "inventory_turnover": "total_revenue",
}
VIEW_TOTALS_SQL = "\nUNION ALL ".join(
    f"SELECT '{view}', count(*), CAST(coalesce(sum({column}), 0) AS DECIMAL(28, 2)) FROM {view}"
    for view, column in MEASURED_COLUMNS.items()
)


def warehouse_sql_views(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store the tables unchanged and return each view's row count and total before and after purging canceled orders.

    Each stage is queried from a new session given only the warehouse directory, as in the ``sql`` command. The job
    overwrites everything in ``output_dir``, so it must not be the source.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "warehouse")
    if shop.is_stored_in(store):
        raise ValueError(
            f"{output_dir} is the source, which this job would replace and purge"
        )
    store.start_over()
    store.publish(*[Replace(table.name, shop[table.name]) for table in AUDITED_TABLES])

    def collect_view_totals(stage: str) -> list[tuple]:
        return [
            (stage, *row)
            for row in SqlSession(spark, store.path).sql(VIEW_TOTALS_SQL).collect()
        ]

    baseline_totals = collect_view_totals("stored")
    purge_canceled_orders(spark, store.path, store.path)
    schema = "stage string, view_name string, row_count long, total decimal(28,2)"
    return create_local_df(
        spark, baseline_totals + collect_view_totals("purged"), schema
    )
