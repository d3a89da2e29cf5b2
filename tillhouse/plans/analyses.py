"""Run a set of reports on one source and write each result to its own directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory.history import alert_trend
from tillhouse.inventory.reports import (
    fastest_turnover,
    inventory_health_mix,
    slowest_turnover,
    turnover_extremes,
    turnover_ratios,
)
from tillhouse.operators.frames import create_local_df
from tillhouse.recommend.categories import cross_sell_cells, top_cross_sell
from tillhouse.recommend.rules import pair_rules, top_pairs_by_count, top_pairs_by_lift
from tillhouse.reports.customers import (
    repurchase_frequency,
    rfm_label_totals,
    rfm_segment_summary,
)
from tillhouse.reports.delivery import delivery_time_by_state
from tillhouse.reports.orders import (
    hourly_order_pattern,
    order_status_mix,
    payment_preferences,
)
from tillhouse.reports.products import (
    price_freight_sample,
    top_categories,
    top_products,
)
from tillhouse.reports.revenue import (
    delivered_amounts,
    monthly_sales_trend,
    state_sales_ranking,
    top_states,
)
from tillhouse.reports.reviews import (
    review_score_distribution,
    review_score_vs_shipping,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Drop, ParquetPart, Replace, Store

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source], DataFrame]

# Ordered (query name, report) pairs. A report may return only a subset of the named query's result.
ANALYSES: tuple[tuple[str, Report], ...] = (
    ("monthly_sales_trend", monthly_sales_trend),
    ("state_sales_ranking", top_states),
    ("top_categories", top_categories),
    ("payment_preferences", payment_preferences),
    ("delivery_time_by_state", delivery_time_by_state),
    ("repurchase_frequency", repurchase_frequency),
    ("rfm_segment_summary", rfm_segment_summary),
    ("review_score_vs_shipping", review_score_vs_shipping),
    ("top_products", top_products),
    ("top_pairs_by_count", top_pairs_by_count),
    ("inventory_health_mix", inventory_health_mix),
    ("turnover_extremes", fastest_turnover),
    ("turnover_extremes", slowest_turnover),
    ("top_pairs_by_lift", top_pairs_by_lift),
    ("category_cross_sell", top_cross_sell),
    ("alert_trend", alert_trend),
)
CHARTS: tuple[tuple[str, Report], ...] = (
    ("monthly_sales_trend", monthly_sales_trend),
    ("state_sales_ranking", top_states),
    ("top_categories", top_categories),
    ("payment_preferences", payment_preferences),
    ("delivery_time_by_state", delivery_time_by_state),
    ("review_score_distribution", review_score_distribution),
    ("rfm_label_totals", rfm_label_totals),
    ("hourly_order_pattern", hourly_order_pattern),
    ("order_status_mix", order_status_mix),
    ("price_freight_sample", price_freight_sample),
    ("state_sales_ranking", state_sales_ranking),
    ("top_pairs_by_lift", top_pairs_by_lift),
    ("cross_sell_matrix", cross_sell_cells),
    ("inventory_health_mix", inventory_health_mix),
    ("turnover_extremes", turnover_extremes),
)

ANALYSIS_LIST = "analysis_results"
CHART_LIST = "chart_exports"


class AnalysisError(RuntimeError):
    """Raised when an analysis fails. The message identifies the analysis."""


@dataclass(frozen=True)
class _StagedAnalysis:
    table: str
    part: ParquetPart
    row_count: int

    @property
    def path(self) -> str:
        return self.part.paths[0]


def _write(shop: Shop, store: Store, table: str, report: Report) -> _StagedAnalysis:
    part = store.write(table, report(shop.spark, shop))
    return _StagedAnalysis(table, part, part.read(shop.spark).count())


def _prepare_shared_inputs(shop: Shop) -> None:
    shop.expect_reuse(delivered_amounts, turnover_ratios, pair_rules)
    shop.expect_many_joins()


def write_analyses(shop: Shop, store: Store) -> list[Replace]:
    """Stage the sixteen analyses and return the changes that publish them and their summary table.

    The analyses run in parallel and reuse shared intermediate results. No new analysis starts after a failure.
    """
    _prepare_shared_inputs(shop)

    def run_analysis(number: int) -> tuple[_StagedAnalysis, tuple]:
        name, report = ANALYSES[number - 1]
        try:
            staged = _write(shop, store, f"analysis_{number:02d}_{name}", report)
        except Exception as error:
            raise AnalysisError(f"analysis {number} ({name}) failed") from error
        return staged, (number, name, staged.row_count, staged.path)

    results, rows = zip(
        *run_in_parallel(shop.spark, run_analysis, range(1, len(ANALYSES) + 1))
    )
    summary_df = create_local_df(
        shop.spark,
        rows,
        "analysis_no int, query_name string, row_count long, output_path string",
    )
    return [
        *[Replace(staged.table, staged.part) for staged in results],
        Replace(ANALYSIS_LIST, summary_df),
    ]


def analysis_report_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the sixteen business analyses and return a summary. Previous results are replaced only if all succeed."""
    store = Store.for_job(spark, output_dir, "analyses")
    store.publish(*write_analyses(Shop.open(spark, source), store))
    return store.read(ANALYSIS_LIST).orderBy("analysis_no")


def _chart_table(number: int) -> str:
    return f"chart_{number:02d}_{CHARTS[number - 1][0]}"


def chart_data_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the data for the fifteen management charts and return the status of each export.

    A failed chart does not stop the others. Its error is logged and saved in the summary table, and its previous
    export is dropped.
    """
    shop = Shop.open(spark, source)
    _prepare_shared_inputs(shop)
    store = Store.for_job(spark, output_dir, "charts")

    def export_chart(number: int) -> tuple[_StagedAnalysis | None, tuple]:
        name, report = CHARTS[number - 1]
        try:
            staged = _write(shop, store, _chart_table(number), report)
        except Exception as error:
            logger.error("chart %d (%s) failed: %s", number, name, error)
            return None, (
                number,
                name,
                "failed",
                None,
                None,
                f"{type(error).__name__}: {error}",
            )
        return staged, (
            number,
            name,
            "written" if staged.row_count else "empty",
            staged.row_count,
            staged.path,
            None,
        )

    results, rows = zip(
        *run_in_parallel(spark, export_chart, range(1, len(CHARTS) + 1))
    )
    schema = "chart_no int, query_name string, status string, row_count long, output_path string, error string"
    changes = [
        Replace(staged.table, staged.part) if staged else Drop(_chart_table(number))
        for number, staged in enumerate(results, 1)
    ]
    store.publish(*changes, Replace(CHART_LIST, create_local_df(spark, rows, schema)))
    return store.read(CHART_LIST).drop("error").orderBy("chart_no")
