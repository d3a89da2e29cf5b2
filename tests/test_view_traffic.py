from __future__ import annotations

from tests.traffic import measure_shuffles_per_id
from tillhouse.plans.sql_interface import SqlSession
from tillhouse.plans.stored_views import VIEW_TOTALS_SQL


def test_combined_views_shuffle_each_order_id_once_per_table(spark, tmp_path):
    def query_view_totals(spark, source_dir: str) -> None:
        SqlSession(spark, source_dir).sql(VIEW_TOTALS_SQL).collect()

    assert (
        1 < measure_shuffles_per_id(spark, tmp_path, query_view_totals, "order_id") < 4
    )
