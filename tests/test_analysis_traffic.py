from __future__ import annotations

from tests.traffic import measure_shuffles_per_id
from tillhouse.plans.analyses import analysis_report_run


def test_full_analysis_run_shuffles_customer_id_once_per_table(spark, tmp_path):
    assert (
        1
        < measure_shuffles_per_id(spark, tmp_path, analysis_report_run, "customer_id")
        < 3
    )
