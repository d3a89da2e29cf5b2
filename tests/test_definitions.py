"""Check that every job with a SQL definition returns the same rows as that SQL on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_definition
from tillhouse import Shop
from tillhouse.cli import find_jobs
from tillhouse.definitions import list_definition_names

JOBS = find_jobs()
# Maps each job name to the name of its SQL definition.
JOB_DEFINITIONS = {
    **{name: name for name in list_definition_names() if name in JOBS},
    "stream_negative_review_alerts": "negative_review_alerts",
    "stream_pair_counts": "pair_counts",
}


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop", "empty_shop"])
def runs(request, spark) -> tuple[str, dict[str, Future]]:
    """Return the shop directory and a future for each job's result. The jobs are small, so they run concurrently."""
    shop_dir = request.getfixturevalue(request.param)
    shop = Shop.open(spark, shop_dir)
    with ThreadPoolExecutor(6) as pool:
        return shop_dir, {
            name: pool.submit(lambda job: job(spark, shop).toArrow(), JOBS[name])
            for name in JOB_DEFINITIONS
        }


@pytest.mark.parametrize("name", JOB_DEFINITIONS)
def test_job_matches_sql_definition(runs, name):
    shop_dir, futures = runs
    assert_matches_definition(futures[name].result(), shop_dir, JOB_DEFINITIONS[name])
