from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.support import collect_sorted_rows
from tillhouse.operators.sampling import uniform_sample


@pytest.mark.parametrize("size", [0, 1, 70, 999, 1000, 1001])
def test_uniform_sample_matches_full_sort_by_hash(spark, size):
    df = spark.range(1000, numPartitions=7)
    expected_df = df.orderBy(shiftrightunsigned(xxhash64(lit(3), "id"), 1)).limit(size)
    assert collect_sorted_rows(
        uniform_sample(df, ["id"], size, seed=3)
    ) == collect_sorted_rows(expected_df)
