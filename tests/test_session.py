from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tests.support import collect_sorted_rows
from tillhouse.session import (
    run_in_parallel,
    materialize,
    materialize_all,
    scratch_space,
    get_shared_dir,
)


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_space_removes_only_tables_materialized_in_its_scope(spark):
    existing_df = materialize(spark.range(2))
    with scratch_space(spark):
        scratch_files = [
            path
            for df in materialize_all(existing_df, spark.range(3))
            for path in get_input_files(df)
        ]
        assert scratch_files and all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)
    assert (
        collect_sorted_rows(existing_df)
        == collect_sorted_rows(materialize(existing_df))
        == [(0,), (1,)]
    )
    assert all(
        path.is_relative_to(urlparse(get_shared_dir(spark)).path)
        for path in [*scratch_files, *get_input_files(existing_df)]
    )


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_run_in_parallel_preserves_order_and_raises_first_error(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda x: 1 / x, range(-3, 40))
