from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import uses_python_udf
from tests.support import collect_sorted_rows
from tillhouse.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tillhouse.operators.frames import create_local_df


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((row % num_shards, row // num_shards) for row in range(num_rows))


def test_matrices_follow_hypergeometric_distribution():
    sent = [2, 1, 2]
    received = [3, 2]
    num_samples = 6000
    counts = Counter(
        tuple(sample_communication_matrix(sent, received, seed)[:, 0])
        for seed in range(num_samples)
    )
    assert len(counts) == 5
    for first_column, observed in counts.items():
        probability = math.prod(map(math.comb, sent, first_column)) / math.comb(5, 3)
        assert abs(observed - num_samples * probability) < 4 * math.sqrt(
            num_samples * probability
        )


def test_marginal_totals_are_exact_for_billions_of_rows():
    sent = [7 * 10**10, 0, 3 * 10**10 + 1]
    received = [5 * 10**10, 5 * 10**10, 1]
    matrix = sample_communication_matrix(sent, received, seed=1)
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        sent,
        received,
    )
    assert abs(matrix[0, 0] - 35 * 10**9) < 10**6


def test_shard_assignment_is_balanced_uniform_and_deterministic(spark):
    docs_df = spark.range(20_003).toDF("doc_id")
    assigned_df = assign_shards(docs_df, 16)
    rows = collect_sorted_rows(assigned_df)
    assert sorted(row[1:] for row in rows) == expected_shard_positions(
        20_003, 16
    ) and not uses_python_udf(assigned_df)
    assert (
        collect_sorted_rows(assign_shards(docs_df.repartition(5), 16))
        == rows
        != collect_sorted_rows(assign_shards(docs_df, 16, seed=1))
    )

    doc_id, shard, slot = np.array(rows).T
    for x, y in [
        (doc_id, shard),
        (doc_id, slot),
        (shard[1:], shard[:-1]),
        (slot[1:], slot[:-1]),
    ]:
        bin_counts = np.histogram2d(x, y, 16)[0]
        assert ((bin_counts - bin_counts.mean()) ** 2).sum() / bin_counts.mean() < 330


@pytest.mark.parametrize("key", ["doc_id", None])
def test_handles_null_keys_duplicate_keys_and_column_name_collisions(spark, key):
    input_rows = [(None, None, "b", "s")] * 3 + [(1, "x" * 300_000, "b", "s")] * 4
    docs_df = create_local_df(
        spark, input_rows, "doc_id long, `a.b` string, block string, shard string"
    )
    assigned_df = assign_shards(docs_df, 3, key)
    assert assigned_df.columns == ["doc_id", "a.b", "block", "shard", "slot"]
    rows = collect_sorted_rows(assigned_df)
    assert [row[:3] for row in rows] == [row[:3] for row in input_rows]
    assert sorted(row[3:] for row in rows) == expected_shard_positions(7, 3)


def test_fewer_rows_than_shards(spark, output_dir):
    assert assign_shards(spark.range(0), 4, "id").isEmpty()
    write_shards(spark.range(3), output_dir, 16, "id")
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "shard", "slot"
    ) == expected_shard_positions(3, 16)
    with pytest.raises(ValueError):
        assign_shards(spark.range(3), 0, "id")
