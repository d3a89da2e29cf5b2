"""Uniform shuffling into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003).

Rows move from source *blocks* to destination *segments*, the contiguous ranges of a shard. Only per-block row counts
are collected to the driver. They are used to sample a matrix of how many rows each block sends to each segment,
distributed as under a uniformly random permutation. Each block is permuted and split by its row of the matrix, the
rows are exchanged, and each segment is permuted again. No step needs a global sort or holds a whole shard in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillhouse.llm.columns import create_literal_df, pack_columns, unpack_columns
from tillhouse.session import checkpoint_dataframe

MAX_BLOCKS = 1024


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw ``num_draws`` items without replacement and return the count for each category of ``population``.

    A Bernoulli trial per item selects a uniform subset. An oversized subset becomes the new population, and an
    undersized one is kept while the remainder is drawn. This is exact for any total, whereas NumPy's sampler is
    limited to one billion items.
    """
    counts = np.zeros_like(population)
    while num_draws:
        sampled = rng.binomial(population, num_draws / population.sum())
        if sampled.sum() > num_draws:
            population = sampled
        else:
            counts = counts + sampled
            population = population - sampled
            num_draws = num_draws - sampled.sum()
    return counts


def sample_communication_matrix(
    block_sizes: Sequence[int], segment_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample a hypergeometric matrix with row sums ``block_sizes`` and column sums ``segment_sizes``."""
    rng = np.random.default_rng(seed)
    remaining_capacity = np.array(segment_sizes, dtype=np.int64)
    matrix = np.zeros((len(block_sizes), len(segment_sizes)), dtype=np.int64)
    for block, block_size in enumerate(block_sizes):
        matrix[block] = _sample_hypergeometric(rng, remaining_capacity, block_size)
        remaining_capacity = remaining_capacity - matrix[block]
    return matrix


def _plan_segments(
    num_rows: int, num_shards: int, segments_per_shard: int
) -> list[tuple[int, int, int]]:
    """Return the shard, first slot and size of each segment."""
    segments = []
    for shard, shard_size in enumerate(_split_evenly(num_rows, num_shards)):
        sizes = _split_evenly(shard_size, segments_per_shard)
        segments += [
            (shard, end - size, size)
            for size, end in zip(sizes, accumulate(sizes), strict=True)
        ]
    return segments


def _row_index_within(partition_col: str, *order_cols: Column | str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(partition_col).orderBy(*order_cols))
        .cast("long")
        - 1
    )


def _with_segment(df: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment``, the number of sorted ``cuts`` at or below the row's ``place``, using binary search."""
    df = df.withColumn("segment", lit(0))
    for power in reversed(range(num_segments.bit_length())):
        candidate = col("segment") + (1 << power)
        boundary_reached = get("cuts", candidate - 1) <= col("place")
        df = df.withColumn(
            "segment", when(boundary_reached, candidate).otherwise(col("segment"))
        )
    return df.drop("cuts")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str | None = "doc_id",
    seed: int = 0,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous from 0. Shard sizes differ by at most one.

    The result depends only on the keys and arguments, not on the input partitioning. Rows with duplicate or null
    keys get distinct slots, but start out adjacent in the same block. If there are many duplicate keys, pass
    ``key=None`` to identify rows by their position in a checkpoint. Empty input returns an empty DataFrame, and with
    fewer rows than shards the last shards are empty. Existing ``shard`` and ``slot`` columns are replaced.

    The broadcast matrix has at most ``max_blocks * (max_blocks + num_shards)`` cells. All columns are shuffled twice.
    """
    if num_shards < 1 or max_blocks < 1:
        raise ValueError("shards and max_blocks must be at least 1")
    spark = df.sparkSession
    packed = (
        pack_columns(df, key=col(key))
        if key
        else checkpoint_dataframe(pack_columns(df, key=monotonically_increasing_id()))
    )
    num_rows = packed.count()
    num_blocks = min(max_blocks, math.isqrt(num_rows) + 1)
    packed = packed.withColumn(
        "block", pmod(xxhash64(lit(seed), lit("block"), "key"), lit(num_blocks))
    )

    block_counts = sorted(packed.groupBy("block").count().collect())
    segments = _plan_segments(num_rows, num_shards, math.ceil(num_blocks / num_shards))
    matrix = sample_communication_matrix(
        [count for _, count in block_counts], [size for _, _, size in segments], seed
    )
    boundaries = zip(
        [block for block, _ in block_counts],
        matrix.cumsum(axis=1).tolist(),
        strict=True,
    )
    segment_starts = [
        (segment, shard, first_slot)
        for segment, (shard, first_slot, _) in enumerate(segments)
    ]

    permuted = packed.withColumn(
        "place",
        _row_index_within("block", xxhash64(lit(seed), lit("send"), "key"), "key"),
    )
    with_boundaries = permuted.join(
        broadcast(create_literal_df(spark, boundaries, "block long, cuts array<long>")),
        "block",
    )
    segment_sort_key = xxhash64(lit(seed), lit("receive"), "block", "place")
    assigned = (
        _with_segment(with_boundaries, len(segments))
        .withColumn(
            "offset", _row_index_within("segment", segment_sort_key, "block", "place")
        )
        .join(
            broadcast(
                create_literal_df(
                    spark, segment_starts, "segment int, shard int, first_slot long"
                )
            ),
            "segment",
        )
    )
    return unpack_columns(
        assigned, shard=col("shard"), slot=col("first_slot") + col("offset")
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str | None = "doc_id", seed: int = 0
) -> None:
    """Shuffle ``df`` and write it to a new Parquet dataset partitioned by shard, with each file sorted by ``slot``."""
    assigned = assign_shards(df, num_shards, key, seed)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
