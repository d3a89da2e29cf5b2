"""All-pairs comparison within buckets, using tiles of bounded size instead of materializing the pairs.

A normal bucket is a single *tile*. An oversized bucket is split into blocks, with one tile for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

_BLOCK_COLUMNS = ["low_block", "high_block"]


def into_tiles(
    rows: DataFrame, bucket: Sequence[str], member: str, block_rows: int | Column
) -> DataFrame:
    """Replicate each row to its tiles, making each tile contiguous within one partition. ``rows`` is read twice."""
    block_counts = rows.groupBy(*bucket).agg(
        ceil(count("*") / block_rows).cast("int").alias("blocks")
    )
    oversized_buckets = materialize(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    return (
        lookup_join(rows, oversized_buckets, bucket, "left")
        .withColumn("block", pmod(F.hash(member), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*rows.columns, *_BLOCK_COLUMNS, "block")
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *bucket,
            *_BLOCK_COLUMNS,
        )
        .sortWithinPartitions(*bucket, *_BLOCK_COLUMNS, "block")
    )


def _tile_starts(rows: pa.Table, bucket: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
        for name in [*bucket, *_BLOCK_COLUMNS]
    ]
    return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])


def _tile_bounds(rows: pa.Table, starts: np.ndarray) -> np.ndarray:
    in_lower_block = pc.less(rows["block"], rows["high_block"]).to_numpy()
    right_starts = starts + np.add.reduceat(in_lower_block.astype(np.int64), starts)
    ends = np.r_[starts[1:], len(rows)]
    is_single_block = pc.equal(rows["low_block"], rows["high_block"]).to_numpy()[starts]
    return np.column_stack(
        [starts, np.where(is_single_block, ends, right_starts), right_starts, ends]
    )


def iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], bucket: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch a partition of ``into_tiles`` into tables of complete tiles, and yield each with its tile bounds.

    Bounds ``a, b, c, d`` mean rows ``a:b`` are compared with rows ``c:d``. The ranges are equal in a single-block tile.
    """
    remainder = None
    for batch in filter(len, batches):
        rows = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)]).combine_chunks()
        )
        starts = _tile_starts(rows, bucket)
        complete = rows.slice(0, starts[-1])
        remainder = rows.slice(starts[-1])
        if len(complete):
            yield complete, _tile_bounds(complete, starts[:-1])
    if remainder is not None:
        yield remainder, _tile_bounds(remainder, np.array([0]))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the edges from ``src`` to ``dst`` (union-find).

    Both ``roots`` and the result map each row to the lowest row index in its component. Emitting one edge per row, to
    its root, preserves the components and keeps a task's output linear in its input.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
