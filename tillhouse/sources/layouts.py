"""Partition layouts for plain Parquet tables, enabling partition pruning on lookups.

Partition values are encoded in directory names. A directory with an unrecognized name may contain any rows and is
never pruned.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    substring,
    to_date,
    xxhash64,
)

# Target size of a hash bucket, and the maximum number of buckets per write.
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 4096
# Parquet skips pages using min/max statistics, so small pages make lookups in a sorted file cheap.
PAGE_ROWS = 1000

_BUCKET_PATH_PATTERN = re.compile(r"/bucket=(\d+)-of-(\d+)$")
_MONTH_PATH_PATTERN = re.compile(r"/month=(\d{4}-\d\d|none)$")


def _write(rows: DataFrame, path: str, folder: str) -> None:
    rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
        path, partitionBy=folder
    )


@dataclass(frozen=True)
class HashBucketLayout:
    """Buckets a table by the hash of ``key``, to speed up key lookups for small batches."""

    key: str

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(num_buckets))

    def write(self, rows: DataFrame, path: str, size: int) -> None:
        """Write about ``size`` bytes of rows. Bucket counts are powers of two, so smaller counts divide larger ones."""
        num_buckets = min(MAX_BUCKETS, 1 << (size // BUCKET_BYTES).bit_length())
        bucketed_df = rows.withColumn(
            "bucket", concat_ws("-of-", self._bucket(num_buckets), lit(num_buckets))
        )
        _write(
            bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", self.key
            ),
            path,
            "bucket",
        )

    def folders_for(self, batch: DataFrame, paths: Sequence[str]) -> list[str]:
        """Return the paths that may contain keys from ``batch``. Only bucket IDs are collected to the driver."""
        buckets = {
            path: tuple(map(int, match.groups()))
            for path in paths
            if (match := _BUCKET_PATH_PATTERN.search(path))
        }
        if not buckets:
            return list(paths)
        bucket_counts = {count for _, count in buckets.values()}
        bucket_ids = batch.select(self._bucket(max(bucket_counts))).distinct().collect()
        matching_buckets = {
            (bucket_id % count, count)
            for (bucket_id,) in bucket_ids
            for count in bucket_counts
        }
        return [
            path
            for path in paths
            if path not in buckets or buckets[path] in matching_buckets
        ]


@dataclass(frozen=True)
class MonthPartitionLayout:
    """Partitions a table by the month of ``time``, sorted by ``value`` then ``time``, for lookups on either or both."""

    value: str
    time: str

    def write(self, rows: DataFrame, path: str, size: int) -> None:
        """Write by month. Range partitioning with a hash tiebreaker spreads skewed months and values across files."""
        month = coalesce(
            substring(to_date(self.time).cast("string"), 1, 7), lit("none")
        )
        sorted_df = rows.withColumn("month", month).orderBy(
            "month", self.value, self.time, F.hash(*rows.columns)
        )
        _write(sorted_df, path, "month")

    def folders_between(
        self, start: datetime, end: datetime, paths: Sequence[str]
    ) -> list[str]:
        """Return the paths that may contain timestamps in ``[start, end)``."""
        first_month = start.isoformat()[:7]
        last_month = (end - timedelta.resolution).isoformat()[:7]
        return [
            path
            for path in paths
            if not (match := _MONTH_PATH_PATTERN.search(path))
            or first_month <= match[1] <= last_month
        ]


Layout = HashBucketLayout | MonthPartitionLayout


def parse_layout(config: dict | None) -> Layout | None:
    """Deserialize a layout from a dict of its fields."""
    return config and (HashBucketLayout if "key" in config else MonthPartitionLayout)(
        **config
    )
