"""Ingest a stream into a store with exactly-once semantics.

Each micro-batch's changes are committed atomically with its batch ID. After a restart, Spark replays the
last batch, and the stored ID determines whether it has already been applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, to_date, unix_date

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.operators.frames import create_local_df
from tillhouse.schema import TableSpec
from tillhouse.session import materialize, scratch_space
from tillhouse.sources.files import StorageDirectory
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Change, Replace, Store

# By default, Spark ignores new files whose modification time is more than a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a stream.

    Parquet files in ``inbox`` are read ``files_per_batch`` at a time. The job returns once all available files are
    processed, or polls until stopped if an ``interval`` such as '1 minute' is set. ``is_final`` means no more files
    will arrive. Without an inbox, the shop's source table is replayed in arrival order, split into ``replay_batches``.
    """

    inbox: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None
    is_final: bool = False
    replay_batches: int = 2

    @property
    def has_end(self) -> bool:
        return self.is_final or self.inbox is None


@dataclass(frozen=True)
class BatchUpdate:
    """Table changes and marker updates to commit for one micro-batch."""

    changes: Sequence[Change]
    marks: dict = field(default_factory=dict)


def refresh_lookup_table(
    shop: Shop,
    store: Store,
    lookup_table: str,
    source_table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the shop's ``source_table`` and store the result, bucketed by its first column.

    Bucketing lets each batch read only the buckets it needs. The table is rebuilt at stream start if the source changed.
    """
    fingerprint = shop.stamp(source_table)
    marker_key = f"{lookup_table}_from"
    if fingerprint is None or store.marks.get(marker_key) != fingerprint:
        lookup_df = transform(shop[source_table])
        store.publish(
            Replace(lookup_table, lookup_df, HashBucketLayout(lookup_df.columns[0])),
            **{marker_key: fingerprint},
        )


@dataclass(frozen=True)
class Stream:
    """A stream of ``table`` rows that arrive in order of the timestamp column ``arrival``.

    ``prepare`` transforms the streaming DataFrame, and ``apply`` processes each resulting micro-batch.
    """

    name: str
    table: TableSpec
    arrival: str
    apply: Callable[[DataFrame], BatchUpdate]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def run(self, shop: Shop, store: Store, feed: Feed) -> None:
        """Process all input from the feed, resuming from the progress recorded in the store."""
        if self.name not in store.marks:
            stream_dir = f"{store.path}/_streams/{uuid.uuid4().hex}"
            if feed.inbox is None:
                self._cut_into_batches(
                    shop[self.table.name], f"{stream_dir}/waiting", feed.replay_batches
                )
            store.publish(**{self.name: {"folder": stream_dir, "batch": None}})
        if feed.inbox is None:
            self._replay(store)
        else:
            self._drain(store, feed)
        if store.marks[self.name]["batch"] is None:
            # No rows have arrived yet, but downstream readers expect the output tables to exist.
            self._publish(
                store,
                self.apply(
                    self.prepare(create_local_df(store.spark, [], self.table.schema))
                ),
                -1,
            )

    def _cut_into_batches(self, df: DataFrame, path: str, num_batches: int) -> None:
        """Write the rows partitioned into consecutive, equal-width ranges of arrival time."""
        epoch_day = unix_date(to_date(self.arrival))
        min_day, max_day = df.agg(
            coalesce_zero(F.min(epoch_day)), coalesce_zero(F.max(epoch_day))
        ).first()
        batch_index = coalesce_zero(
            floor((epoch_day - min_day) * num_batches / (max_day - min_day + 1))
        )
        df.withColumn("span", format_string("%06d", batch_index)).write.parquet(
            path, partitionBy="span"
        )

    def _replay(self, store: Store) -> None:
        stream_dir = StorageDirectory(store.spark, store.marks[self.name]["folder"])
        feed = Feed(inbox=stream_dir.make("inbox"))
        for partition in stream_dir.names("waiting/span=*") or [None]:
            if partition is not None:
                stream_dir.rename(
                    f"waiting/{partition}", f"inbox/{partition.removeprefix('span=')}"
                )
            self._drain(store, feed)

    def _drain(self, store: Store, feed: Feed) -> None:
        reader = store.spark.readStream.schema(self.table.schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if feed.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
        stream_df = reader.parquet(feed.inbox, recursiveFileLookup=True)
        trigger = (
            {"processingTime": feed.interval}
            if feed.interval
            else {"availableNow": True}
        )
        query = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self._take(store, batch, batch_id)
            )
            .option(
                "checkpointLocation", f"{store.marks[self.name]['folder']}/progress"
            )
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed.

        The batch is materialized first. This evaluates the streaming operators exactly once and moves the rows to
        the job's session, where adaptive query execution (AQE) can split skewed keys. Stateful streams disable AQE.
        """
        last_batch_id = store.marks[self.name]["batch"]
        with scratch_space(store.spark):
            materialized_df = materialize(batch, store.spark)
            if last_batch_id is None or (
                batch_id > last_batch_id and not materialized_df.isEmpty()
            ):
                self._publish(store, self.apply(materialized_df), batch_id)

    def _publish(self, store: Store, update: BatchUpdate, batch_id: int) -> None:
        store.publish(
            *update.changes,
            **update.marks,
            **{self.name: {**store.marks[self.name], "batch": batch_id}},
        )
