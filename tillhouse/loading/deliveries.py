"""Append raw CSV records to working copies of the tables.

Each record is either loaded or quarantined with the first outcome that applies: malformed, invalid, orphan or
duplicate. The tables, quarantine and audit are published atomically, and records already processed in ``output_dir``
are skipped, so a job can safely be rerun or restarted. Existing rows are never modified.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.quality.rules import (
    DUPLICATE,
    LOADED,
    MALFORMED,
    is_accepted,
    reject_invalid,
    reject_orphans,
    mark_rejected,
    trim_and_fill_defaults,
)
from tillhouse.schema import (
    GEOLOCATION,
    LOAD_TIERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    PRODUCTS,
    SHOP_ORDERS,
    SOURCE_TABLES,
    TABLES,
    TableSpec,
)
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.records import parse_records
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Append, Change, ParquetPart, Replace, Store

QUARANTINE = "quarantine"
AUDIT = "load_audit"
SEEN = "seen_records"
_AUDIT_COLUMNS = ("record_id", "target_table", "file_name", "outcome")
QUARANTINE_COLUMNS = (*_AUDIT_COLUMNS, "record_no", "record_text", "reason")


@dataclass(frozen=True)
class StagedRecords:
    """One table's new records, written but not yet published."""

    loaded: ParquetPart
    rejected: ParquetPart


def parse_and_validate_records(records: DataFrame, table: TableSpec) -> DataFrame:
    """Parse the table's records into typed rows, setting ``outcome`` and ``reason`` on malformed and invalid ones."""
    parsed = mark_rejected(parse_records(records, table), MALFORMED, col("flaw")).drop(
        "flaw"
    )
    validated = reject_invalid(trim_and_fill_defaults(parsed, table), table)
    return validated.select(*QUARANTINE_COLUMNS, "received_at", *table.columns)


def read_working_copy(shop: Shop, store: Store, table: TableSpec) -> DataFrame:
    """Read a table's working copy or, if it has none yet, the shop's rows plus any that jobs have added."""
    if store.is_whole(table.name):
        return store.read(table.name)
    source_rows = store.unseen(shop[table.name], table.name, table.key)
    return (
        source_rows.unionByName(store.read(table.name))
        if table.name in store
        else source_rows
    )


def init_working_copies(
    shop: Shop, store: Store, tables: Sequence[TableSpec]
) -> list[Replace]:
    """Return the changes that create missing working copies. Rows are copied, so the source can change or be deleted."""
    return [
        Replace(table.name, read_working_copy(shop, store, table))
        for table in tables
        if not store.is_whole(table.name)
    ]


def _reject_duplicates(
    records: DataFrame, table: TableSpec, existing: DataFrame
) -> DataFrame:
    first_per_key = (
        records.filter(is_accepted())
        .groupBy(*table.key)
        .agg(F.min("record_id").alias("first_record"))
    )
    existing_keys = (
        lookup_join(existing, first_per_key, table.key, "left_semi")
        .select(*table.key)
        .distinct()
    )
    keys = flag_matches(first_per_key, existing_keys, "is_taken")
    is_duplicate = col("is_taken") | (col("record_id") > col("first_record"))
    reason = when(is_duplicate, f"{', '.join(table.key)}: exists already")
    return mark_rejected(
        lookup_join(records, keys, table.key, "left"), DUPLICATE, reason
    ).select(*records.columns)


def _validate_and_stage(
    records: DataFrame,
    table: TableSpec,
    store: Store,
    tables: Mapping[str, DataFrame],
    keep_text: bool,
) -> StagedRecords:
    validated = reject_orphans(
        parse_and_validate_records(records, table), table, tables
    )
    if table.key:
        validated = _reject_duplicates(
            materialize(validated), table, tables[table.name]
        )
    final_columns = {
        "outcome": coalesce("outcome", lit(LOADED)),
        "record_text": when(~is_accepted() | lit(keep_text), col("record_text")),
    }
    return StagedRecords(
        *store.write_split(
            table.name, validated.withColumns(final_columns), col("outcome") == LOADED
        )
    )


def stage_records(
    shop: Shop,
    store: Store,
    tables: Sequence[TableSpec],
    unchecked: Collection[str] = (),
    keep_text: Collection[str] = (),
) -> dict[TableSpec, StagedRecords]:
    """Validate and stage the shop's new ``csv_records`` for ``tables``, parent tables first.

    Foreign keys to ``unchecked`` tables are not validated. The raw text of loaded records is dropped unless their
    table is in ``keep_text``.
    """
    records = shop["csv_records"].filter(
        col("target_table").isin([table.name for table in tables])
    )
    records = store.unseen(records, SEEN, ["record_id"])
    if len(tables) > 1:
        records = materialize(records, folders_by="target_table")
    parents = {link.parent for table in tables for link in table.links} - set(unchecked)
    working_copies = {
        name: read_working_copy(shop, store, TABLES[name])
        for name in parents | {table.name for table in tables}
    }

    def stage_table(table: TableSpec) -> StagedRecords:
        return _validate_and_stage(
            records, table, store, working_copies, table.name in keep_text
        )

    staged = {}
    for tier in LOAD_TIERS:
        tier_tables = [table for table in tier if table in tables]
        for table, parts in zip(
            tier_tables,
            run_in_parallel(shop.spark, stage_table, tier_tables),
            strict=True,
        ):
            staged[table] = parts
            working_copies[table.name] = working_copies[table.name].unionByName(
                parts.loaded.narrowed(table.columns).read(shop.spark)
            )
    return staged


def build_load_changes(
    shop: Shop, store: Store, staged: Mapping[TableSpec, StagedRecords]
) -> list[Change]:
    """Build the changes that append loaded records to the working copies, quarantine rejected ones and audit both."""
    changes: list[Change] = init_working_copies(shop, store, list(staged))
    for table, parts in staged.items():
        changes.append(Append(table.name, parts.loaded.narrowed(table.columns)))
        changes.append(
            Append(
                f"loaded_{table.name}",
                parts.loaded.narrowed(["record_id", "outcome", *table.columns]),
            )
        )
    rejected = ParquetPart.combined(
        [parts.rejected.narrowed(QUARANTINE_COLUMNS) for parts in staged.values()]
    )
    processed = ParquetPart.combined(
        [rejected, *[parts.loaded for parts in staged.values()]]
    ).narrowed(_AUDIT_COLUMNS)
    audit = (
        processed.read(shop.spark)
        .groupBy("target_table", "file_name", "outcome")
        .agg(
            count("*").alias("record_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    return [
        *changes,
        Append(SEEN, processed, HashBucketLayout("record_id")),
        Append(QUARANTINE, rejected),
        Append(AUDIT, audit),
    ]


def append_records(
    shop: Shop,
    store: Store,
    tables: Sequence[TableSpec],
    unchecked: Collection[str] = (),
) -> None:
    """Load the shop's new ``csv_records`` for ``tables`` and publish them atomically."""
    store.publish(
        *build_load_changes(shop, store, stage_records(shop, store, tables, unchecked))
    )


def csv_delivery_append(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append the delivered records to all nine tables, and return the audit counts by table and outcome."""
    store = Store.for_job(spark, output_dir, "delivery")
    append_records(Shop.open(spark, source), store, SOURCE_TABLES)
    return (
        store.read(AUDIT)
        .groupBy("target_table", "outcome")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_record_id").alias("first_record_id"),
        )
    )


def load_table(
    spark: SparkSession,
    source: Source,
    table: TableSpec,
    output_dir: str | None = None,
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Append one table's records. Return each record's outcome, and its typed values if it was loaded."""
    store = Store.for_job(spark, output_dir, "delivery")
    append_records(Shop.open(spark, source), store, [table], unchecked)
    rejected = (
        store.read(QUARANTINE)
        .filter(col("target_table") == table.name)
        .select("record_id", "outcome")
    )
    return store.read(f"loaded_{table.name}").unionByName(
        rejected, allowMissingColumns=True
    )


def csv_load_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load order records, defaulting a missing status to 'created'.

    The customer foreign key is not validated, because the customer may arrive in a later file.
    """
    return load_table(spark, source, SHOP_ORDERS, output_dir, unchecked=["customers"])


def csv_load_order_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load order items, validating the product and seller foreign keys but not the order. Stock is not updated."""
    return load_table(spark, source, ORDER_ITEMS, output_dir, unchecked=["shop_orders"])


def csv_load_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load review records without validating the order foreign key. Comments are only trimmed of surrounding spaces."""
    return load_table(
        spark, source, ORDER_REVIEWS, output_dir, unchecked=["shop_orders"]
    )


def csv_load_products(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load product records, validating the category against its lookup table. Missing measurements stay null."""
    return load_table(spark, source, PRODUCTS, output_dir)


def csv_load_geolocation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load geolocation records. They have no key, so duplicates and outliers are loaded too, and nothing is shuffled."""
    return load_table(spark, source, GEOLOCATION, output_dir)
