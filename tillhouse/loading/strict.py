"""Load the source tables with all schema constraints enforced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.quality.rules import (
    DUPLICATE,
    INVALID,
    ORPHAN,
    is_accepted,
    reject_invalid,
    reject_orphans,
    trim_and_fill_defaults,
    unknown_references,
)
from tillhouse.schema import CUSTOMERS, LOAD_TIERS, LONG, PERSON, TableSpec
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import ParquetPart, Store

_KEPT, _KEY_HASH = "kept", "key_hash"
_OUTCOMES = (_KEPT, INVALID, ORPHAN, DUPLICATE)


@dataclass(frozen=True)
class ValidatedTable:
    """A table's staged rows. Each ``rejected`` row has an ``outcome``, a ``reason`` and a ``copies`` count."""

    kept: ParquetPart
    rejected: ParquetPart


def _mark_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Mark all but the smallest row per key as duplicates. Identical duplicates become one row with a count."""
    row_struct = struct(*df.columns)
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    first_rows = materialize(df.groupBy(*key).agg(F.min(row_struct).alias("first")))
    duplicates = lookup_join(row_counts, first_rows, key).select(
        *df.columns,
        lit(f"{', '.join(key)}: exists already").alias("reason"),
        lit(DUPLICATE).alias("outcome"),
        (col("copies") - (row_struct == col("first")).cast(LONG)).alias("copies"),
    )
    return duplicates.filter(col("copies") > 0).unionByName(
        first_rows.select("first.*"), allowMissingColumns=True
    )


def _find_duplicate_key_hashes(
    df: DataFrame, table: TableSpec, one_row_per_person: bool
) -> dict[tuple[str, ...], DataFrame]:
    """Return the hashes that occur more than once for each unique key, omitting keys that have none.

    A hash collision only causes the affected rows to be read again; it never rejects them.
    """
    keys = [table.key] if table.key else []
    if table == CUSTOMERS and one_row_per_person:
        keys.append((PERSON,))
    hash_counts = {
        key: df.groupBy(xxhash64(*key).alias(_KEY_HASH)).count() for key in keys
    }
    duplicate_hashes = {
        key: materialize(counts.filter(col("count") > 1).select(_KEY_HASH))
        for key, counts in hash_counts.items()
    }
    return {
        key: hashes for key, hashes in duplicate_hashes.items() if not hashes.isEmpty()
    }


def _validate_and_stage_table(
    shop: Shop,
    store: Store,
    table: TableSpec,
    parents: Mapping[str, DataFrame],
    one_row_per_person: bool,
) -> ValidatedTable:
    """Validate a table and stage it in one write. Only duplicate candidates are read back for deduplication."""
    df = trim_and_fill_defaults(shop[table.name], table)
    is_candidate = col("is_contested")
    duplicate_hashes = _find_duplicate_key_hashes(df, table, one_row_per_person)
    # Full rows are joined only to the first parent table.
    orphan_keys = {
        link.name: materialize(unknown_references(df, link, parents))
        for link in table.links[1:]
    }
    validated = reject_orphans(reject_invalid(df, table), table, parents, orphan_keys)
    validated = validated.withColumn("is_contested", lit(False))
    for key, hashes in duplicate_hashes.items():
        flagged = flag_matches(
            validated.withColumn(_KEY_HASH, xxhash64(*key)), hashes, "is_repeated"
        )
        validated = flagged.withColumn(
            "is_contested", is_candidate | col("is_repeated")
        ).drop("is_repeated")
    labelled = validated.select(
        *table.columns,
        "reason",
        "outcome",
        lit(1).cast(LONG).alias("copies"),
        "is_contested",
    )
    candidates_part, valid_part, invalid_part = store.write_split(
        table.name, labelled, is_accepted() & is_candidate, is_accepted()
    )
    rejected_parts = [invalid_part.narrowed(labelled.columns[:-1])]
    for key in duplicate_hashes:
        marked = _mark_duplicates(
            candidates_part.narrowed(table.columns).read(shop.spark), key
        )
        candidates_part, duplicates_part = store.write_split(
            table.name, marked, is_accepted()
        )
        rejected_parts.append(duplicates_part)
    return ValidatedTable(
        ParquetPart.combined([valid_part, candidates_part]).narrowed(table.columns),
        ParquetPart.combined(rejected_parts),
    )


def validate_and_stage_tables(
    shop: Shop, store: Store, one_row_per_person: bool = True
) -> dict[str, ValidatedTable]:
    """Stage the accepted and rejected rows of the nine source tables, parents first, without publishing them.

    A row is rejected for the first reason that applies: invalid, orphan or duplicate. Foreign keys are checked
    against accepted parent rows, so rejections cascade. As a result, ``one_row_per_person`` also rejects the
    orders that a repeat buyer placed under their other customer IDs.
    """
    validated_tables: dict[str, ValidatedTable] = {}
    for tier in LOAD_TIERS:
        parents = {
            name: table.kept.read(shop.spark)
            for name, table in validated_tables.items()
        }
        staged = run_in_parallel(
            shop.spark,
            lambda table: _validate_and_stage_table(
                shop, store, table, parents, one_row_per_person
            ),
            tier,
        )
        validated_tables.update(zip([table.name for table in tier], staged))
    return validated_tables


def load_report(
    shop: Shop, validated_tables: Mapping[str, ValidatedTable]
) -> DataFrame:
    """Count the rows read, kept and rejected (by outcome) for each table, based on the staged output."""
    table_names = create_local_df(
        shop.spark, [(name,) for name in validated_tables], "table_name string"
    )

    def read_outcomes(table: ValidatedTable) -> DataFrame:
        accepted = table.kept.read(shop.spark).select(
            lit(_KEPT).alias("outcome"), lit(1).alias("copies")
        )
        return accepted.unionByName(
            table.rejected.read(shop.spark).select(*accepted.columns)
        )

    outcomes = union_all(
        read_outcomes(table).withColumn("table_name", lit(name))
        for name, table in validated_tables.items()
    )
    counts = outcomes.groupBy("table_name").agg(
        F.sum("copies").alias("rows_read"),
        *[
            F.sum(when(col("outcome") == name, col("copies"))).alias(f"rows_{name}")
            for name in _OUTCOMES
        ],
    )
    return table_names.join(counts, "table_name", "left").fillna(0)
