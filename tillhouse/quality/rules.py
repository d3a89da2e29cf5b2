"""Column expressions for the validation rules defined in ``schema``."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    when,
)

from tillhouse.functions.text import trim_to_null
from tillhouse.operators.joins import flag_matches
from tillhouse.schema import TABLES, ColumnSpec, TableSpec

MALFORMED = "malformed"
INVALID = "invalid"
ORPHAN = "orphan"
DUPLICATE = "duplicate"
LOADED = "loaded"


def trimmed(df: DataFrame, table: TableSpec) -> DataFrame:
    """Strip leading and trailing spaces from the columns marked for trimming on load."""
    return df.withColumns(
        {
            field.name: trim_to_null(field.name)
            for field in table.fields
            if field.trimmed
        }
    )


def trim_and_fill_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Trim the marked columns, then replace nulls with the column defaults."""
    default_fields = [field for field in table.fields if field.default is not None]
    filled_columns = {
        field.name: coalesce(field.name, lit(field.default)) for field in default_fields
    }
    return trimmed(df, table).withColumns(filled_columns)


def _field_rules(field: ColumnSpec) -> dict[str, Column]:
    value = col(field.name)
    out_of_range = []
    if field.minimum is not None:
        out_of_range.append(value < field.minimum)
    if field.maximum is not None:
        out_of_range.append(value > field.maximum)
    if field.allowed:
        out_of_range.append(~value.isin(*field.allowed))
    rules = {}
    if field.required:
        rules["required"] = value.isNull()
    if field.max_length is not None:
        # Check the byte length first: it is cheap to compute and is an upper bound on the character count.
        rules["length"] = (octet_length(value) > field.max_length) & (
            length(value) > field.max_length
        )
    if out_of_range:
        rules["range"] = reduce(operator.or_, out_of_range)
    return rules


def violations(table: TableSpec) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to its violation condition. Nulls violate only the 'required' rule."""
    return {
        (field.name, rule): is_violated
        for field in table.fields
        for rule, is_violated in _field_rules(field).items()
    }


def is_invalid(table: TableSpec) -> Column:
    return reduce(operator.or_, violations(table).values())


def mark_rejected(df: DataFrame, outcome: str, reason: Column) -> DataFrame:
    """Set ``outcome`` on the rows with a non-null ``reason``, preserving any earlier rejection."""
    if "outcome" not in df.columns:
        return df.withColumn("reason", reason).withColumn(
            "outcome", when(col("reason").isNotNull(), outcome)
        )
    with_reason_df = df.withColumn("reason", coalesce("reason", reason))
    return with_reason_df.withColumn(
        "outcome", coalesce("outcome", when(col("reason").isNotNull(), outcome))
    )


def is_accepted() -> Column:
    return col("outcome").isNull()


def reject_invalid(df: DataFrame, table: TableSpec) -> DataFrame:
    """Reject the rows that violate a required, length or range rule, listing every violation in the reason."""
    messages = [
        when(is_violated, f"{column}: {rule}")
        for (column, rule), is_violated in violations(table).items()
    ]
    return mark_rejected(
        df, INVALID, when(is_invalid(table), concat_ws(", ", *messages))
    )


def _parent_keys(fk: ColumnSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    return parents[fk.parent].select(*TABLES[fk.parent].key).toDF(fk.name)


def unknown_references(
    df: DataFrame, fk: ColumnSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct values of the foreign key ``fk`` that are missing from its parent table."""
    flagged_df = flag_matches(
        df.select(fk.name).distinct(), _parent_keys(fk, parents), "has_parent"
    )
    return flagged_df.filter(~col("has_parent")).select(fk.name)


def reject_orphans(
    df: DataFrame,
    table: TableSpec,
    parents: Mapping[str, DataFrame],
    orphan_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Reject the rows with a non-null foreign key that is missing from its parent table.

    Only references to tables in ``parents`` are checked. ``orphan_keys`` optionally maps a column to its precomputed
    ``unknown_references``, which avoids shuffling ``df`` when there are few of them.
    """
    for fk in table.links:
        if fk.parent not in parents:
            continue
        if orphan_keys and fk.name in orphan_keys:
            keys_df = orphan_keys[fk.name]
            is_orphan = col("is_listed")
        else:
            keys_df = _parent_keys(fk, parents)
            is_orphan = col(fk.name).isNotNull() & ~col("is_listed")
        reason = when(is_orphan, f"{fk.name}: not in {fk.parent}")
        df = mark_rejected(flag_matches(df, keys_df, "is_listed"), ORPHAN, reason).drop(
            "is_listed"
        )
    return df
