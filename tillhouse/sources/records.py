"""Parse raw CSV records into typed rows.

Spark's CSV parser tolerates stray quotes, padded numbers and loosely formatted dates, so it would load malformed
records as incorrect values. These expressions enforce the exact format and report a parse error for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, TimestampNTZType

from tillhouse.schema import ColumnSpec, TableSpec

HEADER_RECORD_NO = 1

# An unquoted or quoted field (inner quotes doubled) and its comma. Possessive quantifiers avoid stack overflows.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_TYPE_PATTERNS = {
    IntegerType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(\.[0-9]+)?\z",
    TimestampNTZType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _unquote_field(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(text: Column, field: ColumnSpec) -> Column:
    pattern = _TYPE_PATTERNS.get(type(field.type))
    return (
        text
        if pattern is None
        else when(text.rlike(pattern), text.try_cast(field.type))
    )


def parse_records(records_df: DataFrame, table: TableSpec) -> DataFrame:
    """Parse the non-header records for ``table`` into typed columns. ``flaw`` is the parse error, or null if valid."""
    line, fields = col("_line"), col("_fields")
    has_quotes = line.contains('"')
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    text_cols = {field.name: col(f"_text_{field.name}") for field in table.fields}
    parse_error = coalesce(
        when(has_quotes & (array_join(fields, ",") != line), "broken quoting"),
        when(size(fields) != len(table.fields), "wrong field count"),
        *[
            when(
                text_cols[field.name].isNotNull() & col(field.name).isNull(),
                f"{field.name}: unreadable",
            )
            for field in table.fields
            if type(field.type) in _TYPE_PATTERNS
        ],
    )
    return (
        records_df.filter(
            (col("target_table") == table.name) & (col("record_no") != HEADER_RECORD_NO)
        )
        .withColumn("_line", rtrim(coalesce("record_text", lit("")), lit("\r")))
        .withColumn(
            "_fields", when(has_quotes, quoted_fields).otherwise(split(line, ","))
        )
        .withColumns(
            {
                f"_text_{name}": _unquote_field(get(fields, i))
                for i, name in enumerate(table.columns)
            }
        )
        .withColumns(
            {
                field.name: _cast_field(text_cols[field.name], field)
                for field in table.fields
            }
        )
        .select(*records_df.columns, *table.columns, parse_error.alias("flaw"))
    )
