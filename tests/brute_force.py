"""Row-by-row Python reference implementations of the load and inventory rules, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampNTZType

from tillhouse.schema import SHOP_ORDERS, SOURCE_TABLES, TABLES, ColumnSpec, TableSpec

Tables = Mapping[str, list[dict]]
DIGITS = set("0123456789")


def split_csv_fields(text: str) -> list[str]:
    fields, pos = [], 0
    while pos <= len(text):
        value = ""
        if text[pos : pos + 1] == '"':
            while text[pos : pos + 1] == '"':
                end = text.index('"', pos + 1)
                value += text[pos + 1 : end] + (
                    '"' if text[end + 1 : end + 2] == '"' else ""
                )
                pos = end + 1
            if text[pos : pos + 1] not in ("", ","):
                raise ValueError("text after a closing quote")
        else:
            value = text[pos:].partition(",")[0]
            pos += len(value)
            if '"' in value:
                raise ValueError("a quote in a bare field")
        fields.append(value)
        pos += 1
    return fields


def split_csv_records(lines: list[str]) -> list[str]:
    """Group lines into CSV records, taking the shortest run with valid quoting or falling back to a single line."""

    def is_well_formed(record_lines: list[str]) -> bool:
        try:
            return bool(split_csv_fields("\n".join(record_lines).rstrip("\r")))
        except ValueError:
            return False

    records = []
    while lines:
        n_lines = next(
            (
                n_lines
                for n_lines in range(1, len(lines) + 1)
                if is_well_formed(lines[:n_lines])
            ),
            1,
        )
        records.append("\n".join(lines[:n_lines]))
        lines = lines[n_lines:]
    return records


def parse_value(text: str, field: ColumnSpec):
    if not text or isinstance(field.type, StringType):
        return text or None
    if isinstance(field.type, TimestampNTZType):
        timestamp = datetime.fromisoformat(text)
        if str(timestamp) != text:
            raise ValueError("not the time format")
        return timestamp
    parts = text.removeprefix("-").split(".")
    if len(parts) > (2 if isinstance(field.type, DecimalType) else 1) or not all(
        p and set(p) <= DIGITS for p in parts
    ):
        raise ValueError("not a number")
    if isinstance(field.type, IntegerType):
        number = int(text)
        in_range = -(2**31) <= int(text) < 2**31
    else:
        number = Decimal(text).quantize(
            Decimal(1).scaleb(-field.type.scale), ROUND_HALF_UP, Context(prec=200)
        )
        in_range = abs(number) < 10 ** (field.type.precision - field.type.scale)
    if not in_range:
        raise ValueError("too large")
    return number


def parse_record(text: str | None, table: TableSpec) -> dict | None:
    """Parse a CSV record into a row, or return None if it is malformed."""
    try:
        fields = split_csv_fields((text or "").rstrip("\r"))
        return {
            field.name: parse_value(value, field)
            for field, value in zip(table.fields, fields, strict=True)
        }
    except ValueError:
        return None


def clean_row(row: dict, table: TableSpec) -> dict:
    def clean_value(field: ColumnSpec):
        raw_value = row[field.name]
        if field.trimmed and raw_value is not None:
            return raw_value.strip(" ") or None
        return field.default if raw_value is None else raw_value

    return {field.name: clean_value(field) for field in table.fields}


def broken_rules(row: dict, table: TableSpec) -> list[tuple[str, str]]:
    violations = []
    for field in table.fields:
        value = row[field.name]
        if value is None:
            violations += [(field.name, "required")] * field.required
            continue
        if field.max_length is not None and len(value) > field.max_length:
            violations.append((field.name, "length"))
        too_small = field.minimum is not None and value < field.minimum
        too_large = field.maximum is not None and value > field.maximum
        if too_small or too_large or (field.allowed and value not in field.allowed):
            violations.append((field.name, "range"))
    return violations


def _key(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(row[name] for name in columns)


def _is_orphan(
    row: dict,
    table: TableSpec,
    keys: Mapping[str, set],
    skipped_parents: Collection[str] = (),
) -> bool:
    foreign_keys = [
        fk
        for fk in table.links
        if fk.parent not in skipped_parents and row[fk.name] is not None
    ]
    return any((row[fk.name],) not in keys[fk.parent] for fk in foreign_keys)


def _parse_data_records(
    tables: Tables, table: TableSpec
) -> list[tuple[int, dict | None]]:
    records = [
        r
        for r in tables["csv_records"]
        if r["target_table"] == table.name and r["record_no"] != 1
    ]
    parsed = [
        (record["record_id"], parse_record(record["record_text"], table))
        for record in records
    ]
    return sorted(
        ((record_id, row and clean_row(row, table)) for record_id, row in parsed),
        key=lambda pair: pair[0],
    )


def classify_records(
    tables: Tables,
    targets: Collection[TableSpec],
    skipped_parents: Collection[str] = (),
) -> list[tuple]:
    """Return (table name, record id, load outcome, row) for each data record."""
    keys = {
        table.name: {_key(row, table.key) for row in tables[table.name]}
        for table in SOURCE_TABLES
    }
    classified = []
    for table in [table for table in SOURCE_TABLES if table in targets]:
        for record_id, row in _parse_data_records(tables, table):
            if row is None:
                outcome = "malformed"
            elif broken_rules(row, table):
                outcome = "invalid"
            elif _is_orphan(row, table, keys, skipped_parents):
                outcome = "orphan"
            elif table.key and _key(row, table.key) in keys[table.name]:
                outcome = "duplicate"
            else:
                outcome = "loaded"
                keys[table.name].add(_key(row, table.key))
            classified.append((table.name, record_id, outcome, row))
    return classified


def get_latest_valid_orders(tables: Tables) -> dict[str, dict]:
    """Return the latest valid record for each order."""
    rows = [
        row
        for _, row in _parse_data_records(tables, SHOP_ORDERS)
        if row and not broken_rules(row, SHOP_ORDERS)
    ]
    return {row["order_id"]: row for row in rows}


def build_expected_tables(tables: Tables) -> tuple[dict[str, list[dict]], Counter]:
    """Return the rows a strict build should keep, along with row counts by table and outcome."""
    expected, keys, counts = {}, {}, Counter()
    for table in SOURCE_TABLES:
        dedup_key = ["customer_unique_id"] if table.name == "customers" else table.key
        valid_rows = []
        for row in (clean_row(row, table) for row in tables[table.name]):
            if broken_rules(row, table):
                counts[table.name, "invalid"] += 1
            elif _is_orphan(row, table, keys):
                counts[table.name, "orphan"] += 1
            else:
                valid_rows.append(row)
        sorted_rows = sorted(
            valid_rows, key=lambda row: _key(row, table.columns[:2]), reverse=True
        )
        expected[table.name] = (
            list({_key(row, dedup_key): row for row in sorted_rows}.values())
            if dedup_key
            else valid_rows
        )
        keys[table.name] = {
            _key(row, TABLES[table.name].key) for row in expected[table.name]
        }
        counts[table.name, "kept"] = len(expected[table.name])
        counts[table.name, "duplicate"] = len(valid_rows) - len(expected[table.name])
    return expected, counts


def balances_before(opening_balance: int, deltas: Iterable[int]) -> list[int]:
    balances = [opening_balance]
    for delta in deltas:
        balances.append(
            balances[-1] + delta if balances[-1] + delta >= 0 else balances[-1]
        )
    return balances[:-1]
