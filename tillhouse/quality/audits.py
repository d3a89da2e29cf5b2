"""Data quality audits of the unmodified tables, with no trimming, default filling or row removal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.functions.arithmetic import money_sum, coalesce_zero
from tillhouse.functions.logic import first_matching_condition
from tillhouse.operators.frames import union_all
from tillhouse.quality.rules import is_invalid, violations
from tillhouse.schema import (
    LEDGER_TABLES,
    INVENTORY,
    MONEY_TOTAL,
    PERSON,
    SOURCE_TABLES,
    TABLES,
    TableSpec,
)
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

AUDITED_TABLES = (*SOURCE_TABLES, INVENTORY)
VIOLATIONS_TABLE = "breaking_rows"

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in the nine source tables and the inventory, as a quick check after a load."""
    shop = Shop.open(spark, source)
    return row_counts({table.name: shop[table.name] for table in AUDITED_TABLES})


def _tables_to_audit(shop: Shop) -> list[TableSpec]:
    """Return the tables to audit, including the stock log and the alert table if they exist."""
    return [*AUDITED_TABLES, *[table for table in LEDGER_TABLES if table.name in shop]]


def _find_violating_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    violation_structs = [
        when(
            is_violated,
            struct(lit(column).alias("column_name"), lit(rule).alias("rule")),
        )
        for (column, rule), is_violated in violations(table).items()
    ]
    return df.filter(is_invalid(table)).select(
        lit(table.name).alias("table_name"),
        array_compact(array(*violation_structs)).alias("broken_rules"),
        to_json(struct(*table.columns), _ROW_JSON_OPTIONS).alias("row"),
    )


def rule_violation_counts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count violations per required, length and range rule, and publish each invalid row with all its violations."""
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "rule-audit")
    tables = _tables_to_audit(shop)
    store.publish(
        Replace(
            VIOLATIONS_TABLE,
            union_all(
                _find_violating_rows(shop[table.name], table) for table in tables
            ),
        )
    )
    row_counts_df = row_counts({table.name: shop[table.name] for table in tables})
    return (
        store.read(VIOLATIONS_TABLE)
        .select("table_name", inline("broken_rules"))
        .groupBy("table_name", "column_name", "rule")
        .agg(count("*").alias("violations"))
        .join(
            broadcast(row_counts_df.withColumnRenamed("row_count", "rows_checked")),
            "table_name",
        )
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate person and review IDs, each with the ID of the row that a strict build keeps."""
    shop = Shop.open(spark, source)
    # Each table's deduplication key, and the column that distinguishes rows with the same key.
    key_columns = {
        "customers": (PERSON, "customer_id"),
        "order_reviews": ("review_id", "order_id"),
    }
    return union_all(
        shop[table]
        .groupBy(lit(table).alias("table_name"), col(key).alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(row_id).alias("distinct_rows"),
            F.min(row_id).alias("kept_id"),
        )
        .filter(col("row_count") > 1)
        for table, (key, row_id) in key_columns.items()
    )


def missing_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count. Payments are also checked."""
    shop = Shop.open(spark, source)
    foreign_keys = [
        (table.name, fk.name, fk.parent)
        for table in _tables_to_audit(shop)
        for fk in table.links
    ]
    return union_all(
        shop[child]
        .filter(col(column).isNotNull())
        .groupBy(col(column).alias("missing_value"))
        .agg(count("*").alias("row_count"))
        .join(
            shop[parent].select(*TABLES[parent].key).toDF("missing_value"),
            "missing_value",
            "left_anti",
        )
        .select(lit(child).alias("child_table"), lit(column).alias("child_column"), "*")
        for child, column, parent in [
            *foreign_keys,
            ("order_payments", "order_id", "shop_orders"),
        ]
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's total, including freight, against its payments to the cent."""
    shop = Shop.open(spark, source)
    charges_df = shop.items.select(
        "order_id", (col("price") + col("freight_value")).alias("charged")
    )
    payments_df = (
        shop["order_payments"]
        .filter(col("payment_value") >= 0)
        .select("order_id", "payment_value")
    )
    order_totals_df = (
        charges_df.unionByName(payments_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            money_sum("charged").alias("cost"), money_sum("payment_value").alias("paid")
        )
    )
    difference = (coalesce_zero("paid") - coalesce_zero("cost")).cast(MONEY_TOTAL)
    status = first_matching_condition(
        no_items=col("cost").isNull(),
        no_payment=col("paid").isNull(),
        overpaid=difference > 0,
        underpaid=difference < 0,
        balanced=difference == 0,
    )
    return order_totals_df.select(
        "order_id",
        coalesce_zero("cost").alias("order_total"),
        coalesce_zero("paid").alias("paid_total"),
        difference.alias("difference"),
        status.alias("status"),
    )
