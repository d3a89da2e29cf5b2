"""Build the warehouse end to end."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory.book import build_initial_ledger_changes
from tillhouse.inventory.opening import generate_random_inventory
from tillhouse.loading.strict import load_report, validate_and_stage_tables
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.analyses import write_analyses
from tillhouse.plans.layout import LAYOUTS
from tillhouse.plans.sql_interface import register_sql
from tillhouse.quality.audits import row_counts
from tillhouse.schema import STOCK_REQUESTS
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

logger = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
ROW_COUNTS = "row_counts"


def warehouse_build(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    one_row_per_person: bool = True,
    seed: int = 0,
    as_of: str | None = None,
) -> DataFrame:
    """Build the warehouse from the nine source tables and return the read, kept and rejected row counts per table.

    The stages are: validate and load the tables, writing rejected rows to ``rejected_<table>``; generate initial
    inventory from ``seed``, dated ``as_of``, with its alerts and an empty log; register the SQL views and functions;
    run the analyses; count the rows and partition the large tables by month. Nothing is published before the last
    stage, so a failure leaves the previous build intact and a successful run replaces it entirely.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "warehouse")

    logger.info("loading the source tables")
    validated_tables = validate_and_stage_tables(shop, store, one_row_per_person)
    load_changes = [
        Replace(name, table.kept) for name, table in validated_tables.items()
    ]

    logger.info("opening the stock book")
    ledger_changes = build_initial_ledger_changes(
        generate_random_inventory(
            validated_tables["products"].kept.read(spark), seed, as_of
        ),
        logged=False,
    )
    ledger_changes.append(
        Replace(STOCK_REQUESTS.name, create_local_df(spark, [], STOCK_REQUESTS.schema))
    )
    staged_changes = load_changes + run_in_parallel(
        spark, store.written, ledger_changes
    )
    tables = {change.table: change.rows.read(spark) for change in staged_changes}
    staged_shop = Shop(spark, tables=tables)
    staged_shop.expect_many_joins()

    logger.info("registering the SQL views and functions")
    register_sql(spark, staged_shop)

    logger.info("running the analyses")
    analysis_changes = write_analyses(staged_shop, store)

    logger.info("counting rows and publishing to %s", store.path)
    store.start_over()
    store.publish(
        *[
            replace(change, layout=LAYOUTS.get(change.table, change.layout))
            for change in staged_changes
        ],
        *[
            Replace(f"rejected_{name}", table.rejected)
            for name, table in validated_tables.items()
        ],
        *analysis_changes,
        Replace(LOAD_REPORT, load_report(shop, validated_tables)),
        Replace(ROW_COUNTS, row_counts(tables)),
    )
    return store.read(LOAD_REPORT)
