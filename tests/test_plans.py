from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc, raise_error

from tests import brute_force
from tests.support import (
    assert_matches_definition,
    assert_matches_sql,
    read_tables,
    collect_sorted_rows,
    run_sql,
    values,
    write_shop,
)
from tillhouse import Shop, Store
from tillhouse.cli import main
from tillhouse.definitions import get_sql_definition
from tillhouse.loading.strict import validate_and_stage_tables
from tillhouse.plans import analyses
from tillhouse.plans.sql_interface import REPORT_VIEWS, SqlSession, register_sql
from tillhouse.plans.stored_views import MEASURED_COLUMNS, warehouse_sql_views
from tillhouse.plans.warehouse import ROW_COUNTS, warehouse_build
from tillhouse.quality.audits import missing_parents, rule_violation_counts
from tillhouse.schema import SOURCE_TABLES
from tillhouse.sources.store import Replace

OUTCOMES = ("kept", "invalid", "orphan", "duplicate")
# Reference SQL for stored results that contain only a subset of their query's rows.
EXCERPTS = {
    "analysis_02": get_sql_definition("top_states"),
    "analysis_12": f"SELECT * FROM ({get_sql_definition('turnover_extremes')}) WHERE side = 'fastest'",
    "analysis_13": f"SELECT * FROM ({get_sql_definition('turnover_extremes')}) WHERE side = 'slowest'",
    "analysis_15": get_sql_definition("top_cross_sell"),
    "chart_02": get_sql_definition("top_states"),
}


def shop_with_failing_payments(spark, shop_dir: str) -> Shop:
    """Return a shop whose ``order_payments.payment_value`` column raises an error when evaluated."""
    shop = Shop.open(spark, shop_dir)
    failing_df = shop["order_payments"].withColumn(
        "payment_value", raise_error("disk on fire").cast("decimal(10,2)")
    )
    return shop.with_tables(order_payments=failing_df)


def expected_report(tables: dict) -> list[tuple]:
    _, counts = brute_force.build_expected_tables(tables)
    return sorted(
        (
            t.name,
            len(tables[t.name]),
            *[counts[t.name, outcome] for outcome in OUTCOMES],
        )
        for t in SOURCE_TABLES
    )


def test_warehouse_build_keeps_valid_rows_and_overwrites_previous_build(
    spark, sample_shop, odd_shop, output_dir
):
    assert collect_sorted_rows(
        warehouse_build(spark, odd_shop, output_dir)
    ) == expected_report(read_tables(odd_shop))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse_build(
            spark, shop_with_failing_payments(spark, sample_shop), output_dir
        )
    assert Store(spark, output_dir).version == 1

    tables = read_tables(sample_shop)
    assert collect_sorted_rows(
        warehouse_build(spark, sample_shop, output_dir)
    ) == expected_report(tables)
    store, (expected_tables, _) = Store(
        spark, output_dir
    ), brute_force.build_expected_tables(tables)
    for name, rows in expected_tables.items():
        assert collect_sorted_rows(store.read(name)) == values(rows)
        rejected = collect_sorted_rows(
            store.read(f"rejected_{name}"), "copies", "reason"
        )
        assert sum(copies for copies, _ in rejected) == len(tables[name]) - len(
            rows
        ) and all(reason for _, reason in rejected)

    counts = dict(collect_sorted_rows(store.read(ROW_COUNTS)))
    low_stock_count = (
        store.read("inventory").filter(col("stock_qty") <= col("safety_stock")).count()
    )
    assert (counts["inventory"], counts["stock_alerts"], counts["inventory_log"]) == (
        len(expected_tables["products"]),
        low_stock_count,
        0,
    )
    assert store.read(analyses.ANALYSIS_LIST).count() == 16
    assert spark.table("order_full").count() == len(expected_tables["shop_orders"])
    assert rule_violation_counts(spark, output_dir).isEmpty()
    assert {
        table
        for (table,) in collect_sorted_rows(
            missing_parents(spark, output_dir), "child_table"
        )
    } == {"order_payments"}


def test_warehouse_build_handles_empty_input(spark, empty_shop):
    assert collect_sorted_rows(warehouse_build(spark, empty_shop)) == sorted(
        (table.name, 0, 0, 0, 0, 0) for table in SOURCE_TABLES
    )


def test_lenient_load_keeps_repeat_customers_and_deduplicates_by_key(
    spark, tmp_path, output_dir
):
    base_customer = {
        "customer_unique_id": "u",
        "customer_zip_code_prefix": "1",
        "customer_state": "QB",
    }
    rows = [
        {**base_customer, "customer_id": key, "customer_city": city}
        for key, city in ["1b", "1a", "1a", "1a", "2c"]
    ]
    shop = Shop.open(spark, write_shop(tmp_path / "shop", customers=rows))
    customers = validate_and_stage_tables(
        shop, Store(spark, output_dir), one_row_per_person=False
    )["customers"]
    assert collect_sorted_rows(
        customers.kept.read(spark), "customer_id", "customer_city"
    ) == [("1", "a"), ("2", "c")]
    assert collect_sorted_rows(
        customers.rejected.read(spark), "customer_city", "outcome", "copies"
    ) == [
        ("a", "duplicate", 2),
        ("b", "duplicate", 1),
    ]


def test_stored_analyses_match_standalone_queries(spark, odd_shop, output_dir):
    manifest = collect_sorted_rows(
        analyses.analysis_report_run(spark, odd_shop, output_dir)
    )
    assert [row[0] for row in manifest] == list(range(1, 17))
    for number, name, row_count, path in manifest:
        stored_table = spark.read.parquet(path).toArrow()
        assert stored_table.num_rows == row_count
        assert_matches_sql(
            stored_table,
            odd_shop,
            EXCERPTS.get(f"analysis_{number:02d}") or get_sql_definition(name),
        )

    with pytest.raises(
        analyses.AnalysisError, match=r"analysis 4 \(payment_preferences\)"
    ):
        analyses.analysis_report_run(
            spark, shop_with_failing_payments(spark, odd_shop), output_dir
        )
    assert (
        collect_sorted_rows(Store(spark, output_dir).read(analyses.ANALYSIS_LIST))
        == manifest
    )


def test_chart_export_continues_after_chart_failure(spark, odd_shop, output_dir):
    shop = shop_with_failing_payments(spark, odd_shop)
    Store(spark, output_dir).publish(
        Replace("chart_04_payment_preferences", spark.range(1))
    )
    manifest = collect_sorted_rows(
        analyses.chart_data_export(
            spark, shop.with_tables(inventory=shop["inventory"].limit(0)), output_dir
        )
    )
    assert [row[2] for row in manifest] == [
        {4: "failed", 14: "empty"}.get(number, "written") for number in range(1, 16)
    ]
    assert manifest[3][3:] == (None, None) and manifest[13][3] == 0
    assert "chart_04_payment_preferences" not in Store(spark, output_dir)
    assert (
        "disk on fire"
        in Store(spark, output_dir)
        .read(analyses.CHART_LIST)
        .filter("chart_no = 4")
        .first()
        .error
    )
    for number, name, _, row_count, path in manifest:
        if number not in (4, 10, 14, 15):
            stored_table = spark.read.parquet(path).toArrow()
            assert stored_table.num_rows == row_count
            assert_matches_sql(
                stored_table,
                odd_shop,
                EXCERPTS.get(f"chart_{number:02d}") or get_sql_definition(name),
            )


def test_sql_views_and_functions_match_definitions(spark, sample_shop):
    register_sql(spark, sample_shop)
    for report in REPORT_VIEWS:
        assert_matches_definition(
            spark.table(report.__name__), sample_shop, report.__name__
        )
    per_order_sql = """SELECT order_id, shipping_days(order_id) AS shipping_days, order_total(order_id) AS order_total
                   FROM shop_orders"""
    assert_matches_definition(
        spark.sql(per_order_sql), sample_shop, "order_days_and_total"
    )

    product = (
        spark.table("product_pair_rules")
        .groupBy("product_a")
        .count()
        .orderBy(desc("count"))
        .first()[0]
    )
    customer = spark.table("customer_rfm").orderBy(desc("frequency")).first()[0]
    calls = {
        "state_revenue('QB', 2024)": (
            "state_monthly_revenue",
            "state, purchase_year",
            "state = 'QB' AND purchase_year = 2024",
        ),
        "low_stock_products()": ("low_stock_report", "rank", "true"),
        f"suggest_for_product('{product}', 3)": (
            "product_recommendations",
            "product_id",
            f"product_id = '{product}' AND rank <= 3",
        ),
        f"suggest_for_person('{customer}', 7)": (
            "peer_candidates",
            "customer_unique_id",
            f"customer_unique_id = '{customer}' AND rank <= 7",
        ),
    }
    for call, (name, excluded_columns, condition) in calls.items():
        expected_sql = f"SELECT * EXCLUDE ({excluded_columns}) FROM ({get_sql_definition(name)}) WHERE {condition}"
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {call}"), sample_shop, expected_sql
        )


def test_new_sql_session_loads_views_and_reads_latest_version(
    spark, odd_shop, tmp_path, output_dir
):
    tables = read_tables(odd_shop)
    canceled_ids = {
        row["order_id"]
        for row in tables["shop_orders"]
        if row["order_status"] == "canceled"
    }
    for name in ("shop_orders", "order_items", "order_reviews"):
        tables[name] = [
            row for row in tables[name] if row["order_id"] not in canceled_ids
        ]

    def compute_view_totals(shop_dir: str, view: str) -> tuple:
        aggregates = f"count(*), coalesce(sum({MEASURED_COLUMNS[view]}), 0)"
        return values(
            run_sql(
                shop_dir, f"SELECT {aggregates} FROM ({get_sql_definition(view)})"
            ).to_pylist()
        )[0]

    stages = {"stored": odd_shop, "purged": write_shop(tmp_path / "purged", **tables)}
    expected = [
        (stage, view, *compute_view_totals(shop_dir, view))
        for stage, shop_dir in stages.items()
        for view in MEASURED_COLUMNS
    ]
    assert canceled_ids and collect_sorted_rows(
        warehouse_sql_views(spark, odd_shop, output_dir)
    ) == sorted(expected)
    with pytest.raises(ValueError, match="is the source"):
        warehouse_sql_views(spark, output_dir, output_dir)

    per_order_sql = """SELECT order_id, SHIPPING_DAYS(order_id) AS shipping_days, order_total (order_id) AS order_total
                   FROM shop_orders"""
    main(["sql", output_dir, per_order_sql, "--result", str(tmp_path / "result")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "result")),
        stages["purged"],
        "order_days_and_total",
    )
    session = SqlSession(spark, output_dir)
    store = Store(spark, output_dir)
    assert not session.sql("SELECT * FROM low_stock_products()").isEmpty()
    store.publish(
        Replace("inventory", store.read("inventory").filter("stock_qty > safety_stock"))
    )
    assert session.sql("SELECT * FROM low_stock_products()").isEmpty()
    assert session.sql("SELECT alert_type FROM raised_alerts").isEmpty()


def test_cli_runs_jobs(spark, odd_shop, output_dir, capsys):
    main(["top_states", odd_shop, "--limit", "10", "--result", output_dir])
    assert_matches_definition(spark.read.parquet(output_dir), odd_shop, "top_states")
    main(["stream_request_intake", odd_shop, "--replay-batches", "1", "--show", "2"])
    assert "rows_read" in capsys.readouterr().out


def test_cli_supports_table_path_override(spark, empty_shop, odd_shop, output_dir):
    table_override = f"shop_orders={odd_shop}/shop_orders.parquet"
    main(
        [
            "order_status_mix",
            empty_shop,
            "--table",
            table_override,
            "--result",
            output_dir,
        ]
    )
    assert_matches_definition(
        spark.read.parquet(output_dir), odd_shop, "order_status_mix"
    )
    with pytest.raises(SystemExit):
        main(["order_status_mix", empty_shop, "--table", "no_such_table=anywhere"])
