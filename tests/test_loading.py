from __future__ import annotations

import gzip
import random
from collections import Counter
from contextlib import AbstractContextManager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from tests import brute_force
from tests.support import (
    at,
    crash_when_publishing,
    sort_rows,
    read_tables,
    collect_sorted_rows,
    settings,
    values,
    write_shop,
)
from tillhouse import Shop, Store
from tillhouse.inventory.postings import inventory_close
from tillhouse.loading import deliveries
from tillhouse.loading.folders import column_profile, load_csv_folders
from tillhouse.loading.intake import receive_csv_files
from tillhouse.loading.order_updates import IGNORED, order_status_upsert
from tillhouse.operators.frames import create_local_df
from tillhouse.schema import (
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    SHOP_ORDERS,
    SOURCE_TABLES,
)
from tillhouse.session import fixed_split_session, materialize
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import read_csv, read_records, write_csv
from tillhouse.sources.records import parse_records

BOTH_SHOPS = pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop"])
LOADERS = [
    (deliveries.csv_load_orders, SHOP_ORDERS, ["customers"]),
    (deliveries.csv_load_order_items, ORDER_ITEMS, ["shop_orders"]),
    (deliveries.csv_load_reviews, ORDER_REVIEWS, ["shop_orders"]),
    (deliveries.csv_load_products, PRODUCTS, []),
    (deliveries.csv_load_geolocation, GEOLOCATION, []),
]


def make_csv_records(table: str, *texts: str | None) -> list[dict]:
    return [
        {
            "record_id": number,
            "file_name": "f",
            "target_table": table,
            "record_no": number + 2,
            "record_text": text,
        }
        for number, text in enumerate(texts)
    ]


def csv_split_size(size: str) -> AbstractContextManager:
    """Have CSV files, but not the Parquet tables made from them, read in splits of so many bytes."""
    small = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": "0",
    }

    def materialize_in_splits(rows: DataFrame) -> DataFrame:
        reads_text = not any(file.endswith(".parquet") for file in rows.inputFiles())
        with settings(rows.sparkSession, small if reads_text else {}):
            return materialize(rows)

    def session_in_splits(spark: SparkSession) -> SparkSession:
        with settings(spark, small):
            return fixed_split_session(spark)

    return mock.patch.multiple(
        csv_files,
        materialize=materialize_in_splits,
        fixed_split_session=session_in_splits,
    )


def test_records_are_read_exactly_or_not_at_all(spark, tmp_path):
    long_text = 'so "long", ' * 20_000
    # The damaged records are made up for the test.
    cases = {
        'r,o,5,"a ""b"", c","x\ny\\",2025-01-02 03:04:05,\r\r': None,
        'r,o,-007,"","'
        + long_text.replace('"', '""')
        + '",2024-02-29 00:00:00,""': None,
        'r,o,5,a"b,,2025-01-02 03:04:05,': "broken quoting",
        'r,o,5,"a"b,,2025-01-02 03:04:05,': "broken quoting",
        'r,o,5,,,2025-01-02 03:04:05,"': "broken quoting",
        "r,o,5,,,2025-01-02 03:04:05": "wrong field count",
        None: "wrong field count",
        "r,o, 5,,,2025-01-02 03:04:05,": "review_score: unreadable",
        "r,o,2147483648,,,2025-01-02 03:04:05,": "review_score: unreadable",
        "r,o,5,,,2025-02-29 03:04:05,": "review_creation_date: unreadable",
        "r,o,5,,,2025-01-02 03:04:60,": "review_creation_date: unreadable",
        'r,o,5,,,2025-01-02 03:04:05,"2025-01-02 03:04:05\n"': "review_answer_timestamp: unreadable",
    }
    shop = Shop.open(
        spark,
        write_shop(tmp_path, csv_records=make_csv_records("order_reviews", *cases)),
    )
    parsed = (
        parse_records(shop["csv_records"], ORDER_REVIEWS).orderBy("record_id").collect()
    )
    assert [row.flaw for row in parsed] == list(cases.values())
    assert [
        tuple(row[name] for name in ORDER_REVIEWS.columns[2:]) for row in parsed[:2]
    ] == [
        (5, 'a "b", c', "x\ny\\", datetime(2025, 1, 2, 3, 4, 5), None),
        (-7, None, long_text, datetime(2024, 2, 29), None),
    ]


def test_map_points_keep_zeros_and_round_half_away_from_zero(spark, tmp_path):
    texts = [
        "00100,-1.000000005,2.000000004, São ,QB",
        "00100,9999.999999995,0,x,QB",
        "00100,1,,x,QB",
    ]
    loaded = deliveries.csv_load_geolocation(
        spark, write_shop(tmp_path, csv_records=make_csv_records("geolocation", *texts))
    )
    assert collect_sorted_rows(loaded) == [
        (0, "loaded", "00100", Decimal("-1.00000001"), Decimal(2), " São ", "QB"),
        (1, "malformed", *[None] * 5),
        (2, "invalid", *[None] * 5),
    ]


@BOTH_SHOPS
@pytest.mark.parametrize(
    ("job", "table", "unchecked"), LOADERS, ids=[table.name for _, table, _ in LOADERS]
)
def test_single_table_load(spark, request, shop_name, job, table, unchecked):
    folder = request.getfixturevalue(shop_name)
    expected = [
        (
            number,
            outcome,
            *(row.values() if outcome == "loaded" else [None] * len(table.fields)),
        )
        for _, number, outcome, row in brute_force.classify_records(
            read_tables(folder), [table], unchecked
        )
    ]
    result = job(spark, folder)
    assert result.columns == ["record_id", "outcome", *table.columns]
    assert collect_sorted_rows(result) == sort_rows(expected)


def expected_audit(judged: list[tuple]) -> list[tuple]:
    counts = Counter((table, outcome) for table, _, outcome, _ in judged)
    firsts = {
        (table, outcome): number for table, number, outcome, _ in reversed(judged)
    }
    return sorted((*key, count, firsts[key]) for key, count in counts.items())


def test_delivery_audit(spark, sample_shop):
    judged = brute_force.classify_records(read_tables(sample_shop), SOURCE_TABLES)
    assert collect_sorted_rows(
        deliveries.csv_delivery_append(spark, sample_shop)
    ) == expected_audit(judged)


def test_a_delivery_survives_a_crash_and_a_rerun(spark, odd_shop, output_dir):
    with crash_when_publishing(1):
        deliveries.csv_delivery_append(spark, odd_shop, output_dir)
    deliveries.csv_delivery_append(spark, odd_shop, output_dir)
    audit = deliveries.csv_delivery_append(spark, odd_shop, output_dir)

    tables = read_tables(odd_shop)
    store = Store(spark, output_dir)
    judged = brute_force.classify_records(tables, SOURCE_TABLES)
    assert collect_sorted_rows(audit) == expected_audit(judged)
    for table in SOURCE_TABLES:
        added = [
            row
            for name, _, outcome, row in judged
            if (name, outcome) == (table.name, "loaded")
        ]
        assert collect_sorted_rows(store.read(table.name)) == values(
            tables[table.name] + added
        )
    records = {record["record_id"]: record for record in tables["csv_records"]}
    quarantine = store.read(deliveries.QUARANTINE).filter(col("reason").isNotNull())
    assert collect_sorted_rows(
        quarantine, "record_id", "outcome", "file_name", "record_no", "record_text"
    ) == sort_rows(
        (
            number,
            outcome,
            *[
                records[number][name]
                for name in ("file_name", "record_no", "record_text")
            ],
        )
        for _, number, outcome, _ in judged
        if outcome != "loaded"
    )


def expected_merged_orders(folder: str) -> list[tuple]:
    tables = read_tables(folder)
    before = {row["order_id"]: row for row in tables["shop_orders"]}
    after = {**before, **brute_force.get_latest_valid_orders(tables)}
    return sort_rows(
        (
            *row.values(),
            (
                "inserted"
                if order not in before
                else "unchanged" if row == before[order] else "updated"
            ),
        )
        for order, row in after.items()
    )


@BOTH_SHOPS
def test_order_merge(spark, request, shop_name):
    folder = request.getfixturevalue(shop_name)
    assert collect_sorted_rows(
        order_status_upsert(spark, folder)
    ) == expected_merged_orders(folder)


def test_merging_file_by_file_in_any_order_gives_the_same_table(
    spark, odd_shop, output_dir
):
    shop = Shop.open(spark, odd_shop)
    for day in (2, 0, 3, 1, 0):
        one_file = shop["csv_records"].filter(
            col("file_name") == f"{day}/shop_orders.csv"
        )
        merged = order_status_upsert(
            spark, shop.with_tables(csv_records=one_file), output_dir
        )
    assert collect_sorted_rows(merged) == expected_merged_orders(odd_shop)
    judged = brute_force.classify_records(
        read_tables(odd_shop), [SHOP_ORDERS], ["customers"]
    )
    unusable = [
        (number, outcome)
        for _, number, outcome, _ in judged
        if outcome in ("malformed", "invalid")
    ]
    assert (
        collect_sorted_rows(
            Store(spark, output_dir).read(IGNORED), "record_id", "outcome"
        )
        == unusable
    )


def test_csv_folders_round_trip(spark, odd_shop, tmp_path, output_dir):
    shop = Shop.open(spark, odd_shop)
    tables = read_tables(odd_shop)
    for table in SOURCE_TABLES:
        write_csv(
            shop[table.name].repartition(2),
            f"{tmp_path}/{table.name}",
            "\n" if table == PRODUCTS else "\r\n",
        )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            load_csv_folders(spark, str(tmp_path), output_dir)
        )
    }

    for table in SOURCE_TABLES:
        trimmed = [field.name for field in table.fields if field.trimmed]
        rows = [
            {**row, **{name: (row[name] or "").strip(" ") or None for name in trimmed}}
            for row in tables[table.name]
        ]
        assert collect_sorted_rows(Store(spark, output_dir).read(table.name)) == values(
            rows
        )
        for field in table.fields:
            present = [row[field.name] for row in rows if row[field.name] is not None]
            characters = (
                sum(map(len, present)) if field.type.typeName() == "string" else None
            )
            assert profile[table.name, field.name] == (
                len(rows),
                len(rows) - len(present),
                len(set(present)),
                characters,
            )


@pytest.mark.parametrize(
    "table", [ORDER_REVIEWS, ORDER_ITEMS], ids=["with line breaks", "without"]
)
def test_a_large_file_is_read_in_splits(spark, odd_shop, tmp_path, table):
    rows = Shop.open(spark, odd_shop)[table.name]
    path = str(tmp_path / "large")
    write_csv(rows.coalesce(1), path)
    with csv_split_size("2000"):
        assert collect_sorted_rows(read_csv(spark, path, table)) == collect_sorted_rows(
            rows
        )


def test_files_are_parsed_without_a_copy_even_if_the_split_size_changes_meanwhile(
    spark, tmp_path
):
    header = "id,zip,city,state"
    files = {
        "plain.csv": ["", header, *["a,1,x,QB"] * 40, "", ",,,", header],
        "broken lines.csv": [header, *['b,2,"x\n\ny",'] * 40],
        "only a header.csv": [header],
        "empty.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with csv_split_size("100"):
        rows = read_csv(spark, str(tmp_path), SELLERS)
    assert rows.sparkSession is spark
    assert any(file.endswith("/plain.csv") for file in rows.inputFiles())
    expected = [("a", "1", "x", "QB"), ("b", "2", "x\n\ny", None)] * 40 + [
        (None,) * 4,
        tuple(header.split(",")),
    ]
    assert collect_sorted_rows(rows) == sort_rows(expected)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "330",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_sorted_rows(rows.select("*")) == sort_rows(expected)


def test_splits_are_fixed_against_the_number_of_cores_and_keep_the_file_system_settings(
    spark,
):
    caller = spark.newSession()
    caller.conf.set("fs.example.endpoint", "somewhere")
    fixed = fixed_split_session(caller)
    assert fixed.conf.get("fs.example.endpoint") == "somewhere"
    assert (
        int(fixed.conf.get("spark.sql.files.minPartitionNum"))
        == spark.sparkContext.defaultParallelism
    )


def test_all_numbers_of_a_table_are_measured_exactly_in_one_scan(spark):
    highest = (2**31 - 1, Decimal("99999999.99"), Decimal("9999.99999999"))
    close = (-(2**31), Decimal("99999999.98"), Decimal("9999.99999998"))
    rows = create_local_df(
        spark,
        [highest, highest, close, (None,) * 3],
        "n int, price decimal(10,2), lat decimal(12,8)",
    )
    profile = column_profile(spark, {"numbers": materialize(rows)})
    assert profile._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert collect_sorted_rows(profile) == [
        ("numbers", name, 4, 1, 2, None) for name in ("lat", "n", "price")
    ]


def test_raw_records_keep_their_line_breaks_and_numbers(spark, tmp_path):
    records = [
        "\N{BYTE ORDER MARK}a,b\r",
        '1,"two\n\nlines"\r',
        "",
        '"x\n""y""\n","z\n"',
        "last,one",
    ]
    (tmp_path / "file.csv").write_bytes("\n".join(records).encode())
    with csv_split_size("7"):
        found = collect_sorted_rows(
            read_records(spark, {"sellers": str(tmp_path)}), "record_no", "record_text"
        )
    assert found[1:] == list(enumerate(records, 1))[1:]


def test_any_quoting_is_cut_into_records_as_a_reader_would_from_the_top(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_files, "_room_in_open_field", lambda: lit(csv_files.MAX_JOINED_CHARACTERS)
    )
    # The damaged lines are made up for the test.
    pieces, draw, expected = (
        ['"', '"', '""', ",", ",", "x", ',"', '",', "\r"],
        random.Random(4),
        [],
    )
    for name in "abc":
        lines = [
            "header",
            *["".join(draw.choices(pieces, k=draw.randrange(4))) for _ in range(300)],
        ]
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        expected += [
            (name, *record)
            for record in enumerate(brute_force.split_csv_records(lines), 1)
        ]
    with csv_split_size("150"):
        records = read_records(spark, {"sellers": str(tmp_path)}).drop("target_table")
        assert (
            collect_sorted_rows(
                records.withColumn("file_name", substring("file_name", -1, 1))
            )
            == expected
        )
    assert sum("\n" in text for _, _, text in expected) > 50


def test_damaged_files_are_loaded_once_and_lose_only_their_bad_records(
    spark, tmp_path, output_dir
):
    inbox = tmp_path / "inbox" / "sellers"
    inbox.mkdir(parents=True)
    # The damaged records are made up for the test.
    files = {
        "monday 1.csv": [
            'a,1,"Cut o',
            "b,2,Plain,QB",
            'c,3,"Two\nlines",QB',
            'd,4,Str"ay,QB',
            "e,5,Last,QB",
        ],
        "late.csv": ["b,9,Again,QB", "f,6,New,QB"],
    }
    for name, records in files.items():
        (inbox / name).write_bytes(
            "\r\n".join(["id,zip,city,state", *records]).encode()
        )
        receive_csv_files(spark, str(inbox.parent), output_dir)
    assert collect_sorted_rows(
        receive_csv_files(spark, str(inbox.parent), output_dir)
    ) == [("sellers", 7)]

    assert collect_sorted_rows(
        deliveries.csv_delivery_append(spark, output_dir, output_dir)
    ) == [
        ("sellers", "duplicate", 1, 8),
        ("sellers", "loaded", 4, 3),
        ("sellers", "malformed", 2, 2),
    ]
    sellers = collect_sorted_rows(
        Store(spark, output_dir).read("sellers"), "seller_id", "seller_city"
    )
    assert sellers == [("b", "Plain"), ("c", "Two\nlines"), ("e", "Last"), ("f", "New")]


# The damaged records are made up for the test.
@pytest.mark.parametrize(
    ("record", "flaw"),
    [
        ("1,N,1,x,QB", "geolocation_lat: unreadable"),
        ('1,1,1,x,"QB', "broken quoting"),
        ("1,1", "wrong field count"),
    ],
)
def test_a_flawed_record_stops_a_folder_load(spark, tmp_path, record, flaw):
    (tmp_path / "points.csv").write_text(
        f"zip,lat,lng,city,state\n{record}\n2,2,2,y,QB\n3,3,3,z,QB\n"
    )
    with pytest.raises(Exception, match=f"points.csv, line 2: {flaw}"):
        read_csv(spark, str(tmp_path), GEOLOCATION).count()


@pytest.mark.parametrize("split_bytes", ["3", "128m"])
def test_a_windows_file_loads_the_same_at_any_split_size(spark, tmp_path, split_bytes):
    header = "id,zip,city,state"
    long_city = "x" * 60 + "\n"
    lines = [""] * 4 + [
        header,
        'a,1,"x\r\ny",QB',
        "",
        header,
        f'b,2,"{long_city}","\r"',
        "",
    ]
    (tmp_path / "sellers.csv").write_bytes("\r\n".join(lines).encode())
    with csv_split_size(split_bytes):
        rows = collect_sorted_rows(read_csv(spark, str(tmp_path), SELLERS))
    assert rows == [
        ("a", "1", "x\r\ny", "QB"),
        ("b", "2", long_city, "\r"),
        ("id", "zip", "city", "state"),
    ]


def test_two_stray_quotes_swallow_nothing_and_old_files_are_not_read_again(
    spark, tmp_path, output_dir
):
    # The damaged records are made up for the test. A city has room for 50 characters, and a price for no line break.
    fitting, too_long = (f'"{"x" * length}\n""\n{"y" * 20}"' for length in (27, 28))
    files = {
        "sellers": [
            'a,1,"Cut o',
            *[f"s{n},2,Plain,QB" for n in range(1000)],
            'z,3,5",QB',
            f"b,1,{fitting},QB",
        ],
        "customers": f"c,u,1,{too_long},QB".split("\n"),
        "order_items": ['o,1,p,s,,"1', '2",3'],
    }
    for table, records in files.items():
        (tmp_path / "inbox" / table).mkdir(parents=True)
        (tmp_path / "inbox" / table / "1.csv.gz").write_bytes(
            gzip.compress("\n".join(["header", *records]).encode())
        )
    counts = sorted((table, len(records)) for table, records in files.items())
    assert (
        collect_sorted_rows(
            receive_csv_files(spark, str(tmp_path / "inbox"), output_dir)
        )
        == counts
    )

    (tmp_path / "inbox" / "sellers" / "1.csv.gz").write_bytes(b"no longer readable")
    assert (
        collect_sorted_rows(
            receive_csv_files(spark, str(tmp_path / "inbox"), output_dir)
        )
        == counts
    )


def test_an_overlong_text_with_one_line_break_stays_one_record(spark, tmp_path):
    records = ["header", f'a,1,"{"x" * 40}\n{"y" * 40}",QB', "b,2,Plain,QB"]
    (tmp_path / "1.csv").write_text("\n".join(records))
    found = read_records(spark, {"sellers": str(tmp_path)})
    assert collect_sorted_rows(found, "record_no", "record_text") == list(
        enumerate(records, 1)
    )


def test_a_working_copy_has_the_sources_orders_beside_placed_ones_and_outlives_the_source(
    spark, tmp_path, output_dir
):
    parties = {
        "customer_id": "c",
        "seller_id": "s",
        "product_id": "a",
        "price": 1,
        "freight_value": 1,
    }
    folder = write_shop(
        tmp_path / "shop",
        shop_orders=[
            {"order_id": f"o{number}", "order_status": "shipped"} for number in range(3)
        ],
        customers=[{"customer_id": "c"}],
        sellers=[{"seller_id": "s"}],
        inventory=[{"product_id": "a"}],
        stock_requests=[
            {"request_id": 1, "requested_at": at(1), "request_type": "ORDER", **parties}
        ],
    )
    assert collect_sorted_rows(
        inventory_close(spark, folder, output_dir), "opening_stock", "closing_stock"
    ) == [(100, 99)]
    order_status_upsert(spark, folder, output_dir)
    write_shop(tmp_path / "shop", shop_orders=[{"order_id": "of another export"}])
    assert collect_sorted_rows(
        Store(spark, output_dir).read("shop_orders"), "order_status"
    ) == [("created",), *[("shipped",)] * 3]
