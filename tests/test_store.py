from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import col

from tests.support import crash_when_publishing, collect_sorted_rows
from tillhouse import Shop, Store
from tillhouse.operators.frames import create_local_df
from tillhouse.sources import layouts
from tillhouse.sources import store as store_module
from tillhouse.sources.store import Append, Drop, Replace, SchemaMismatchError, Upsert


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, value int")


def test_multi_table_publish_is_atomic(spark, output_dir, pairs):
    Store(spark, output_dir).publish(
        Replace("a", pairs(("x", 1))), Append("b", pairs(("x", 1))), step=1
    )
    with crash_when_publishing(1):
        Store(spark, output_dir).publish(
            Replace("a", pairs(("x", 2))), Append("b", pairs(("x", 2))), step=2
        )
    store = Store(spark, output_dir)
    assert (
        collect_sorted_rows(store.read("a")),
        collect_sorted_rows(store.read("b")),
        store.marks,
    ) == ([("x", 1)], [("x", 1)], {"step": 1})


def test_stale_store_reads_its_snapshot_and_cannot_publish(spark, output_dir, pairs):
    Store(spark, output_dir).publish(Replace("a", pairs(("x", 1))))
    stale_store = Store(spark, output_dir)
    Store(spark, output_dir).publish(Replace("a", pairs(("x", 2))))
    assert collect_sorted_rows(stale_store.read("a")) == [("x", 1)]
    with pytest.raises(FileExistsError):
        stale_store.publish(Replace("a", pairs(("x", 3))))
    assert collect_sorted_rows(Store(spark, output_dir).read("a")) == [("x", 2)]


def test_upserts_keep_latest_row_per_key(spark, output_dir, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    store, expected = Store(spark, output_dir), {}
    for batch_id, keys in enumerate(
        [["a", "b", None], ["b", "c"], [None, "b"], ["d"], [], ["a"]]
    ):
        change = Upsert("table", pairs(*[(key, batch_id) for key in keys]), ["key"])
        expected.update(dict.fromkeys(keys, batch_id))
        assert dict(store.preview(change).collect()) == expected
        store.publish(change)
        assert dict(Store(spark, output_dir).read("table").collect()) == expected
    store.publish(Append("table", pairs(("e", 9))))
    assert dict(store.read("table").collect()) == {**expected, "e": 9}


def test_small_upserts_avoid_table_rewrite_and_key_lookups_prune_buckets(
    spark, output_dir, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 30_000)
    store = Store(spark, output_dir)
    expected = {f"k{i}": i for i in range(50_000)}
    store.publish(Upsert("table", pairs(*expected.items()), ["key"]))
    initial_files = set(store.read("table").inputFiles())
    for i in range(6):
        updates = {"k1": -i, f"new {i}": 0}
        store.publish(Upsert("table", pairs(*updates.items()), ["key"]))
        expected.update(updates)
    assert dict(
        collect_sorted_rows(store.read("table"))
    ) == expected and initial_files < set(store.read("table").inputFiles())
    lookup_result = dict(
        collect_sorted_rows(store.read_for("table", pairs(("k1", 0), ("k2", 0))))
    )
    assert (lookup_result["k1"], lookup_result["k2"]) == (-5, 2) and len(
        lookup_result
    ) < len(expected) / 3


def test_publish_rejects_schema_mismatch(spark, output_dir, pairs):
    store = Store(spark, output_dir)
    df = pairs(("x", 1))
    store.publish(Replace("a", df))
    widened_df = df.withColumn("value", col("value").cast("long"))
    for change in (
        Replace("a", widened_df),
        Upsert("a", widened_df, ["key"]),
        Append("a", df.drop("value")),
    ):
        with pytest.raises(SchemaMismatchError, match="value is"):
            store.publish(Append("b", df), change)
    assert Store(spark, output_dir).tables == ["a"]
    store.publish(Drop("a"), Replace("a", widened_df), Append("a", widened_df))
    assert collect_sorted_rows(store.read("a")) == [("x", 1)] * 2


def test_appends_are_compacted_without_losing_rows(
    spark, output_dir, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_PARTS", 3)
    for batch_id in range(11):
        Store(spark, output_dir).publish(
            Append("log", pairs(("x", batch_id), ("x", batch_id)))
        )
        log_df = Store(spark, output_dir).read("log")
        assert collect_sorted_rows(log_df) == sorted(
            2 * [("x", i) for i in range(batch_id + 1)]
        )
    # One directory each for the first append, the next nine (compacted), and the last.
    assert len({file.rpartition("/")[0] for file in log_df.inputFiles()}) == 3


def test_write_split_routes_rows_by_first_matching_condition(spark, output_dir, pairs):
    df = pairs(("a", 1), ("b", 2), ("c", 3))
    value_column = col("value")
    parts = Store(spark, output_dir).write_split(
        "table", df, value_column > 2, value_column > 1
    )
    assert [collect_sorted_rows(part.read(spark)) for part in parts] == [
        [("c", 3)],
        [("b", 2)],
        [("a", 1)],
    ]


def test_write_split_returns_both_parts_when_one_is_empty(spark, output_dir, pairs):
    matched, unmatched = Store(spark, output_dir).write_split(
        "table", pairs(("a", 1), ("b", None)), col("value") > 5
    )
    assert (
        collect_sorted_rows(matched.read(spark)),
        collect_sorted_rows(unmatched.read(spark)),
    ) == ([], [("a", 1), ("b", None)])


def test_store_can_be_opened_as_shop(spark, output_dir, odd_shop):
    source_shop = Shop.open(spark, odd_shop)
    Store(spark, output_dir).publish(Replace("sellers", source_shop.files("sellers")))
    shop = Shop.open(spark, output_dir)
    assert collect_sorted_rows(shop["sellers"]) == collect_sorted_rows(
        source_shop["sellers"]
    )
    assert "sellers" in shop and "products" not in shop and "products" in source_shop
    with pytest.raises(KeyError, match="products"):
        shop["products"]


def test_relative_paths_are_stored_as_absolute(spark, output_dir, odd_shop):
    assert Store(spark, os.path.relpath(output_dir)).path == output_dir
    assert Shop.open(spark, os.path.relpath(odd_shop)).files("sellers").paths == (
        f"{odd_shop}/sellers.parquet",
    )
