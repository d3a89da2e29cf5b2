from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, get, lit

from tests.llm.corpus import uses_python_udf
from tests.support import collect_sorted_rows
from tillhouse.llm.mixing import plan_mixture, repeat_rows
from tillhouse.operators.frames import create_local_df

SCHEMA = "doc_id long, source string, size long"


def get_totals_by_source(mixture_df) -> dict:
    sampled_size = F.sum(col("copies") * col("size")).alias("taken")
    max_size = F.max("size").alias("largest")
    max_copies = F.max("copies").alias("most")
    totals_df = mixture_df.groupBy("source", "target").agg(
        sampled_size, max_size, max_copies
    )
    return {row.source: row for row in totals_df.collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 590, "é": 0, None: 300}
    docs = create_local_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(sizes.items())], SCHEMA
    )
    targets = {
        source: row.target
        for source, row in get_totals_by_source(
            plan_mixture(docs, (5, 2, 1), col("size"))
        ).items()
    }
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "b": 670 / 3, "é": 0, None: 1340 / 3}
    )


def test_every_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(1)
    docs = create_local_df(
        spark,
        [(doc_id, rng.choice("aaabcd"), rng.randrange(50)) for doc_id in range(6000)],
        SCHEMA,
    )
    weights = {"a": 1, "b": 2, "c": 1.3}
    mixture_df = plan_mixture(docs, weights, col("size"), fan_in=20)
    totals = get_totals_by_source(mixture_df)
    assert all(
        abs(row.taken - row.target) < row.largest and row.most <= 3
        for row in totals.values()
    )
    assert totals["d"].taken == 0 and not uses_python_udf(mixture_df)
    assert collect_sorted_rows(
        plan_mixture(docs.repartition(3), weights, col("size"), fan_in=20)
    ) == collect_sorted_rows(mixture_df)


def test_rounding_is_unbiased_across_document_sizes(spark):
    sizes, n_sources = [1, 2, 7, 40, 200], 3000
    docs = spark.range(5 * n_sources).select(
        col("id").alias("doc_id"),
        floor(col("id") / 5).alias("source"),
        get(lit(sizes), (col("id") % 5).cast("int")).alias("size"),
    )
    mixture_df = plan_mixture(docs, [1], col("size"), share=1.3, fan_in=3)
    for _, avg_copies, min_copies, max_copies in collect_sorted_rows(
        mixture_df.groupBy("size").agg(avg("copies"), F.min("copies"), F.max("copies"))
    ):
        assert abs(avg_copies - 1.3) < 4 * math.sqrt(0.21 / n_sources) and (
            min_copies,
            max_copies,
        ) == (1, 2)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, 5, "t", "x"),
        (1, "a", None, "t", "x"),
        (2, "a", -4, "t", "x"),
        *[(3, "a", 5, "t", "x")] * 2,
    ]
    docs = create_local_df(spark, rows, f"{SCHEMA}, ticket string, copies string")
    mixture_df = plan_mixture(
        docs, {None: 1, "a": 1}, col("size"), share=100, max_copies=2
    )
    assert collect_sorted_rows(
        mixture_df.filter("ticket = 't'"), "doc_id", "copies"
    ) == [(None, 2), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert collect_sorted_rows(repeat_rows(mixture_df), "doc_id", "copy") == [
        (None, 0),
        (None, 1),
        (3, 0),
        (3, 0),
        (3, 1),
        (3, 1),
    ]
    assert plan_mixture(docs.limit(0), [1], col("size")).isEmpty()
    with pytest.raises(ValueError):
        plan_mixture(docs, [1, -1], col("size"))
