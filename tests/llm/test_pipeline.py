from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, split_words
from tests.support import collect_sorted_rows
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer
from tillhouse.operators.frames import create_local_df
from tillhouse.session import run_in_parallel, materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy credential for testing only.
LEAKED_SECRET = 'token = "0123456789abcdef0123456789abcdef"'
RNG = random.Random(1)
CLEAN_DOCS = {
    doc_id: generate_prose(RNG, 100) + f" {LEAKED_SECRET}" * (doc_id < 6)
    for doc_id in range(120)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(RNG, 100).replace(" ", "$$$ ") for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[10], 301: CLEAN_DOCS[10].replace(" ", "  ")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        **CLEAN_DOCS,
        **LOW_QUALITY_DOCS,
        **DUPLICATE_DOCS,
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    create_local_df(spark, [*rows, rows[20]], SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 2
    ]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stages_transform_documents_and_preserve_schema(spark, folder):
    colliding_columns = dict.fromkeys(
        ["kept", "fingerprint", "secrets", "copies", "size", "ids", "_row"], lit("mine")
    )
    results = [
        spark.read.parquet(f"{folder}/documents.parquet").withColumns(colliding_columns)
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert set(collect_sorted_rows(mixed_df, *colliding_columns)) == {
        ("mine",) * len(colliding_columns)
    }

    assert [
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
    ] == sorted([*CLEAN_DOCS, 20, *DUPLICATE_DOCS])
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        CLEAN_DOCS.items()
    )
    redacted_texts = {
        doc_id: text.replace(LEAKED_SECRET, 'token = "[SECRET]"')
        for doc_id, text in CLEAN_DOCS.items()
    }
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in redacted_texts.items()
    ]

    words_by_source = Counter()
    total_words = sum(len(split_words(text)) for text in redacted_texts.values())
    for source, text in collect_sorted_rows(mixed_df, "source", "text"):
        words_by_source[source] += len(split_words(text))
    assert words_by_source == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8, None: total_words / 8},
        abs=103,
    )
    decoded_df = encoded_df.select(
        "doc_id", SentencePieceTokenizer(spark).decode("ids").alias("text")
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        mixed_df, "doc_id", "text"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(encoded_df)


def test_stages_handle_empty_input_and_all_null_row(spark, folder):
    def count_output_rows(case: tuple) -> int:
        (_, stage), rows = case
        return len(stage(spark, create_local_df(spark, rows, SCHEMA), folder).collect())

    cases = [
        (stage, rows)
        for rows in ([], [(None,) * 5])
        for stage in corpus_pipeline.STAGES
    ]
    assert run_in_parallel(spark, count_output_rows, cases) == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
        1,
    ]
