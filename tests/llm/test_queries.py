"""Run the jobs on the sample corpus and check each against a reference implementation or the labels."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import connected_components, ascii_lower, split_words
from tests.llm.test_quality_rules import BASE_COLUMNS, reference_counts
from tests.llm.test_sharding import expected_shard_positions
from tests.llm.test_simhash import find_pairs_within_radius, reference_fingerprint
from tests.support import read_table
from tillhouse.llm import queries
from tillhouse.session import run_in_parallel

JOBS = (
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.shard_manifest,
    queries.token_ids,
    queries.secret_findings,
    queries.license_report,
    queries.source_mixture,
    queries.embedding_duplicates,
    queries.text_duplicates,
    queries.page_texts,
)


@pytest.fixture(scope="module")
def results(spark, sample_shop) -> dict:
    """Return each job's output rows, keyed by the ID in the first column."""
    tables = run_in_parallel(spark, lambda job: job(spark, sample_shop).toArrow(), JOBS)
    by_id = [dict(zip(table[0].to_pylist(), table.to_pylist())) for table in tables]
    assert list(map(len, by_id)) == list(map(len, tables))
    return dict(zip(JOBS, by_id))


@pytest.fixture(scope="module")
def texts(sample_shop) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table(sample_shop, "documents")
        )
    )


def columns(rows: dict, *names: str) -> dict:
    return {key: tuple(row[name] for name in names) for key, row in rows.items()}


def test_quality_verdicts_match_labels(results, texts, sample_shop):
    rows = results[queries.quality_verdicts]
    assert columns(rows, *BASE_COLUMNS) == {
        key: reference_counts(text) for key, text in texts.items()
    }
    eligible_labels = [
        label
        for label in read_table(sample_shop, "labels")
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows[label["doc_id"]]["kept"] == label["quality"] for label in eligible_labels
    ) > 0.97 * len(eligible_labels)


def test_manifest_lists_every_document_once(results, texts):
    rows = results[queries.shard_manifest]
    assert sorted(columns(rows, "shard", "slot").values()) == expected_shard_positions(
        len(texts), 16
    )
    assert columns(rows, "size", "text_crc32", "law", "grown_shard") == {
        key: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for key, text in texts.items()
    }


def test_token_ids_decode_to_original_text(results, texts):
    assert columns(results[queries.token_ids], "round_trip") == dict.fromkeys(
        texts, (True,)
    )


def test_license_report_identifies_exactly_the_documents_with_a_notice(results, texts):
    expected_ids = {
        key
        for key, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    }
    assert {
        key
        for key, row in results[queries.license_report].items()
        if row["license"] != "unknown"
    } == expected_ids


def test_source_mixture_preserves_total_size_and_meets_targets(results, texts):
    rows = results[queries.source_mixture]
    by_source = defaultdict(list)
    assert columns(rows, "size") == {
        key: (len(split_words(text)),) for key, text in texts.items()
    }
    for row in rows.values():
        by_source[row["source"], row["target"]].append(row)
    assert sum(target for _, target in by_source) == pytest.approx(
        sum(row["size"] for row in rows.values())
    )
    for (_, target), source_rows in by_source.items():
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )


def test_every_embedding_has_a_group(results, sample_shop):
    rows = results[queries.embedding_duplicates]
    assert set(rows) == {row["vec_id"] for row in read_table(sample_shop, "embeddings")}
    assert all(rows[row["component_id"]]["kept"] for row in rows.values())


def test_text_duplicate_groups_match_brute_force(results, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    keys = list(texts)
    components = connected_components(
        range(len(keys)), find_pairs_within_radius(fingerprints, 3)
    )
    assert columns(results[queries.text_duplicates], "fingerprint", "component_id") == {
        key: (f"{fingerprints[i]:016x}", keys[components[i]])
        for i, key in enumerate(keys)
    }


def test_language_model_beats_baseline_on_held_out_documents(results, texts):
    rows = results[queries.language_model_scores]
    tokens = {key: [*split_words(ascii_lower(texts[key])), ""] for key in texts}
    held_out = {key for key in texts if zlib.crc32(str(key).encode()) % 5 == 1}
    train_counts = Counter(
        token for key in texts.keys() - held_out for token in tokens[key]
    )
    total = train_counts.total()
    assert columns(rows, "held_out", "n_tokens", "n_known", "train_tokens") == {
        key: (
            key in held_out,
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
            total,
        )
        for key, doc_tokens in tokens.items()
    }
    assert sum(
        rows[key]["score"] > rows[key]["base_score"] for key in held_out
    ) > 0.9 * len(held_out)


def test_page_texts_match_article_content(results, sample_shop):
    def extract_article(page_html: str) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        words = [html.unescape(re.sub("<.*?>", " ", block)).split() for block in blocks]
        text = "\n\n".join(" ".join(block) for block in words if block)
        return text, len(text)

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_table(sample_shop, "pages")
    }
    assert columns(results[queries.page_texts], "text", "n_chars") == expected
