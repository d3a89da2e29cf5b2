from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tillhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tillhouse.operators.frames import create_local_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join(unique_words[:26] + ["a"] * 26)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        half_repeated,
        f"{half_repeated} a",
        "#*$%&|<> @ <<",
    ]
    texts += [generate_prose(rng, n_words) for n_words in (60, 500, 200_000)]
    result_df = apply_quality_rules(documents(spark, texts), DecisionList())
    assert collect_sorted_rows(result_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(
        kept != base_failed
        for kept, base_failed in collect_sorted_rows(result_df, "kept", "base_failed")
    )


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("x", "y", "noise")}
    true_labels = (features["x"] > 0.9) | (
        (features["x"] <= 0.3) & (features["y"] > 0.6)
    )
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.05)
    )
    assert (
        np.mean(
            np.any([rule.holds(features) for rule in decision_list.rules], axis=0)
            == true_labels
        )
        > 0.99
    )
    assert sum(len(rule.conditions) for rule in decision_list.rules) <= 6


def test_random_or_constant_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    for labels in (rng.random(3000) < 0.3, np.zeros(3000, bool), np.ones(3000, bool)):
        assert (
            learn_decision_list(
                {"x": rng.random(3000), "tied": np.ones(3000)}, labels
            ).rules
            == ()
        )


def test_decision_list_returns_first_matching_rule(spark):
    broad_rule = Rule((Condition("x", True, 1.0),))
    narrow_rule = Rule((Condition("x", True, 0.0), Condition("x", False, 2.0)))
    result_df = spark.range(4).select(
        "id",
        DecisionList((narrow_rule, broad_rule))
        .first_match({"x": col("id")})
        .alias("rule"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, None),
        (1, "x > 0 and x <= 2"),
        (2, "x > 0 and x <= 2"),
        (3, "x > 1"),
    ]


def test_learned_rules_classify_unlabelled_documents(spark):
    rng = random.Random(3)
    # Corrupt two of every seven documents to create synthetic low-quality text.
    transforms = [str.upper, lambda text: text.replace(" ", " | "), *[str] * 5]
    texts = [
        transforms[doc_id % 7](generate_prose(rng, rng.randint(60, 300)))
        for doc_id in range(700)
    ]
    labels = [(doc_id, int(doc_id % 7 > 1)) for doc_id in range(350)] + [
        (0, 0),
        (400, None),
        (None, 0),
        (9999, 0),
    ]
    docs = documents(spark, texts)
    rules = learn_quality_rules(
        docs,
        create_local_df(spark, labels, "doc_id long, quality int"),
        sample_rows=300,
    )
    result_df = apply_quality_rules(docs, rules)
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (doc_id, doc_id % 7 > 1) for doc_id in range(700)
    ]
    assert get_physical_plan(result_df.filter("kept")).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    docs = create_local_df(
        spark,
        [(None, "a b", "x", "y")] * 2,
        "doc_id long, text string, counts string, KEPT string",
    )
    rules = learn_quality_rules(
        docs, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert rules == DecisionList()
    assert (
        collect_sorted_rows(
            apply_quality_rules(docs, rules), "counts", "n_words", "kept"
        )
        == [("x", 2, False)] * 2
    )
    assert apply_quality_rules(docs.limit(0), rules).isEmpty()
