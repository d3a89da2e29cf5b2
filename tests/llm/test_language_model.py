from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, ascii_lower, split_words
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import parcels, pitman_yor, seating, word_pairs
from tillhouse.llm.parcels import Message, create_message
from tillhouse.llm.perplexity import score_texts
from tillhouse.llm.pitman_yor import LanguageModel, Prior, fit_language_model
from tillhouse.llm.seating import sample_table_counts, sample_restaurant_rates
from tillhouse.operators.frames import create_local_df

END_TOKEN = ""


def extract_bigrams(text: str | None) -> list[tuple[str, str]]:
    words = split_words(ascii_lower(text))
    return list(zip([END_TOKEN, *words], [*words, END_TOKEN]))


def generate_markov_text(rng: random.Random) -> str:
    """Generate synthetic text in which each word usually depends on the previous one."""
    word_ids = [rng.randrange(60)]
    for _ in range(rng.randrange(200)):
        successor_id = (7 * word_ids[-1] + rng.randrange(3)) % 60
        noise_id = int(rng.paretovariate(0.5))
        word_ids.append(successor_id if rng.random() < 0.8 else noise_id)
    return " ".join(f"W{word_id}" for word_id in word_ids)


TRAINING = [
    *EDGE_CASE_TEXTS,
    *[generate_markov_text(random.Random(seed)) for seed in range(150)],
    "the end " * 3000,
]
HELD_OUT = [generate_markov_text(random.Random(-seed - 1000)) for seed in range(30)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(
        documents(spark, TRAINING), burn_in=1, samples=2, slices=3
    )


def read_seating_samples(model: LanguageModel) -> list[tuple[dict, dict]]:
    """Return the table counts per repeated bigram and parent table counts per word for each retained Gibbs sweep."""
    payloads = {row[:3]: Message(*row).open() for row in model.parcels.collect()}
    samples = defaultdict(lambda: ({}, {}))
    for (receiver, kind, sweep), payload in payloads.items():
        if kind == pitman_yor.PAIR_SAMPLE:
            contexts, words, context_indices, word_indices, counts = payloads[
                receiver, pitman_yor.PAIRS, 0
            ]
            bigram_columns = contexts.take(context_indices[counts > 1]), words.take(
                word_indices[counts > 1]
            )
            decoded_columns = [
                column.cast("string").to_pylist() for column in bigram_columns
            ]
            samples[sweep][0].update(
                zip(zip(*decoded_columns), payload[0], strict=True)
            )
        if kind == pitman_yor.PARENT_SAMPLE:
            words = (
                payloads[receiver, pitman_yor.WORD_COUNTS, 0][0]
                .cast("string")
                .to_pylist()
            )
            samples[sweep][1].update(zip(words, payload[1], strict=True))
    return list(samples.values())


def build_reference_predictor(prior: Prior, bigram_tables: dict, parent_tables: dict):
    """Build the standard Pitman-Yor predictive probability function for one sample, recomputing all totals."""
    counts = Counter(bigram for text in TRAINING for bigram in extract_bigrams(text))
    context_customers = Counter()
    context_tables = Counter()
    parent_customers = Counter()
    for (context, word), count in counts.items():
        assert 1 <= bigram_tables.setdefault((context, word), 1) <= count
        context_customers[context] += count
        context_tables[context] += bigram_tables[context, word]
        parent_customers[word] += bigram_tables[context, word]
    assert all(
        1 <= parent_tables[word] <= count for word, count in parent_customers.items()
    )
    base_mass = (
        prior.parent_strength + prior.parent_discount * sum(parent_tables.values())
    ) / (len(parent_customers) + 1)
    parent_total = prior.parent_strength + parent_customers.total()

    def predict(context: str, word: str) -> float:
        parent_prob = (
            parent_customers[word]
            - prior.parent_discount * parent_tables.get(word, 0)
            + base_mass
        ) / parent_total
        discounted_count = counts[context, word] - prior.discount * bigram_tables.get(
            (context, word), 0
        )
        backoff_weight = prior.strength + prior.discount * context_tables[context]
        return (discounted_count + backoff_weight * parent_prob) / (
            prior.strength + context_customers[context]
        )

    assert sum(
        predict("w3", word) for word in [*parent_customers, "never seen"]
    ) == pytest.approx(1)
    return predict


def test_scores_match_reference_averaged_over_gibbs_samples(spark, model):
    predictors = [
        build_reference_predictor(model.prior, *sample)
        for sample in read_seating_samples(model)
    ]
    unigrams = Counter(word for text in TRAINING for _, word in extract_bigrams(text))
    assert len(predictors) == 2 and model.tokens == unigrams.total()
    smoothed_total = model.tokens + 0.5 * (len(unigrams) + 1)

    def compute_expected(text: str | None) -> tuple:
        bigrams = extract_bigrams(text)
        base_score = sum(
            math.log10((unigrams[word] + 0.5) / smoothed_total) for _, word in bigrams
        )
        score = sum(
            math.log10(sum(predict(*bigram) for predict in predictors) / 2)
            for bigram in bigrams
        )
        return (
            len(bigrams),
            sum(word in unigrams for _, word in bigrams),
            base_score,
            score,
            10 ** (-score / len(bigrams)),
        )

    texts = [*TRAINING, *HELD_OUT, "unseen words only", "w1 unseen w1"]
    scored_df = score_texts(documents(spark, texts), model, task_bytes=4000).drop(
        "text"
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(doc_id, *compute_expected(text)) for doc_id, text in enumerate(texts)],
    )


def test_held_out_text_beats_the_baseline_and_shuffled_text_does_not(spark, model):
    text = " ".join(HELD_OUT)
    shuffled = " ".join(random.Random(1).sample(text.split(), len(text.split())))
    rows = [
        (None, text, "a", "x"),
        (7, text, "a", "x"),
        (7, text, "a", "x"),
        (7, shuffled, "b", "x"),
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, identity string, score string"
    )
    gain = (col("score") - col("base_score")) / col("n_tokens")
    *unshuffled_rows, (_, shuffled_gain) = collect_sorted_rows(
        score_texts(docs, model).select("identity", gain.alias("gain"))
    )
    assert (
        unshuffled_rows == [unshuffled_rows[0]] * 3
        and unshuffled_rows[0][1] > 0.5
        and shuffled_gain < 0
    )


def test_scores_are_independent_of_routing_batch_size_and_partitioning(
    spark, model, monkeypatch
):
    docs = documents(spark, HELD_OUT)
    expected = collect_sorted_rows(score_texts(docs, model), "doc_id", "score")
    monkeypatch.setattr(word_pairs, "DIRECT_SLICES", 1)
    monkeypatch.setattr(parcels, "LOAD", 100)
    refit_model = fit_language_model(
        documents(spark, TRAINING).repartition(5), burn_in=1, samples=2, slices=3
    )
    assert_same_rows(
        collect_sorted_rows(score_texts(docs, refit_model), "doc_id", "score"), expected
    )


def test_empty_training_set_makes_every_word_unknown(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df, burn_in=0, samples=1, slices=1)
    assert collect_sorted_rows(
        score_texts(documents(spark, ["a b"]), empty_model),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0.0)]
    assert score_texts(empty_df, empty_model).isEmpty()


def test_blocked_gibbs_matches_sequential_chinese_restaurant_process():
    discount = 0.6
    strength = 1.5
    base_probs = np.array([0.3, 0.1])
    word_ids = [0, 0, 1, 0, 1, 0, 1]
    state_weights = {(0, 0): 1.0}
    for position, word_id in enumerate(word_ids):
        previous_weights, state_weights = state_weights, Counter()
        for table_counts, weight in previous_weights.items():
            state_weights[table_counts] += weight * (
                word_ids[:position].count(word_id) - discount * table_counts[word_id]
            )
            next_counts = tuple(
                count + (i == word_id) for i, count in enumerate(table_counts)
            )
            state_weights[next_counts] += (
                weight * (strength + discount * sum(table_counts)) * base_probs[word_id]
            )

    rng, n_chains = np.random.default_rng(1), 40_000
    table_counts = np.ones((n_chains, 2), dtype=np.int64)
    for _ in range(12):
        rates = (
            sample_restaurant_rates(rng, table_counts.sum(axis=1), discount, strength)[
                :, None
            ]
            * base_probs
        )
        table_counts = sample_table_counts(
            rng, np.tile([4, 3], n_chains), rates.ravel(), discount
        ).reshape(-1, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    assert (
        max(
            abs(observed[state] / n_chains - weight / state_weights.total())
            for state, weight in state_weights.items()
        )
        < 0.01
    )


@pytest.mark.parametrize("rate", [0.01, 3.0, 200.0, 20_000.0])
def test_large_count_approximation_is_close_to_exact_distribution(monkeypatch, rate):
    rng = np.random.default_rng(2)
    customer_counts = np.full(2000, 2000)
    rates = np.full(2000, rate)
    exact = sample_table_counts(rng, customer_counts, rates, 0.8)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 100)
    approximate = sample_table_counts(rng, customer_counts, rates, 0.8)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.01, abs=0.3)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.1)


def test_message_serialization_round_trip():
    columns = [
        pa.array([b"", b"\xff a", b"z"]),
        pa.array([], pa.binary()),
        np.array([-1, 2**40]),
        np.zeros(0, "f4"),
    ]
    assert [column.tolist() for column in create_message(1, 2, *columns).open()] == [
        column.tolist() for column in columns
    ]
