"""Score texts with a ``pitman_yor`` model, averaging its predictive probabilities over the retained Gibbs samples.

The model is never broadcast. Each token is shuffled to the grid cell of its bigram, and each cell emits partial sums
per text. Cells expected to receive many tokens are replicated across several tasks to handle skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.llm import parcels, pitman_yor, word_pairs
from tillhouse.llm.columns import (
    create_literal_df,
    coalesce_empty,
    pack_columns,
    unpack_columns,
)
from tillhouse.llm.parcels import Message, create_message, receive, exchange_messages
from tillhouse.llm.pitman_yor import (
    CELL_BYTES,
    CONTEXT_COUNTS,
    CONTEXT_SAMPLE,
    PAIR_SAMPLE,
    PAIRS,
    PARENT_SAMPLE,
    SUMS,
    TOKENS,
    WORD_COUNTS,
    LanguageModel,
    ParentTotals,
    Prior,
    filter_by_kind,
)
from tillhouse.llm.word_pairs import Pairs, vocabulary_indices
from tillhouse.operators.joins import lookup_join

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.5

_SCORE_SUMS_SCHEMA = (
    "identity long, n_tokens long, n_known long, base_score double, score double"
)
_NO_WORDS = pa.array([], pa.binary())
_NO_NUMBERS = np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class _ReplicationPlan:
    """Replica counts per cell: ``usual`` is the default, and ``crowded`` overrides it for skewed cells."""

    slices: int
    usual: int
    crowded: Mapping[int, int]

    @property
    def cells(self) -> int:
        return self.slices**2

    def receivers(self, pairs: Pairs, salts: np.ndarray) -> np.ndarray:
        """Assign each bigram to a replica of its cell, using the salt of its text."""
        cell = pairs.cells(self.slices)
        replica_counts = np.full(self.cells, self.usual, dtype=np.int32)
        replica_counts[list(self.crowded)] = list(self.crowded.values())
        return cell + self.cells * (salts % replica_counts[cell])


class _CellModel:
    """The model shard for one cell. Each word-indexed array has a final entry for the unknown word, at index -1."""

    def __init__(
        self,
        prior: Prior,
        num_tokens: int,
        samples: Sequence[ParentTotals],
        payloads: defaultdict[int, list],
    ):
        self._contexts, customers, _ = next(
            iter(payloads[CONTEXT_COUNTS]), (_NO_WORDS, _NO_NUMBERS, None)
        )
        self._words, counts, _ = next(
            iter(payloads[WORD_COUNTS]), (_NO_WORDS, _NO_NUMBERS, None)
        )
        customers, counts = np.append(customers, 0), np.append(counts, 0)
        self._base = np.log10(
            (counts + SMOOTHING) / (num_tokens + SMOOTHING * (samples[0].dishes + 1))
        )

        normalizer = prior.strength + customers
        context_samples = payloads[CONTEXT_SAMPLE] or [[_NO_NUMBERS]] * len(samples)
        self._new_table = [
            (prior.strength + prior.discount * (customers - np.append(count_deltas, 0)))
            / normalizer
            for (count_deltas,) in context_samples
        ]
        parent_samples = payloads[PARENT_SAMPLE] or [[_NO_NUMBERS] * 2] * len(samples)
        self._parent = [
            totals.predict(
                prior, counts - np.append(count_deltas, 0), np.append(tables, 0)
            )
            for totals, (count_deltas, tables) in zip(
                samples, parent_samples, strict=True
            )
        ]

        keys = _NO_NUMBERS
        existing_table_probs = _NO_NUMBERS
        for *columns, pair_counts in payloads[PAIRS]:
            context_idx, _, keys = self._place(Pairs(*columns))
            tables = np.ones(len(pair_counts))
            tables[pair_counts > 1] = sum(
                sample for (sample,) in payloads[PAIR_SAMPLE]
            ) / len(samples)
            existing_table_probs = (pair_counts - prior.discount * tables) / normalizer[
                context_idx
            ]
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._old_table = np.append(existing_table_probs, 0.0)

    def _place(self, pairs: Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context_idx = vocabulary_indices(pairs.contexts, self._contexts)[pairs.context]
        word_idx = vocabulary_indices(pairs.words, self._words)[pairs.word]
        return (
            context_idx,
            word_idx,
            context_idx.astype(np.int64) * (len(self._words) + 1) + word_idx,
        )

    def measure(self, pairs: Pairs) -> Iterator[np.ndarray]:
        """Yield per-token arrays of in-vocabulary flags, baseline log10 probabilities and model log10 probabilities."""
        context_idx, word_idx, keys = self._place(pairs)
        yield (word_idx >= 0).astype(np.int64)
        yield self._base[word_idx]
        key_idx = np.searchsorted(self._keys, keys)
        probability = np.where(self._keys[key_idx] == keys, self._old_table[key_idx], 0)
        for new_table_probs, parent_probs in zip(
            self._new_table, self._parent, strict=True
        ):
            probability += (
                new_table_probs[context_idx]
                * parent_probs[word_idx]
                / len(self._parent)
            )
        yield np.log10(probability)


def _hash_ids(text_ids: np.ndarray) -> np.ndarray:
    """Hash IDs to small integers that are well distributed under any modulus, even if the IDs are evenly spaced."""
    return (
        text_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).astype(np.int32)


def _build_token_messages(
    pairs: Pairs,
    text_ids: np.ndarray,
    lengths: np.ndarray,
    plan: _ReplicationPlan,
    num_hubs: int | None,
) -> Iterator[Message]:
    """Build ``TOKENS`` messages from the bigrams of texts with the given ``lengths``. Text IDs are delta-encoded."""
    text_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for receiver, indices in parcels.group_by_receiver(
        plan.receivers(pairs, _hash_ids(text_ids)[text_idx]), num_hubs
    ):
        unique_text_idx, token_counts = np.unique(text_idx[indices], return_counts=True)
        id_deltas = np.diff(text_ids[unique_text_idx], prepend=0)
        yield create_message(
            receiver,
            TOKENS,
            *pairs.select(indices),
            id_deltas,
            token_counts,
            total=len(indices),
        )


def _read_token_chunks(
    messages: Iterator[Message],
) -> Iterator[tuple[Pairs, np.ndarray, np.ndarray]]:
    for chunk in parcels.deserialize_in_chunks(messages):
        pairs = word_pairs.concatenate([Pairs(*payload[:-2]) for payload in chunk])
        yield pairs, *_joined([payload[-2:] for payload in chunk])


def _joined(payloads: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the per-text columns of several messages, decoding the delta-encoded IDs in the first column."""
    id_deltas, *columns = zip(*payloads, strict=True)
    return [
        np.concatenate([deltas.cumsum() for deltas in id_deltas]),
        *map(np.concatenate, columns),
    ]


def _build_sum_messages(
    columns: Sequence[np.ndarray], plan: _ReplicationPlan, num_hubs: int | None
) -> Iterator[Message]:
    text_ids, *sums = columns
    for reducer, indices in parcels.group_by_receiver(
        _hash_ids(text_ids) % (plan.cells * plan.usual), num_hubs
    ):
        id_deltas = np.diff(text_ids[indices], prepend=0)
        yield create_message(
            reducer,
            SUMS,
            id_deltas,
            *[column[indices] for column in sums],
            total=len(indices),
        )


def _partition_tokens(
    texts: DataFrame, plan: _ReplicationPlan, num_hubs: int | None
) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in word_pairs.iter_chunks(batches):
            pairs, lengths = word_pairs.tokenise(chunk["text"])
            yield from parcels.to_record_batches(
                _build_token_messages(
                    pairs, chunk["identity"].to_numpy(), lengths, plan, num_hubs
                )
            )

    def forward(_: int, messages: Iterator[Message]) -> Iterator[Message]:
        for chunk in _read_token_chunks(messages):
            yield from _build_token_messages(*chunk, plan, None)

    messages_df = texts.mapInArrow(tokenise_partition, parcels.MESSAGE_SCHEMA)
    return exchange_messages(messages_df, forward) if num_hubs else messages_df


def _score_tokens(
    tokens: DataFrame,
    model: LanguageModel,
    plan: _ReplicationPlan,
    num_hubs: int | None,
) -> DataFrame:
    """Score the tokens in each cell and aggregate the partial sums into one ``_SCORE_SUMS_SCHEMA`` row per text."""
    load_cell_model = partial(_CellModel, model.prior, model.tokens, model.samples)

    def score_cell(_: int, messages: Iterator[Message]) -> Iterator[Message]:
        payloads = defaultdict(list)
        for kind, group in groupby(messages, lambda message: message.kind):
            if kind != TOKENS:
                payloads[kind] = [message.open() for message in group]
                continue
            cell_model = load_cell_model(payloads)
            payloads.clear()
            for pairs, text_ids, lengths in _read_token_chunks(group):
                sums = [
                    np.add.reduceat(metric, lengths.cumsum() - lengths)
                    for metric in cell_model.measure(pairs)
                ]
                yield from _build_sum_messages(
                    [text_ids, lengths, *sums], plan, num_hubs
                )

    def forward(_: int, messages: Iterator[Message]) -> Iterator[Message]:
        for chunk in parcels.deserialize_in_chunks(messages):
            yield from _build_sum_messages(_joined(chunk), plan, None)

    def aggregate_sums(_: int, messages: Iterator[Message]) -> Iterator[pa.RecordBatch]:
        text_ids, *columns = _joined([message.open() for message in messages])
        unique_ids, inverse = np.unique(text_ids, return_inverse=True)
        sums = [np.bincount(inverse, column).astype(column.dtype) for column in columns]
        yield pa.record_batch(
            [unique_ids, *sums],
            names=[field.split()[0] for field in _SCORE_SUMS_SCHEMA.split(",")],
        )

    scored = exchange_messages(
        tokens.unionByName(_build_model_messages(model, plan)), score_cell
    )
    return receive(
        exchange_messages(scored, forward) if num_hubs else scored,
        aggregate_sums,
        _SCORE_SUMS_SCHEMA,
    )


def _plan_replication(
    model: LanguageModel, text_bytes: int, task_bytes: int
) -> _ReplicationPlan:
    """Choose replica counts, assuming the input tokens are distributed over the cells like the training tokens."""
    default_replicas = max(1, math.ceil(text_bytes / model.slices**2 / task_bytes))
    required_replicas = ceil(
        col("total") / max(model.tokens, 1) * text_bytes / task_bytes
    )
    skewed_cells = (
        filter_by_kind(model.parcels, PAIRS)
        .filter(required_replicas > 2 * default_replicas)
        .select("receiver", required_replicas)
    )
    return _ReplicationPlan(
        model.slices, default_replicas, dict(skewed_cells.collect())
    )


def _build_model_messages(model: LanguageModel, plan: _ReplicationPlan) -> DataFrame:
    row_kinds = [CONTEXT_COUNTS, CONTEXT_SAMPLE]
    column_kinds = [WORD_COUNTS, PARENT_SAMPLE]
    skewed_cells = create_literal_df(
        model.parcels.sparkSession, plan.crowded.items(), "receiver long, copies long"
    )
    return (
        pitman_yor.replicate_to_cells(
            model.parcels, model.slices, row_kinds, column_kinds
        )
        .unionByName(filter_by_kind(model.parcels, PAIRS, PAIR_SAMPLE))
        .join(broadcast(skewed_cells), "receiver", "left")
        .withColumn(
            "copy", explode(sequence(lit(0), coalesce("copies", lit(plan.usual)) - 1))
        )
        .withColumn("receiver", col("receiver") + col("copy") * plan.cells)
        .select(model.parcels.columns)
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    key: str = "doc_id",
    task_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Add the log10 probability of each full text as ``score``, along with its per-token ``perplexity``.

    ``n_tokens`` counts the words plus the end token, ``n_known`` counts the tokens seen in training, and ``base_score``
    is the score under a smoothed unigram baseline. Null text is treated as empty. Rows with duplicate or null keys are
    each scored on their own text, though unique integer keys are the cheapest to shuffle. Empty input produces empty
    output, and input columns with the added names are replaced.
    """
    has_unique_keys = docs.agg(count_distinct(key) == count("*")).first()[0]
    use_key_as_id = has_unique_keys and isinstance(
        docs.schema[key].dataType, IntegralType
    )
    packed = pack_columns(
        docs,
        identity=col(key).cast("long") if use_key_as_id else xxhash64(text),
        text=coalesce_empty(text),
    )
    texts = (
        packed.select("identity", "text")
        if use_key_as_id
        else packed.select("identity", "text").distinct()
    )

    plan = _plan_replication(model, pitman_yor.count_text_bytes(packed), task_bytes)
    num_hubs = word_pairs.get_hub_count(model.slices)
    sums = _score_tokens(
        _partition_tokens(texts, plan, num_hubs), model, plan, num_hubs
    )
    return unpack_columns(
        lookup_join(packed.drop("text"), sums, "identity"),
        **{name: col(name) for name in sums.columns[1:]},
        perplexity=F.pow(10.0, -col("score") / col("n_tokens")),
    )
