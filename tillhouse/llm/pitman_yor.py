"""Learning a hierarchical Pitman-Yor language model (Teh, 2006) from a whole corpus.

Every word is the context of a Chinese restaurant, whose customers are the tokens that follow it. Each table sends one
customer to a parent restaurant that all contexts share, and that one draws its dishes evenly from the vocabulary plus
one unknown word. A Gibbs sweep reseats the contexts' restaurants in the cells of the ``word_pairs`` grid, and then the
parent in its slices; each step sees the other's latest totals. Only the parent's two grand totals leave the cluster.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, sequence, when

from tillhouse.llm import parcels, word_pairs
from tillhouse.llm.columns import coalesce_empty
from tillhouse.llm.parcels import Message, create_message, exchange_messages
from tillhouse.llm.seating import sample_table_counts, sample_restaurant_rates
from tillhouse.llm.word_pairs import Pairs, vocabulary_indices, dictionary_encode
from tillhouse.operators.frames import union_all
from tillhouse.session import materialize, short_lived_shuffles

CELL_BYTES = 16_000_000
MIN_SLICES = 8

# The kinds of parcels, in the order in which a receiver reads them.
(
    CONTEXT_COUNTS,  # words, how often each is a context, and of how many dishes
    WORD_COUNTS,  # words, how often each occurs, and after how many contexts
    CONTEXT_RATES,  # the contexts that serve a dish to several customers, and their auxiliary variables
    PARENT_SEATS,  # the words of such dishes, with their customers and tables in the parent restaurant
    CONTEXT_SAMPLE,  # for all of a slice's contexts, the customers less the tables
    PARENT_SAMPLE,  # for all of a slice's words, the occurrences less the parent's customers, and the parent's tables
    PAIRS,  # a cell's pairs and their counts
    REPEATED_PAIRS,  # those of them that occur more than once; the others have one table in every seating
    PAIR_SAMPLE,  # the tables of the repeated pairs
    CONTEXT_TABLES,  # contexts, and their tables in a cell beyond one for each dish
    WORD_TABLES,  # the same by word
    TOKENS,  # pairs to be scored, with the keys of their texts and the number of pairs for each
    SUMS,  # the keys of texts, and what one cell adds to their counts and scores
) = range(13)


@dataclass(frozen=True)
class Prior:
    """The discount, between 0 and 1, and the strength of the context restaurants and of their parent."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0

    def __post_init__(self):
        if min(astuple(self)) <= 0 or max(self.discount, self.parent_discount) >= 1:
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )


@dataclass(frozen=True)
class ParentTotals:
    """The parent restaurant's dishes, customers and tables after one sweep."""

    dishes: int
    customers: int
    tables: int

    def predict(
        self, prior: Prior, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        fresh = (prior.parent_strength + prior.parent_discount * self.tables) / (
            self.dishes + 1
        )
        return (customers - prior.parent_discount * tables + fresh) / (
            prior.parent_strength + self.customers
        )


@dataclass(frozen=True)
class LanguageModel:
    """The counts and the kept seatings, as parcels in the shared folder, with the totals that go with them."""

    parcels: DataFrame
    slices: int
    prior: Prior
    tokens: int
    samples: tuple[ParentTotals, ...]


def filter_by_kind(stored: DataFrame, *kinds: int) -> DataFrame:
    return stored.filter(col("kind").isin(*kinds))


def replicate_to_cells(
    stored: DataFrame, slices: int, by_row: Iterable[int], by_column: Iterable[int]
) -> DataFrame:
    """Copy a slice's parcels to the cells of its row or of its column, according to their kind."""
    own, other = col("receiver"), col("other")
    cell = when(col("kind").isin(*by_row), own * slices + other).otherwise(
        other * slices + own
    )
    copies = stored.withColumn("other", explode(sequence(lit(0), lit(slices - 1))))
    return (
        filter_by_kind(copies, *by_row, *by_column)
        .withColumn("receiver", cell)
        .drop("other")
    )


def _deserialize_by_kind(arrivals: Iterable[Message]) -> defaultdict[int, list]:
    by_kind = defaultdict(list)
    for arrival in arrivals:
        by_kind[arrival.kind].append(arrival.open())
    return by_kind


def _sum_by_index(
    number: np.ndarray, amounts: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(number, amounts, size).astype(np.int64)


def _merged(parts: Sequence[Sequence]) -> tuple[Pairs, np.ndarray]:
    """The distinct pairs of opened ``PAIRS`` parcels, and their counts."""
    pairs = word_pairs.concatenate([Pairs(*part[:-1]) for part in parts])
    return pairs.counted(np.concatenate([part[-1] for part in parts]))


def _build_bigram_messages(
    pairs: Pairs, counts: np.ndarray, slices: int, hubs: int | None
) -> Iterator[Message]:
    for receiver, own in parcels.group_by_receiver(pairs.cells(slices), hubs):
        yield create_message(
            receiver, PAIRS, *pairs.select(own), counts[own], total=len(own)
        )


def _partition_bigrams(texts: DataFrame, slices: int) -> DataFrame:
    """The pairs of all texts, counted chunk by chunk, in parcels for their cells."""
    hubs = word_pairs.get_hub_count(slices)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in word_pairs.iter_chunks(batches):
            yield from parcels.to_record_batches(
                _build_bigram_messages(
                    *word_pairs.tokenise(chunk["text"])[0].counted(), slices, hubs
                )
            )

    def forward(_: int, arrivals: Iterator[Message]) -> Iterator[Message]:
        for load in parcels.deserialize_in_chunks(arrivals):
            yield from _build_bigram_messages(*_merged(load), slices, None)

    dealt = texts.mapInArrow(deal, parcels.MESSAGE_SCHEMA)
    return exchange_messages(dealt, forward) if hubs else dealt


def _aggregate_cell_counts(
    slices: int, cell: int, arrivals: Iterator[Message]
) -> Iterator[Message]:
    so_far = []
    for load in parcels.deserialize_in_chunks(arrivals):
        pairs, counts = _merged([*so_far, *load])
        so_far = [[*pairs, counts]]
    yield create_message(cell, PAIRS, *pairs, counts, total=counts.sum())
    if (counts > 1).any():
        yield create_message(
            cell, REPEATED_PAIRS, *pairs.select(counts > 1), counts[counts > 1]
        )
    for receiver, kind, words, number in (
        (cell // slices, CONTEXT_COUNTS, pairs.contexts, pairs.context),
        (cell % slices, WORD_COUNTS, pairs.words, pairs.word),
    ):
        yield create_message(
            receiver,
            kind,
            words,
            _sum_by_index(number, counts, len(words)),
            _sum_by_index(number, None, len(words)),
        )


def _aggregate_slice_counts(
    number: int, arrivals: Iterator[Message]
) -> Iterator[Message]:
    """Add up the cells' counts. Every token is the context of one other, so both kinds list the same words."""

    def merged(parts: list[list]) -> list:
        words, *amounts = zip(*parts, strict=True)
        vocabulary, position = dictionary_encode(pa.concat_arrays(words))
        return [
            vocabulary,
            *[
                _sum_by_index(position, np.concatenate(amount), len(vocabulary))
                for amount in amounts
            ],
        ]

    held = defaultdict(list)
    for arrival in arrivals:
        parts = held[arrival.kind]
        parts.append(arrival.open())
        if sum(len(part[0]) for part in parts[1:]) > max(
            parcels.LOAD, len(parts[0][0])
        ):
            parts[:] = [merged(parts)]
    for kind, parts in held.items():
        columns = merged(parts)
        yield create_message(number, kind, *columns, total=len(columns[0]))


def _sample_context_seating(
    prior: Prior,
    parent: ParentTotals,
    slices: int,
    seed: int,
    sweep: int,
    cell: int,
    arrivals: Iterator[Message],
) -> Iterator[Message]:
    received = _deserialize_by_kind(arrivals)
    for *columns, counts in received[REPEATED_PAIRS]:
        pairs, [(contexts, rates)], [(words, *seats)] = (
            Pairs(*columns),
            received[CONTEXT_RATES],
            received[PARENT_SEATS],
        )
        rate = rates[vocabulary_indices(pairs.contexts, contexts)][pairs.context]
        chance = parent.predict(prior, *seats)[vocabulary_indices(pairs.words, words)][
            pairs.word
        ]
        tables = sample_table_counts(
            np.random.default_rng([seed, sweep, PAIRS, cell]),
            counts,
            rate * chance,
            prior.discount,
        )
        yield create_message(cell, PAIR_SAMPLE, tables, sweep=sweep)
        for receiver, kind, named, number in (
            (cell // slices, CONTEXT_TABLES, pairs.contexts, pairs.context),
            (cell % slices, WORD_TABLES, pairs.words, pairs.word),
        ):
            further = _sum_by_index(number, tables - 1, len(named))
            yield create_message(
                receiver, kind, named.filter(further > 0), further[further > 0]
            )


def _sample_parent_seating(
    prior: Prior,
    dish_rate: float,
    seed: int,
    sweep: int,
    number: int,
    arrivals: Iterator[Message],
) -> Iterator[Message]:
    (vocabulary, counts, context_tables), (_, _, customers) = (
        next(arrivals).open(),
        next(arrivals).open(),
    )
    shared_contexts = counts > context_tables
    shared_words = counts > customers
    totals = {
        CONTEXT_TABLES: (
            context_tables.copy(),
            np.flatnonzero(shared_contexts),
            vocabulary.filter(shared_contexts),
        ),
        WORD_TABLES: (
            customers.copy(),
            np.flatnonzero(shared_words),
            vocabulary.filter(shared_words),
        ),
    }
    for arrival in arrivals:
        (total, places, named), (words, further) = totals[arrival.kind], arrival.open()
        total[places[vocabulary_indices(words, named)]] += further
    (context_tables, _, contexts), (customers, _, words) = totals.values()

    random = np.random.default_rng([seed, sweep, WORD_COUNTS, number])
    tables = sample_table_counts(
        random, customers, np.full(len(customers), dish_rate), prior.parent_discount
    )
    rates = sample_restaurant_rates(
        random, context_tables[shared_contexts], prior.discount, prior.strength
    )
    yield create_message(number, CONTEXT_RATES, contexts, rates.astype(np.float32))
    yield create_message(
        number,
        PARENT_SEATS,
        words,
        customers[shared_words],
        tables[shared_words],
        total=customers.sum(),
    )
    yield create_message(number, CONTEXT_SAMPLE, counts - context_tables, sweep=sweep)
    yield create_message(
        number,
        PARENT_SAMPLE,
        counts - customers,
        tables,
        sweep=sweep,
        total=tables.sum(),
    )


def _totals(stored: DataFrame, *kinds: int) -> list[int]:
    sums = stored.agg(
        *[F.sum(when(col("kind") == kind, col("total"))) for kind in kinds]
    ).first()
    return [total or 0 for total in sums]


def _run_gibbs_sweeps(
    cells: DataFrame,
    vocabulary: DataFrame,
    words: int,
    slices: int,
    prior: Prior,
    seed: int,
) -> Iterator[tuple[DataFrame, ParentTotals]]:
    """The seating after each sweep of a chain that starts with one table for every dish."""
    random = np.random.default_rng(seed)

    def reseat_parent(
        guests: DataFrame, tables: int, sweep: int
    ) -> tuple[DataFrame, ParentTotals]:
        rate = sample_restaurant_rates(
            random, tables, prior.parent_discount, prior.parent_strength
        ) / (words + 1)
        seats = materialize(
            exchange_messages(
                guests, partial(_sample_parent_seating, prior, rate, seed, sweep)
            )
        )
        return seats, ParentTotals(words, *_totals(seats, PARENT_SEATS, PARENT_SAMPLE))

    parent, totals = reseat_parent(vocabulary, words, 0)
    for sweep in count(1):
        guests = replicate_to_cells(
            parent, slices, [CONTEXT_RATES], [PARENT_SEATS]
        ).unionByName(filter_by_kind(cells, REPEATED_PAIRS))
        contexts = materialize(
            exchange_messages(
                guests,
                partial(_sample_context_seating, prior, totals, slices, seed, sweep),
            )
        )
        sent_up = filter_by_kind(contexts, CONTEXT_TABLES, WORD_TABLES)
        parent, totals = reseat_parent(
            vocabulary.unionByName(sent_up), totals.tables, sweep
        )
        yield filter_by_kind(
            contexts.unionByName(parent), PAIR_SAMPLE, CONTEXT_SAMPLE, PARENT_SAMPLE
        ), totals


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    prior: Prior = Prior(),
    burn_in: int = 2,
    samples: int = 3,
    slices: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Count all pairs of all texts, run ``burn_in`` Gibbs sweeps, and keep the seatings of ``samples`` more.

    A null text is empty and has only its end token, repeated texts count again, and without any text all words are
    unknown. The grid has ``slices`` squared cells: by default one for every ``CELL_BYTES`` of text, and enough to keep
    a small cluster busy. The model depends on the texts and arguments alone, and lasts as long as the application.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("need at least one sample and a burn-in that isn't negative")
    texts = docs.select(coalesce_empty(text).alias("text"))
    slices = slices or max(
        MIN_SLICES, math.ceil(math.sqrt(count_text_bytes(texts) / CELL_BYTES))
    )

    with short_lived_shuffles(docs.sparkSession):
        cells = materialize(
            exchange_messages(
                _partition_bigrams(texts, slices),
                partial(_aggregate_cell_counts, slices),
            )
        )
        vocabulary = materialize(
            exchange_messages(
                filter_by_kind(cells, CONTEXT_COUNTS, WORD_COUNTS),
                _aggregate_slice_counts,
            )
        )
        tokens, words = _totals(cells.unionByName(vocabulary), PAIRS, WORD_COUNTS)
        chain = _run_gibbs_sweeps(cells, vocabulary, words, slices, prior, seed)
        seatings, totals = zip(*islice(chain, burn_in, burn_in + samples), strict=True)
    return LanguageModel(
        union_all([filter_by_kind(cells, PAIRS), vocabulary, *seatings]),
        slices,
        prior,
        tokens,
        totals,
    )
