from __future__ import annotations

import os
import random
from itertools import chain, count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.sentence_pieces import DEFAULT_MODEL, Encoder, SentencePieceTokenizer
from tillhouse.llm.viterbi import UNKNOWN_PENALTY, StreamingViterbi
from tillhouse.operators.frames import create_local_df

UNKNOWN = -1
FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    " " * 37,
    "-" * 40,
    "the",
    "ing",
    ",",
    "\n",
    "梦",
    "😀",
    "\x00",
    "é",
    "▁",
    "<s>",
    "0",
]

scored_pieces = st.dictionaries(
    st.text("abc", min_size=1, max_size=4), st.integers(-9, -1), min_size=1, max_size=12
)
chunked_texts = st.lists(st.text("aaabbc?", max_size=25), max_size=5)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_to_pieces(
    scores: dict[str, int], chunks: list[str], merges: bool
) -> list[str | None]:
    pieces = list(scores)
    vocabulary = {
        piece: (token_id, scores[piece]) for token_id, piece in enumerate(pieces)
    }
    viterbi = StreamingViterbi(vocabulary, lambda _: (UNKNOWN,), merges)
    return [
        None if token_id == UNKNOWN else pieces[token_id]
        for token_id in chain.from_iterable(viterbi.encode(chunks))
    ]


@given(scored_pieces, chunked_texts)
@settings(max_examples=400, deadline=None, database=None)
def test_streaming_score_matches_full_lattice_optimum(scores, chunks):
    text = "".join(chunks)
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = [
            best_scores[end - len(piece)] + score
            for piece, score in scores.items()
            if text[:end].endswith(piece)
        ]
        best_scores.append(max([*candidates, best_scores[end - 1] + unknown_score]))
    pieces = encode_to_pieces(scores, chunks, merges=False)
    remaining = text
    for piece in pieces:
        assert remaining.startswith(piece or "")
        remaining = remaining[len(piece or "?") :]
    assert (
        not remaining
        and sum(scores.get(piece, unknown_score) for piece in pieces) == best_scores[-1]
    )


@given(scored_pieces, chunked_texts)
@settings(max_examples=400, deadline=None, database=None)
def test_streaming_pieces_match_reference_bpe(scores, chunks):
    parts = list("".join(chunks))
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert encode_to_pieces(scores, chunks, merges=True) == [
        part if part in scores else None for part in parts
    ]


@pytest.mark.parametrize("merges", [False, True])
def test_emits_ids_incrementally_for_unbounded_stream(merges):
    viterbi = StreamingViterbi(
        {"a": (1, -2.0), "b": (1, -2.0), "ab": (2, -1.0)}, lambda _: (UNKNOWN,), merges
    )
    chunk_counter = count()
    committed_chars = sum(
        islice(chain.from_iterable(viterbi.encode("aab" for _ in chunk_counter)), 2000)
    )
    assert 3 * next(chunk_counter) - committed_chars <= 5 * viterbi.longest


def test_encoder_matches_sentencepiece_on_edge_cases(library):
    rng = random.Random(1)
    encoder = Encoder(library.serialized_model_proto())
    for _ in range(1000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
        assert encoder.encode(text).tolist() == library.encode(text)


def test_encode_decode_round_trip(spark, library):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "  padded  ",
        generate_prose(rng, 50_000),
        generate_prose(rng, 5000).replace(" ", ""),
    ]
    tokenizer = SentencePieceTokenizer(spark)
    encoded_df = documents(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    decoded_df = encoded_df.withColumn("text", tokenizer.decode("ids"))
    expected = [None if text is None else library.encode(text) for text in texts]
    assert collect_sorted_rows(decoded_df) == list(zip(count(), expected, texts))
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and decoded_df.limit(0).isEmpty()
    )


def test_decode_handles_special_and_invalid_ids(spark, library):
    id_lists = [[1, *library.encode("a b"), 2], [0], [3 + 0xFF], [None, -5, 10**6], []]
    ids_df = create_local_df(spark, enumerate(id_lists), "number int, ids array<int>")
    expected = [
        library.decode(valid_ids) for valid_ids in [*id_lists[:3], [0, 0, 0]]
    ] + [""]
    assert collect_sorted_rows(
        ids_df.select(
            "number", SentencePieceTokenizer(spark).decode("ids").alias("text")
        )
    ) == list(enumerate(expected))
