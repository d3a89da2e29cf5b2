"""SentencePiece encoding and decoding as column expressions that require no shuffle.

The SentencePiece library only loads the model file and normalizes text. Segmentation is done by ``viterbi``.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.viterbi import StreamingViterbi
from tillhouse.sources.files import StorageDirectory

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

_WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 200


def _is_bpe_model(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


class Encoder(dict):
    """A per-process encoder. The underlying dict is a bounded cache from words to packed token IDs."""

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        vocabulary = {
            model.id_to_piece(token_id): (token_id, model.get_score(token_id))
            for token_id in regular_ids
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._has_bytes = model.is_byte(self._byte_ids[0])
        self._search = StreamingViterbi(vocabulary, self._spell, _is_bpe_model(model))
        # If no piece contains a character bigram, every segmentation splits there, so each side can be encoded separately.
        self._joined = {
            piece[i : i + 2] for piece in vocabulary for i in range(len(piece) - 1)
        }
        self._spans_words = any(left != SPACE == right for left, right in self._joined)

    def _spell(self, character: str) -> tuple[int, ...]:
        if self._has_bytes:
            return tuple(self._byte_ids[byte] for byte in character.encode())
        return (self._model.unk_id(),)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        is_cacheable = len(word) <= _MAX_CACHED_WORD_LENGTH
        if is_cacheable and len(text) > 1 and text[-2:] not in self._joined:
            packed_ids = self[text[:-1].encode()] + self[text[-1].encode()]
        else:
            packed_ids = array(
                "i", chain.from_iterable(self._search.encode((text,)))
            ).tobytes()
        if is_cacheable:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[word] = packed_ids
        return packed_ids

    def _words(self, text: str) -> list[bytes]:
        """Normalize the text and split it before each run of spaces, unless a piece can cross that word boundary."""
        normalized = self._model.normalize(text.encode())
        space = SPACE.encode()
        if self._spans_words or b" " in normalized:
            return [normalized]
        return (
            normalized.replace(space, b" " + space)
            .replace(space + b" ", space)
            .split(b" ")
        )

    def encode(self, text: str) -> np.ndarray:
        ids = np.frombuffer(
            b"".join(map(self.__getitem__, self._words(text))), np.int32
        )
        if self._has_bytes:
            return ids
        is_unknown = ids == self._model.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches into smaller ones to limit memory use, since token IDs take more space than their text."""
    return (
        batch[start : start + _ENCODE_BATCH_SIZE]
        for batch in batches
        for start in range(0, len(batch), _ENCODE_BATCH_SIZE)
    )


def _get_cached_encoder(broadcast_value: dict) -> Encoder:
    """Get or create the encoder in the worker's copy of the broadcast, so its word cache persists across tasks."""
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = Encoder(broadcast_value["file"])
    return broadcast_value["encoder"]


def _build_decode_table(model: SentencePieceProcessor) -> pa.Array:
    """Build the ID-to-bytes lookup table: all mid-text forms, then all start-of-text forms without the prefix space."""

    def decode_token(token_id: int, is_first: bool) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        if is_first or model.is_control(token_id) or model.is_unknown(token_id):
            return model.decode([token_id]).encode()
        return piece.replace(SPACE, " ").encode()

    return pa.array(
        [
            decode_token(token_id, is_first)
            for is_first in (False, True)
            for token_id in range(len(model))
        ],
        pa.binary(),
    )


def _decode(id_lists: pa.Array, decode_table: pa.Array, unk_id: int) -> pa.Array:
    vocab_size = len(decode_table) // 2
    ids = pc.list_flatten(id_lists).fill_null(unk_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
    offsets = np.r_[0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()]
    nonempty_positions = np.flatnonzero(pc.binary_length(decode_table).to_numpy()[ids])
    nonempty_offsets = np.searchsorted(nonempty_positions, offsets)
    ids[
        nonempty_positions[nonempty_offsets[:-1][np.diff(nonempty_offsets) > 0]]
    ] += vocab_size
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, decode_table.take(ids), mask=id_lists.is_null()
        ),
        b"",
    )


class SentencePieceTokenizer:
    """Tokenizer for a unigram or BPE model. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model file is read through Spark and broadcast, so it can be on any supported file system. It is only as large
    as the vocabulary. User-defined symbols are treated as regular pieces.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        folder, _, filename = path.rpartition("/")
        self._file = spark.sparkContext.broadcast(
            {"file": StorageDirectory(spark, folder or ".").read_bytes(filename)}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to the same token IDs as SentencePiece, without BOS or EOS tokens.

        Empty text returns an empty array, and nulls are preserved. Invalid UTF-8 bytes are treated as U+FFFD.
        """
        model_broadcast = self._file

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _get_cached_encoder(model_broadcast.value)
            for texts in _split_batches(batches):
                ids = [
                    encoder.encode(text.as_py()) if text.is_valid else None
                    for text in texts
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        # Mark as nondeterministic so Spark doesn't inline the UDF into a later filter or expression and encode twice.
        return encode_pieces.asNondeterministic()(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. A null array returns null, and null or out-of-range IDs map to the unknown token.

        A model with byte fallback and no normalization round-trips every text exactly, except that U+2581,
        the SentencePiece whitespace marker, decodes to a space.
        """
        model_broadcast = self._file

        @arrow_udf("binary")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = SentencePieceProcessor(model_proto=model_broadcast.value["file"])
            decode_table = _build_decode_table(model)
            for id_lists in _split_batches(batches):
                yield _decode(id_lists, decode_table, model.unk_id())

        return make_valid_utf8(decode_pieces(ids).cast("string"))
